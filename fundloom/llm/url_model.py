"""Logistic regression on the hashed character n-grams of a URL's host and path."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fundloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
    sigmoid,
)
from fundloom.llm.sparse_logistic import SparseFeatures, fit_weights
from fundloom.llm.words import to_code_points, rolling_hashes


@dataclass(frozen=True)
class UrlTrainingConfig:
    """Hyperparameters: n-gram sizes, hash bucket count, L2 penalty and maximum training rows.

    Buckets that occur fewer than ``min_uses`` times get zero weight.
    """

    sizes: Sequence[int] = (3, 4, 5)
    buckets: int = 1 << 18
    ridge: float = 0.005
    min_uses: int = 3
    max_labelled: int = 20_000


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    training: UrlTrainingConfig

    @classmethod
    def fit(
        cls,
        hosts: Sequence[str],
        paths: Sequence[str],
        is_blocked: np.ndarray,
        config: UrlTrainingConfig,
    ) -> "UrlModel":
        """Fit the model on URLs labelled as blocked or allowed."""
        features = url_features(hosts, paths, config)
        return cls(
            fit_weights(features, is_blocked, config.ridge, config.min_uses), config
        )

    def block_probability(
        self, hosts: Sequence[str], paths: Sequence[str]
    ) -> np.ndarray:
        """Predict the probability that each URL should be blocked."""
        return sigmoid(url_features(hosts, paths, self.training).times(self.weights))


def url_features(
    hosts: Sequence[str], paths: Sequence[str], config: UrlTrainingConfig
) -> SparseFeatures:
    """Build features from separately hashed ``^host$`` and ``^path$`` n-grams, plus an intercept.

    Each field's n-grams are scaled by the inverse square root of their count, so a long path does
    not outweigh the host.
    """
    num_urls = len(hosts)
    triplets = [
        (np.arange(num_urls), np.full(num_urls, config.buckets), np.ones(num_urls))
    ]
    for field_id, texts in enumerate((hosts, paths), 1):
        code_points, lengths = to_code_points([f"^{text}$" for text in texts])
        char_hashes = mix64(code_points + (field_id << 32))
        ngram_counts = {
            size: np.maximum(lengths - size + 1, 0) for size in config.sizes
        }
        scale = np.maximum(sum(ngram_counts.values()), 1) ** -0.5
        for size, counts in ngram_counts.items():
            hashes = rolling_hashes(char_hashes, size)[
                concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
            ]
            triplets.append(
                (
                    segment_ids(counts),
                    (hashes % config.buckets).view(int),
                    scale.repeat(counts),
                )
            )
    return SparseFeatures(
        *map(np.concatenate, zip(*triplets)), (num_urls, config.buckets + 1)
    )
