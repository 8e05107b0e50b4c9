"""Gradient-boosted oblivious trees for binary classification.

An oblivious tree uses the same split at every node of a level, so batch prediction takes one
comparison per level and one table lookup. Input arrays have shape (features, examples).
"""

from dataclasses import dataclass

import numpy as np

from fundloom.llm.arrays import sigmoid

_BINS, _RIDGE = 32, 3.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: tree count and depth, and per-tree example and feature subsampling."""

    trees: int = 240
    depth: int = 5
    learning_rate: float = 0.25
    examples_per_tree: int = 6000
    feature_share: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble: each tree's split feature and threshold per level, and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, examples: np.ndarray) -> np.ndarray:
        """Return each example's log-odds, the sum of its leaf values over all trees."""
        total = np.zeros(examples.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            total += leaves[_leaf_indices(examples, features, thresholds)]
        return total


def fit_trees(
    examples: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> BoostedTrees:
    """Fit trees by minimising logistic loss with Newton steps. With no examples, log-odds are 0.

    Each tree's splits are chosen on a sample that favours examples with large gradients, and its
    leaf values are then fitted on all examples.
    """
    rng = np.random.default_rng(config.seed)
    trees = []
    if not len(labels):
        return BoostedTrees(*np.empty((3, 0)))
    quantiles = np.linspace(0, 1, _BINS, endpoint=False)
    bin_edges = np.quantile(examples, quantiles[:-1], axis=1, method="lower").T
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, examples)], np.uint8
    )
    log_odds = np.zeros(len(labels))
    for _ in range(config.trees):
        probs = sigmoid(log_odds)
        gradients, hessians = probs - labels, probs * (1 - probs)
        sample_probs = np.abs(gradients) + 0.002
        sample_probs = np.minimum(
            sample_probs * config.examples_per_tree / sample_probs.sum(), 1
        )
        sampled_examples = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        sampled_features = rng.permutation(len(bins))[
            : int(len(bins) * config.feature_share) + 1
        ]
        weighted = (
            values[sampled_examples] / sample_probs[sampled_examples]
            for values in (gradients, hessians)
        )
        split_features, split_bins = _find_best_splits(
            bins[sampled_features][:, sampled_examples], *weighted, config.depth
        )

        features = sampled_features[split_features]
        thresholds = bin_edges[sampled_features[split_features], split_bins]
        leaf_ids = _leaf_indices(examples, features, thresholds)
        num_leaves = 1 << config.depth
        step = np.bincount(leaf_ids, gradients, num_leaves) / (
            np.bincount(leaf_ids, hessians, num_leaves) + _RIDGE
        )
        trees.append((features, thresholds, -config.learning_rate * step))
        log_odds -= config.learning_rate * step[leaf_ids]
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_splits(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """Return each level's feature and last left-side bin with the highest gain over its nodes."""
    num_features = len(bins)
    flat_bins = bins + _BINS * np.arange(num_features)[:, None]
    leaf_ids = 0
    splits = []
    weights = np.tile(gradients, num_features), np.tile(hessians, num_features)
    for level in range(depth):
        hist_indices, shape = (flat_bins + leaf_ids * num_features * _BINS).ravel(), (
            1 << level,
            num_features,
            _BINS,
        )
        cum_grad, cum_hess = (
            np.bincount(hist_indices, values, np.prod(shape)).reshape(shape).cumsum(2)
            for values in weights
        )
        right_gain = (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _RIDGE
        )
        gains = (cum_grad**2 / (cum_hess + _RIDGE) + right_gain).sum(axis=0)[:, :-1]
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        splits.append((feature, split_bin))
        leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
    return np.array(splits).T


def _leaf_indices(
    examples: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_ids = np.zeros(examples.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_ids += leaf_ids + (examples[feature] > threshold)
    return leaf_ids.astype(np.intp)
