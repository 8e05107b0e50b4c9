"""Predict from an element's names whether it contains article text, trained on labelled pages.

Single words are ambiguous: ``comments`` marks a thread, but ``has-comments`` marks the article
above it, and ``government-response`` is a topic. The logistic regression therefore uses both
unigrams and bigrams, and maps all rare words to a single out-of-vocabulary token.
"""

import itertools
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fundloom.llm.arrays import segment_ids
from fundloom.llm.sparse_logistic import SparseFeatures, fit_weights

_BUCKETS, _RIDGE, _MIN_USES = 1 << 16, 0.3, 4


@dataclass(frozen=True)
class NameModel:
    """A vocabulary and one weight per hash bucket. Each name is ``(attribute, *words)``."""

    words: frozenset[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, names: Sequence[Sequence[str]], labels: np.ndarray) -> "NameModel":
        """Fit the model on names labelled by whether their element contains article text."""
        word_counts = Counter(word for _, *words in names for word in words)
        vocabulary = frozenset(
            word for word, count in word_counts.items() if count >= _MIN_USES
        )
        buckets = [_hash_name_tokens(name, vocabulary) for name in names]
        rows = segment_ids(np.array(list(map(len, buckets)), int))
        columns = np.fromiter(itertools.chain.from_iterable(buckets), int)
        features = SparseFeatures(
            rows, columns, np.ones(len(rows)), (len(names), _BUCKETS)
        )
        return cls(vocabulary, fit_weights(features, labels, _RIDGE, min_uses=2))

    def log_odds(self, name: Sequence[str]) -> float:
        """Return the log-odds that an element with this name contains article text."""
        return float(self.weights[_hash_name_tokens(name, self.words)].sum())


def _hash_name_tokens(name: Sequence[str], vocabulary: frozenset[str]) -> list[int]:
    attribute, *words = name
    words = [word if word in vocabulary else "?" for word in words]
    bigrams = map(" ".join, itertools.pairwise(["^", *words, "$"]))
    tokens = {*words, *bigrams, f"{attribute}={'?' in words}"}
    return sorted(zlib.crc32(token.encode()) % _BUCKETS for token in tokens)
