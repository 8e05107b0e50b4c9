"""Shingle sets, bottom-k sketches, and sketch-based estimation of Jaccard similarity."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.llm.arrays import is_run_start, segment_ids
from fundloom.llm.words import TokenizedTexts, chunks, rolling_hashes

_EMPTY_HASH = np.iinfo(np.int64).max
_PAIRS_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    A sketch holds the ``sketch_size`` smallest hashes of a set. The false negative rate is at most
    ``miss_chance`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-7

    @cached_property
    def min_agreeing(self) -> int:
        """Minimum number of hashes in their union's sketch that two similar sets must both contain."""
        size = self.sketch_size
        threshold = self.min_percent / 100
        pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return max(
            1, sum(tail <= self.miss_chance for tail in itertools.accumulate(pmf))
        )

    def min_overlap(self, set_size: Column) -> Column:
        """Return the minimum sketch overlap with any similar set. Small sets are sketched in full."""
        both_fit_sketch = 100 * set_size <= self.min_percent * self.sketch_size
        exact_overlap = F.ceil(self.min_percent * set_size / 100)
        return (
            F.when(both_fit_sketch, exact_overlap)
            .otherwise(self.min_agreeing)
            .cast("int")
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text, after lowercasing A-Z.

        A text with fewer than ``shingle_words`` words becomes a single shingle, and a text with no
        words has no shingles.
        """
        for chunk in chunks(texts):
            tokens = TokenizedTexts(texts[chunk], lower_case=True)
            hashes = tokens.hashes()
            shingles = rolling_hashes(hashes, self.shingle_words).view(np.int64)
            for start, count in zip(tokens.bounds.tolist(), tokens.counts.tolist()):
                if count >= self.shingle_words:
                    sorted_shingles = np.sort(
                        shingles[start : start + count - self.shingle_words + 1]
                    )
                    yield sorted_shingles[is_run_start(sorted_shingles)]
                else:
                    yield rolling_hashes(hashes[start : start + count], count).view(
                        np.int64
                    )

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two full shingle sets meets the threshold."""
        union_size = np.count_nonzero(
            is_run_start(np.sort(np.concatenate((left, right)), kind="stable"))
        )
        return (
            100 * (len(left) + len(right) - union_size) >= self.min_percent * union_size
        )

    def may_be_alike(
        self,
        sketches: Sequence[np.ndarray],
        set_sizes: Sequence[int],
        pairs: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the index pairs whose sketches indicate that they may be similar.

        The smallest hashes of two merged sketches form the sketch of the sets' union. This is a
        uniform sample of the union, so the fraction present in both estimates Jaccard similarity.
        """
        sketch_matrix = np.full((len(sketches), self.sketch_size), _EMPTY_HASH)
        for row, sketch in zip(sketch_matrix, sketches):
            row[: len(sketch)] = sketch
        min_sizes, max_sizes = np.sort(np.asarray(set_sizes)[pairs], axis=1).T
        is_candidate = 100 * min_sizes >= self.min_percent * max_sizes
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            merged = np.sort(
                sketch_matrix[pairs[batch]].reshape(-1, 2 * self.sketch_size), axis=1
            )
            in_both = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != _EMPTY_HASH)
            in_sample = np.cumsum(~in_both, axis=1) < self.sketch_size
            overlap = in_both.sum(axis=1)
            sample_overlap = (in_both & in_sample).sum(axis=1)
            passes_exact = 100 * overlap >= self.min_percent * (
                min_sizes[batch] + max_sizes[batch] - overlap
            )
            both_fit_sketch = max_sizes[batch] <= self.sketch_size
            is_candidate[batch] &= np.where(
                both_fit_sketch, passes_exact, sample_overlap >= self.min_agreeing
            )
        return is_candidate


def pairwise_intersects(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a boolean matrix whose off-diagonal entries indicate whether two sets intersect."""
    _, column_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    membership = np.zeros((len(sets), len(counts)), bool)
    membership[segment_ids(np.array([len(values) for values in sets])), column_ids] = (
        True
    )
    shared = membership[:, counts > 1].astype(np.float32)
    return shared @ shared.T > 0
