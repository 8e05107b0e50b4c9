"""Edit-distance-1 self-join of words using pivotal prefix filtering (Deng, Li and Feng, 2014).

Bigrams are sorted by ascending frequency, and a word's prefix is its three rarest. From these,
dynamic programming selects the rarest non-overlapping pair as pivots. A single edit cannot affect
both, so for any two words one edit apart, the word whose prefix ends earlier in the sort order has
a pivot in the other's prefix.

The position filter is exact. A pivot keeps its position if the edit comes after it, and otherwise
shifts by the length difference. The edit also falls in just one half of one side of the pivot, and
the rest of the word must match. All of this is encoded in the join key, because there are so few
distinct bigrams that joining on the bigram alone would match a constant fraction of all word pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
)
from fundloom.llm.tasks import Columns, map_columns
from fundloom.llm.words import chunks, to_code_points
from fundloom.operators.keys import lookup_join
from fundloom.operators.vector_sums import Batches, tree_sum_partitions
from fundloom.sources.files import materialize

GRAM, PREFIX, PIVOTS = 2, 3, 2
MIN_LENGTH = PREFIX + GRAM - 1

# Count bigrams in hash buckets to bound memory. Any fixed ordering still finds all pairs.
_NUM_BUCKETS = 1 << 16
# Words up to this length are shuffled with their keys, so the join itself drops false positives.
_MAX_INLINE_LENGTH = 32


def find_near_pairs(words: DataFrame) -> DataFrame:
    """Return each (id, other_id) pair whose words have Levenshtein distance 1, exactly once.

    ``words`` must have unique ids and unique words of at least ``MIN_LENGTH`` characters.
    """
    frequency = tree_sum_partitions(words.select("word"), _count_grams, _NUM_BUCKETS)

    def compute_signatures(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in map(batch.__getitem__, chunks(batch["word"])):
                yield {
                    "id": chunk["id"],
                    "word": chunk["word"],
                    **_Bigrams(chunk["word"]).keys(frequency),
                }

    schema = "id long, word string, last long, pivots array<long>, prefix array<long>"
    signatures = map_columns(words.select("id", "word"), compute_signatures, schema)
    inline_word = F.when(F.length("word") <= _MAX_INLINE_LENGTH, F.col("word"))
    signatures = materialize(signatures.withColumn("word", inline_word), "pivots")
    probes = signatures.selectExpr("id", "word", "last", "explode(pivots) AS key")
    postings = signatures.select("id", "word", "last", F.explode("prefix"))
    postings = postings.toDF("other_id", "other_word", "other_last", "key")

    is_ordered = F.expr("last < other_last OR last = other_last AND id < other_id")
    is_one_edit = F.levenshtein("word", "other_word", 1) == 1
    candidates = probes.join(postings, "key").filter(
        is_ordered & F.coalesce(is_one_edit, F.lit(True))
    )
    pairs = lookup_join(
        candidates.select("id", "other_id").distinct(),
        words.select("id", "word"),
        ["id"],
    )
    other_words = words.select("id", "word").toDF("other_id", "other_word")
    return (
        lookup_join(pairs, other_words, ["other_id"])
        .filter(is_one_edit)
        .select("id", "other_id")
    )


def choose_pivots(
    positions: np.ndarray, costs: np.ndarray, count: int = PIVOTS
) -> np.ndarray:
    """Return the positions of each row's ``count`` disjoint grams with the lowest total cost."""
    rows = np.arange(len(positions))
    can_follow = positions[..., None] + GRAM <= positions[:, None]
    # min_cost[row, gram] is the cost of the cheapest chain so far that ends with this gram.
    min_cost, predecessors = costs, []
    for _ in range(count - 1):
        candidate_costs = np.where(can_follow, min_cost[..., None], np.inf)
        predecessors.append(candidate_costs.argmin(axis=1))
        min_cost = candidate_costs.min(axis=1) + costs
    chain = [min_cost.argmin(axis=1)]
    for predecessor in reversed(predecessors):
        chain.insert(0, predecessor[rows, chain[0]])
    return np.take_along_axis(positions, np.column_stack(chain), axis=1)


def _count_grams(batches: Batches) -> np.ndarray:
    word_chunks = (
        batch["word"][chunk] for batch in batches for chunk in chunks(batch["word"])
    )
    counts = (
        np.bincount(_Bigrams(chunk).buckets, minlength=_NUM_BUCKETS)
        for chunk in word_chunks
    )
    return sum(counts, np.zeros(_NUM_BUCKETS))


class _Bigrams:
    """The bigrams of a batch of words, ordered by word and then by position."""

    def __init__(self, words: pa.Array):
        self._points, self._lengths = to_code_points(words.to_pylist())
        self._bounds, sizes = (
            lengths_to_offsets(self._lengths),
            self._lengths - GRAM + 1,
        )
        self._firsts = lengths_to_offsets(sizes)
        self._words = segment_ids(sizes)
        self._places = concat_ranges(0, sizes)
        starts = self._bounds[self._words] + self._places
        self._grams = self._points[starts] << 21 | self._points[starts + 1]
        self.buckets = (mix64(self._grams) % _NUM_BUCKETS).view(np.int64)

    def keys(self, frequency: np.ndarray) -> Columns:
        """Return each word's ``last`` prefix gram rank and its pivot and prefix join keys."""
        _, bucket_ranks = np.unique(frequency, return_inverse=True)
        ranks = bucket_ranks[self.buckets] << 42 | self._grams.view(np.int64)
        prefix = np.lexsort((ranks, self._words))[
            self._firsts[:-1, None] + np.arange(PREFIX)
        ]
        last_rank = ranks[prefix[:, -1]]
        pivots = choose_pivots(self._places[prefix], frequency[self.buckets[prefix]])
        # A pivot can match any occurrence of the last gram, so include them all in the prefix.
        extended_prefix = np.flatnonzero(ranks <= last_rank[self._words])
        return {
            "last": last_rank,
            "pivots": self._aligned(
                (self._firsts[:-1, None] + pivots).ravel(), growths=(-1, 0, 1)
            ),
            "prefix": self._aligned(extended_prefix, growths=(0,)),
        }

    def _aligned(self, gram_ids: np.ndarray, growths: tuple[int, ...]) -> pa.ListArray:
        """Build each word's join keys, one per gram, length difference and possible edit region.

        A key describes the matching word: its length, the gram's position in it, and its characters
        before and after the edit region.
        """
        gram_ids, delta, region = map(
            np.ravel, np.meshgrid(gram_ids, growths, range(4), indexing="ij")
        )
        word_ids = self._words[gram_ids]
        length = self._lengths[word_ids] + delta
        position = self._places[gram_ids] + delta * (region < 2)
        gram_end = position + GRAM
        right_mid = (position + GRAM + length) // 2
        head = np.choose(region, (0, position // 2, gram_end, right_mid))
        tail = length - np.choose(region, (position // 2, position, right_mid, length))
        # Skip the first half of a side when it is empty; the second half covers that case.
        is_needed = (region % 2 == 1) | (head + tail < length)
        in_bounds = (
            (position >= 0)
            & (gram_end <= length)
            & (head + tail <= self._lengths[word_ids])
        )
        gram_ids, word_ids, length, position, head, tail = np.compress(
            is_needed & in_bounds,
            (gram_ids, word_ids, length, position, head, tail),
            axis=1,
        )
        keys = self._grams[gram_ids]
        for part in (length, position, head, tail, self._ends(word_ids, head, tail)):
            keys = mix64(keys * GOLDEN_RATIO_64 + part.view(np.uint64))
        offsets = np.searchsorted(word_ids, np.arange(len(self._lengths) + 1))
        return pa.ListArray.from_arrays(offsets, keys.view(np.int64))

    def _ends(
        self, words: np.ndarray, head: np.ndarray, tail: np.ndarray
    ) -> np.ndarray:
        """Hash each word's first ``head`` and last ``tail`` characters, in O(1) per lookup."""
        positions = (
            concat_ranges(first, self._lengths).view(np.uint64)
            for first in (1, -self._lengths)
        )
        head_sums, tail_sums = (
            np.cumulative_sum(
                mix64(position << 21 | self._points), include_initial=True
            )
            for position in positions
        )
        start = self._bounds[words]
        end = self._bounds[words + 1]
        return (
            head_sums[start + head]
            - head_sums[start]
            + tail_sums[end]
            - tail_sums[end - tail]
        )
