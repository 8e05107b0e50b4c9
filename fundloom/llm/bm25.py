"""BM25 over a single index shard: posting lists and exact top-k search.

The search uses MaxScore (Turtle and Flood, 1995). A term's contribution to any score is bounded by
the maximum weight in its posting list. Once a top-k score threshold is known, the lists with the
lowest upper bounds, which are also the longest, are not scanned: they are only probed for the few
texts that could still reach the threshold.
"""

import itertools
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from fundloom.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    segment_ids,
    concat_ranges,
)

K1, B = 1.2, 0.75

# Weights are quantized to multiples of this, so their sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-10

# A list covering more than this fraction of a shard's texts is stored as a dense row for lookups.
_LONG_POSTINGS_FRACTION = 1 / 12
# The skipped lists' upper bounds sum to at most this fraction of the initial threshold. A higher
# value admits too many candidates.
_SKIPPED_FRACTION = 0.25
# Compact the posting lists once less than this fraction of their texts is still active.
_MIN_ACTIVE_FRACTION = 0.75
# Sending a batch of hits to Spark has a fixed overhead, so each batch covers many queries.
_QUERIES_AT_ONCE, _HITS_AT_ONCE = 256, 1 << 18
_EXCLUDED_SCORE = {
    np.dtype(dtype): np.iinfo(dtype).min for dtype in (np.int32, np.int64)
}


class Lists(NamedTuple):
    """Posting lists: per term, ``lengths`` consecutive ``texts`` and term frequency ``counts``."""

    terms: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray, word_counts: np.ndarray) -> "Lists":
        """Build posting lists, sorted by term, from word hashes and each text's word count."""
        codes, terms = pd.factorize(hashes.view(np.int64), sort=True, size_hint=1 << 16)
        pairs, counts = np.unique(
            codes << 32 | segment_ids(word_counts), return_counts=True
        )
        return cls(terms, np.bincount(pairs >> 32), pairs.astype(np.uint32), counts)

    @classmethod
    def merged(cls, parts: Iterable["Lists"]) -> "Lists":
        """Merge several sets of posting lists into one list per term, sorted by term."""
        combined = cls(*map(np.concatenate, zip(*parts)))
        ordered = combined.taking(np.argsort(combined.terms, kind="stable"))
        run_starts = np.flatnonzero(is_run_start(ordered.terms))
        lengths = np.add.reduceat(ordered.lengths, run_starts)
        return ordered._replace(terms=ordered.terms[run_starts], lengths=lengths)

    def taking(self, indices: np.ndarray) -> "Lists":
        """Return the posting lists at the given indices."""
        postings = concat_ranges(
            lengths_to_offsets(self.lengths)[indices], self.lengths[indices]
        )
        texts = self.texts.take(postings)
        counts = self.counts.take(postings)
        return Lists(self.terms[indices], self.lengths[indices], texts, counts)

    def renumbered(self, new_ids: np.ndarray) -> "Lists":
        """Remap text ``i`` to ``new_ids[i]``, dropping texts whose new ID is negative.

        Texts beyond the end of ``new_ids`` map to its last element.
        """
        texts = new_ids.take(self.texts, mode="clip")
        valid = np.flatnonzero(texts >= 0)
        lengths = np.diff(np.searchsorted(valid, lengths_to_offsets(self.lengths)))
        return Lists(
            self.terms[lengths > 0],
            lengths[lengths > 0],
            texts[valid],
            self.counts[valid],
        )


class Hits(NamedTuple):
    """Top hits in query order, then by descending score. Scores are in units of ``WEIGHT_UNIT``."""

    seeds: np.ndarray
    slots: np.ndarray
    scores: np.ndarray


def build_forward_index(posting_lists: Iterable[tuple], num_texts: int) -> pa.ListArray:
    """Return the terms of each text, given posting lists as (terms, lengths, texts).

    Term and text IDs are both 0-based.
    """
    posting_lists = list(posting_lists)
    sizes = [np.bincount(texts, minlength=num_texts) for _, _, texts in posting_lists]
    offsets = lengths_to_offsets(sum(sizes, np.zeros(num_texts, int)))
    term_ids = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1].copy()
    for (terms, lengths, texts), part_sizes in zip(posting_lists, sizes):
        pairs = np.sort(texts.astype(np.int64) << 32 | terms.repeat(lengths))
        term_ids[concat_ranges(write_offsets, part_sizes)] = pairs.astype(np.int32)
        write_offsets += part_sizes
    return pa.ListArray.from_arrays(offsets, term_ids)


class ShardSearcher:
    """Searches one shard's texts, identified globally by ``rows`` and locally by slot.

    A query is a list of indices into ``terms``, and its seed is the row it was derived from.
    """

    def __init__(
        self,
        rows: np.ndarray,
        relative_lengths: np.ndarray,
        terms: pd.Index,
        idf: np.ndarray,
        parts: Iterable[Lists],
    ):
        """Index the posting lists of ``terms``, discarding all others.

        ``rows`` must be in ascending order, and ``parts`` must have disjoint terms.
        """
        self.rows, self.postings_read = rows, 0
        length_norm = (K1 * (1 - B + B * relative_lengths)).astype(np.float32)
        scale = (idf * (K1 + 1) / WEIGHT_UNIT).astype(np.float32)
        entry_dtype = np.uint16 if len(rows) <= 1 << 16 else np.uint32
        # Short list 0 and long list 0 are empty sentinels for terms with no list of that kind.
        entries = bytearray()
        dense_rows = bytearray(2 * len(rows))
        lengths, self._long_list = np.zeros((2, len(terms)), np.int32)
        short_terms = [np.empty(0, int)]
        for part in parts:
            term_ids = terms.get_indexer(part.terms)
            part = part.taking(np.flatnonzero(term_ids >= 0))
            term_ids = term_ids[term_ids >= 0]
            term_freqs = part.counts.astype(np.float32)
            weights = scale[term_ids].repeat(part.lengths) * term_freqs
            weights = np.maximum(
                np.rint(weights / (term_freqs + length_norm.take(part.texts))), 1
            )
            lengths[term_ids], is_long = (
                part.lengths,
                part.lengths > _LONG_POSTINGS_FRACTION * len(rows),
            )
            for term_id, end in zip(term_ids[is_long], part.lengths.cumsum()[is_long]):
                span = slice(end - lengths[term_id], end)
                dense_row = np.zeros(len(rows), "u2")
                dense_row[part.texts[span]] = weights[span]
                self._long_list[term_id] = len(dense_rows) // dense_row.nbytes
                dense_rows += dense_row.tobytes()
            pairs = np.stack(
                (part.texts, weights), 1, dtype=entry_dtype, casting="unsafe"
            )
            entries += pairs.compress(
                np.repeat(~is_long, part.lengths), axis=0
            ).tobytes()
            short_terms.append(term_ids[~is_long])

        short_terms = np.concatenate(short_terms)
        self._short_list = np.zeros(len(terms), np.int32)
        self._short_list[short_terms] = 1 + np.arange(len(short_terms))
        self._hold(
            np.arange(len(rows)),
            np.append(0, lengths[short_terms]),
            np.frombuffer(entries, entry_dtype).reshape(-1, 2),
            np.frombuffer(dense_rows, np.uint16).reshape(-1, len(rows)),
        )

    def close(self, slots: np.ndarray | int) -> None:
        """Exclude these texts from future searches. Each text may be closed only once."""
        self._open[self._slots.searchsorted(slots)] = False

    def best(
        self, seeds: np.ndarray, queries: pa.ListArray, top_k: int
    ) -> Iterator[Hits]:
        """Yield each query's ``top_k`` texts that share a term with it, excluding its seed.

        Ties go to the row that follows the seed most closely, wrapping around at the end.
        """
        if 0 < np.count_nonzero(self._open) < _MIN_ACTIVE_FRACTION * len(self._open):
            self._drop_closed()
        batch_size = min(_QUERIES_AT_ONCE, _HITS_AT_ONCE // top_k + 1)
        for start in range(0, len(seeds), batch_size):
            yield self._best(
                seeds[start : start + batch_size],
                queries[start : start + batch_size],
                top_k,
            )

    def _hold(
        self,
        slots: np.ndarray,
        lengths: np.ndarray,
        pairs: np.ndarray,
        dense_rows: np.ndarray,
    ) -> None:
        """Store the short (text, weight) lists and dense rows. Both index into ``slots``."""
        self._slots, self._rows, self._open = (
            slots,
            self.rows[slots],
            np.ones(len(slots), bool),
        )
        self._starts, self._pairs, self._full_rows = (
            lengths_to_offsets(lengths),
            pairs,
            dense_rows,
        )
        # Viewed as one integer, a pair has its text in the low bits and its weight in the high bits.
        self._entries = memoryview(pairs.ravel().view(f"u{2 * pairs.itemsize}"))
        self._bounds = dense_rows.max(axis=1).astype(np.int64)
        self._holders = [int(np.count_nonzero(row)) for row in dense_rows]

    def _drop_closed(self) -> None:
        """Remove closed texts from all posting lists to make later searches cheaper."""
        active = np.flatnonzero(self._open)
        postings = np.flatnonzero(self._open[self._pairs[:, 0]])
        lengths = np.diff(postings.searchsorted(self._starts))
        pairs = self._pairs.take(postings, axis=0)
        pairs[:, 0] = (self._open.cumsum() - 1).astype(pairs.dtype)[pairs[:, 0]]
        self._hold(
            self._slots[active], lengths, pairs, self._full_rows.take(active, axis=1)
        )

    def _best(self, seeds: np.ndarray, queries: pa.ListArray, top_k: int) -> Hits:
        """Search a batch one query at a time, so that postings and scores stay in the CPU cache."""
        sizes = np.diff(queries.offsets.to_numpy())
        terms = queries.flatten().to_numpy()
        initial_scores = self._blank_scores(top_k, sizes.max())
        num_texts = len(self._rows)
        grid, top_keys = np.empty_like(initial_scores), []
        scores = grid.ravel()
        starts, ends = (
            self._rows.searchsorted(seeds, side) for side in ("left", "right")
        )
        posting_lists = self._short_lists(sizes, terms), self._long_lists(sizes, terms)
        for start, end, short_spans, (long_ids, cumulative_bounds) in zip(
            starts.tolist(), ends.tolist(), *posting_lists
        ):
            grid[:], scores[start:end] = (
                initial_scores,
                _EXCLUDED_SCORE[initial_scores.dtype],
            )
            self._add_short_lists(scores, short_spans)
            slots, totals = self._contenders(grid, long_ids, cumulative_bounds, top_k)
            # Pack the score and the tiebreaker (how closely the text follows the seed) into one key.
            keys = totals * num_texts + (start - 1 - slots) % num_texts
            keys.sort()
            top_keys.append(keys[: -top_k - 1 : -1].copy())
        query_ids = segment_ids(list(map(len, top_keys)))
        totals, tiebreakers = np.divmod(np.concatenate(top_keys), num_texts)
        return Hits(
            seeds[query_ids],
            self._slots[(starts[query_ids] - 1 - tiebreakers) % num_texts],
            totals,
        )

    def _blank_scores(self, top_k: int, max_query_terms: int) -> np.ndarray:
        """Return the initial score grid: zeros, with a sentinel for closed texts and row padding.

        The width balances the cost of scanning all column maxima against that of scanning the best
        few columns.
        """
        dtype = np.dtype(np.int32 if max_query_terms < 1 << 14 else np.int64)
        num_texts = len(self._rows)
        width = max(top_k, math.isqrt(2 * top_k * num_texts))
        scores = np.full(num_texts + -num_texts % width, _EXCLUDED_SCORE[dtype], dtype)
        scores[:num_texts] *= ~self._open
        return scores.reshape(-1, width)

    def _short_lists(
        self, sizes: np.ndarray, terms: np.ndarray
    ) -> Iterator[Iterator[slice]]:
        """Yield, for each query, the slices of the entries in its short posting lists."""
        list_ids = self._short_list[terms]
        matched = np.flatnonzero(list_ids)
        starts = self._starts[list_ids[matched]]
        ends = self._starts[list_ids[matched] + 1]
        for first, last in itertools.pairwise(
            matched.searchsorted(lengths_to_offsets(sizes)).tolist()
        ):
            yield map(slice, starts[first:last].tolist(), ends[first:last].tolist())

    def _long_lists(self, sizes: np.ndarray, terms: np.ndarray) -> Iterator[tuple]:
        """Yield each query's long lists by ascending upper bound, and the bounds' prefix sums."""
        list_ids = self._long_list[terms]
        matched = np.flatnonzero(list_ids)
        offsets = matched.searchsorted(lengths_to_offsets(sizes))
        list_ids = list_ids[matched].astype(np.int64)
        list_ids = list_ids[
            np.argsort(segment_ids(np.diff(offsets)) << 16 | self._bounds[list_ids])
        ]
        bounds = self._bounds[list_ids].tolist()
        for first, last in itertools.pairwise(offsets.tolist()):
            yield list_ids[first:last], list(
                itertools.accumulate(bounds[first:last], initial=0)
            )

    def _add_short_lists(self, scores: np.ndarray, spans: Iterator[slice]) -> None:
        buffer = b"".join(map(self._entries.__getitem__, spans))
        entries = np.frombuffer(buffer, self._entries.format)
        texts = entries.astype(self._pairs.dtype)
        weights = entries >> 8 * self._pairs.itemsize
        weights = weights.view(f"i{weights.itemsize}").astype(scores.dtype, copy=False)
        np.add.at(scores, texts.astype(np.intp), weights)
        self.postings_read += len(entries)

    def _add_long_lists(
        self, scores: np.ndarray, list_ids: list[int], cumulative_bounds: list[int]
    ) -> None:
        """Add dense rows to ``scores``, summing in uint16 for speed while it cannot overflow."""
        self.postings_read += sum(map(self._holders.__getitem__, list_ids))
        first = 0
        while first < len(list_ids):
            last = (
                bisect_left(cumulative_bounds, cumulative_bounds[first] + (1 << 16)) - 1
            )
            total = self._full_rows[list_ids[first]].copy()
            for list_id in list_ids[first + 1 : last]:
                total += self._full_rows[list_id]
            scores += total
            first = last

    def _contenders(
        self,
        grid: np.ndarray,
        list_ids: np.ndarray,
        cumulative_bounds: list[int],
        top_k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k candidates and their scores with the given long lists added."""
        scores, num_texts = grid.ravel(), len(self._rows)
        num_skipped = (
            bisect_right(
                cumulative_bounds,
                _SKIPPED_FRACTION * _top_k_threshold(grid.max(axis=0), top_k),
            )
            - 1
        )
        self._add_long_lists(
            scores[:num_texts],
            list_ids[num_skipped:].tolist(),
            cumulative_bounds[num_skipped:],
        )
        column_maxima = grid.max(axis=0)
        min_score = (
            _top_k_threshold(column_maxima.copy(), top_k)
            - cumulative_bounds[num_skipped]
        )
        (columns,) = (column_maxima >= min_score).nonzero()
        cells = grid.take(columns, axis=1).ravel()
        (cell_indices,) = (cells >= min_score).nonzero()
        row_indices, column_indices = np.divmod(cell_indices, len(columns))
        slots = row_indices * len(column_maxima) + columns[column_indices]
        skipped_weights = self._full_rows.take(
            list_ids[:num_skipped, None] * num_texts + slots
        )
        return slots, cells[cell_indices] + skipped_weights.sum(axis=0, dtype=np.int64)


def _top_k_threshold(scores: np.ndarray, top_k: int) -> int:
    """Return a lower bound on the top-k scores, given ``scores`` of distinct texts.

    Reorders ``scores`` in place.
    """
    scores.partition(-top_k)
    return max(int(scores[-top_k]), 1)
