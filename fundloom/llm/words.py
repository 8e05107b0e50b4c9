"""Vectorised word splitting and hashing for batches of texts, using NumPy on their UTF-8 bytes.

A word is a run of characters other than space, tab, LF, VT, FF and CR. Words, lines and shingles
are compared by 64-bit hash, so any given pair collides with a probability of about 5e-20.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are about 20x the size of the text, and are fastest when they fit in CPU cache.
CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(column: str) -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts as uint64, and the length of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    return code_points, np.fromiter(map(len, texts), np.int64, len(texts))


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return one or more consecutive slices of about ``max_bytes``, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy() + 64
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes)) + 1
    )
    return map(slice, [0, *split_points], [*split_points, len(texts)])


class TokenizedTexts:
    """An Arrow array of non-null texts, split into words on whitespace.

    ``data`` holds all texts, each followed by a line feed, and text ``i`` starts at byte
    ``text_bounds[i]``. Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` has
    ``counts[i]`` words starting at word index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, lower_case: bool = False):
        text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        joined = b"\n".join([*text_bytes, b" " * 8])
        self.data = np.frombuffer(joined.lower() if lower_case else joined, np.uint8)
        self.text_bounds = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        is_word_byte = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte span of ``data`` in full, reading it in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = ends - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) >> 3
        offsets = 8 * concat_ranges(1, extra_blocks)
        span_ids = np.repeat(long_spans, extra_blocks)
        blocks = (
            uint64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        blocks = mix64(mix64(blocks) + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_spans] += np.add.reduceat(
            blocks, lengths_to_offsets(extra_blocks)[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64))

    def spellings(self, selection: np.ndarray) -> pa.Array:
        """Return the words selected by an index array or boolean mask, as Arrow strings."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - self.starts[selection]
        buffers = map(
            pa.py_buffer,
            (lengths_to_offsets(lengths), self.data[concat_ranges(starts, lengths)]),
        )
        return pa.LargeStringArray.from_buffers(len(starts), *buffers)

    def byte_counts(self) -> np.ndarray:
        """Return a histogram of the 256 byte values for each text."""
        counts = np.empty((len(self), 256), np.int64)
        for row, start, end in zip(counts, self.text_bounds, self.text_bounds[1:] - 1):
            row[:] = np.bincount(self.data[start:end], minlength=256)
        return counts

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum integer or boolean per-word values within each text."""
        return np.diff(lengths_to_offsets(word_values)[self.bounds])


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Hash words the same way as ``TokenizedTexts``."""
    return TokenizedTexts(pa.array(words, pa.string())).hashes()


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by the window's start."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[shift : shift + num_windows]
    return mix64(window_hashes)


def text_scoped_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Salt hashes by text so keys match only within a text. ``counts`` is the hashes per text."""
    return hashes + segment_ids(counts).view(np.uint64) * GOLDEN_RATIO_64
