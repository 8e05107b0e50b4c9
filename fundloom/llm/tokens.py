"""Tokenisation of full texts using a Hugging Face ``tokenizers`` file."""

import itertools
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import lengths_to_offsets, is_run_start
from fundloom.llm.tasks import Columns, iter_tables, map_columns
from fundloom.llm.words import TokenizedTexts
from fundloom.operators.vector_sums import Batches

TOKEN_TYPE = np.dtype("<u4")

_MAX_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
_BYTES_PER_BATCH = 6 << 20

_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
_PLAIN_WORD = rf"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"
_PROBE_TEXT = " One  two,\tThréE?!\r\n\nfour's \x0b5\x0c\u0301six " + " ".join(
    f"a{chr(n)}" for n in range(33, 65)
)


def tokenise(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Replace the non-null ``text`` column with ``tokens`` (count) and ``narrow_ids`` (packed ids).

    ``eos_id`` is appended to every text. Ids are stored as uint16 if all ids in the batch fit, and
    as uint32 otherwise; use ``slice_token_ids`` to read them.
    """
    definition = {"definition": Path(tokenizer_path).read_text("utf-8")}
    broadcast = docs.sparkSession.sparkContext.broadcast(definition)
    metadata_df = docs.drop("text")
    metadata_cols = metadata_df.columns

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        # Workers reuse the broadcast value across tasks, so the encoder's word cache persists too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        for table in iter_tables(batches, _BYTES_PER_BATCH):
            chunks = list(map(TokenizedTexts, table["text"].chunks))
            hashes = np.concatenate([chunk.hashes() for chunk in chunks])
            encoded = iter(
                encoder.encode(chunks, pd.factorize(hashes, size_hint=1 << 16)[0])
            )
            for batch in table.to_batches():
                ids_per_text = list(itertools.islice(encoded, len(batch)))
                counts = np.array([len(ids) for ids in ids_per_text])
                ids = np.insert(np.concatenate(ids_per_text), np.cumsum(counts), eos_id)
                packed = _as_binary(
                    ids.astype("<u2") if ids.max() < 1 << 16 else ids, counts + 1
                )
                yield {name: batch[name] for name in metadata_cols} | {
                    "tokens": counts + 1,
                    "narrow_ids": packed,
                }

    return map_columns(
        docs,
        encode_batches,
        f"{metadata_df.schema.toDDL()}, tokens long, narrow_ids binary",
    )


def slice_token_ids(start: Column, length: Column) -> Column:
    """Slice the ids of a ``tokenise`` row as little-endian uint32. The slice must not be empty."""

    def to_uint32(slices: pa.Array, widths: pa.Array) -> pa.Array:
        dtypes = (f"<u{width}" for width in widths.to_pylist())
        ids = list(map(np.frombuffer, slices.to_pylist(), dtypes))
        return _as_binary(
            np.concatenate(ids, dtype=TOKEN_TYPE), np.array(list(map(len, ids)))
        )

    width = F.expr("length(narrow_ids) div tokens")
    id_bytes = F.substring("narrow_ids", start * width + 1, length * width)
    return F.arrow_udf(to_uint32, "binary")(id_bytes, width)


class Encoder:
    """Caching encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that discards whitespace encodes each word independently, so only cache misses need
    to be encoded. If it also lowercases and splits off punctuation, ``Word,`` reuses the cache entry
    for ``word``. If it also normalises character by character, alphabetic words go directly to its
    model. These fast paths are several times faster; any other tokenizer receives the full texts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_words = pa.array(_PROBE_TEXT.split())
        self._by_word = self._cuts_alike(probe_words, unless_added=r"\s")
        foldable_pattern = rf"^[\pL{re.escape(_PUNCTUATION)}]+$"
        self._folds = self._cuts_alike(
            _normalise_words(probe_words), unless_added=foldable_pattern
        )
        char_map = {ord(letter): "".join(self._pieces(letter)) for letter in _LETTERS}
        is_charwise = self._folds and self._pieces(2 * _LETTERS) == [
            2 * _LETTERS.translate(char_map)
        ]
        self._prepared = char_map if is_charwise else None
        self._forget()

    def encode(
        self, chunks: Sequence[TokenizedTexts], codes: np.ndarray
    ) -> list[np.ndarray]:
        """Return each text's token ids. ``codes`` factorises the words in first-occurrence order."""
        if not self._by_word:
            texts = (
                c.data[a : b - 1]
                for c in chunks
                for a, b in itertools.pairwise(c.text_bounds)
            )
            return [self._encode(text.tobytes().decode()) for text in texts]

        first_masks = np.split(
            _is_first_occurrence(codes),
            np.cumsum([len(chunk.starts) for chunk in chunks]),
        )
        distinct = pa.concat_arrays(
            [chunk.spellings(mask) for chunk, mask in zip(chunks, first_masks)]
        )
        lookup_words = TokenizedTexts(
            _normalise_words(distinct) if self._folds else distinct
        )
        cache_indices = self._entries(lookup_words)
        ids = _concat_segments(
            self._ids, lengths_to_offsets(self._lengths), cache_indices
        )
        word_offsets = lengths_to_offsets(self._lengths[cache_indices])[
            lookup_words.bounds
        ]
        ids, counts = _concat_segments(ids, word_offsets, codes), np.concatenate(
            [chunk.counts for chunk in chunks]
        )
        text_offsets = lengths_to_offsets(np.diff(word_offsets).take(codes))[
            lengths_to_offsets(counts)
        ]
        return [
            ids[start:end] for start, end in itertools.pairwise(text_offsets.tolist())
        ]

    def _cuts_alike(self, words: pa.Array, unless_added: str) -> bool:
        """Check that ``words``, pre-tokenised one at a time, give the same result as the probe text.

        Always False if there is no pre-tokenizer or an added token matches ``unless_added``.
        """
        tokenizer = self._tokenizer
        pre_tokenise = self._pieces
        added_tokens = pa.array(
            map(str, tokenizer.get_added_tokens_decoder().values()), pa.string()
        )
        if (
            not tokenizer.pre_tokenizer
            or pc.match_substring_regex(added_tokens, unless_added).true_count
        ):
            return False
        return pre_tokenise(_PROBE_TEXT) == sum(
            map(pre_tokenise, " ".join(words.to_pylist()).split()), []
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_TYPE
        )

    def _entries(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's cache index, encoding and caching any words that are missing."""
        codes, hashes = pd.factorize(words.hashes())
        if len(self._known) > _MAX_REMEMBERED_WORDS:
            self._forget()
        # Index the batch and probe it with the cache, to avoid a hash table over the whole cache.
        matches = pd.Index(hashes).get_indexer(self._known)
        cache_indices = np.full(len(hashes), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.spellings(np.flatnonzero(_is_first_occurrence(codes))[misses])
        use_model = np.array(pc.match_substring_regex(new_words, f"^[{_LETTERS}]+$"))
        use_model &= self._prepared is not None
        misses = np.concatenate((misses[use_model], misses[~use_model]))
        cache_indices[misses] = len(self._known) + np.arange(len(misses))

        ids, lengths = [self._ids], [self._lengths]
        for mask, encode in (
            (use_model, self._by_model),
            (~use_model, self._by_tokenizer),
        ):
            pending = new_words.filter(mask).to_numpy(zero_copy_only=False)
            for start in range(0, len(pending), _WORDS_PER_CALL):
                batch_ids, batch_lengths = encode(
                    pending[start : start + _WORDS_PER_CALL].tolist()
                )
                ids.append(np.array(batch_ids, TOKEN_TYPE))
                lengths.append(batch_lengths)
        self._known = np.concatenate((self._known, hashes[misses]))
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        return cache_indices[codes]

    def _by_model(self, words: list[str]) -> tuple[list[int], Sequence[int]]:
        normalised = "\n".join(words).translate(self._prepared).split("\n")
        tokens = list(map(self._tokenizer.model.tokenize, normalised))
        return [token.id for word_tokens in tokens for token in word_tokens], list(
            map(len, tokens)
        )

    def _by_tokenizer(self, words: list[str]) -> tuple[list[int], Sequence[int]]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, np.bincount(
            np.array(encoded.word_ids, int), minlength=len(words)
        )

    def _forget(self) -> None:
        self._known = np.empty(0, np.uint64)
        self._ids, self._lengths = np.empty(0, TOKEN_TYPE), np.empty(0, np.int64)


def _as_binary(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(counts) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def _concat_segments(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Concatenate the selected segments of ``ids``, delimited by ``offsets``, with one copy each."""
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(
        indices
    )
    return np.frombuffer(
        segments.buffers()[2], ids.dtype, segments.total_values_length // ids.itemsize
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return is_run_start(np.maximum.accumulate(codes))


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and insert a space before trailing punctuation in ``_PLAIN_WORD`` matches."""
    letters = pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION))
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    normalised = pc.binary_join_element_wise(
        letters, punctuation, pa.scalar(" ", words.type)
    )
    return pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalised, words)
