"""Score texts with a log-bilinear language model trained on the corpus itself.

Tokens are words with A-Z lowercased, plus one end token per text. Each sufficiently frequent word
gets its own symbol and embeddings. Rare words share one symbol per suffix bucket (``ending``) and
split its probability by add-one smoothed counts, with one slot reserved for unseen words. This
normalises probabilities over a vocabulary of any size while the counts stay in a Spark table.

Training runs for one epoch, split into rounds. Each round's texts are hash-partitioned by content
into streams of a fixed size. Each stream trains its own copy of the round's parameters, and the
updates are summed, capped at a small multiple of their mean. The model is therefore independent of
the input partitioning and the cluster.
"""

import itertools
import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from fundloom.llm.log_bilinear import ParameterLayout, AdagradTrainer
from fundloom.llm.tasks import (
    Columns,
    iter_row_batches,
    iter_tables,
    map_columns,
    map_rows,
    release_memory,
)
from fundloom.llm.words import CHUNK_BYTES, TokenizedTexts, chunks, sanitize_text
from fundloom.operators.keys import lookup_join
from fundloom.operators.vector_sums import Batches
from fundloom.settings import SHUFFLE_CLEANUP_CONF, preferring
from fundloom.sources.files import materialize

# The end token's hash and its suffix bucket. Words use the buckets below ENDINGS.
END_TOKEN, ENDINGS = 0, 255

_TOKENS_PER_COUNT_BATCH = 1 << 22
_ROWS_PER_SLICE = 1 << 12
# After roughly this many updates to a vector, further gradient steps are mostly redundant.
_UPDATES_TO_CONVERGE = 30
# Streams train independently, so summing many of their updates overshoots. Cap each vector's update
# at this multiple of the mean over the streams that updated it.
_MAX_SUMMED_STREAMS = 4
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<long>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Vocabulary thresholds, model dimensions and training schedule.

    A word needs ``min_count`` occurrences and ``min_share`` of all tokens to get embeddings, so the
    vocabulary scales with the corpus up to ``1 / min_share`` words. ``dimensions`` must be even.
    """

    min_count: int = 3
    min_share: float = 2.5e-7
    context: int = 2
    dimensions: int = 16
    rounds: int = 4
    stream_tokens: int = 2_500_000
    learning_rate: float = 0.15
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Hashes and symbol ids of in-vocabulary words, and the shared symbol of each suffix bucket.

    ``endings`` and ``shares`` hold each symbol's suffix bucket and relative frequency. An
    out-of-vocabulary word gets ``(count + 1) / divisor`` of its bucket symbol's probability.
    """

    tokens: np.ndarray
    own_symbols: np.ndarray
    shared_symbols: np.ndarray
    endings: np.ndarray
    shares: np.ndarray
    divisors: np.ndarray

    def layout(self, config: LanguageModelConfig) -> ParameterLayout:
        """Build the parameter layout for these symbols, using suffix buckets as families."""
        return ParameterLayout(
            self.endings, self.shares, config.context, config.dimensions
        )


@dataclass(frozen=True)
class LanguageModel:
    """Token ``counts``, their totals by suffix bucket and bit length, and the trained weights."""

    counts: DataFrame
    totals: pd.DataFrame
    vocabulary: Vocabulary
    table: np.ndarray
    training: LanguageModelConfig


def train_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count and train on every token of every row. A null text contributes only its end token.

    Empty input gives a model that is uniform over the suffix buckets.
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    with preferring(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token long, ending short, count long"
        )
        counts = partial_counts.groupBy("token").agg(F.min("ending"), F.sum("count"))
        counts = materialize(counts.toDF("token", "ending", "count"), "token-counts")
        totals = counts.groupBy("ending", F.length(F.bin("count")).alias("bits"))
        totals = totals.agg(F.sum("count").alias("tokens"), F.count("*").alias("types"))
        totals = totals.toArrow().to_pandas()
        vocabulary = _vocabulary(counts, totals, config)
        table = _train(texts, vocabulary, int(totals["tokens"].sum()), config)
    return LanguageModel(counts, totals, vocabulary, table, config)


def score_documents(
    docs: DataFrame, model: LanguageModel, max_broadcast: int = 1 << 20
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, train_tokens, base_score, score and perplexity per row.

    ``score`` is the log10 probability of the full, untruncated text, and ``base_score`` is the
    add-one unigram baseline. A null or empty text has only its end token. Words with equal counts
    are treated alike, and identical texts get identical scores. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input gives empty output. Up to
    ``max_broadcast`` token counts are broadcast in addition to those of in-vocabulary words; the
    rest are joined, with the same result.
    """
    n_tokens = int(model.totals["tokens"].sum())
    n_types = int(model.totals["types"].sum())
    types_by_bits = (
        model.totals.groupby("bits")["types"].sum().sort_index(ascending=False)
    )
    bits_over_limit = types_by_bits.index[types_by_bits.cumsum() > max_broadcast]
    min_count = min(
        1 << int(max(bits_over_limit, default=0)),
        _effective_min_count(n_tokens, model.training),
    )
    is_common = (F.col("count") >= min_count) | (F.col("token") == END_TOKEN)
    common_counts = model.counts.where(is_common).select("token", "count").toArrow()
    # Broadcast only plain values so that executors do not need this package installed.
    payload = (
        vars(model.vocabulary),
        model.table,
        *(column.to_numpy() for column in common_counts.columns),
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(payload)
    config = model.training

    def score_partition(batches: Batches) -> Iterator[Columns]:
        vocab_fields, table, known_tokens, counts = broadcast.value
        vocabulary = Vocabulary(**vocab_fields)
        known_tokens = pd.Index(known_tokens)
        log_counts = np.log10(counts + 1)
        layout = vocabulary.layout(config)
        vocab_index = pd.Index(vocabulary.tokens)
        log_counts = np.r_[log_counts, 0]
        for batch in iter_tables(batches, 3 * CHUNK_BYTES):
            tokens = _TokenBatch(batch["text"].combine_chunks())
            contexts, symbols = tokens.examples(vocabulary, vocab_index, config.context)
            count_indices = known_tokens.get_indexer(tokens.hashes)
            bucket_log_probs = (
                log_counts[count_indices]
                - np.log10(vocabulary.divisors)[tokens.endings]
            )
            bucket_log_probs[symbols != vocabulary.shared_symbols[tokens.endings]] = 0
            scores = (
                layout.log_probabilities(table, contexts, symbols) / math.log(10)
                + bucket_log_probs
            )
            n_known = tokens.per_text(count_indices >= 0)
            rare_offsets = lengths_to_offsets(tokens.counts - n_known)
            yield {
                "doc_id": batch["doc_id"].combine_chunks(),
                "n_tokens": tokens.counts,
                "n_known": n_known,
                "log_counts": tokens.per_text(log_counts[count_indices]),
                "score": tokens.per_text(scores),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, tokens.hashes[count_indices < 0]
                ),
            }

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    partial_scores = map_columns(texts, score_partition, _PARTIAL_SCORES_SCHEMA)
    scores = _with_rare_counts(partial_scores, model.counts.where(~is_common))
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        n_tokens + n_types + 1
    )
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


class _TokenBatch:
    """A tokenised batch of texts: token ``hashes``, suffix buckets and token counts per text."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts, lower_case=True)
        last_byte = words.data[words.ends - 1]
        prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
        endings = (
            mix64(prev_byte.astype(np.uint64) << 8 | last_byte).astype(np.uint16)
            % ENDINGS
        )
        self.hashes = np.insert(
            words.hashes().view(np.int64), words.bounds[1:], END_TOKEN
        )
        self.endings = np.insert(endings.view(np.int16), words.bounds[1:], ENDINGS)
        self.counts = words.counts + 1

    def examples(
        self, vocabulary: Vocabulary, vocab_index: pd.Index, context_size: int
    ) -> tuple:
        """Return each token's context and target symbol, padding text starts with the end symbol."""
        indices = vocab_index.get_indexer(self.hashes)
        symbols = vocabulary.shared_symbols[self.endings]
        symbols[indices >= 0] = vocabulary.own_symbols[indices[indices >= 0]]
        position = concat_ranges(0, self.counts)
        end_symbol = vocabulary.shared_symbols[ENDINGS]
        lagged = [
            np.where(position < n, end_symbol, np.roll(symbols, n))
            for n in range(1, context_size + 1)
        ]
        return np.stack(lagged, axis=1), symbols

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1])


def _tokenise_batches(batches: Batches) -> Iterator[_TokenBatch]:
    return (
        _TokenBatch(batch["text"][chunk])
        for batch in batches
        for chunk in chunks(batch["text"])
    )


def _count_tokens(batches: Batches) -> Batches:
    """Pre-aggregate counts over millions of tokens at a time to reduce the shuffle size."""

    def aggregate_counts(token_batches: list[_TokenBatch]) -> pa.RecordBatch:
        codes, tokens = pd.factorize(
            np.concatenate([batch.hashes for batch in token_batches])
        )
        endings = np.empty(len(tokens), np.int16)
        endings[codes] = np.concatenate([batch.endings for batch in token_batches])
        return pa.record_batch(
            {"token": tokens, "ending": endings, "count": np.bincount(codes)}
        )

    buffer = []
    for batch in _tokenise_batches(batches):
        buffer.append(batch)
        if sum(len(batch.hashes) for batch in buffer) >= _TOKENS_PER_COUNT_BATCH:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _effective_min_count(n_tokens: int, config: LanguageModelConfig) -> int:
    return max(config.min_count, math.ceil(config.min_share * n_tokens))


def _vocabulary(
    counts: DataFrame, totals: pd.DataFrame, config: LanguageModelConfig
) -> Vocabulary:
    def sum_by_ending(pdf: pd.DataFrame, weights: pd.Series | None) -> np.ndarray:
        return np.bincount(pdf["ending"], weights, ENDINGS + 1)

    is_frequent = F.col("count") >= _effective_min_count(
        int(totals["tokens"].sum()), config
    )
    frequent = (
        counts.where(is_frequent & (F.col("token") != END_TOKEN))
        .toArrow()
        .sort_by("token")
        .to_pandas()
    )
    shared_tokens = sum_by_ending(totals, totals["tokens"]) - sum_by_ending(
        frequent, frequent["count"]
    )
    shared_types = sum_by_ending(totals, totals["types"]) - sum_by_ending(
        frequent, None
    )
    # The end token is the only token in its bucket, so it takes the slot reserved for unseen words.
    shared_types[ENDINGS] = 0
    endings = np.concatenate((np.arange(ENDINGS + 1), frequent["ending"]))
    symbol_counts = np.concatenate((shared_tokens + 1, frequent["count"]))
    order = np.lexsort((-symbol_counts, endings))
    shared_symbols, own_symbols = np.split(np.argsort(order), [ENDINGS + 1])
    symbol_stats = (
        endings[order],
        symbol_counts[order] / symbol_counts.sum(),
        shared_tokens + shared_types + 1,
    )
    return Vocabulary(
        frequent["token"].to_numpy(), own_symbols, shared_symbols, *symbol_stats
    )


def _train(
    texts: DataFrame, vocabulary: Vocabulary, n_tokens: int, config: LanguageModelConfig
) -> np.ndarray:
    layout = vocabulary.layout(config)
    tokens_per_round = n_tokens / config.rounds
    state = np.column_stack(
        (layout.initial(config.seed), np.ones(layout.shape[0], np.float32))
    )
    n_streams = max(1, math.ceil(tokens_per_round / config.stream_tokens))
    # Sum the updates to rare vectors, but average those to common ones, where streams are redundant.
    redundancy = np.clip(
        layout.uses() * tokens_per_round / _UPDATES_TO_CONVERGE, 1, n_streams
    )[:, None]
    texts = texts.select(
        "text", F.xxhash64("doc_id", "text", F.lit(config.seed)).alias("lot")
    )
    texts = texts.withColumn(
        "stream", F.pmod("lot", config.rounds * n_streams).cast("int")
    )
    for first_stream in range(0, config.rounds * n_streams, n_streams):
        round_df = texts.where(
            F.col("stream").between(first_stream, first_stream + n_streams - 1)
        )
        round_df = round_df.repartitionById(
            n_streams, F.col("stream") - first_stream
        ).sortWithinPartitions("lot")
        delta, update_counts = np.hsplit(
            _sum_partition_updates(round_df, vocabulary, state, config), [-1]
        )
        delta /= np.maximum(redundancy, update_counts / _MAX_SUMMED_STREAMS)
        state += delta
        del delta, update_counts
        release_memory()
    return np.ascontiguousarray(state[:, :-1])


def _sum_partition_updates(
    round_df: DataFrame,
    vocabulary: Vocabulary,
    state: np.ndarray,
    config: LanguageModelConfig,
) -> np.ndarray:
    """Train one stream per partition and sum the deltas. The last column counts updates per row."""
    broadcast = round_df.sparkSession.sparkContext.broadcast((vars(vocabulary), state))

    def train_stream(rows: Iterator[tuple]) -> Iterator[tuple]:
        for stream, texts in itertools.groupby(rows, operator.attrgetter("stream")):
            vocabulary = Vocabulary(**broadcast.value[0])
            initial_state = broadcast.value[1]
            layout = vocabulary.layout(config)
            vocab_index = pd.Index(vocabulary.tokens)
            seed = [config.seed, stream]
            trainer = AdagradTrainer(
                layout,
                initial_state[:, :-1],
                initial_state[:, -1],
                config.learning_rate,
                seed,
            )
            for batch in iter_row_batches(texts, CHUNK_BYTES):
                tokens = _TokenBatch(
                    pa.array([row.text for row in batch], pa.large_binary())
                )
                trainer.learn(*tokens.examples(vocabulary, vocab_index, config.context))
            delta = np.column_stack((trainer.table, trainer.squares)) - initial_state
            for offset in range(0, len(delta), _ROWS_PER_SLICE):
                delta_slice = delta[offset : offset + _ROWS_PER_SLICE]
                yield offset, np.column_stack(
                    (delta_slice, delta_slice.any(axis=1))
                ).tobytes()
        release_memory()

    def sum_slices(rows: Iterator[tuple]) -> Iterator[tuple]:
        for offset, slices in itertools.groupby(rows, operator.attrgetter("first")):
            total = sum(
                np.frombuffer(row.change, np.float32).astype(float) for row in slices
            )
            yield offset, total.astype(np.float32).tobytes()

    schema = "first long, change binary"
    deltas = map_rows(
        round_df.select("stream", F.col("text").cast("binary")), train_stream, schema
    )
    sums = map_rows(
        deltas.repartition("first").sortWithinPartitions("first"), sum_slices, schema
    )
    buffer = bytearray().join(sums.toArrow().sort_by("first")["change"].to_pylist())
    broadcast.destroy()
    shape = len(state), state.shape[1] + 1
    return (
        np.frombuffer(buffer, np.float32).reshape(shape)
        if buffer
        else np.zeros(shape, np.float32)
    )


def _with_rare_counts(partial_scores: DataFrame, counts: DataFrame) -> DataFrame:
    """Join the true counts of ``rare`` tokens, initially scored as unseen, and adjust the scores."""
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    rare_tokens = partial_scores.select("row", F.explode("rare").alias("token"))
    matches_by_row = lookup_join(
        rare_tokens, counts.select("token", "count"), ["token"], "inner"
    ).groupBy("row")
    rare_totals = matches_by_row.agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("gain")
    )
    n_matched = F.coalesce("more", F.lit(0))
    log_gain = F.coalesce("gain", F.lit(0.0))
    increments = {"n_known": n_matched, "log_counts": log_gain, "score": log_gain}
    joined = partial_scores.drop("rare").join(rare_totals, "row", "left")
    return joined.withColumns(
        {name: F.col(name) + amount for name, amount in increments.items()}
    )
