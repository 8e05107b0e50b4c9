"""Pack related documents into training sequences using lexical retrieval.

Each window starts with a seed document and is filled with the seed's top unpacked BM25 neighbours
from the whole corpus. The last neighbour is split, and its remainder stays in the pool. Packing runs
in rounds: many seeds query the sharded index in parallel and claim their hits, then the index is
pruned to the unpacked documents. Once few remain, a single task packs them sequentially. These steps
use only row numbers and lengths; the token ids are sliced at the end.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.bm25 import ShardSearcher
from fundloom.llm.claims import (
    PLACEMENT_COLUMNS,
    remove_placed,
    claim_neighbours,
    pack_sequentially,
)
from fundloom.llm.frames import hash_uniform
from fundloom.llm.retrieval import (
    SHARD_WORDS,
    WORDS_PER_TEXT,
    ShardedIndex,
    select_texts_with_digest,
)
from fundloom.llm.tasks import Columns
from fundloom.llm.tokens import slice_token_ids, tokenise
from fundloom.operators.keys import lookup_join
from fundloom.settings import SHUFFLE_CLEANUP_CONF, only_named_broadcasts, preferring
from fundloom.sources.files import materialize, temporary_scratch

# The scratch tables are large, and their high-cardinality hashes and ids gain little from
# dictionary encoding.
_SCRATCH_WRITE_CONF = SHUFFLE_CLEANUP_CONF | {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
# A round is low-yield if it fills less than this fraction of its windows' token capacity.
_LOW_YIELD_THRESHOLD = 0.15


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: tokens per sequence, end-of-document token id and index shard size.

    Each round opens windows for a ``round_share`` fraction of the unpacked tokens. Each seed
    retrieves enough neighbours for about ``reach`` windows and has ``passes`` attempts to claim them.
    """

    window: int = 4096
    end_id: int = 2
    shard_words: int = SHARD_WORDS
    round_share: float = 0.7
    reach: int = 8
    passes: int = 4


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return doc_id, copy, start, length, doc_tokens, sequence_id, offset and ``ids`` per segment.

    ``start`` is the segment's token offset in its document and ``offset`` is its token offset in the
    sequence. Token ids are little-endian uint32. Sequence ids ascend in seed processing order.

    Every token of every row belongs to exactly one segment. A null or empty text yields only the
    end-of-document token, and a long text first fills as many whole sequences as it can. Duplicate
    rows are packed separately, numbered from 0 in ``copy``, and are not each other's neighbours. A
    null id is treated like any other id, and score ties are broken by a hash of the ids. Other
    columns are ignored, empty input gives empty output, and the result does not depend on the input
    partitioning.
    """
    spark = docs.sparkSession
    texts = select_texts_with_digest(docs)
    with preferring(spark, _SCRATCH_WRITE_CONF), only_named_broadcasts(
        spark
    ), temporary_scratch():
        encoded = tokenise(texts, tokenizer_path, packing.end_id)
        encoded = encoded.withColumn("entry", F.monotonically_increasing_id())
        encoded = materialize(encoded, "tokens", lasting=True)
        index = ShardedIndex(texts, packing.shard_words)
        rows = materialize(_with_lengths(index.texts, encoded), "rows")
        placements = reduce(
            DataFrame.unionByName, _generate_placements(rows, index, packing)
        ).join(rows, "row")
        segment_exprs = (
            "row - doc AS copy",
            "tokens - left AS start",
            "length",
            "tokens AS doc_tokens",
        )
        segments = placements.selectExpr(
            "doc_id", *segment_exprs, "sequence_id", "offset", "entry"
        )
        segments = materialize(segments, "pieces", lasting=True)
    token_ids = slice_token_ids(F.col("start"), F.col("length")).alias("ids")
    joined = segments.hint("merge").join(
        encoded.select("entry", "tokens", "narrow_ids"), "entry"
    )
    return joined.select(*segments.drop("entry").columns, token_ids)


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` in order, without padding, and list its segment offsets."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        sorted_segments["ids"], F.lit(b""), lambda acc, segment: F.concat(acc, segment)
    )
    return segments.groupBy("sequence_id").agg(
        token_ids.alias("ids"), sorted_segments["offset"].alias("offsets")
    )


def _with_lengths(texts: DataFrame, encoded: DataFrame) -> DataFrame:
    """Add ``tokens`` (token count), ``entry`` (key into ``encoded``) and ``doc`` (first row per id)."""
    join_keys = ["doc_id", "digest"]
    lengths = (
        encoded.groupBy(*join_keys)
        .min("tokens", "entry")
        .toDF(*join_keys, "tokens", "entry")
    )
    first_rows = texts.groupBy("doc_id").agg(F.min("row").alias("doc"))
    return lookup_join(lookup_join(texts, lengths, join_keys), first_rows, ["doc_id"])


def _generate_placements(
    rows: DataFrame, index: ShardedIndex, packing: PackingConfig
) -> Iterator[DataFrame]:
    """Yield placements for single-text windows, then for each round, then for the remaining texts.

    The shortest texts are used as seeds because their queries are cheapest. After a low-yield round,
    seeds are sampled from all texts. A second low-yield round means that the texts have no
    neighbours or compete for the same ones, as near duplicates do. They are then distributed across
    shards, and each shard is packed sequentially.
    """
    window = packing.window
    stride = max(index.count, 1)
    yield rows.where(F.col("tokens") >= window).selectExpr(
        "row", "tokens", f"explode(sequence(0, tokens div {window} - 1)) AS turn"
    ).selectExpr(
        "row",
        f"tokens - turn * {window} AS left",
        f"{window}L AS length",
        f"turn * {stride} + row AS sequence_id",
        "0L AS offset",
    )
    next_id = (rows.agg(F.max("tokens")).first()[0] or 0) // window * stride

    window_defaults = (
        "bigint(NULL) AS filled",
        "bigint(NULL) AS sequence_id",
        "false AS missed",
    )
    state_exprs = (
        f"tokens % {window} AS left",
        "CAST(NULL AS array<long>) AS members",
        *window_defaults,
    )
    pool = rows.selectExpr("row", "doc", "words", "shard", "slot", *state_exprs).where(
        "left > 0"
    )
    stats = _PoolStats(pool, window)
    low_yield_rounds = 0
    while stats.size > packing.shard_words and stats.tokens and low_yield_rounds < 2:
        capacity = packing.round_share * stats.tokens
        is_new_seed = stats.seeds(
            capacity, F.lit(next_id), shortest=not low_yield_rounds
        )
        is_query = F.col("filled").isNotNull() | is_new_seed
        index.keep(pool.withColumns({"asks": is_query, "offered": F.col("left") > 0}))
        hits = index.best_lists(
            math.ceil(packing.reach * window * stats.texts / stats.tokens)
        )
        first_ids = range(next_id, next_id := next_id + packing.passes * stride, stride)
        placements = materialize(
            claim_neighbours(index.texts, hits, window, first_ids), "placed"
        )
        yield placements.select(*PLACEMENT_COLUMNS)
        pool = materialize(remove_placed(index.texts, placements, window), "pool")
        previous_stats = stats
        stats = _PoolStats(pool, window)
        low_yield_rounds += (
            previous_stats.tokens - stats.tokens < _LOW_YIELD_THRESHOLD * capacity
        )

    n_shards = max(1, math.ceil(stats.size / packing.shard_words))

    def pack_shard(
        texts: pa.Table, queries: pa.ListArray, searcher: ShardSearcher
    ) -> Iterator[Columns]:
        sequence_ids = itertools.count(next_id + texts["task"][0].as_py(), n_shards)
        return pack_sequentially(texts, queries, searcher, window, sequence_ids)

    yield index.within_shards(
        pool,
        n_shards,
        pack_shard,
        ", ".join(f"{name} long" for name in PLACEMENT_COLUMNS),
    )


class _PoolStats:
    """Histogram-based totals for a pool: unpacked ``texts`` and ``tokens``, and index ``size``."""

    def __init__(self, pool: DataFrame, window: int):
        # Bucket texts by log length. Texts that previously failed as seeds sort last.
        bucket = F.floor(8 * F.log2("words")) + 1000 * F.col("missed").cast("int")
        self._class = F.when(F.col("left") > 0, bucket)
        self._window = window
        histogram: pd.DataFrame = (
            pool.groupBy(self._class.alias("class"))
            .agg(
                F.count_if(F.col("left") > 0).alias("texts"),
                F.sum("left").alias("tokens"),
                F.sum(F.col("words") + WORDS_PER_TEXT).alias("size"),
                F.sum(F.expr(f"nvl({window} - filled, 0)")).alias("room"),
            )
            .toArrow()
            .to_pandas()
        )
        self.texts, self.tokens, self.size, self._room = map(
            int, histogram.iloc[:, 1:].sum()
        )
        self._classes = histogram.dropna().sort_values("class")

    def seeds(self, capacity: float, salt: Column, shortest: bool) -> Column:
        """Return a predicate selecting new seeds so open windows can hold about ``capacity`` tokens."""
        target_seeds = max(capacity - self._room, 0) / self._window
        sample_value = hash_uniform("row", salt)
        if not shortest or self._classes.empty:
            return self._class.isNotNull() & (
                sample_value < F.col("left") * (target_seeds / self.tokens)
            )
        counts = self._classes["texts"].to_numpy()
        cutoff_idx = min((counts.cumsum() < target_seeds).sum(), len(counts) - 1)
        threshold = (
            self._classes["class"].iloc[cutoff_idx]
            + (target_seeds - counts[:cutoff_idx].sum()) / counts[cutoff_idx]
        )
        return (self._class + sample_value < float(threshold)).eqNullSafe(True)
