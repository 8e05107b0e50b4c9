"""A sharded BM25 index of a corpus that uses documents as queries.

A query consists of the distinct terms of its document, and document frequencies are computed exactly
over the whole corpus. Shards, queries and frequencies are all partitioned by term range, and an
equi-join on the range routes query terms to the shards. Each task searches one shard for one block
of queries, and the per-shard results are merged. The results therefore match unsharded BM25, while
no task loads more than one shard.
"""

import itertools
import math
import operator
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.arrays import from_bytes, is_run_start, segment_ids, to_bytes
from fundloom.llm.bm25 import WEIGHT_UNIT, Lists, ShardSearcher, build_forward_index
from fundloom.llm.frames import with_running_total
from fundloom.llm.tasks import (
    Columns,
    iter_named_tuples,
    iter_row_batches,
    iter_tables,
    map_columns,
    map_groups,
    map_rows,
    map_cogroups,
    release_memory,
)
from fundloom.llm.words import TokenizedTexts, sanitize_text
from fundloom.operators.large_groups import Groups, with_running_totals
from fundloom.operators.vector_sums import Batches
from fundloom.settings import SHUFFLE_CLEANUP_CONF, preferring
from fundloom.sources.files import IterationCheckpoint, materialize

SHARD_WORDS = 24 << 20
# Fixed overhead per text, in words, added when estimating the size of a shard.
WORDS_PER_TEXT = 32

_SEEDS_PER_BLOCK = 1 << 16
_WORDS_PER_BLOCK = 16 << 20
_FREQUENCIES_PER_ROW = 1 << 18
_LISTS_COUNTED_AT_ONCE = 1 << 20
_LOT_BYTES, _MERGED_BYTES = 12 << 20, 1 << 20
# A shard is stored as one row per range of term hashes, so that it can be streamed.
_RANGES, _RANGE_BITS = 32, 59
_RANGE_STARTS = (np.arange(_RANGES) - _RANGES // 2) << _RANGE_BITS
_POSTINGS_SCHEMA = (
    "term_range int, terms array<long>, lengths array<int>, texts binary, counts binary"
)
_SHARD_SCHEMA = f"shard long, {_POSTINGS_SCHEMA}"
_QUERY_TERMS_SCHEMA = (
    "terms array<long>, idf array<double>, lengths array<int>, seeds binary"
)
_RESULTS_SCHEMA = "seed long, rows array<long>, scores array<double>"
_RESHARD_COLUMNS = ["old_shard", "old_slot", "task", "slot"]
_PIECE_SORT_KEYS = ["term_range", "old_shard"]


def find_top_neighbours(
    docs: DataFrame, is_query: Column, count: int, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return the top BM25 neighbours of each query row as (doc_id, rank, neighbour_id, score).

    Each row whose doc_id satisfies ``is_query`` gets its top ``count`` matches among all other rows,
    ranked from 1. Texts are not truncated; a null or empty text has no matches and is never matched.
    Ties are broken by a hash of the ids. Duplicate rows are queried and matched independently, and a
    null id is treated like any other id. Other columns are ignored; empty input gives empty output.
    """
    index = ShardedIndex(select_texts_with_digest(docs), shard_words)
    flags = {"asks": is_query.eqNullSafe(True), "offered": F.lit(True)}
    index.keep(index.texts.withColumns(flags))
    seeds = index.texts.selectExpr("row AS seed", "doc_id")
    neighbours = index.texts.selectExpr("row", "doc_id AS neighbour_id")
    hits = index.search(count).join(seeds, "seed").join(neighbours, "row")
    return hits.select("doc_id", "rank", "neighbour_id", "score")


def select_texts_with_digest(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the full ``text``, and a ``digest`` that distinguishes texts sharing an id."""
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.withColumn("digest", F.xxhash64("text"))


class ShardedIndex:
    """An inverted index over the output of ``select_texts_with_digest``, kept in shared storage.

    ``texts`` has one row per text: its doc_id, digest and number of ``words``, its ``shard`` and
    ``slot`` within that shard, and a ``row`` number below ``count``. Rows with the same id are
    numbered consecutively, and the numbering is independent of the input partitioning.
    """

    def __init__(self, docs: DataFrame, shard_words: int = SHARD_WORDS):
        self._shard_words = shard_words
        self._table = IterationCheckpoint("index")
        self._cores = docs.sparkSession.sparkContext.defaultParallelism
        self._stored = self._table.replace(
            _build_local_indexes(docs, min(_LOT_BYTES, shard_words))
        )
        texts = self._stored.where("slot >= 0").select(
            "doc_id", "digest", "words", "shard", "slot"
        )
        self.count, total_words = texts.selectExpr(
            "count(*)", "nvl(sum(words), 0)"
        ).first()
        self._mean_words = max(total_words, 1) / max(self.count, 1)
        self._idf = _idf_by_range(self._lists(), self.count)

        sort_keys = [F.xxhash64("doc_id"), "doc_id", "digest", "shard", "slot"]
        numbered = with_running_total(texts, "row", F.lit(1), [], sort_keys)
        self.texts = materialize(numbered.withColumn("row", F.col("row") - 1), "texts")

    def keep(self, texts: DataFrame) -> None:
        """Restrict the index to a subset of its ``texts``, compacted into as few shards as needed.

        The ``asks`` flag marks the queries for ``search``, and ``offered`` marks the candidates it
        may return. Extra columns are preserved. For a large index, rewriting the posting lists is
        deferred to the next search, which has to shuffle them anyway.
        """
        size = F.sum(F.col("words") + WORDS_PER_TEXT).alias("size")
        query_words = F.sum(F.when(F.col("asks"), F.col("words"))).alias("asked")
        sizes = texts.groupBy("shard").agg(
            size, F.count_if("asks").alias("seeds"), query_words
        )
        sum_exprs = ("nvl(sum(size), 1)", "nvl(sum(seeds), 0)", "nvl(sum(asked), 0)")
        total_size, num_seeds, num_query_words = sizes.selectExpr(*sum_exprs).first()
        self._shards = math.ceil(total_size / self._shard_words)
        # If two query blocks cannot run concurrently, round the shard count up to use every core.
        if 2 * self._shards > self._cores:
            self._shards += -self._shards % self._cores
        self._blocks_at_once = max(self._cores // self._shards, 1)
        min_blocks = math.ceil(
            max(num_seeds / _SEEDS_PER_BLOCK, num_query_words / _WORDS_PER_BLOCK)
        )
        self._blocks = max(min_blocks, self._blocks_at_once)
        cumulative = with_running_totals(
            sizes, Groups.measure(sizes), ["shard"], {"end": F.col("size")}
        )
        target_task = F.floor(
            (F.col("end") - F.col("size")) / total_size * self._shards
        ).alias("task")
        self._assign(
            texts.join(F.broadcast(cumulative.select("shard", target_task)), "shard")
        )
        # Compact the posting lists first if they will be replicated across several blocks.
        if self._blocks_at_once > 1:
            self._rewrite()

    def search(self, top_k: int) -> DataFrame:
        """Return ``best_lists`` exploded to one row per hit, as (seed, row, score, rank)."""
        hits = self.best_lists(top_k).select(
            "seed", F.posexplode(F.arrays_zip("rows", "scores"))
        )
        return hits.selectExpr(
            "seed", "col.rows AS row", "col.scores AS score", "pos + 1 AS rank"
        )

    def best_lists(self, top_k: int) -> DataFrame:
        """Return the ``top_k`` best ``rows`` and ``scores`` for each query ``seed`` that has hits.

        Ties go to the nearest row number after the seed, wrapping around at the end. This spreads
        seeds that match the same group of duplicates across its members.

        Every query block is searched against every shard. To avoid holding all those pairs on disk,
        blocks run in waves just large enough to occupy the cores, and only their results are kept.
        """
        blocks = range(self._blocks)
        step = self._blocks_at_once
        waves = [
            self._search_blocks(blocks[start:][:step], top_k)
            for start in blocks[::step]
        ]
        with preferring(self.texts.sparkSession, SHUFFLE_CLEANUP_CONF):
            materialized = [materialize(wave, "hits") for wave in waves[:-1]]
        return reduce(DataFrame.union, materialized, waves[-1])

    def within_shards(
        self,
        texts: DataFrame,
        num_shards: int,
        func: Callable[[pa.Table, pa.ListArray, ShardSearcher], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Distribute a subset of the ``texts`` evenly across shards and process each in one task.

        ``func`` receives a shard's texts and their queries, both indexed by slot, and its searcher.
        """
        mean_words = self._mean_words

        def process_shard(
            texts: pa.Table, vocabulary: pa.Table, parts: Iterator
        ) -> Iterable[Columns]:
            texts = texts.sort_by("row")
            terms = pd.Index(vocabulary["term"].to_numpy())
            slot_mapping = _build_id_mapping(
                texts["slot"].to_numpy(), np.arange(len(texts), dtype=np.int32)
            )
            parts = [
                _deserialize_postings(part).renumbered(slot_mapping) for part in parts
            ]
            encoded = (
                part._replace(terms=terms.get_indexer(part.terms)) for part in parts
            )
            shared = (
                part.taking(np.flatnonzero(part.terms >= 0))[:3] for part in encoded
            )
            queries = build_forward_index(shared, len(texts))
            idf = vocabulary["idf"].to_numpy()
            searcher = _build_searcher(
                texts, terms, idf, _drain_parts(parts), mean_words
            )
            return func(texts, queries, searcher)

        self._shards, self._blocks = num_shards, 1
        self._assign(texts.withColumn("task", F.col("row") % num_shards))
        self._rewrite()
        # Drop terms that occur in only one text of a shard, as they could only match that text.
        shared_terms = self._vocabulary().where("length > 1").drop("length")
        idf = self._idf.select(F.inline(F.arrays_zip("terms", "idf"))).toDF(
            "term", "idf"
        )
        dfs = (self.texts, shared_terms.join(idf, "term"), self._lists())
        dfs = [df.withColumnRenamed("shard", "task") for df in dfs]
        return map_cogroups(dfs, num_shards, process_shard, schema)

    def _search_blocks(self, blocks: range, top_k: int) -> DataFrame:
        """Return the top ``rows`` and ``scores`` across all shards for each seed in these blocks."""
        mean_words = self._mean_words
        needs_rewrite = self._rewrite_due

        def search_shard(
            texts: pa.Table, query_terms: pa.Table, pieces: Iterator
        ) -> Iterator[Columns]:
            parts = _merge_postings(texts, pieces)
            if needs_rewrite:
                parts = list(parts)
                yield from (
                    _postings_to_columns(texts["task"][0].as_py(), postings)
                    for postings in parts
                )
                parts = _drain_parts(parts)
            candidates = texts.filter(texts["offered"]).sort_by("row")
            if not len(query_terms) or not len(candidates):
                return
            terms, idf, seeds, queries = _group_terms_by_seed(query_terms)
            del query_terms
            release_memory()
            slots = candidates["slot"].to_numpy()
            slot_mapping = _build_id_mapping(
                slots, np.arange(len(slots), dtype=np.int32)
            )
            parts = (postings.renumbered(slot_mapping) for postings in parts)
            searcher = _build_searcher(candidates, terms, idf, parts, mean_words)
            for hits in searcher.best(seeds, queries, top_k):
                run_starts = np.flatnonzero(is_run_start(hits.seeds))
                rows, scores = (
                    pa.ListArray.from_arrays(np.append(run_starts, len(values)), values)
                    for values in (searcher.rows[hits.slots], hits.scores * WEIGHT_UNIT)
                )
                yield {"seed": hits.seeds[run_starts], "rows": rows, "scores": scores}

        def merge_shard_results(results: Iterator[tuple]) -> Iterator[tuple]:
            for seed, group in itertools.groupby(results, operator.attrgetter("seed")):
                rows, scores = np.empty(0, np.int64), np.empty(0)
                for batch in iter_row_batches(group, _MERGED_BYTES):
                    rows = np.concatenate([rows, *(result.rows for result in batch)])
                    scores = np.concatenate(
                        [scores, *(result.scores for result in batch)]
                    )
                    top_indices = np.lexsort(((rows - seed).view(np.uint64), -scores))[
                        :top_k
                    ]
                    rows = rows[top_indices]
                    scores = scores[top_indices]
                yield seed, rows, scores

        first_block = F.lit(blocks[0])
        last_block = F.lit(blocks[-1])
        task = F.col("task") * len(blocks) + F.col("block") - first_block
        block_ids = F.explode(F.sequence(first_block, last_block))
        dfs = [
            self._moves.select(*_RESHARD_COLUMNS, "row", "words", "offered").withColumn(
                "block", block_ids
            ),
            self._asked(blocks),
            self._routed().withColumn("block", block_ids),
        ]
        dfs = [df.withColumn("task", task).drop("block") for df in dfs]
        schema = (
            f"{_RESULTS_SCHEMA}, {_SHARD_SCHEMA}" if needs_rewrite else _RESULTS_SCHEMA
        )
        results = map_cogroups(
            dfs, self._shards * len(blocks), search_shard, schema, _PIECE_SORT_KEYS
        )
        if needs_rewrite:
            self._store(results)
            results = self._stored.where("seed >= 0").select("seed", "rows", "scores")
        by_seed = results.repartition("seed").sortWithinPartitions("seed")
        return map_rows(by_seed, merge_shard_results, _RESULTS_SCHEMA)

    def _asked(self, blocks: range) -> DataFrame:
        """Return these blocks' queries by term range, replicated to each ``task`` holding the range."""

        def extract_seed_postings(parts: Iterator[tuple]) -> Iterator[tuple]:
            for part in parts:
                postings = _deserialize_postings(part).renumbered(
                    _build_id_mapping(part.slots, part.rows)
                )
                if len(postings.terms):
                    yield part.block, part.term_range, *_serialize_postings(postings)

        block = (F.col("row") % self._blocks).alias("block")
        # The number of seeds in one wave of blocks is bounded regardless of corpus size.
        seeds = (
            self.texts.where(F.col("asks") & block.between(blocks[0], blocks[-1]))
            .groupBy("shard", block)
            .agg(F.collect_list(F.struct("slot", "row")).alias("own"))
            .selectExpr("shard", "block", "own.slot AS slots", "own.row AS rows")
        )
        parts = self._lists().join(F.broadcast(seeds), "shard")
        # The seed postings are large, so reuse one shuffle for the aggregation and both joins.
        pieces = map_rows(
            parts, extract_seed_postings, f"block long, {_POSTINGS_SCHEMA}"
        ).repartition("term_range")
        tasks_by_range = (
            self._routed()
            .groupBy("term_range")
            .agg(F.collect_set("task").alias("tasks"))
        )
        query_terms = F.arrow_udf(_merge_query_terms, f"struct<{_QUERY_TERMS_SCHEMA}>")(
            "pieces", "terms", "idf"
        )
        return (
            pieces.groupBy("term_range", "block")
            .agg(F.collect_list(F.struct(*Lists._fields)).alias("pieces"))
            .join(self._idf, "term_range")
            .join(tasks_by_range, "term_range")
            .select("tasks", "block", query_terms.alias("asked"))
            .select(F.explode("tasks").alias("task"), "block", "asked.*")
        )

    def _assign(self, texts: DataFrame) -> None:
        """Keep only these texts; each one's ``task`` becomes its shard at the next rewrite.

        Their relative order is preserved so that the posting lists stay sorted.
        """
        slot = (
            F.row_number().over(
                Window.partitionBy("task").orderBy("old_shard", "old_slot")
            )
            - 1
        )
        moves = texts.withColumnsRenamed({"shard": "old_shard", "slot": "old_slot"})
        self._moves, self._rewrite_due = (
            materialize(moves.withColumn("slot", slot), "texts"),
            True,
        )
        unmoved = self._moves.drop("task", "slot")
        self.texts = unmoved.withColumnsRenamed(
            {"old_shard": "shard", "old_slot": "slot"}
        )

    def _rewrite(self) -> None:
        def merge_shard(texts: pa.Table, pieces: Iterator) -> Iterator[Columns]:
            shard = texts["task"][0].as_py()
            return (
                _postings_to_columns(shard, postings)
                for postings in _merge_postings(texts, pieces)
            )

        dfs = [self._moves.select(*_RESHARD_COLUMNS), self._routed()]
        self._store(
            map_cogroups(
                dfs, self._shards, merge_shard, _SHARD_SCHEMA, _PIECE_SORT_KEYS
            )
        )

    def _store(self, rewritten: DataFrame) -> None:
        """Checkpoint the rewritten posting lists and commit each text's new shard and slot."""
        self._stored, self._rewrite_due = self._table.replace(rewritten), False
        self.texts = self._moves.drop("old_shard", "old_slot").withColumnRenamed(
            "task", "shard"
        )
        locations = {"old_shard": F.col("task"), "old_slot": F.col("slot")}
        self._moves = self._moves.withColumns(locations)

    def _routed(self) -> DataFrame:
        """Replicate each ``old_shard``'s postings to every ``task`` that receives any of its texts."""
        routes = F.broadcast(self._moves.select("old_shard", "task").distinct())
        return (
            self._lists()
            .withColumnRenamed("shard", "old_shard")
            .join(routes, "old_shard")
        )

    def _lists(self) -> DataFrame:
        return self._stored.where("term_range >= 0").select(
            "shard", "term_range", *Lists._fields
        )

    def _vocabulary(self) -> DataFrame:
        entries = F.inline(F.arrays_zip("terms", "lengths"))
        return self._lists().select("shard", entries).toDF("shard", "term", "length")


def _build_local_indexes(docs: DataFrame, batch_bytes: int) -> DataFrame:
    """Index each batch of texts as a small shard without shuffling: a row per text, plus postings."""

    def index_partition(batches: Batches) -> Iterator[Columns]:
        first_shard = TaskContext.get().partitionId() << 32
        for shard, table in enumerate(iter_tables(batches, batch_bytes), first_shard):
            parts = (
                (tokens.hashes(), tokens.counts)
                for tokens in map(TokenizedTexts, table["text"].chunks)
            )
            hashes, word_counts = map(np.concatenate, zip(*parts))
            keys = {name: table[name].combine_chunks() for name in ("doc_id", "digest")}
            yield keys | {
                "shard": shard,
                "slot": np.arange(len(table)),
                "words": word_counts,
            }
            postings = Lists.of_words(hashes, word_counts)
            bounds = [
                *np.searchsorted(postings.terms, _RANGE_STARTS),
                len(postings.terms),
            ]
            for start, end in itertools.pairwise(bounds):
                if start < end:
                    yield _postings_to_columns(
                        shard, postings.taking(np.arange(start, end))
                    )

    return map_columns(
        docs,
        index_partition,
        f"slot int, doc_id long, digest long, words long, {_SHARD_SCHEMA}",
    )


def _idf_by_range(postings_df: DataFrame, num_texts: int) -> DataFrame:
    """Compute the ``terms`` and ``idf`` of each term range, split across rows of bounded size.

    Vocabularies are shuffled as arrays. The number of parts per range grows with the number of
    posting lists, which keeps each group bounded.
    """
    num_lists = postings_df.selectExpr("nvl(sum(size(lengths)), 0)").first()[0]
    num_parts = num_lists // (_RANGES * _LISTS_COUNTED_AT_ONCE) + 1
    part_starts = np.arange(num_parts) * ((1 << _RANGE_BITS) // num_parts)

    def split_ranges(vocabularies: Iterator[tuple]) -> Iterator[tuple]:
        for term_range, terms, lengths in vocabularies:
            bounds = [
                *np.searchsorted(terms, _RANGE_STARTS[term_range] + part_starts),
                len(terms),
            ]
            for part, (start, end) in enumerate(itertools.pairwise(bounds)):
                if start < end:
                    yield term_range, part, terms[start:end], lengths[start:end]

    def sum_doc_freqs(pieces: list[tuple]) -> Iterator[tuple]:
        terms = np.concatenate([piece.terms for piece in pieces])
        doc_freqs = np.concatenate([piece.lengths for piece in pieces], dtype=np.int64)
        order = np.argsort(terms, kind="stable")
        run_starts = np.flatnonzero(is_run_start(terms[order]))
        terms = terms[order[run_starts]]
        doc_freqs = np.add.reduceat(doc_freqs[order], run_starts)
        # Drop terms that occur in only one text, as they could only match that text.
        shared = np.flatnonzero(doc_freqs > 1)
        for start in range(0, len(shared), _FREQUENCIES_PER_ROW):
            indices = shared[start : start + _FREQUENCIES_PER_ROW]
            yield pieces[0].term_range, terms[indices], doc_freqs[indices]

    schema = "term_range int, part int, terms array<long>, lengths array<int>"
    pieces = map_rows(
        postings_df.select("term_range", "terms", "lengths"), split_ranges, schema
    )
    schema = "term_range int, terms array<long>, holders array<long>"
    doc_freqs_df = map_groups(pieces, ["term_range", "part"], sum_doc_freqs, schema)
    idf = F.transform(
        "holders", lambda freq: F.log1p((num_texts - freq + 0.5) / (freq + 0.5))
    )
    return materialize(
        doc_freqs_df.select("term_range", "terms", idf.alias("idf")), "frequencies"
    )


def _merge_postings(texts: pa.Table, pieces: Iterator[tuple]) -> Iterator[Lists]:
    """Yield a shard's posting lists by term range, merged from its texts' previous shards."""
    old_shards = texts.select(_RESHARD_COLUMNS).to_pandas().groupby("old_shard")
    slot_mappings = {
        old_shard: _build_id_mapping(
            group["old_slot"].to_numpy(), group["slot"].to_numpy()
        )
        for old_shard, group in old_shards
    }
    for _, group in itertools.groupby(pieces, operator.attrgetter("term_range")):
        postings = Lists.merged(
            _deserialize_postings(piece).renumbered(slot_mappings[piece.old_shard])
            for piece in group
        )
        if len(postings.terms):
            yield postings


def _drain_parts(parts: list[Lists]) -> Iterator[Lists]:
    """Pop and yield each part so that it can be freed once consumed."""
    while parts:
        yield parts.pop()


def _merge_query_terms(pieces: pa.Array, terms: pa.Array, idf: pa.Array) -> pa.Array:
    """Merge each row's ``pieces`` into one list of seeds for each of the ``terms`` they query."""

    def merge_row(pieces: pa.StructArray, terms: pa.Array, idf: pa.Array) -> tuple:
        batch = pa.RecordBatch.from_struct_array(pieces)
        postings = Lists.merged(
            map(_deserialize_postings, iter_named_tuples([batch], batch.schema.names))
        )
        indices = pd.Index(terms.to_numpy()).get_indexer(postings.terms)
        postings = postings.taking(np.flatnonzero(indices >= 0))
        idf = idf.to_numpy()[indices[indices >= 0]]
        offsets = segment_ids(postings.lengths) * (
            int(postings.texts.max(initial=0)) + 1
        )
        seeds = np.sort(offsets + postings.texts.astype(np.int64)) - offsets
        return (
            postings.terms,
            idf,
            postings.lengths.astype(np.int32),
            to_bytes(seeds, as_gaps=True),
        )

    rows = [
        merge_row(*(cell.values for cell in row)) for row in zip(pieces, terms, idf)
    ]
    list_types = map(pa.list_, (pa.int64(), pa.float64(), pa.int32()))
    fields = zip(("terms", "idf", "lengths", "seeds"), (*list_types, pa.binary()))
    return pa.array(rows, pa.struct(fields))


def _group_terms_by_seed(
    query_terms: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
    """Invert the per-term seed lists, returning the terms, their idf, the seeds and their queries."""
    names = ("terms", "idf", "lengths")
    terms, idf, lengths = (
        np.array(pc.list_flatten(query_terms[name])) for name in names
    )
    seed_ids = np.concatenate(
        list(map(from_bytes, query_terms["seeds"].to_pylist())), dtype=np.int64
    )
    seed_ids, seeds = pd.factorize(seed_ids, size_hint=_SEEDS_PER_BLOCK)
    return (
        terms,
        idf,
        seeds,
        build_forward_index([(np.arange(len(terms)), lengths, seed_ids)], len(seeds)),
    )


def _build_searcher(
    texts: pa.Table,
    terms: Iterable,
    idf: np.ndarray,
    parts: Iterable[Lists],
    mean_words: float,
) -> ShardSearcher:
    rows = texts["row"].to_numpy()
    word_counts = texts["words"].to_numpy()
    return ShardSearcher(rows, word_counts / mean_words, pd.Index(terms), idf, parts)


def _build_id_mapping(old_ids: np.ndarray, new_ids: np.ndarray) -> np.ndarray:
    """Build a lookup array from old id to new id, with -1 for unmapped ids."""
    mapping = np.full(old_ids.max() + 2, -1, new_ids.dtype)
    mapping[old_ids] = new_ids
    return mapping


def _serialize_postings(postings: Lists) -> tuple:
    encoded = to_bytes(postings.texts, as_gaps=True), to_bytes(postings.counts)
    return postings.terms, postings.lengths.astype(np.int32), *encoded


def _postings_to_columns(shard: int, postings: Lists) -> Columns:
    """Convert postings to a stored row. They must be non-empty and lie within one term range."""
    keys = {
        "shard": shard,
        "term_range": (int(postings.terms[0]) >> _RANGE_BITS) + _RANGES // 2,
    }
    return keys | {
        name: [value]
        for name, value in zip(Lists._fields, _serialize_postings(postings))
    }


def _deserialize_postings(row: tuple) -> Lists:
    return Lists(row.terms, row.lengths, from_bytes(row.texts), from_bytes(row.counts))
