"""Near-duplicate document detection using bottom-k sketches with a single hash function.

1. Deduplicate documents with identical shingle sets, keeping the lowest id.
2. Apply prefix filtering. Similar documents share many sketch values, so they must share one of
   their rarest. Indexing only those values in the posting lists excludes boilerplate, and most
   documents, without losing any pair.
3. Compare each candidate with its leader, the most representative document in its posting lists.
   This resolves a group of near duplicates in linear time, regardless of its size.
4. Merge posting lists that still span several groups into one cluster (the ``circle`` column) per
   largest group. Compare every document outside that group with the whole cluster, in tiles of
   bounded size. Cluster size is not capped, but documents with too many unique shingles are pruned
   without a pairwise comparison. A tile emits only edges that connect two groups.

Similarity is first estimated from the sketch of the union, then verified on the full shingle sets.
"""

import hashlib
import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.sketches import SimilarityConfig, pairwise_intersects
from fundloom.llm.tasks import iter_row_batches, map_groups, map_rows, apply_text_udf
from fundloom.llm.words import CHUNK_BYTES, sanitize_text
from fundloom.operators.components import connected_components
from fundloom.operators.keys import (
    first_per_key,
    lookup_join,
    bitmap_prefilter,
    split_by_bitmap_filter,
)
from fundloom.settings import SHUFFLE_CLEANUP_CONF, preferring
from fundloom.sources.files import materialize

_LINKS_SCHEMA = "doc_id long, partner long"
_TILE_KEYS = ["circle", "low", "high"]
_CANDIDATES_SCHEMA = (
    "circle long, low long, high long, doc_id long, group long, partners array<long>"
)

# An entry's role in its cluster. Pairs of _MAIN entries (the largest group) are already connected,
# and pairs of _ALOOF entries share too few shingles to match, so neither needs to be compared.
_OPEN, _ALOOF, _MAIN = _ROLES = range(3)


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 256,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's lowest id) and kept per document.

    Null texts and texts without words have no shingles and match nothing. Texts are not truncated,
    and the similarity threshold is inclusive. Rows with the same id are deduplicated
    deterministically, and rows with a null id are dropped. Other columns are ignored, and empty
    input gives empty output. ``block_rows`` sets the tile size and does not affect the result.
    """
    sketches = materialize(_compute_sketches(docs, similarity), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    distinct_docs = materialize(
        first_per_key(non_empty, ["fingerprint"], ["doc_id"]), "distinct"
    )
    candidates = materialize(
        _find_candidate_documents(distinct_docs, docs, similarity), "listed"
    )
    leader_edges = materialize(_links_to_leaders(candidates, similarity), "followers")
    unresolved = _build_unresolved_entries(
        candidates, leader_edges, similarity, block_rows
    )
    tile_edges = _links_in_tiles(unresolved, candidates, similarity, block_rows)
    roots = connected_components(leader_edges.union(tile_edges))

    representatives = distinct_docs.select("fingerprint", F.col("doc_id").alias("node"))
    members = lookup_join(sketches.drop("sketch"), representatives, ["fingerprint"])
    component_id = F.coalesce("root", "node", "doc_id")
    return lookup_join(members, roots, ["node"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for each group found by ``group_near_duplicates``.

    Retained rows with a unique id usually avoid a shuffle.
    """
    with preferring(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        groups = group_near_duplicates(docs, similarity).selectExpr(
            "doc_id AS id", "kept"
        )
        id_status = (
            docs.groupBy("doc_id").count().join(groups, F.col("doc_id") == F.col("id"))
        )
        duplicate_ids = id_status.filter("count > 1 OR NOT kept").select(
            "doc_id", "kept"
        )
        duplicate_ids = materialize(duplicate_ids, "losing")
    possible_duplicates, unaffected = split_by_bitmap_filter(
        docs.filter("doc_id IS NOT NULL"), duplicate_ids.select("doc_id")
    )
    deduplicated = first_per_key(possible_duplicates, ["doc_id"], [F.xxhash64("text")])
    dropped_ids = duplicate_ids.filter("NOT kept").select("doc_id")
    return unaffected.unionByName(deduplicated.join(dropped_ids, "doc_id", "left_anti"))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    fields = {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "sketch": pa.list_(pa.int64()),
    }

    def sketch_texts(texts: pa.Array) -> pa.StructArray:
        shingle_sets = list(similarity.shingle_sets(texts))
        columns = (
            [len(shingles) for shingles in shingle_sets],
            [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            [shingles[: similarity.sketch_size] for shingles in shingle_sets],
        )
        return pa.StructArray.from_arrays(
            map(pa.array, columns, fields.values()), list(fields)
        )

    summary = apply_text_udf(
        "text", sketch_texts, "n_shingles long, fingerprint binary, sketch array<long>"
    )
    rows = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("digest"),
        summary.alias("summary"),
    )
    return first_per_key(
        rows.select("doc_id", "digest", "summary.*"), ["doc_id"], ["digest"]
    )


def _find_candidate_documents(
    distinct_docs: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents that may have a match, with their texts and posting list keys (``lists``)."""
    postings = distinct_docs.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    shared_values = materialize(
        postings.groupBy("value").count().filter("count > 1"), "shared"
    )
    shared_postings = lookup_join(postings, shared_values, ["value"], "inner")
    doc_values = shared_postings.groupBy("doc_id", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("count", "value")))["value"].alias(
            "rarest_first"
        ),
        F.sum((F.log2("count") * 1024).cast("long")).alias("typicality"),
    )
    prefix_length = (
        F.size("rarest_first") - similarity.min_overlap(F.col("n_shingles")) + 1
    )
    prefix = F.slice("rarest_first", 1, prefix_length).alias("lists")
    candidates = materialize(
        doc_values.filter(prefix_length > 0).select("doc_id", "typicality", prefix),
        "chosen",
    )

    candidate_ids = candidates.select("doc_id")
    texts = bitmap_prefilter(
        docs.select(F.col("doc_id").cast("long"), "text"), candidate_ids
    )
    texts = first_per_key(texts, ["doc_id"], [F.xxhash64("text")])
    sketches = bitmap_prefilter(
        distinct_docs.select("doc_id", "n_shingles", "sketch"), candidate_ids
    )
    joined = candidates.join(sketches, "doc_id").join(texts, "doc_id")
    return joined.withColumn("text", sanitize_text("text").cast("binary"))


def _links_to_leaders(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    rank_key = F.struct("typicality", "doc_id").alias("standing")
    postings = candidates.select("doc_id", rank_key, F.explode("lists").alias("value"))
    leaders = postings.groupBy("value").agg(F.max("standing").alias("leader"))
    best_leader = F.max("leader")["doc_id"].alias("partner")
    pairs = lookup_join(postings, leaders, ["value"]).groupBy("doc_id").agg(best_leader)
    left_docs = candidates.select("doc_id", "n_shingles", "sketch", "text")
    right_docs = left_docs.toDF(
        "partner", "partner_shingles", "partner_sketch", "partner_text"
    )

    def passes_sketch_filter(pair: tuple) -> bool:
        sketches = pair.sketch, pair.partner_sketch
        sizes = pair.n_shingles, pair.partner_shingles
        return similarity.may_be_alike(sketches, sizes, np.array([[0, 1]]))[0]

    def verify_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in iter_row_batches(filter(passes_sketch_filter, rows), CHUNK_BYTES):
            left_sets = similarity.shingle_sets(pa.array([pair.text for pair in batch]))
            right_sets = similarity.shingle_sets(
                pa.array([pair.partner_text for pair in batch])
            )
            for pair, is_similar in zip(
                batch, map(similarity.are_alike, left_sets, right_sets)
            ):
                if is_similar:
                    yield pair.doc_id, pair.partner

    followers = pairs.filter("doc_id != partner").join(left_docs, "doc_id")
    return map_rows(
        lookup_join(followers, right_docs, ["partner"], "inner"),
        verify_pairs,
        _LINKS_SCHEMA,
    )


def _build_unresolved_entries(
    candidates: DataFrame,
    leader_edges: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Return one row per cluster (``circle``) and document, with its group, role and posting lists."""
    group = F.coalesce("partner", "doc_id").alias("group")
    with_leaders = candidates.select("doc_id", "lists").join(
        leader_edges, "doc_id", "left"
    )
    entries = with_leaders.select("doc_id", group, F.explode("lists").alias("value"))
    posting_lists = entries.groupBy("value", "group").count().groupBy("value")
    largest_group = F.max(F.struct("count", "group"))["group"].alias("circle")
    posting_lists = posting_lists.agg(
        largest_group, F.count("*").alias("n_groups")
    ).filter("n_groups > 1")
    members = lookup_join(entries, posting_lists, ["value"], "inner").groupBy(
        "circle", "doc_id", "group"
    )
    role = F.when(F.col("group") == F.col("circle"), _MAIN).otherwise(_OPEN)
    entries = members.agg(F.collect_list("value").alias("lists")).withColumn(
        "role", role
    )
    entries = materialize(entries, "entries")

    non_main_counts = entries.filter(F.col("role") != _MAIN).groupBy("circle").count()
    large_clusters = non_main_counts.filter(F.col("count") > block_rows)
    in_large_cluster = F.col("count").isNotNull()
    if large_clusters.isEmpty():
        return entries
    entries = lookup_join(entries, large_clusters, ["circle"])
    large_cluster_docs = candidates.join(
        entries.filter(in_large_cluster), "doc_id", "left_semi"
    )
    entries = entries.join(
        _count_shared_shingles(large_cluster_docs, similarity), "doc_id", "left"
    )
    # At threshold t, each set in a matching pair shares at least a fraction t of its shingles, and
    # the smaller set at least 2t / (1 + t).
    n_shared = F.col("n_shared")
    min_shared_x100 = similarity.min_percent * F.col("n_shingles")
    has_low_overlap = (100 + similarity.min_percent) * n_shared < 2 * min_shared_x100
    role = F.when(
        in_large_cluster & has_low_overlap & (role == _OPEN), _ALOOF
    ).otherwise(role)
    eligible = entries.filter(~in_large_cluster | (100 * n_shared >= min_shared_x100))
    eligible = eligible.select("circle", "doc_id", "group", "lists", role.alias("role"))
    return materialize(eligible, "entries")


def _count_shared_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count the shingles in each document's full set that also occur in another input document."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(similarity.shingle_sets(texts), pa.list_(pa.int64()))

    shingle_sets = docs.select(
        "doc_id",
        apply_text_udf("text", compute_shingles, "array<long>").alias("shingles"),
    )
    doc_freqs = shingle_sets.select(
        "doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    doc_freqs = doc_freqs.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    unique_counts = doc_freqs.filter("holders = 1").groupBy("doc_id").count()
    counts = docs.select("doc_id", "n_shingles").join(unique_counts, "doc_id", "left")
    return counts.selectExpr(
        "doc_id", "n_shingles", "n_shingles - nvl(count, 0) AS n_shared"
    )


def _links_in_tiles(
    entries: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    blocks_per_role = (
        F.ceil(F.count_if(F.col("role") == role) / block_rows) for role in _ROLES
    )
    bounds = F.array(*itertools.accumulate(blocks_per_role, initial=F.lit(0))).alias(
        "bounds"
    )
    members = lookup_join(entries, entries.groupBy("circle").agg(bounds), ["circle"])
    members = members.join(
        candidates.select("doc_id", "n_shingles", "sketch"), "doc_id"
    )

    def block_range(start: Column, end: Column) -> Column:
        return F.slice(F.sequence(start, end), 1, (end - start).cast("int"))

    start, end = (F.get("bounds", F.col("role") + offset) for offset in (0, 1))
    n_blocks = F.element_at("bounds", -1)
    earlier_blocks = block_range(
        F.lit(0), F.when(F.col("role") == _OPEN, end).otherwise(start)
    )
    tiled = members.withColumn(
        "block", start + F.pmod(F.xxhash64("doc_id"), end - start)
    )
    tiled = tiled.withColumn(
        "other", F.explode(F.concat(earlier_blocks, block_range(end, n_blocks)))
    )
    tiled = tiled.select(
        "circle",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        *("block", "doc_id", "group", "n_shingles", "sketch", "lists"),
    )
    tile_candidates = map_groups(
        tiled,
        _TILE_KEYS,
        partial(_find_tile_candidates, similarity),
        _CANDIDATES_SCHEMA,
    )
    with_texts = lookup_join(
        tile_candidates, candidates.select("doc_id", "text"), ["doc_id"], "inner"
    )
    return map_groups(
        with_texts, _TILE_KEYS, partial(_verify_tile, similarity), _LINKS_SCHEMA
    )


def _find_tile_candidates(
    similarity: SimilarityConfig, tile: list[tuple]
) -> Iterator[tuple]:
    """Yield the documents of all pairs that share a posting list and pass the sketch filter."""
    cluster_id, low, high = tile[0][:3]
    ids, groups, blocks = np.array(
        [(doc.doc_id, doc.group, doc.block) for doc in tile]
    ).T
    needs_comparison = (groups[:, None] < groups) & (
        (low == high) | (blocks[:, None] != blocks)
    )
    pairs = np.argwhere(
        needs_comparison & pairwise_intersects([doc.lists for doc in tile])
    )
    if len(pairs):
        sketches = [doc.sketch for doc in tile]
        sizes = [doc.n_shingles for doc in tile]
        left_indices, right_indices = pairs[
            similarity.may_be_alike(sketches, sizes, pairs)
        ].T
        for idx in np.union1d(left_indices, right_indices):
            partners = ids[
                right_indices[slice(*np.searchsorted(left_indices, (idx, idx + 1)))]
            ]
            yield cluster_id, low, high, ids[idx], groups[idx], partners


def _verify_tile(similarity: SimilarityConfig, tile: list[tuple]) -> Iterator[tuple]:
    """Verify candidate pairs whose groups are not yet connected, and yield the connecting edges."""
    index_by_id = {doc.doc_id: idx for idx, doc in enumerate(tile)}
    shingle_sets = list(
        similarity.shingle_sets(pa.array([doc.text for doc in tile], pa.large_binary()))
    )
    groups = np.array([doc.group for doc in tile])
    for i, doc in enumerate(tile):
        for j in map(index_by_id.get, doc.partners.tolist()):
            if groups[i] != groups[j] and similarity.are_alike(
                shingle_sets[i], shingle_sets[j]
            ):
                groups[groups == groups[j]] = groups[i]
                yield doc.doc_id, tile[j].doc_id
