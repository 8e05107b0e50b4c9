"""Tests for sharded retrieval against a reference BM25 implementation."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundloom.llm import retrieval
from fundloom.llm.arrays import from_bytes, to_bytes
from fundloom.llm.bm25 import WEIGHT_UNIT, Lists, ShardSearcher, build_forward_index
from fundloom.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    records,
    with_clashing_columns,
)
from tests.llm.plain_bm25 import reference_bm25_scores, generate_zipf_texts
from tests.support import physical_plan, measure_shuffle_write


def generate_sparse_texts(count):
    """Generate texts with one common term, one unique term and several low-frequency terms."""
    rng = random.Random(0)
    samples = (rng.choices(range(300), k=rng.randrange(3, 15)) for _ in range(count))
    return [
        " ".join(["the", f"own{i}", *(f"w{n}" for n in term_ids)])
        for i, term_ids in enumerate(samples)
    ]


def build_single_shard(texts):
    """Index the texts as one shard and return its searcher, queries and posting lists."""
    words = TokenizedTexts(pa.array(texts))
    rows = np.arange(len(texts))
    postings = Lists.of_words(words.hashes(), words.counts)
    idf = np.log1p((len(rows) - postings.lengths + 0.5) / (postings.lengths + 0.5))
    relative_lengths = words.counts / words.counts.mean()
    searcher = ShardSearcher(
        rows, relative_lengths, pd.Index(postings.terms), idf, [postings]
    )
    return (
        searcher,
        build_forward_index(
            [(np.arange(len(idf)), postings.lengths, postings.texts)], len(rows)
        ),
        postings,
    )


def test_full_document_queries_match_reference_bm25_across_fifty_shards(spark):
    texts = generate_zipf_texts(1500, 200, 600)
    neighbours_df = retrieval.find_top_neighbours(
        create_documents_df(spark, texts), F.col("doc_id") % 50 == 0, 8, 12_000
    )
    plan = neighbours_df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan

    scores = reference_bm25_scores(texts)
    hits = records(neighbours_df)
    expected = {
        (seed, i) for seed in range(0, 1500, 50) for i in np.argsort(-scores[seed])[:8]
    }
    assert len(hits) == len(expected)
    assert len(
        expected & {(hit["doc_id"], hit["neighbour_id"]) for hit in hits}
    ) >= 0.99 * len(expected)


def test_scores_match_reference_bm25_on_edge_case_and_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(retrieval, "_SEEDS_PER_BLOCK", 80)
    distinct_texts = [*generate_sparse_texts(200), "alone", *EDGE_CASE_TEXTS]
    ids = [*range(len(distinct_texts)), 7, 7]
    texts = [distinct_texts[i] for i in ids]
    docs = with_clashing_columns(
        create_documents_df(spark, texts, ids), "row", "shard", "digest", "score"
    )
    hits = records(
        retrieval.find_top_neighbours(docs, F.lit(True), 5, shard_words=2000)
    )
    for seed, scores in enumerate(reference_bm25_scores(texts)[: len(distinct_texts)]):
        seed_hits = sorted(
            (hit for hit in hits if hit["doc_id"] == seed), key=lambda hit: hit["rank"]
        )
        expected = np.repeat(-np.sort(-scores[scores > 0])[:5], ids.count(seed))
        assert [hit["score"] for hit in seed_hits] == pytest.approx(expected, abs=0.01)
        neighbour_idx = [
            -1 if hit["neighbour_id"] == seed else hit["neighbour_id"]
            for hit in seed_hits
        ]
        assert scores[neighbour_idx] == pytest.approx(expected, abs=0.01)


def test_score_bounds_prune_postings_without_changing_results():
    texts = generate_zipf_texts(1200, 20, 200)
    searcher, queries, postings = build_single_shard(texts)
    rows = searcher.rows
    searcher.close(rows[::3])

    actual = (
        np.concatenate([hits.scores for hits in searcher.best(rows, queries, 4)])
        * WEIGHT_UNIT
    )
    expected = -np.sort(-reference_bm25_scores(texts)[:, rows % 3 > 0])[:, :4]
    assert actual == pytest.approx(expected.ravel(), abs=0.01)
    queries_per_posting = postings.lengths.repeat(postings.lengths)
    assert (
        searcher.postings_read < 0.6 * queries_per_posting[postings.texts % 3 > 0].sum()
    )


def test_shard_search_returns_top_k_excluding_closed_slots():
    texts = [*generate_zipf_texts(200, 5, 100), "alone", ""]
    (searcher, queries, _), scores = build_single_shard(texts), reference_bm25_scores(
        texts
    )
    for slots_to_close in np.split(
        np.random.default_rng(0).permutation(202), [20, 80, 90, 170, 200, 201]
    ):
        searcher.close(slots_to_close)
        scores[:, slots_to_close] = 0
        seeds, slots, _ = map(
            np.concatenate, zip(*searcher.best(searcher.rows, queries, 4))
        )
        expected = -np.sort(-scores)[:, :4]
        assert scores[seeds, slots] == pytest.approx(expected[expected > 0], abs=0.01)


def test_shard_search_supports_slots_beyond_16_bits():
    count = 70_000
    searcher, queries, _ = build_single_shard(
        [f"the pair{i % (count // 2)}" for i in range(count)]
    )
    seeds = np.array([0, count // 2 - 1, count - 1])
    slots = np.concatenate(
        [hits.slots for hits in searcher.best(seeds, queries.take(seeds), 1)]
    )
    assert slots.tolist() == ((seeds + count // 2) % count).tolist()


def test_large_shard_batches_hits_across_queries():
    count, seeds = 70_000, np.arange(600)
    searcher, queries, _ = build_single_shard(
        [f"the pair{i % (count // 2)}" for i in range(count)]
    )
    batches = list(searcher.best(seeds, queries.take(seeds), 1))
    assert len(batches) <= 3
    assert np.array_equal(
        np.concatenate([hits.slots for hits in batches]), seeds + count // 2
    )


@pytest.mark.parametrize("words", [3, 20_000])
def test_ties_are_broken_in_cyclic_order_after_seed(words):
    searcher, queries, _ = build_single_shard(
        [" ".join(f"w{n}" for n in range(words)), "other"] * 6
    )
    searcher.close(0)
    (hits,) = searcher.best(np.array([8]), queries[8:9], 3)
    assert hits.slots.tolist() == [10, 2, 4]
    weight = np.log(2) * 2.2 / (1 + 1.2 * (0.25 + 1.5 * words / (words + 1)))
    assert hits.scores * WEIGHT_UNIT == pytest.approx([words * weight] * 3, rel=0.002)


def test_frequency_counting_does_not_shuffle_one_row_per_term(spark):
    docs = create_documents_df(spark, [" ".join(f"w{n}" for n in range(20_000))] * 2)
    assert (
        measure_shuffle_write(
            spark,
            lambda: retrieval.ShardedIndex(retrieval.select_texts_with_digest(docs)),
        )
        < 1000
    )


def test_batched_frequency_counting_matches_reference_bm25(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "_LISTS_COUNTED_AT_ONCE", 8)
    texts = generate_zipf_texts(60, 40, 60)
    hits = records(
        retrieval.find_top_neighbours(
            create_documents_df(spark, texts), F.lit(True), 60, 4000
        )
    )
    scores = np.zeros((60, 60))
    for hit in hits:
        scores[hit["doc_id"], hit["neighbour_id"]] += hit["score"]
    assert scores == pytest.approx(reference_bm25_scores(texts), abs=0.01)


def test_queries_frequencies_and_vocabularies_are_each_shuffled_by_term_once(
    spark, settings
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        neighbours_df = retrieval.find_top_neighbours(
            create_documents_df(spark, generate_sparse_texts(20)), F.lit(True), 3
        )
        assert physical_plan(neighbours_df).count("Exchange hashpartitioning(term") == 3


def test_search_does_not_shuffle_one_row_per_term_and_shard(spark):
    texts = [" ".join(f"w{n}" for n in range(20_000))] * 6
    neighbours_df = retrieval.find_top_neighbours(
        create_documents_df(spark, texts), F.lit(True), 2, shard_words=65_000
    )
    assert measure_shuffle_write(spark, neighbours_df.collect) < 20_000
    assert neighbours_df.count() == 12


def test_batching_long_queries_does_not_change_results(spark, monkeypatch):
    docs = create_documents_df(spark, generate_zipf_texts(60, 40, 60))
    cores = spark.sparkContext.defaultParallelism
    expected = sorted(retrieval.find_top_neighbours(docs, F.lit(True), 3).collect())
    monkeypatch.setattr(retrieval, "_WORDS_PER_BLOCK", 1200)
    monkeypatch.setattr(retrieval, "_FREQUENCIES_PER_ROW", 4)
    batched_df = retrieval.find_top_neighbours(
        docs, F.lit(True), 3, shard_words=4000 // cores
    )
    assert sorted(batched_df.collect()) == expected


def test_large_index_is_filtered_and_searched_in_one_shuffle(spark):
    count = 2 * spark.sparkContext.defaultParallelism
    words = 20_000
    texts = [
        " ".join(["the", *(f"w{i}x{n}" for n in range(words))]) for i in range(count)
    ]
    index = retrieval.ShardedIndex(
        retrieval.select_texts_with_digest(create_documents_df(spark, texts)), 41_000
    )
    role_columns = {"asks": F.col("row") == 0, "offered": F.lit(True)}

    def filter_and_search(condition):
        index.keep(index.texts.where(condition).withColumns(role_columns))
        return sorted(hit.row for hit in index.search(count).collect())

    term_bytes = 8 * words * count
    assert (
        measure_shuffle_write(spark, lambda: filter_and_search("true"), "Bytes")
        < 1.6 * term_bytes
    )
    assert filter_and_search("row % 2 = 0") == list(range(2, count, 2))


@pytest.mark.parametrize(
    "values", [[], [0], [255, 0, 7], [3, 65_535, 2], [1 << 40, 5, 70_000]]
)
@pytest.mark.parametrize("as_gaps", [False, True])
def test_integer_serialization_round_trips(values, as_gaps):
    assert from_bytes(to_bytes(np.array(values, np.int64), as_gaps)).tolist() == values


def test_long_posting_list_compresses_to_under_one_byte_per_entry():
    posting_list = np.flatnonzero(np.random.default_rng(0).random(60_000) < 0.1)
    assert len(zlib.compress(to_bytes(posting_list, as_gaps=True))) < len(posting_list)


def test_empty_input_returns_no_rows(spark):
    assert (
        retrieval.find_top_neighbours(
            create_documents_df(spark, []), F.lit(True), 3
        ).count()
        == 0
    )
