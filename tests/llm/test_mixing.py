"""Tests for per-source mixture targets and the accuracy of systematic sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundloom.llm.frames import hash_uniform
from fundloom.llm.mixing import MixtureConfig, mix_documents, plan_mixture
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    records,
    with_clashing_columns,
    split_words,
)
from tests.support import measure_shuffle_write


def test_redistributes_shortfall_of_capped_sources(spark):
    sizes = {"B": 10, "a": 100, "é": 45, None: 245}
    docs = create_documents_df(
        spark, ["w " * size for size in sizes.values()], sources=list(sizes)
    )
    targets = {row["source"]: row["target"] for row in records(plan_mixture(docs))}
    assert targets == pytest.approx({"B": 20, "a": 122.5, "é": 90, None: 367.5})


def test_each_source_is_within_one_document_of_target(spark, settings):
    rng = random.Random(0)
    texts = ["w " * rng.choice((0, 1, 5, 5, 40, 300)) for _ in range(900)]
    sources = rng.choices(["hot", "b", "c", "d", None], [6, 1, 2, 1, 1], k=900)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = records(plan_mixture(create_documents_df(spark, texts, sources=sources)))
    assert plan == records(
        plan_mixture(create_documents_df(spark, texts, sources=sources, partitions=1))
    )
    for source in set(sources):
        source_rows = [row for row in plan if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            < 300
        )
        assert all(
            abs(row["copies"] - row["target"] / row["source_size"]) < 1
            for row in source_rows
        )
    total_target = sum({row["source"]: row["target"] for row in plan}.values())
    assert total_target == pytest.approx(1.5 * sum(row["size"] for row in plan))
    assert max(row["copies"] for row in plan) == 2


def test_copy_counts_match_reference_systematic_sampling(spark):
    rng = random.Random(1)
    sources = rng.choices(["a", "b", "c", None], [1, 9, 3, 4], k=200)
    sizes = [rng.choice((0, 2, 2, 30)) for _ in sources]
    docs = create_documents_df(spark, ["w " * size for size in sizes], sources=sources)
    hashes_df = docs.select(
        "doc_id", F.xxhash64("doc_id", F.lit(0)), hash_uniform("source", F.lit(0))
    )
    _, tie_breaks, offsets = zip(*sorted(hashes_df.collect()))

    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    targets = {}
    totals = {
        name: sum(n for n, source in zip(sizes, sources) if source == name)
        for name in weights
    }
    for name in sorted(weights, key=lambda name: totals[name] / weights[name]):
        share = weights[name] / sum(
            weights[other] for other in weights if other not in targets
        )
        targets[name] = min(
            share * (1.5 * sum(sizes) - sum(targets.values())), 2 * totals[name]
        )
    expected, cumulative = {}, {}
    for i in sorted(range(200), key=lambda i: (sizes[i], tie_breaks[i])):
        start = cumulative.get(sources[i], offsets[i])
        cumulative[sources[i]] = start + targets[sources[i]] / totals[sources[i]]
        expected[i] = math.floor(cumulative[sources[i]]) - math.floor(start)
    assert {
        row["doc_id"]: row["copies"] for row in records(plan_mixture(docs))
    } == expected


def test_explicit_weights_exclude_unlisted_sources(spark):
    docs = create_documents_df(spark, ["w w"] * 30, sources=["a", "b", None] * 10)
    plan = records(
        plan_mixture(docs, MixtureConfig({"a": 2, None: 1}, total_share=0.5))
    )
    sampled_counts = Counter(
        row["source"] for row in plan for _ in range(row["copies"])
    )
    assert sampled_counts == {"a": 10, None: 5}


def test_output_matches_plan_for_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 50, 50]
    docs = create_documents_df(spark, texts, ids, sources=["wordless"] * 3 + [None] * 6)
    docs = with_clashing_columns(
        docs, "copies", "size", "planned_id", "_place", "target"
    )
    plan = records(plan_mixture(docs))
    mixed_df = mix_documents(docs)
    assert [row["size"] for row in plan] == [
        len(split_words(text)) for text in texts[:-1]
    ]
    assert mixed_df.columns == docs.columns
    output_counts = Counter(row["doc_id"] for row in records(mixed_df))
    assert output_counts == {
        row["doc_id"]: row["copies"] for row in plan if row["copies"]
    }


def test_empty_input_returns_no_rows(spark):
    assert plan_mixture(create_documents_df(spark, [])).count() == 0


def test_mixing_shuffles_texts_once(spark, settings, tmp_path):
    create_documents_df(spark, [prose(seed, 5000) for seed in range(30)]).write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    baseline_bytes = measure_shuffle_write(
        spark, docs.repartition("doc_id").collect, "Bytes"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffle_write(spark, lambda: mix_documents(docs).collect(), "Bytes")
            < 1.2 * baseline_bytes
        )
