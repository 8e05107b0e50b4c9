"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import pytest

from fundloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from fundloom.llm.sketches import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    find_connected_components,
    prose,
    records,
    with_clashing_columns,
    split_words,
)
from tests.support import measure_shuffle_write


def brute_force_groups(texts, width):
    def build_shingles(words):
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = dict(
        enumerate(build_shingles(split_words(text, lower_case=True)) for text in texts)
    )
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in shingle_sets
    ]


def make_edge_case_texts(width):
    def make_sequential_text(start, num_shingles):
        return " ".join(map(str, range(start, start + num_shingles + width - 1)))

    original = prose("original", 300)
    long_text = prose("long", 30_000)
    boilerplate = prose("notice", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "a b a",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 0, 500),
    ]
    texts += [original] * 20 + [
        replace_random_words(original, seed, 1 + seed % 12) for seed in range(90)
    ]
    texts += [
        replace_random_words(prose("absent", 300), seed, 3 + seed % 2)
        for seed in range(40)
    ]
    texts += [f"{boilerplate} {prose(seed, 1 + seed % 30)}" for seed in range(90)]
    texts += [make_sequential_text(10_000 + 15 * step, 200) for step in range(30)]
    for i, size in enumerate((5, 40, 60, 65, 80, 500)):
        texts += [
            make_sequential_text(100_000 + 1000 * i, n) for n in (size, size * 4 // 5)
        ]
        texts += [
            make_sequential_text(200_000 + 1000 * i, n)
            for n in (size, size * 4 // 5 - 1)
        ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("width, block_rows", [(4, 256), (5, 16)])
def test_groups_match_brute_force(spark, width, block_rows):
    texts = make_edge_case_texts(width)
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(width), block_rows
    )
    assert [tuple(row.values()) for row in records(groups_df)] == brute_force_groups(
        texts, width
    )


def test_keeps_one_complete_row_per_group(spark):
    texts = [
        prose(0),
        prose(0),
        replace_random_words(prose(0), 0, 1),
        prose(1),
        None,
        None,
        prose(2),
    ]
    docs = create_documents_df(spark, texts, ids=[5, 5, 9, None, 1, 2, 3])
    docs = with_clashing_columns(docs, "kept", "component_id", "digest", "_place")
    deduplicated_rows = records(drop_near_duplicates(docs))
    assert deduplicated_rows == records(
        docs.filter("doc_id IN (1, 2, 3, 5)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_deduplication_does_not_shuffle_unique_texts(spark, settings, tmp_path):
    texts = [*map(prose, range(100)), prose(0), prose(1), prose(2)]
    ids = [*range(101), 1, None]
    create_documents_df(spark, texts, ids).write.parquet(f"{tmp_path}/docs")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
        assert measure_shuffle_write(spark, deduplicated_df.collect) < 20
    assert [row["doc_id"] for row in records(deduplicated_df)] == list(range(100))
