"""Broadcast and join-based phrase matching both agree with plain substring search."""

from random import Random

import pytest
from pyspark.sql import functions as F

from fundloom.catalog import JOBS
from fundloom.operators.phrases import PhraseMatcher
from fundloom.sources.tables import create_local_table
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    physical_plan,
    to_sorted_tuples,
    write_tables,
)


def tag(spark, texts, phrases, **options):
    def create_text_df(items):
        return create_local_table(spark, [(item,) for item in items], "text string")

    return PhraseMatcher(create_text_df(phrases), **options).tag(
        create_text_df(texts), F.col("text"), "found"
    )


@pytest.mark.parametrize(("max_broadcast", "joined"), [(1000, False), (10, True)])
def test_matches_agree_with_substring_search(spark, max_broadcast, joined):
    rng = Random(0)
    texts = [
        "".join(rng.choices("aAbÉé .+😀", k=rng.randrange(60))) for _ in range(200)
    ]
    texts += [texts[0]] * 100 + ["", "ΟΔΟΣ İ", "x" * 20_000 + "the very end"]
    phrases = [text[3 : 3 + rng.randrange(25)] for text in texts[:150]]
    phrases += ["", None, "οδος", "İ", "The very END", "the very end!"]
    normalised_phrases = {phrase.lower() for phrase in phrases if phrase}

    tagged_df = tag(spark, texts, phrases, max_broadcast=max_broadcast)
    expected = [
        (text, sorted(p for p in normalised_phrases if p in text.lower()))
        for text in texts
    ]
    assert to_sorted_tuples(tagged_df) == sorted(expected)
    assert ("Join" in physical_plan(tagged_df)) == joined


@pytest.mark.parametrize(("max_bytes", "joined"), [(1001, False), (1000, True)])
def test_long_phrase_is_broadcast_unless_total_size_exceeds_limit(
    spark, monkeypatch, max_bytes, joined
):
    monkeypatch.setattr("fundloom.sources.tables.MAX_LOOKUP_BYTES", max_bytes)
    phrase = "ab" * 500
    tagged_df = tag(spark, [phrase[1:], f"<{phrase}>"], [phrase, "<"])
    assert to_sorted_tuples(tagged_df, "found") == [([],), (["<", phrase],)]
    assert ("Join" in physical_plan(tagged_df)) == joined


@pytest.mark.parametrize(
    "name", ["collect_archive_news", "keyword_sentiment", "stream_news_ingest"]
)
def test_jobs_match_reference_sql_with_join_based_matching(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("fundloom.sources.tables.MAX_LOOKUP_BYTES", 128)
    tables = generate_edge_case_tables()
    oversized_phrase = "up " * 128
    tables["keyword_lexicon"].append((None, "company", oversized_phrase))
    tables["search_phrases"].append(("ZORVA", 9, oversized_phrase, "etf"))
    data_dir = write_tables(tmp_path, **tables)
    assert_same_rows(JOBS[name](spark, data_dir), run_reference_sql(data_dir, name))


def test_empty_phrase_dictionary_returns_empty_arrays(spark):
    assert to_sorted_tuples(tag(spark, ["text"], [""])) == [("text", [])]
