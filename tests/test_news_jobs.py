"""Tests for news job outputs, quarantining, crash recovery and argument validation."""

import datetime as dt
import json
import logging

import pytest

from fundloom.plans import news_jobs
from fundloom.plans.sentiment_jobs import responses_to_daily_sentiment
from fundloom.sources.outputs import OutputStore
from fundloom.sources.schemas import NEWS_COLUMNS
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    run_reference_sql,
    timestamp_at,
    stopping_before_commit,
    to_sorted_tuples,
    values,
    write_tables,
)


def make_response(response_id, query, *links):
    """Build a mock search API response row with one article per link."""
    articles = [{"url": link, "title": f"from {response_id}"} for link in links]
    return (
        response_id,
        query,
        timestamp_at(0),
        json.dumps({"status": "ok", "articles": articles}),
    )


def make_archived_article(article_id, title, published_at="2024-07-01", lang="en"):
    return article_id, None, title, None, f"link{article_id}", published_at, lang


def test_deduplicates_links_by_phrase_order_and_quarantines_bad_responses(
    spark, tmp_path, store, caplog
):
    caplog.set_level(logging.INFO, "fundloom")
    data_dir = write_tables(
        tmp_path,
        fund_universe=[("A",), ("B",), ("C", "soon")],
        search_phrases=[("A", 0, "main", "etf"), ("A", 1, "B ETF", "etf")],
        news_responses=[
            make_response(1, "B ETF", "x"),
            make_response(2, "main", "x"),
            make_response(3, "C ETF", "y"),
            (4, "main", timestamp_at(0), None),
            (5, "main", timestamp_at(0), "<html>"),
            *[
                (
                    6,
                    "main",
                    timestamp_at(0),
                    '{"status": "error", "message": "slow down"}',
                )
            ]
            * 2,
        ],
    )
    news_df = news_jobs.collect_universe_news(spark, data_dir, store=store)
    assert to_sorted_tuples(news_df, "ticker", "title") == [
        ("A", "from 2"),
        ("B", "from 1"),
    ]
    assert "stored 2 articles" in caplog.text

    outputs = OutputStore(spark, store)
    assert to_sorted_tuples(outputs["news_csv"].read()) == to_sorted_tuples(news_df)
    assert values(outputs["rejected_funds"].read(), "ticker") == ["C"]
    assert to_sorted_tuples(
        outputs["unusable_responses"].read(), "response_id", "outcome", "message"
    ) == [
        (4, "failed", None),
        (5, "unreadable", None),
        (6, "error", "slow down"),
    ]


def test_keeps_top_fifty_english_articles_per_phrase(spark, tmp_path):
    articles = [make_archived_article(n, "xyz etf " * (1 + n // 10)) for n in range(60)]
    articles += [
        make_archived_article(60, "XYZ ETF" * 9, lang="fr"),
        make_archived_article(61, "XYZ ETF" * 9, "2024-07-02"),
    ]
    data_dir = write_tables(tmp_path, news_archive=articles)
    news_df = news_jobs.collect_ticker_news(
        spark, data_dir, ticker="XYZ", start=dt.datetime(2024, 7, 1), end="2024-07-01"
    )
    assert values(news_df, "link") == [f"link{n}" for n in range(10, 60)]


def test_no_match_returns_empty_dataframe_with_all_columns(spark, awkward_dir):
    news_df = news_jobs.collect_ticker_news(spark, awkward_dir, ticker="UNKNOWN")
    assert (news_df.columns, news_df.count()) == (list(NEWS_COLUMNS), 0)


@pytest.mark.parametrize(
    "bounds", [{"start": "2024-02-30"}, {"end": "31/03/2025"}, {"end": ""}]
)
def test_invalid_date_bound_raises_value_error(spark, awkward_dir, bounds):
    with pytest.raises(ValueError):
        news_jobs.collect_ticker_news(spark, awkward_dir, **bounds)


STAGES = ("news", "scored_news", "daily_sentiment")


@pytest.mark.parametrize("stage", STAGES)
def test_news_pipeline_reruns_only_the_failed_stage(spark, awkward_dir, store, stage):
    with stopping_before_commit(stage), pytest.raises(SimulatedCrash):
        responses_to_daily_sentiment(spark, awkward_dir, store=store)
    totals_df = responses_to_daily_sentiment(spark, awkward_dir, store=store)
    assert_same_rows(
        totals_df, run_reference_sql(awkward_dir, "responses_to_daily_sentiment")
    )
    attempts = {
        name: OutputStore(spark, store)[name].current().number for name in STAGES
    }
    assert attempts == {**dict.fromkeys(STAGES, 1), stage: 2}


def test_interrupted_rebuild_does_not_reuse_stale_stages(
    spark, awkward_dir, empty_dir, store
):
    responses_to_daily_sentiment(spark, empty_dir, store=store)
    with stopping_before_commit("scored_news"), pytest.raises(SimulatedCrash):
        responses_to_daily_sentiment(spark, awkward_dir, store=store, rebuild=True)
    totals_df = responses_to_daily_sentiment(spark, awkward_dir, store=store)
    assert_same_rows(
        totals_df, run_reference_sql(awkward_dir, "responses_to_daily_sentiment")
    )
