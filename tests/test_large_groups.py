"""Chunked processing of groups too large for one task matches plain window functions."""

import pytest
from pyspark.sql import functions as F

from fundloom.catalog import JOBS
from fundloom.operators.features import MAX_WINDOW_ROWS, technical_features
from fundloom.operators.large_groups import (
    MAX_WINDOW_ROWS_SETTING,
    Groups,
    apply_series_window,
)
from fundloom.operators.returns import with_log_return, with_returns
from fundloom.operators.rolling import with_features
from fundloom.plans.inputs import InputTables
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    date_at,
    run_reference_sql,
    make_bar_delivery,
    create_input_df,
    write_tables,
)


@pytest.fixture
def tiny_tasks(settings):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings({MAX_WINDOW_ROWS_SETTING: "3", **no_coalesce_conf}):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "price_quality_report",
        "bar_revision_history",
        "momentum_quintile_returns",
        "feature_rank_correlation",
        "sorted_panel_export",
        "land_raw_prices",
    ],
)
def test_chunked_jobs_match_reference_sql(spark, awkward_dir, tiny_tasks, name):
    assert_same_rows(
        JOBS[name](spark, awkward_dir), run_reference_sql(awkward_dir, name)
    )


def test_forward_fills_price_across_many_chunks(spark, tiny_tasks):
    prices = (
        [None] * 9
        + [2.0, 0.0]
        + [None] * 50
        + [float(n) for n in range(1, 30)]
        + [None] * 40
    )
    bars_df = create_input_df(
        spark, "daily_bars", make_bar_rows("A", prices) + make_bar_rows("B", [1.0])
    )
    ticker_groups = Groups.measure(bars_df, "ticker")
    chunked_df = apply_series_window(
        bars_df,
        ticker_groups,
        ["date"],
        with_returns,
        before=20,
        after=5,
        carried="adj_close",
    )
    assert not ticker_groups.fit
    assert_same_rows(chunked_df, with_returns(bars_df))


def test_chunked_features_match_unchunked_features(spark, awkward_dir, tiny_tasks):
    def add_features(df, window):
        return with_features(
            with_log_return(df, window), *technical_features(), series=window
        )

    bars_df = InputTables(spark, awkward_dir).bars()
    window_options = {"before": MAX_WINDOW_ROWS - 1, "carried": "adj_close"}
    chunked_df = apply_series_window(
        bars_df,
        Groups.measure(bars_df, "ticker"),
        ["date"],
        add_features,
        **window_options,
    )
    assert_same_rows(chunked_df, add_features(bars_df, None))


def test_window_partition_is_limited_to_chunk_plus_overlap(spark, tiny_tasks):
    def add_row_count(df, window):
        return df.withColumn("seen", F.count("*").over(window.rowsBetween(-1000, 1000)))

    bars_df = create_input_df(spark, "daily_bars", make_bar_rows("A", [1.0] * 200))
    ticker_groups = Groups.measure(bars_df, "ticker")
    counts_df = apply_series_window(
        bars_df,
        ticker_groups,
        ["date"],
        add_row_count,
        before=2,
        after=1,
        carried="close",
    )
    assert counts_df.selectExpr("count(*)", "max(seen)").first() == (200, 3 + 2 + 1 + 1)


def test_counts_all_exact_duplicates_in_oversized_group(spark, tmp_path, tiny_tasks):
    feed = [make_bar_delivery(1, "A", date_at(0), 5.0)] * 100 + [
        make_bar_delivery(2, "A", date_at(1), None)
    ] * 50
    data_dir = write_tables(tmp_path, bar_feed=feed)
    expected = run_reference_sql(data_dir, "price_quality_report")
    assert_same_rows(JOBS["price_quality_report"](spark, data_dir), expected)


def test_only_groups_larger_than_average_partition_are_chunked(spark):
    df = spark.range(2_400_000).selectExpr(
        "id div 150000 AS even", "least(id, 1600000) AS hot"
    )
    assert Groups.measure(df, "even").fit
    assert not Groups.measure(df, "hot").fit
