"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from fundloom.catalog import JOBS
from fundloom.operators.features import build_feature_table
from fundloom.operators.keys import lookup_join
from fundloom.operators.quality import check_deliveries
from fundloom.plans.inputs import InputTables
from fundloom.sources.keyed_table import AppendOnlyTable
from fundloom.sources.outputs import OutputStore
from fundloom.sources.responses import parse_responses, unusable_responses
from fundloom.sources.tables import repartition_small_scan
from fundloom.sources.wide_csv import validate_files, to_long
from tests.support import (
    make_bar_rows,
    timestamp_at,
    physical_plan,
    count_scanned_rows,
    write_tables,
)

REPORT_JOBS = [
    name for name, job in JOBS.items() if job.__module__.endswith("_reports")
]


@pytest.fixture
def inputs(spark, sample_dir):
    return InputTables(spark, sample_dir)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_avoids_cross_joins_row_udfs_and_oversized_codegen_methods(
    spark, sample_dir, settings, name
):
    report_df = JOBS[name](spark, sample_dir)
    with settings({"spark.sql.adaptive.enabled": "false"}):
        plan = physical_plan(report_df)
        generated_code = physical_plan(report_df, "codegen")
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_price_features_use_one_shuffle_and_one_sort(inputs):
    plan = physical_plan(build_feature_table(inputs.table("daily_bars")))
    assert (count_shuffles(plan), plan.count("Sort ["), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_tuning_sorts_bars_once_without_exploding_rules(spark, tmp_path):
    data_dir = write_tables(tmp_path, daily_bars=make_bar_rows("A", [1.0] * 300))
    plan = physical_plan(JOBS["tune_trend_windows"](spark, data_dir))
    assert (count_shuffles(plan), plan.count("Sort ["), plan.count("Generate")) == (
        1,
        1,
        0,
    )


def test_point_in_time_features_sum_each_window_once_from_recent_versions(
    spark, empty_dir, settings
):
    with settings({"spark.sql.debug.maxToStringFields": "1000"}):
        plan = physical_plan(JOBS["point_in_time_features"](spark, empty_dir))
    assert (
        plan.count("aggregate(slice(prices"),
        plan.count("filter(slice(versions"),
    ) == (2, 1)


def test_single_feature_job_prunes_unused_columns(spark, sample_dir):
    plan = physical_plan(JOBS["momentum"](spark, sample_dir), "formatted")
    assert "ReadSchema: struct<date:date,ticker:string,adj_close:double>" in plan


def test_ticker_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = physical_plan(
        JOBS["ticker_series"](spark, sample_dir, ticker="ABC"), "formatted"
    )
    assert "EqualTo(ticker,ABC)" in plan


def test_panel_scores_once_and_shuffles_bars_once(inputs):
    plan = physical_plan(inputs.panel())
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("Join"),
        count_shuffles(plan),
    ) == (1, 0, 3)


def test_filter_on_scores_does_not_reevaluate_model_udf(inputs):
    plan = physical_plan(inputs.scored_articles().filter(F.col("finbert_label") > 0))
    assert plan.count("ArrowEvalPython") == 1


def test_files_and_responses_are_parsed_once(inputs):
    files_plan = physical_plan(to_long(validate_files(inputs.table("price_files"))))
    responses_plan = physical_plan(
        unusable_responses(parse_responses(inputs.table("news_responses")))
    )
    assert (files_plan.count("split(content"), count_shuffles(files_plan)) == (1, 0)
    assert responses_plan.count("StructField(articles,VariantType") == 1


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(
    spark, settings
):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with settings(skew_join_conf):
        skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
            "id", "least(id, 100) AS key"
        )
        totals_df = (
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .sum()
        )
        totals_df.collect()
        assert "skew=true" in physical_plan(totals_df)


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(10, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df, "id") is df


def test_append_only_lookup_is_pruned_to_batch_date_range(spark):
    def create_days_df(start, end):
        return spark.range(start, end).selectExpr("date_from_unix_date(int(id)) AS day")

    table = AppendOnlyTable(OutputStore(spark)["ledger"], ["day"])
    table.add(create_days_df(0, 10))
    plan = physical_plan(table.unseen(create_days_df(8, 12)), "formatted")
    assert "GreaterThanOrEqual(_cluster_day,8)" in plan
    assert "LessThanOrEqual(_cluster_day,11)" in plan


def test_delivery_checks_share_one_scan_and_one_window_shuffle(inputs):
    plan = physical_plan(check_deliveries(inputs.table("bar_feed")))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 2)


def test_collect_universe_news_scans_responses_once(spark, tmp_path):
    # These mock responses match no search phrase, which keeps every other table small.
    responses = [
        (n, "other", timestamp_at(0), '{"status": "ok", "articles": [{}]}')
        for n in range(1000)
    ]
    data_dir = write_tables(tmp_path, news_responses=responses, fund_universe=[("A",)])
    assert (
        1000
        <= count_scanned_rows(
            spark, lambda: JOBS["collect_universe_news"](spark, data_dir)
        )
        < 1100
    )


def test_build_processed_prices_scans_files_once(spark, tmp_path):
    header = "Price,Open,High,Low,Close,Volume\nTicker,A,A,A,A,A"
    data_dir = write_tables(
        tmp_path, price_files=[(n, "a.csv", header) for n in range(1000)]
    )
    assert (
        count_scanned_rows(
            spark, lambda: JOBS["build_processed_prices"](spark, data_dir)
        )
        == 1000
    )
