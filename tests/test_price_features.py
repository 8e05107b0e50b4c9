"""Validate returns and features against hand-computed values, pandas and invariants."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from fundloom.errors import MissingColumnsError
from fundloom.operators import explore, features, quality, returns
from fundloom.operators.bars import clean_bars, drop_empty_dates
from fundloom.operators.rolling import FeatureSet, RollingStat, with_features
from fundloom.plans.price_reports import exponential_indicators
from fundloom.sources.schemas import BAR_COLUMNS
from fundloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    date_at,
    create_input_df,
    run_sql,
    to_sorted_tuples,
    values,
)


@pytest.fixture
def features_of(spark):
    def compute_features(prices, volumes=None):
        bars_df = create_input_df(
            spark, "daily_bars", make_bar_rows("A", prices, volumes)
        )
        return (
            features.build_feature_table(bars_df).orderBy("date").toArrow().to_pydict()
        )

    return compute_features


def test_rolling_features_are_null_during_warmup(features_of):
    rising_series = [float(n) for n in range(1, 22)]
    result = features_of(rising_series, rising_series)
    assert result["sma_10"][:10] == [None] * 9 + [5.5]
    assert result["dd_60d"] == [None] * 19 + [0, 0]
    assert [value is not None for value in result["vol_20d"]] == [False] * 20 + [True]
    assert result["vol_ma_20"][:5] == [None] * 4 + [3]
    assert result["vol_z_20"][4] == approx(1.264911)
    assert result["breakout_20d_high"] == [0] * 19 + [1, 1]
    assert result["trend_20_50_up"] == [0] * 21


@pytest.mark.parametrize("hole", [None, math.nan, math.inf])
def test_missing_price_is_forward_filled_for_simple_but_not_log_returns(
    features_of, hole
):
    result = features_of([100.0, 110.0, hole, 121.0])
    assert result["ret_1d"] == approx([None, 0.1, 0, 0.1])
    assert result["log_ret_1d"] == approx([None, math.log(1.1), None, None])


def test_forward_fill_can_be_disabled(spark):
    bars_df = create_input_df(
        spark, "daily_bars", make_bar_rows("A", [100.0, 110.0, None, 121.0])
    )
    result = returns.processed_prices(bars_df, fill=False)
    assert values(result, "ret_1d", "date") == approx([None, 0.1, None, None])


def test_constant_series_has_no_floating_point_drift(features_of):
    result = features_of([0.1] * 210, [0.1, None, 0.1] * 70)
    assert set(result["sma_50"] + result["sma_200"] + result["vol_ma_60"]) == {
        None,
        0.1,
    }
    assert set(result["trend_20_50_up"] + result["trend_50_200_up"]) == {0}
    assert set(result["vol_60d"]) == {None, 0}
    assert set(result["vol_z_20"] + result["vol_z_60"]) == {None}
    assert (
        result["breakout_20d_high"]
        == result["breakdown_20d_low"]
        == [0] * 19 + [1] * 191
    )


def test_extreme_values_never_produce_nan_or_infinity(features_of):
    extreme_values = [1.7e308, 1.7e308, 1e-308, 0.0, -1.7e308] * 14
    output_values = [
        value
        for column in features_of(extreme_values, extreme_values).values()
        for value in column
    ]
    assert all(
        math.isfinite(value) for value in output_values if isinstance(value, float)
    )


def test_labels_do_not_leak_across_tickers(spark):
    rows = make_bar_rows("A", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]) + make_bar_rows(
        "B", [10.0, 20.0, 30.0]
    )
    result = returns.processed_prices(create_input_df(spark, "daily_bars", rows))
    assert values(result, "ret_fwd_5d", "ticker", "date") == [5, 2.5] + [None] * 8


@pytest.mark.parametrize(
    ("rows", "min_values"), [(7, None), (10, 3), (30, None), (40, 2), (63, 20)]
)
def test_rolling_statistics_match_per_window_pandas_results(spark, rows, min_values):
    rng = np.random.default_rng(rows)
    # Prices fall by twelve orders of magnitude, so subtracting running sums would lose precision.
    prices = pd.Series(np.logspace(12, 0, 400) * rng.uniform(0.5, 1.5, 400))
    prices[[*rng.choice(400, 5), *range(200, 235)]] = np.nan
    reference_funcs = {
        "mean": np.nanmean,
        "min": np.nanmin,
        "max": np.nanmax,
        "stddev": pd.Series.std,
    }
    feature_set = FeatureSet(
        {
            f"_{name}": RollingStat(name, "adj_close", rows, min_values)
            for name in reference_funcs
        },
        {name: F.col(f"_{name}") for name in reference_funcs},
    )
    bars_df = clean_bars(
        create_input_df(spark, "daily_bars", make_bar_rows("A", prices.tolist()))
    )
    result = with_features(bars_df, feature_set).orderBy("date").toArrow()
    for name, func in reference_funcs.items():
        expected = prices.rolling(rows, min_periods=min_values).apply(func)
        np.testing.assert_allclose(result[name], expected, rtol=1e-12)


def test_features_do_not_depend_on_future_bars_or_other_tickers(spark, awkward_dir):
    bars_df = read_table(spark, awkward_dir, "daily_bars")
    subset_filter = (F.col("date") < date_at(330)) & (F.col("ticker") != "ZORVA")
    label_cols = ("ret_fwd_1d", "ret_fwd_5d")
    assert_same_rows(
        features.build_feature_table(bars_df.where(subset_filter).repartition(5)).drop(
            *label_cols
        ),
        features.build_feature_table(bars_df).where(subset_filter).drop(*label_cols),
    )


def test_vendor_columns_are_normalised_and_extras_pass_through(spark):
    columns = [
        "Note.1",
        "Date",
        "Ticker",
        "Open",
        "HIGH",
        "Low",
        "Close",
        "Volume",
        "Fair Value",
    ]
    raw_df = spark.sql("VALUES ('x', '2024-01-01', 7, 1, 2, '0.5', 1.5, 100L, 3)").toDF(
        *columns
    )
    bars_df = clean_bars(raw_df)
    assert bars_df.columns == [*BAR_COLUMNS, "note.1", "fair_value"]
    assert to_sorted_tuples(bars_df) == [
        (date_at(0), "7", 1.0, 2.0, 0.5, 1.5, 1.5, 100.0, "x", 3)
    ]
    assert features.build_feature_table(raw_df).columns[13:16] == [
        "note.1",
        "fair_value",
        "sma_10",
    ]


def test_error_lists_missing_columns(spark):
    bars_df = create_input_df(spark, "daily_bars", [])
    with pytest.raises(MissingColumnsError, match="low, volume"):
        clean_bars(bars_df.drop("volume", "low"))
    with pytest.raises(MissingColumnsError, match="log_ret_1d, ret_1d"):
        features.with_technical_features(bars_df)


def test_drops_date_only_if_all_tickers_are_null(spark):
    rows = make_bar_rows("A", [None, None], [None, None]) + make_bar_rows(
        "B", [None, None], [5.0, None]
    )
    filtered_df = drop_empty_dates(create_input_df(spark, "daily_bars", rows))
    assert to_sorted_tuples(filtered_df, "ticker", "date") == [
        ("A", date_at(0)),
        ("B", date_at(0)),
    ]


def test_quality_checks_report_duplicates_and_gaps_over_five_days(spark):
    days_by_ticker = {"A": [0, 5], "B": [0, 6, 7], "C": [3, 3, 3]}
    keys = [
        (date_at(n), ticker)
        for ticker in days_by_ticker
        for n in days_by_ticker[ticker]
    ]
    feed_df = create_input_df(
        spark, "bar_feed", [(bar_id, *key) for bar_id, key in enumerate(keys)]
    )
    assert to_sorted_tuples(
        quality.check_deliveries(feed_df).where("check_name != 'null_count'")
    ) == [
        ("calendar_gap", "B", 6, "warning"),
        ("duplicate_keys", "all", 2, "error"),
    ]


def test_histogram_includes_maximum_in_last_bin_and_pads_constant_range(spark):
    query = (
        "VALUES ('A', 0D), ('A', 0.5D), ('A', 1D), ('A', NULL), ('B', 2D), ('C', NULL)"
    )
    assert to_sorted_tuples(
        explore.histogram(spark.sql(query).toDF("ticker", "ret_1d"), bins=2)
    ) == [
        ("A", 0, 0.0, 0.5, 1),
        ("A", 1, 0.5, 1.0, 2),
        ("B", 0, 1.5, 2.0, 0),
        ("B", 1, 2.0, 2.5, 1),
    ]


def exponential_moving_average(series, alpha):
    averages = []
    for value in series:
        averages.append(
            averages[-1] + alpha * (value - averages[-1]) if averages else value
        )
    return np.array(averages)


def test_exponential_indicators_match_recursive_reference(spark, awkward_dir):
    valid_bars_query = (
        "FROM daily_bars WHERE adj_close > 0 AND isfinite(adj_close) ORDER BY date"
    )
    bars = run_sql(awkward_dir, valid_bars_query).to_pandas()
    result = exponential_indicators(spark, awkward_dir).orderBy("date").toArrow()
    assert result.num_rows == len(bars)
    assert result["ewma_vol"].null_count == bars["ticker"].nunique()
    for ticker, actual in result.to_pandas().groupby("ticker"):
        prices = bars["adj_close"][bars["ticker"] == ticker]
        fast_ema = exponential_moving_average(prices, 2 / 13)
        slow_ema = exponential_moving_average(prices, 2 / 27)
        ewma_vol = [
            np.nan,
            *np.sqrt(
                252 * exponential_moving_average(np.diff(np.log(prices)) ** 2, 0.06)
            ),
        ]
        expected = np.column_stack(
            [
                fast_ema,
                slow_ema,
                fast_ema - slow_ema,
                exponential_moving_average(fast_ema - slow_ema, 0.2),
                ewma_vol,
            ]
        )
        np.testing.assert_allclose(actual.iloc[:, 2:], expected, atol=1e-11)
        assert ticker != "FLAT" or (actual["macd"] == 0).all()
