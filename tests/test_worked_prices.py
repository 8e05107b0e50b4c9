"""Test price and market reports against hand-calculated results on small synthetic datasets."""

import datetime as dt
import math

from fundloom.operators.as_known import features_on_arrival, visible_versions
from tests.support import (
    approx_rows,
    make_bar_rows,
    date_at,
    make_bar_delivery,
    timestamp_at,
    to_sorted_tuples,
    values,
)

NAN = math.nan
LOG_2 = math.log(2)

# The second date has no values. The fourth has no volume return because the previous volume is zero.
PRICE_CSV = (
    "Price,Open,High,Low,Close,Volume\nTicker,A,A,A,A,A\n2024-01-01,1,1,1,10,5\n2024-01-02,,,,,\n"
    "2024-01-03,,1,1,20,0\n2024-01-04,1,1,1,80,5\n2024-01-05,3,1,1,40,10\n"
)
PRICE_FILES = [
    (1, "sound.csv", PRICE_CSV),
    (2, "repeated.csv", PRICE_CSV + "2024-01-05,1,1,1,1,1"),
]


def make_bars_on_days(ticker, prices_by_day):
    return [
        make_bar_rows(ticker, [price])[0] | {"date": date_at(day)}
        for day, price in prices_by_day.items()
    ]


def test_complete_dates_require_a_return_for_every_series(run):
    assert to_sorted_tuples(run("complete_date_returns", price_files=PRICE_FILES)) == [
        (1, "A", date_at(2), 0, 0, 0, 1, 1, -1),
        (1, "A", date_at(4), 2, 0, 0, -0.5, -0.5, 1),
    ]


def test_cumulative_growth_excludes_dropped_dates_and_stays_at_zero(run):
    growth_df = run("cumulative_growth", price_files=PRICE_FILES)
    actual = to_sorted_tuples(growth_df, "date", "close_growth", "volume_growth")
    assert actual == [(date_at(2), 2, 0), (date_at(4), 1, 0)]


def test_revision_history_versions_reverted_values_and_skips_duplicates(run):
    closes = [(0, 9.0), (0, 1.0), (1, 1.0), (2, NAN), (3, None), (4, 1.0)]
    feed = [
        make_bar_delivery(bar_id, "A", date_at(0), close, hour)
        for bar_id, (hour, close) in enumerate(closes)
    ]
    versions_df = run("bar_revision_history", bar_feed=feed * 2)
    assert to_sorted_tuples(
        versions_df, "version", "close", "valid_from", "valid_to"
    ) == [
        (1, 1.0, timestamp_at(0), timestamp_at(2)),
        (2, None, timestamp_at(2), timestamp_at(4)),
        (3, 1.0, timestamp_at(4), None),
    ]


def test_forward_fill_propagates_zero_by_row_and_never_backfills(run):
    bars = make_bars_on_days(
        "A", {0: None, 1: 0.0, 5: NAN, 9: math.inf}
    ) + make_bars_on_days("B", {9: None})
    assert to_sorted_tuples(run("forward_fill", daily_bars=bars)) == [
        ("A", date_at(0), None, None, None),
        ("A", date_at(1), 0, date_at(1), 0),
        ("A", date_at(5), 0, date_at(1), 1),
        ("A", date_at(9), 0, date_at(1), 2),
        ("B", date_at(9), None, None, None),
    ]


def test_momentum_forward_fills_missing_start_and_end_prices(run):
    bars = make_bar_rows("A", [None, 10.0, None, 0.0, 8.0, 12.0, 15.0, None, 1.0, 2.0])
    changes = [
        change
        for _, change in to_sorted_tuples(
            run("momentum", daily_bars=bars), "date", "mom_5"
        )
    ]
    assert changes == [*[None] * 6, 0.5, 0.5, None, -0.75]


def test_preview_head_and_tail_overlap_for_short_panel(run):
    preview_df = run(
        "panel_preview",
        daily_bars=make_bar_rows("a", [NAN]) + make_bar_rows("B", [1.0] * 5),
    )
    assert to_sorted_tuples(
        preview_df, "side", "row_pos", "ticker", "adj_close", "total_rows"
    ) == [
        *(("head", row_pos, "B", 1, 6) for row_pos in range(1, 6)),
        *(("tail", row_pos, "B", 1, 6) for row_pos in range(2, 6)),
        ("tail", 6, "a", None, 6),
    ]


def test_missing_sessions_count_only_days_other_tickers_traded(run):
    other_bars = make_bars_on_days("B", dict.fromkeys([0, 1, 2, 7, 8, 9], 1.0))
    bars = other_bars + make_bars_on_days("A", {1: 1.0, 2: None, 4: None, 8: 1.0})
    assert to_sorted_tuples(run("missing_sessions", daily_bars=bars)) == [
        ("A", date_at(1), date_at(8), 2, 7)
    ]


def test_suspect_bars_allow_doubling_and_flag_fifth_equal_price_as_frozen(run):
    bars = make_bar_rows("A", [1.0, 2.0, 0.0, *[4.5] * 5])
    bars[0]["open"] = 1.5
    assert to_sorted_tuples(run("suspect_bars", daily_bars=bars), "date", "reason") == [
        (date_at(0), "out_of_range"),
        (date_at(2), "non_positive"),
        (date_at(3), "jump"),
        (date_at(7), "frozen"),
    ]


def test_monthly_return_is_null_after_missing_month(run):
    bars = make_bars_on_days("A", {0: None, 1: 8.0, 2: 4.0, 30: NAN, 31: 6.0, 91: 9.0})
    assert to_sorted_tuples(run("monthly_bars", daily_bars=bars)) == [
        ("A", dt.date(2024, 1, 1), 8, 8, 4, 4, 4, 4, 2, None),
        ("A", dt.date(2024, 2, 1), 6, 6, 6, 6, 6, 1, 1, 0.5),
        ("A", dt.date(2024, 4, 1), 9, 9, 9, 9, 9, 1, 1, None),
    ]


def test_null_price_interrupts_trend_for_fifty_rows(run):
    prices = [None if i == 53 else i + 1.0 for i in range(105)]
    assert to_sorted_tuples(
        run("trend_spells", daily_bars=make_bar_rows("A", prices))
    ) == approx_rows(
        ("A", "trend_20_50_up", date_at(49), date_at(52), 4, 53 / 50 - 1, False),
        ("A", "trend_20_50_up", date_at(103), date_at(104), 2, 105 / 104 - 1, True),
    )


def test_warm_up_rows_count_as_no_breakout(run):
    outcomes_df = run(
        "signal_outcomes", daily_bars=make_bar_rows("A", [1.0] * 20 + [3.0] * 5)
    )
    breakouts_df = outcomes_df.filter("flag = 'breakout_20d_high'").drop(
        "ticker", "flag"
    )
    assert to_sorted_tuples(breakouts_df) == approx_rows(
        (0, 19, 0, 8 / 19, 4 / 19), (1, 1, 2, 2, 1)
    )


def test_momentum_quintiles_break_ties_by_ticker_and_can_be_empty(run):
    final_prices = {"a": [2.0, *[3.0] * 5], "B": [2.0], "C": [0.5] * 6}
    bars = [
        bar
        for ticker, prices in final_prices.items()
        for bar in make_bar_rows(ticker, [1.0] * 60 + prices)
    ]
    assert to_sorted_tuples(run("momentum_quintile_returns", daily_bars=bars))[:3] == [
        (date_at(60), 1, 1, -0.5, 0),
        (date_at(60), 2, 1, 1, None),
        (date_at(60), 4, 1, 1, 0.5),
    ]


def test_rank_correlation_uses_average_rank_for_ties(run):
    prices_by_ticker = {"A": (2.0, 2.0), "B": (2.0, 4.0), "C": (3.0, 9.0)}
    bars = [
        bar
        for ticker, (current_price, future_price) in prices_by_ticker.items()
        for bar in make_bar_rows(
            ticker, [1.0] * 5 + [current_price] * 5 + [future_price]
        )
    ]
    correlations = to_sorted_tuples(run("feature_rank_correlation", daily_bars=bars))
    assert correlations == approx_rows((date_at(5), "mom_5", 3, math.sqrt(3) / 2))


def test_market_breadth_excludes_null_prices_and_accumulates_net_advances(run):
    bars = make_bar_rows("A", [1.0, 2.0, 2.0, 1.0]) + make_bar_rows(
        "B", [5.0, None, 4.0, 3.0]
    )
    breadth_df = run("market_breadth", daily_bars=bars).drop(
        "n_trending", "n_breakouts", "n_breakdowns"
    )
    assert to_sorted_tuples(breadth_df) == [
        (date_at(0), 2, 0, 0, 6, 0),
        (date_at(1), 1, 1, 0, 2, 1),
        (date_at(2), 2, 0, 1, 6, 0),
        (date_at(3), 2, 0, 2, 4, -2),
    ]


def test_first_return_uses_prior_year_close_but_drawdown_resets_yearly(run):
    bars = make_bars_on_days("A", {-1: 8.0, 0: 2.0, 1: 1.0, 2: 8.0})
    assert to_sorted_tuples(run("risk_summary", daily_bars=bars)) == approx_rows(
        ("A", 2023, 0, 0, 0, None, None, None),
        ("A", 2024, 3, 3, -0.5, LOG_2 * math.sqrt(7 * 252), -2 * LOG_2, -2 * LOG_2),
    )


def test_drawdown_recovers_when_price_equals_peak(run):
    bars = make_bar_rows("A", [4.0, 4.0, 2.0, 0.0, 2.0, 4.0, 3.0])
    assert to_sorted_tuples(run("drawdown_episodes", daily_bars=bars)) == [
        ("A", date_at(1), date_at(2), date_at(5), -0.5, 2),
        ("A", date_at(5), date_at(6), None, -0.25, 1),
    ]


def test_beta_requires_twenty_return_pairs_and_is_zero_for_constant_price(run):
    exponents = {"ZORVA": 1, "SHORT": -2, "FLAT": 0}
    bars = [
        bar
        for ticker, exponent in exponents.items()
        for bar in make_bar_rows(ticker, [(1.0 + i % 3) ** exponent for i in range(21)])
    ]
    betas_df = run("rolling_beta", daily_bars=bars).filter("beta IS NOT NULL")
    assert to_sorted_tuples(betas_df) == approx_rows(
        ("FLAT", date_at(20), 20, 0.0, None),
        ("SHORT", date_at(20), 20, -2.0, -1.0),
        ("ZORVA", date_at(20), 20, 1.0, 1.0),
    )


def test_point_in_time_features_ignore_later_corrections_and_late_arriving_bars(run):
    feed = [
        make_bar_delivery(1, "A", date_at(2), 12.0, fetched=50),
        make_bar_delivery(2, "A", date_at(1), 11.0, fetched=60),
        make_bar_delivery(3, "A", date_at(0), 5.0, fetched=60),
        make_bar_delivery(4, "A", date_at(2), 24.0, fetched=70),
        make_bar_delivery(5, "A", date_at(3), 6.0, fetched=80),
    ]
    features_df = run(
        "point_in_time_features",
        daily_bars=make_bar_rows("A", [10.0]),
        bar_feed=feed * 2,
    )
    assert to_sorted_tuples(
        features_df, "date", "known_at", "n_bars", "adj_close", "ret_1d", "n_revised"
    ) == approx_rows(
        (date_at(0), timestamp_at(60), 1, 5, None, 0),
        (date_at(1), timestamp_at(60), 2, 11, 1.2, 0),
        (date_at(2), timestamp_at(50), 2, 12, 0.2, 3),
        (date_at(3), timestamp_at(80), 4, 6, -0.75, 0),
    )


def test_point_in_time_counts_and_forward_fill_use_history_before_longest_window(run):
    bars = make_bar_rows("A", [1.0, 4.0] + [None] * 300) + make_bar_rows(
        "B", [1.0] * 300
    )
    bars += [
        {"ticker": "B", "date": None, "adj_close": 9.0},
        {"ticker": None, "date": date_at(0)},
    ]
    feed = [
        make_bar_delivery(1, "A", date_at(302), 8.0),
        make_bar_delivery(2, "A", date_at(1), 2.0, fetched=1),
        make_bar_delivery(3, "B", date_at(600), 201.0),
        make_bar_delivery(4, None, date_at(0), 1.0),
        *(
            make_bar_delivery(day, "B", date_at(day), 7.0, fetched=1)
            for day in range(250, 600)
        ),
    ]
    features_df = run("point_in_time_features", daily_bars=bars, bar_feed=feed * 2)
    first_fetch_df = features_df.filter(features_df.known_at == timestamp_at(0))
    assert to_sorted_tuples(
        first_fetch_df, "ticker", "n_bars", "ret_1d", "mom_20", "sma_200", "n_revised"
    ) == [
        ("A", 303, 1, 1, None, 1),
        ("B", 301, 200, 200, 2, 351),
    ]
    assert run("point_in_time_features", daily_bars=bars).isEmpty()


def test_daily_full_history_reloads_deduplicate_unchanged_bars(spark):
    num_days = 1000
    feed_df = (
        spark.range(num_days)
        .selectExpr("id AS run", "explode(sequence(0, id)) AS bar")
        .selectExpr(
            "'A' AS ticker",
            "date_add(DATE '2024-01-01', int(bar)) AS date",
            "double(IF(bar = 3 AND run >= 700, 1, 100 + bar)) AS adj_close",
            "timestamp_seconds(run * 86400) AS fetched_at",
            f"run * {num_days} + bar AS bar_id",
        )
    )
    assert visible_versions(feed_df.limit(0), feed_df).count() == num_days + 1
    revision_counts = values(
        features_on_arrival(feed_df.limit(0), feed_df), "n_revised", "date"
    )
    assert revision_counts == [0] * 3 + [1] * 697 + [0] * 300


def test_adjustment_factor_changes_are_classified_across_price_gaps(run):
    closes = [
        (100.0, 40.0),
        (80.0, 40.0),
        (0.0, 40.0),
        (40.0, NAN),
        (50.0, 27.5),
        (50.0, 27.5275),
    ]
    closes += [(50.0, 27.0), (100.0, 27.0)]
    bars = [
        {
            "ticker": "A",
            "date": date_at(day),
            "open": 10.0,
            "close": close,
            "adj_close": adj_close,
        }
        for day, (close, adj_close) in enumerate(closes)
    ]
    result_df = run("adjust_price_history", daily_bars=bars)
    assert to_sorted_tuples(
        result_df, "date", "open", "close", "ratio", "action", "payout"
    ) == approx_rows(
        (date_at(0), 4, 40, None, None, None),
        (date_at(1), 5, 40, 1.25, "split", None),
        (date_at(2), None, 40, None, None, None),
        (date_at(3), None, None, None, None, None),
        (date_at(4), 5.5, 27.5, 1.1, "payout", 80 / 11),
        (date_at(5), 5.5055, 27.5275, 1.001, None, None),
        (date_at(6), 5.4, 27, 27 / 27.5275, "unexplained", None),
        (date_at(7), 2.7, 27, 0.5, "reverse_split", None),
    )


def test_trend_tuning_uses_past_data_and_breaks_ties_by_shortest_window(run):
    # The price doubles on days 230 and 265, and halves on day 280. October begins on day 274.
    prices = [1.0] * 230 + [2.0] * 35 + [4.0] * 15 + [2.0] * 5
    bars = make_bar_rows("A", prices) + make_bar_rows("B", [0.1] * 280)
    october = dt.date(2024, 10, 1)
    assert to_sorted_tuples(run("tune_trend_windows", daily_bars=bars)) == approx_rows(
        ("A", october, 10, 40, 74, LOG_2, -LOG_2, -LOG_2, -LOG_2),
        ("B", october, 10, 20, 74, 0, 0, 0, 0),
    )


def test_backtest_charges_turnover_costs_and_uses_zero_return_for_missing_bars(run):
    bars = make_bar_rows("A", [1.0, 2.0, 1.0]) + make_bars_on_days(
        "B", {0: 1.0, 2: 9.0}
    )
    result_df = run("backtest_signal_portfolios", daily_bars=bars)
    assert to_sorted_tuples(
        result_df.filter("strategy = 'all'").drop("strategy")
    ) == approx_rows(
        (date_at(0), 2, 0, 1, -0.0005, 0.9995, -0.0005),
        (date_at(1), 1, 0.5, 1, 0.4995, 0.9995 * 1.4995, 0),
        (date_at(2), 2, -0.5, 1, -0.5005, 0.9995 * 1.4995 * 0.4995, -0.5005),
    )
    assert (
        to_sorted_tuples(result_df.filter("strategy != 'all'"), "n_held", "equity")
        == [(0, 1)] * 6
    )
