"""Data quality checks for prices."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from fundloom.operators.bars import clean_bars, has_bar_key
from fundloom.operators.large_groups import Groups, apply_series_window
from fundloom.operators.returns import (
    LABEL_HORIZON_ROWS,
    VOLATILITY_WINDOW_ROWS,
    with_returns,
)
from fundloom.operators.rolling import global_date_window, forward_fill, ticker_window
from fundloom.sources.files import materialize
from fundloom.sources.schemas import BAR_KEY, PROCESSED_COLUMNS

MAX_GAP_DAYS = 5
JUMP_FACTOR = 2
STALE_PRICE_ROWS = 5


def find_duplicate_keys(bars: DataFrame) -> DataFrame:
    """Return duplicate (ticker, date) keys, with the number of extra rows as ``surplus``."""
    return (
        bars.groupBy(*BAR_KEY)
        .agg((F.count("*") - 1).alias("surplus"))
        .filter("surplus > 0")
    )


def check_prices(prices: DataFrame) -> DataFrame:
    """Return warnings for null values and long calendar gaps in a table with one row per bar."""
    return _run_checks(_with_gap_days(prices, ticker_window()))


def check_deliveries(feed: DataFrame) -> DataFrame:
    """Check the raw feed, returning an error for duplicate keys plus the ``check_prices`` warnings.

    The return columns are checked too. The vendor can send any number of duplicates, so a ticker's
    partition is not bounded by the number of calendar days here.
    """
    bars = clean_bars(feed.filter(has_bar_key()))
    ticker_groups = Groups.measure(bars, "ticker")
    if not ticker_groups.fit:
        # Materialize a unique row ID so that even exact duplicates can be split across partitions.
        bars = materialize(
            bars.withColumn("copy", F.monotonically_increasing_id()), "deliveries"
        )
    processed = apply_series_window(
        bars,
        ticker_groups,
        ["date", "fetched_at", "bar_id"],
        lambda df, series: with_returns(_with_gap_days(df, series), series),
        before=VOLATILITY_WINDOW_ROWS,
        after=LABEL_HORIZON_ROWS,
        carried="adj_close",
    )
    return _run_checks(processed)


def find_price_gaps(bars: DataFrame) -> DataFrame:
    """Return gaps in each ticker's prices, in sessions (dates on which any ticker has a price)."""
    priced_bars = bars.filter(F.col("adj_close").isNotNull()).select(*BAR_KEY)
    dates = priced_bars.select("date").distinct()
    sessions = dates.withColumn(
        "session", F.row_number().over(global_date_window()).cast("bigint")
    )
    series = ticker_window()
    return (
        priced_bars.join(F.broadcast(sessions), "date")
        .select(
            "ticker",
            F.lag("date").over(series).alias("last_priced"),
            F.col("date").alias("next_priced"),
            (F.col("session") - F.lag("session").over(series) - 1).alias("n_sessions"),
        )
        .filter("n_sessions > 0")
        .withColumn(
            "calendar_days", F.datediff("next_priced", "last_priced").cast("bigint")
        )
    )


def find_implausible_bars(bars: DataFrame) -> DataFrame:
    """Return a row per bar and failed rule: ``non_positive``, ``out_of_range``, ``jump``, ``frozen``."""
    series = ticker_window()
    stale_window = series.rowsBetween(1 - STALE_PRICE_ROWS, 0)
    close = F.expr("IF(close > 0, close, NULL)")
    prev_close = F.lag(forward_fill(close, series)).over(series)
    rules = {
        "non_positive": F.expr("least(open, high, low, close, adj_close) <= 0"),
        "out_of_range": F.expr(
            "greatest(low, open, close) > high OR least(open, close) < low"
        ),
        "jump": (close > JUMP_FACTOR * prev_close) | (prev_close > JUMP_FACTOR * close),
        "frozen": (F.count("adj_close").over(stale_window) == STALE_PRICE_ROWS)
        & (
            F.min("adj_close").over(stale_window)
            == F.max("adj_close").over(stale_window)
        ),
    }
    return (
        bars.withColumns(rules)
        .unpivot([*BAR_KEY, "close", "adj_close"], list(rules), "reason", "applies")
        .filter("applies")
        .select(*BAR_KEY, "reason", "close", "adj_close")
    )


def _with_gap_days(bars: DataFrame, series: WindowSpec) -> DataFrame:
    return bars.withColumn("gap", F.datediff("date", F.lag("date").over(series)))


def _run_checks(prices: DataFrame) -> DataFrame:
    """Run all checks in one pass and return ``check_name, subject, amount, severity``."""
    longest_gap = F.when(F.max("gap") > MAX_GAP_DAYS, F.max("gap"))
    checks = [
        ("duplicate_keys", F.lit("all"), F.count_if(F.col("gap") == 0)),
        ("calendar_gap", F.col("ticker"), longest_gap.cast("bigint")),
        *(
            ("null_count", F.lit(name), F.count_if(F.isnull(name)))
            for name in PROCESSED_COLUMNS
        ),
    ]
    check_structs = (
        F.struct(
            F.lit(check).alias("check_name"),
            subject.alias("subject"),
            amount.alias("amount"),
        )
        for check, subject, amount in checks
    )
    return (
        prices.groupBy("ticker")
        .agg(F.array(*check_structs).alias("checks"))
        .select(F.inline("checks"))
        .filter("amount > 0")
        .groupBy("check_name", "subject")
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "severity", F.expr("IF(check_name = 'duplicate_keys', 'error', 'warning')")
        )
    )
