"""Risk metrics for processed prices. Each group holds at most one ticker's history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numbers import (
    annualise_volatility,
    clamp,
    ratio,
    relative_change,
)
from fundloom.operators.rolling import (
    FeatureSet,
    RollingStat,
    ticker_window,
    with_features,
)


def yearly_risk_metrics(prices: DataFrame, tail_denominator: int = 20) -> DataFrame:
    """Compute total return, maximum drawdown, volatility and tail risk per ticker and year.

    Only positive prices are used. The tail is the worst ``1 / tail_denominator`` of log returns,
    rounded up to a whole count. ``value_at_risk`` is its highest return and ``shortfall`` its mean.
    """
    year_window = Window.partitionBy("ticker", "year")
    running_peak = F.max("adj_close").over(year_window.orderBy("date"))
    return_rank = F.row_number().over(
        year_window.orderBy(F.asc_nulls_last("log_ret_1d"))
    )
    in_tail = (return_rank - 1) * tail_denominator < F.count("log_ret_1d").over(
        year_window
    )
    first_price = F.min_by("adj_close", "date")
    last_price = F.max_by("adj_close", "date")
    return (
        prices.filter("adj_close > 0")
        .withColumn("year", F.year("date"))
        .withColumn("fall", relative_change("adj_close", running_peak))
        .withColumn("tail", F.when(in_tail, F.col("log_ret_1d")))
        .groupBy("ticker", "year")
        .agg(
            F.count("log_ret_1d").alias("n_returns"),
            relative_change(last_price, first_price).alias("total_return"),
            F.min("fall").alias("max_drawdown"),
            annualise_volatility(F.stddev_samp("log_ret_1d")).alias("volatility"),
            F.max("tail").alias("value_at_risk"),
            F.avg("tail").alias("shortfall"),
        )
    )


def find_drawdown_periods(bars: DataFrame) -> DataFrame:
    """Return each run of positive prices below the running peak, with trough and recovery dates."""
    series = ticker_window()
    expanding = series.rowsBetween(Window.unboundedPreceding, 0)
    return (
        bars.filter("adj_close > 0")
        .withColumns(
            {
                "peak": F.max("adj_close").over(expanding),
                "next": F.lead("date").over(series),
            }
        )
        .withColumn(
            "peak_date",
            F.max(F.expr("IF(adj_close = peak, date, NULL)")).over(expanding),
        )
        .filter("adj_close < peak")
        .groupBy("ticker", "peak_date")
        .agg(
            F.min_by("date", F.struct("adj_close", "date")).alias("trough_date"),
            F.max_by("next", "date").alias("recovery_date"),
            relative_change(F.min("adj_close"), F.max("peak")).alias("depth"),
            F.count("*").alias("n_rows"),
        )
    )


def beta_to_benchmark(
    prices: DataFrame, benchmark: str, window_rows: int = 60, min_pairs: int = 20
) -> DataFrame:
    """Compute the rolling beta and correlation of each ticker's log returns to the benchmark's.

    The benchmark has one row per date, so it is broadcast and the bars keep their partitioning.
    """
    market_returns = prices.filter(F.col("ticker") == benchmark).selectExpr(
        "date", "log_ret_1d AS market"
    )
    pairs = prices.join(F.broadcast(market_returns), "date", "left").selectExpr(
        "ticker",
        "date",
        "nvl2(log_ret_1d, market, NULL) AS x",
        "nvl2(market, log_ret_1d, NULL) AS y",
    )
    moments = {
        "n": RollingStat("count", "x", window_rows),
        "xx": RollingStat("covariance", "x", window_rows, min_pairs, other="x"),
        "xy": RollingStat("covariance", "x", window_rows, min_pairs, other="y"),
        "yy": RollingStat("covariance", "y", window_rows, min_pairs, other="y"),
    }
    metrics = {
        "n_pairs": F.col("n"),
        "beta": ratio("xy", "xx"),
        "correlation": clamp(F.expr("try_divide(xy, sqrt(xx * yy))"), -1.0, 1.0),
    }
    return with_features(pairs, FeatureSet(moments, metrics)).drop("x", "y")
