"""Compute daily trade signals from features and news, and convert them to target weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.numbers import clamp, ratio


def compute_trade_signals(
    features: DataFrame, technical_weight: float = 0.6, target_volatility: float = 0.15
) -> DataFrame:
    """Compute three signals and a combined ``score`` for bars with a positive price and volatility.

    ``features`` must have the columns added by ``with_point_in_time_news``. Only data available at
    the close is used.

    - ``technical_signal``, -1 to 1: the mean of the two trend indicators, momentum and the price
      channel breakout. An indicator still in its warm-up period counts as 0.
    - ``sentiment_signal``, -1 to 1: recent sentiment, shrunk towards 0 when there are few articles.
    - ``risk_signal``, 0 to 1: the exposure that meets the volatility target, scaled down linearly
      with the current drawdown and reaching 0 at a 50% drawdown.
    """
    indicators = (
        "signum(round(try_divide(sma_20, sma_50) - 1, 12))",
        "signum(round(try_divide(sma_50, sma_200) - 1, 12))",
        "signum(mom_20)",
        "breakout_20d_high - breakdown_20d_low",
    )
    indicator_mean = sum(
        F.expr(f"coalesce({indicator}, 0)") for indicator in indicators
    ) / len(indicators)
    exposure = F.least(ratio(F.lit(target_volatility), "vol_20d"), F.lit(1.0))
    signals = features.filter("adj_close > 0 AND vol_20d > 0").select(
        "ticker",
        "date",
        indicator_mean.alias("technical_signal"),
        F.expr("coalesce(net_72h, 0) * n_72h / (n_72h + 2) AS sentiment_signal"),
        (exposure * clamp(1 + 2 * F.col("dd_60d"), 0.0, 1.0)).alias("risk_signal"),
    )
    technical = F.col("technical_signal")
    sentiment = F.col("sentiment_signal")
    blended_signal = technical_weight * technical + (1 - technical_weight) * sentiment
    return signals.withColumn("score", blended_signal * F.col("risk_signal"))


def with_target_weights(signals: DataFrame) -> DataFrame:
    """Convert each date's positive scores into long-only weights that sum to at most 1."""
    long_score = F.greatest("score", F.lit(0.0))
    daily_totals = signals.groupBy("date").agg(
        F.greatest(F.sum(long_score), F.lit(1.0)).alias("_total")
    )
    weight = (long_score / F.col("_total")).alias("target_weight")
    return signals.join(F.broadcast(daily_totals), "date").select(
        *signals.columns, weight
    )
