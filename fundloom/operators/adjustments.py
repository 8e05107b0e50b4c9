"""Adjust price bars and infer splits and payouts from changes in the adjustment factor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numbers import finite_or_null, is_positive, ratio
from fundloom.operators.rolling import ticker_window
from fundloom.sources.schemas import BAR_KEY

# Thresholds on the ratio of consecutive factors: the first pair detects splits, and the second
# bounds rounding noise.
SPLIT, REVERSE_SPLIT = 1.2, 0.8
NOISE_ABOVE, NOISE_BELOW = 1.001, 0.999


def adjust_bars(bars: DataFrame) -> DataFrame:
    """Scale cleaned bars by their ``factor`` (adj_close / close) and infer the corporate ``action``.

    ``ratio`` is the factor divided by the previous non-null factor, however far back. ``payout`` is
    per unit, in unadjusted prices.
    """
    has_prices = is_positive("adj_close") & is_positive("close")
    factors = bars.withColumn("factor", F.when(has_prices, ratio("adj_close", "close")))
    factor_and_close = F.when(F.col("factor").isNotNull(), F.struct("factor", "close"))
    preceding_rows = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    changes = factors.withColumn(
        "before", F.last(factor_and_close, ignorenulls=True).over(preceding_rows)
    )
    changes = changes.withColumn("ratio", ratio("factor", "before.factor"))

    rounded_ratio = F.round("ratio", 9)
    action = (
        F.when(rounded_ratio >= SPLIT, "split")
        .when(rounded_ratio <= REVERSE_SPLIT, "reverse_split")
        .when(rounded_ratio > NOISE_ABOVE, "payout")
        .when(rounded_ratio < NOISE_BELOW, "unexplained")
    )
    return changes.withColumn("action", action).select(
        *BAR_KEY,
        *(
            finite_or_null(F.col(name) * F.col("factor")).alias(name)
            for name in ("open", "high", "low")
        ),
        F.col("adj_close").alias("close"),
        *("volume", "factor", "ratio", "action"),
        F.expr("IF(action = 'payout', before.close * (1 - 1 / ratio), NULL) AS payout"),
    )
