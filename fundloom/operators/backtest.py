"""Backtests of equal-weight, daily rebalanced portfolios.

With equal weights, each session needs only three aggregates: the number of holdings, the number
carried over from the previous session, and the summed return of the previous holdings. Fund rows
are therefore reduced by partial aggregation, and only one row per strategy and session is sorted.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numbers import is_positive, relative_change
from fundloom.operators.rolling import global_date_window, ticker_window

TRANSACTION_COST = 0.0005


def equal_weight_returns(
    bars: DataFrame,
    dates: DataFrame,
    strategies: Mapping[str, Column],
    cost: float = TRANSACTION_COST,
) -> DataFrame:
    """Compute holdings, gross and net returns, turnover and equity per strategy and session.

    A strategy is a predicate on a bar, and selects only bars with a positive price. ``dates`` holds
    the dates of ``bars``. A holding without a price in the next session has zero return, and
    ``cost`` is charged on every change in weight.
    """
    calendar = dates.distinct().withColumn(
        "_session_before", F.lag("date").over(global_date_window())
    )
    price = F.when(is_positive("adj_close"), F.col("adj_close"))
    held_flags = F.array(
        *((price.isNotNull() & rule).eqNullSafe(True) for rule in strategies.values())
    )
    positions = bars.select(
        "ticker", "date", price.alias("price"), held_flags.alias("picks")
    )

    def lag_one_session(name: str) -> Column:
        is_consecutive = F.lag("date").over(ticker_window()) == F.col("_session_before")
        return F.when(is_consecutive, F.lag(name).over(ticker_window()))

    fund_returns = positions.join(F.broadcast(calendar), "date").withColumns(
        {
            "earlier_picks": lag_one_session("picks"),
            "change": relative_change("price", lag_one_session("price")),
        }
    )
    is_held, was_held = (
        F.get(name, F.col("number")) for name in ("picks", "earlier_picks")
    )
    sessions = (
        fund_returns.select(
            "*", F.posexplode(F.lit(list(strategies))).alias("number", "strategy")
        )
        .groupBy("strategy", "date")
        .agg(
            F.count_if(is_held).alias("n_held"),
            F.count_if(is_held & was_held).alias("n_kept"),
            F.coalesce(F.sum(F.when(was_held, F.col("change"))), F.lit(0.0)).alias(
                "gains"
            ),
        )
    )
    return _compound_returns(sessions, cost)


def _compound_returns(sessions: DataFrame, cost: float) -> DataFrame:
    window = Window.partitionBy("strategy").orderBy("date")
    n_held = F.col("n_held")
    n_prev = F.lag("n_held", default=0).over(window)
    n_kept = F.col("n_kept")
    weight, prev_weight = (
        F.coalesce(F.try_divide(F.lit(1), n), F.lit(0)) for n in (n_held, n_prev)
    )
    entry_exit_turnover = (n_held - n_kept) * weight + (n_prev - n_kept) * prev_weight
    peak = F.greatest(F.max("equity").over(window), F.lit(1.0))
    return (
        sessions.withColumn("gross_return", F.col("gains") * prev_weight)
        .withColumn(
            "turnover", entry_exit_turnover + n_kept * F.abs(weight - prev_weight)
        )
        .withColumn("net_return", F.col("gross_return") - cost * F.col("turnover"))
        .withColumn("equity", F.product(1 + F.col("net_return")).over(window))
        .withColumn("drawdown", F.col("equity") / peak - 1)
        .drop("n_kept", "gains")
    )
