"""Monthly walk-forward grid search over moving-average crossover rules for each fund.

A rule is long on a row if its fast moving average was above its slow one on the previous row.
Spark shuffles and sorts only the bars. The rules are the columns of a matrix built for one ticker
at a time, so memory use is bounded by the length of the trading calendar.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import month_start
from fundloom.functions.numbers import RELATIVE_EPSILON, is_positive

# Tolerances: returns within TIE of the best are tied, and returns within ZERO of zero become zero.
TIE, ZERO = 1e-9, 1e-12


@dataclass(frozen=True)
class TrendGrid:
    """Grid search settings: window step, longest window, baseline rule and minimum training rows."""

    step: int = 10
    longest: int = 200
    default: tuple[int, int] = (20, 50)
    min_train: int = 60


def select_best_trend_rules(
    bars: DataFrame, grid: TrendGrid = TrendGrid()
) -> DataFrame:
    """Select the rule with the highest return over prior months for each ticker and month.

    The result includes the month's log returns for that rule, the baseline rule and buy-and-hold.
    Only rows with a positive price are used, and evaluation starts once the longest moving average
    is available. Ties are broken by the shorter slow window, then the shorter fast window.
    """

    def select_for_ticker(history: pa.Table) -> pa.Table:
        return _select_monthly_rules(
            history.sort_by("date", null_placement="at_start"), grid
        )

    derived_cols = month_start("date").alias("month"), F.log("adj_close").alias(
        "log_price"
    )
    best_rules = (
        bars.filter(is_positive("adj_close"))
        .select("ticker", "date", "adj_close", *derived_cols)
        .groupBy("ticker")
        .applyInArrow(
            select_for_ticker,
            "ticker string, month date, fast int, slow int, n_train long, train_return double, "
            "test_return double, default_return double, hold_return double",
        )
    )
    return_cols = (
        _snap_to_zero(f"{name}_return") for name in ("train", "test", "default", "hold")
    )
    return best_rules.select("ticker", "month", "fast", "slow", "n_train", *return_cols)


def _select_monthly_rules(history: pa.Table, grid: TrendGrid) -> pa.Table:
    """Run the walk-forward search for one ticker. ``history`` must be sorted by date."""
    window_sizes = np.arange(grid.step, grid.longest + 1, grid.step, dtype=np.int32)
    # Rules are ordered by slow window, then fast window, so argmax breaks ties in that order.
    slow_idx, fast_idx = np.tril_indices(len(window_sizes), -1)
    eval_rows = history.slice(min(grid.longest, len(history)))
    log_returns = np.diff(history["log_price"].to_numpy())[grid.longest - 1 :]
    with np.errstate(over="ignore", invalid="ignore"):
        moving_avgs = (
            _trailing_sums(history["adj_close"].to_numpy(), grid) / window_sizes
        )
        is_long = (
            moving_avgs[:, fast_idx] - moving_avgs[:, slow_idx]
            > RELATIVE_EPSILON * moving_avgs[:, fast_idx]
        )

    month_idx = (
        eval_rows["month"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    n_train = np.flatnonzero(np.diff(month_idx, prepend=-1))
    monthly_returns = np.zeros((len(n_train), len(slow_idx)))
    np.add.at(monthly_returns, month_idx, is_long * log_returns[:, None])
    test_months = np.flatnonzero(n_train >= max(grid.min_train, 1))
    train_returns = monthly_returns.cumsum(axis=0)[test_months - 1]
    best_idx = (train_returns >= train_returns.max(axis=1, keepdims=True) - TIE).argmax(
        axis=1
    )
    is_default = (window_sizes[fast_idx] == grid.default[0]) & (
        window_sizes[slow_idx] == grid.default[1]
    )
    default_missing = np.full(len(test_months), not is_default.any())
    return pa.table(
        {
            "ticker": eval_rows["ticker"].take(n_train[test_months]),
            "month": eval_rows["month"].take(n_train[test_months]),
            "fast": window_sizes[fast_idx[best_idx]],
            "slow": window_sizes[slow_idx[best_idx]],
            "n_train": n_train[test_months],
            "train_return": train_returns[np.arange(len(test_months)), best_idx],
            "test_return": monthly_returns[test_months, best_idx],
            "default_return": pa.array(
                monthly_returns[test_months, is_default.argmax()], mask=default_missing
            ),
            "hold_return": np.bincount(month_idx, log_returns).astype(float)[
                test_months
            ],
        }
    )


def _trailing_sums(prices: np.ndarray, grid: TrendGrid) -> np.ndarray:
    """Return trailing price sums per evaluated row and window size, excluding the current row."""
    # Window sizes are multiples of the step, so a cumulative sum of block sums covers them all.
    window_sizes = np.arange(grid.step, grid.longest + 1, grid.step)
    block_starts = np.arange(grid.longest, len(prices))[:, None] - window_sizes
    return sum(prices[block_starts + offset] for offset in range(grid.step)).cumsum(
        axis=1
    )


def _snap_to_zero(col_name: str) -> Column:
    return (
        F.when(F.abs(col_name) <= ZERO, 0.0).otherwise(F.col(col_name)).alias(col_name)
    )
