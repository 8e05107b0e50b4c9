"""Technical features of processed prices.

Windows are row-based, partitioned by ticker, and include the current row. Each feature family is
defined by one function; ``with_features`` computes any combination with one shuffle and one sort.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.errors import require_columns
from fundloom.functions.numbers import (
    TRADING_DAYS_PER_YEAR,
    exceeds_with_tolerance,
    finite_or_null,
    as_indicator,
    is_positive,
    ratio,
    relative_change,
)
from fundloom.operators.bars import clean_bars, move_columns_first
from fundloom.operators.returns import (
    price_changes,
    simple_returns,
    volatility,
    with_log_return,
)
from fundloom.operators.rolling import FeatureSet, RollingStat, with_features
from fundloom.sources.schemas import BAR_KEY, PROCESSED_COLUMNS

FEATURE_INPUTS = ("adj_close", "volume", "ret_1d", "log_ret_1d")
TREND_FLAGS = ("trend_20_50_up", "trend_50_200_up")
CHANNEL_FLAGS = ("breakout_20d_high", "breakdown_20d_low")

# Longest lookback of any feature, in rows, including the current row.
MAX_WINDOW_ROWS = 200

# Maps each volume window size, in rows, to its minimum number of non-null observations.
VOLUME_WINDOWS = {20: 5, 60: 10}


def trend(
    periods: Sequence[int] = (10, 20, 50, 200),
    fast_slow_pairs: Sequence[tuple[int, int]] = ((20, 50), (50, 200)),
) -> FeatureSet:
    """Define ``sma_<n>`` over full windows, and flags for a fast average above a slow one."""
    flags = {
        f"trend_{fast}_{slow}_up": as_indicator(
            exceeds_with_tolerance(f"_sma_{fast}", f"_sma_{slow}")
        )
        for fast, slow in fast_slow_pairs
    }
    return FeatureSet(
        {
            f"_sma_{period}": RollingStat("mean", "adj_close", period)
            for period in periods
        },
        {f"sma_{period}": finite_or_null(f"_sma_{period}") for period in periods}
        | flags,
    )


def momentum(periods: Sequence[int] = (5, 20, 60), fill: bool = True) -> FeatureSet:
    """Define ``mom_<n>``, the change in the last known price over ``n`` rows."""
    return price_changes({f"mom_{period}": (-period, 0) for period in periods}, fill)


def drawdown(period: int = 60, min_periods: int = 20) -> FeatureSet:
    """Define ``dd_<n>d``, the current (not maximum) drawdown from the rolling peak."""
    return FeatureSet(
        {f"_peak_{period}": RollingStat("max", "adj_close", period, min_periods)},
        {f"dd_{period}d": relative_change("adj_close", f"_peak_{period}")},
    )


def volume(windows: Mapping[int, int] = VOLUME_WINDOWS) -> FeatureSet:
    """Define rolling volume means ``vol_ma_<n>``, z-scores ``vol_z_<n>`` and ``dollar_vol``."""
    stats = {
        f"_volume_{statistic}_{period}": RollingStat(
            statistic, "volume", period, min_periods
        )
        for statistic in ("mean", "stddev")
        for period, min_periods in windows.items()
    }
    means = {
        f"vol_ma_{period}": finite_or_null(f"_volume_mean_{period}")
        for period in windows
    }
    z_scores = {
        f"vol_z_{period}": ratio(
            F.expr(f"volume - _volume_mean_{period}"), f"_volume_stddev_{period}"
        )
        for period in windows
    }
    return FeatureSet(
        stats,
        means | z_scores | {"dollar_vol": finite_or_null(F.expr("adj_close * volume"))},
    )


def channel(period: int = 20) -> FeatureSet:
    """Define distances to a full window's ``adj_close`` high and low, and breakout/breakdown flags."""
    high, low = f"_top_{period}", f"_bottom_{period}"
    return FeatureSet(
        {
            high: RollingStat("max", "adj_close", period),
            low: RollingStat("min", "adj_close", period),
        },
        {
            f"dist_to_{period}d_high": relative_change("adj_close", high),
            f"dist_to_{period}d_low": relative_change("adj_close", low),
            f"breakout_{period}d_high": as_indicator(F.expr(f"adj_close >= {high}")),
            f"breakdown_{period}d_low": as_indicator(F.expr(f"adj_close <= {low}")),
        },
    )


def technical_features(fill: bool = True) -> tuple[FeatureSet, ...]:
    """Return all feature sets with their default periods, in feature table column order."""
    return trend(), momentum(fill=fill), volatility(), drawdown(), volume(), channel()


def with_technical_features(prices: DataFrame, fill: bool = True) -> DataFrame:
    """Add all 21 feature columns to processed prices; other columns pass through."""
    require_columns(prices, (*BAR_KEY, *FEATURE_INPUTS))
    cleaned = prices.withColumns(
        {name: finite_or_null(name) for name in FEATURE_INPUTS}
    )
    return with_features(cleaned, *technical_features(fill))


def build_feature_table(bars: DataFrame) -> DataFrame:
    """Return daily bars with all return and feature columns."""
    features = compute_selected_features(bars, simple_returns(), *technical_features())
    return move_columns_first(features, PROCESSED_COLUMNS)


def compute_selected_features(bars: DataFrame, *feature_sets: FeatureSet) -> DataFrame:
    """Return daily bars with their log return and only the given features."""
    return with_features(with_log_return(clean_bars(bars)), *feature_sets)


def compute_ewm_indicators(bars: DataFrame) -> DataFrame:
    """Compute EMAs, MACD and exponentially weighted volatility from the positive prices.

    Each value depends on the previous one, which a window frame cannot express, so the recurrence
    runs in pandas on one ticker's history at a time.
    """
    return (
        bars.where(is_positive("adj_close"))
        .select("ticker", "date", "adj_close")
        .groupBy("ticker")
        .applyInArrow(
            _compute_ticker_ewm,
            "ticker string, date date, ema_12 double, ema_26 double, macd double, "
            "macd_signal double, ewma_vol double",
        )
    )


def _compute_ticker_ewm(history: pa.Table) -> pa.Table:
    def ewma(values: np.ndarray, alpha: float) -> np.ndarray:
        return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()

    history = history.sort_by("date")
    prices = history["adj_close"].to_numpy()
    fast_ema = ewma(prices, 2 / 13)
    slow_ema = ewma(prices, 2 / 27)
    variance = ewma(np.diff(np.log(prices), prepend=np.nan) ** 2, 0.06)
    return pa.table(
        {
            "ticker": history["ticker"],
            "date": history["date"],
            "ema_12": fast_ema,
            "ema_26": slow_ema,
            "macd": fast_ema - slow_ema,
            "macd_signal": ewma(fast_ema - slow_ema, 0.2),
            "ewma_vol": pa.array(
                np.sqrt(TRADING_DAYS_PER_YEAR * variance), from_pandas=True
            ),
        }
    )
