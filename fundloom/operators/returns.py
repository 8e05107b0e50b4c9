"""Compute returns and forward labels from cleaned bars. Offsets are in rows, not days.

Simple returns use forward-filled prices and log returns do not, so a missing price gives a
``ret_1d`` of 0 and a null ``log_ret_1d``. Pass ``fill=False`` to disable forward filling.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from fundloom.functions.numbers import annualise_volatility, relative_change
from fundloom.operators.bars import clean_bars, move_columns_first
from fundloom.operators.rolling import (
    FeatureSet,
    RollingStat,
    Shifted,
    forward_fill,
    ticker_window,
    with_features,
)
from fundloom.sources.schemas import PROCESSED_COLUMNS

LABEL_HORIZON_ROWS = 5
VOLATILITY_WINDOW_ROWS = 20


def with_forward_filled_price(bars: DataFrame) -> DataFrame:
    """Add the forward-filled price, its source date, and its staleness in rows."""
    series = ticker_window()
    has_price = F.col("adj_close").isNotNull()
    row_num = F.col("_row")
    fill_cols = {
        "filled_close": forward_fill("adj_close", series),
        "price_date": forward_fill(F.when(has_price, F.col("date")), series),
        "stale_rows": (row_num - forward_fill(F.when(has_price, row_num), series)).cast(
            "bigint"
        ),
    }
    return (
        bars.withColumn("_row", F.row_number().over(series))
        .withColumns(fill_cols)
        .drop("_row")
    )


def with_log_return(bars: DataFrame, series: WindowSpec | None = None) -> DataFrame:
    """Add ``log_ret_1d``, which is null unless the current and previous prices are positive."""
    prev_price = F.lag("adj_close").over(series or ticker_window())
    return bars.withColumn("log_ret_1d", F.log("adj_close") - F.log(prev_price))


def price_changes(
    offsets: Mapping[str, tuple[int, int]], fill: bool = True
) -> FeatureSet:
    """Define simple returns, each between a (start, end) pair of offsets from the current row."""
    lookups, columns = {}, {}
    for name, (start, end) in offsets.items():
        lookups[f"_{name}_start"] = Shifted("adj_close", -start, carried=fill)
        lookups[f"_{name}_end"] = Shifted("adj_close", -end, carried=fill)
        columns[name] = relative_change(f"_{name}_end", f"_{name}_start")
    return FeatureSet(lookups, columns)


def simple_returns(fill: bool = True) -> FeatureSet:
    """Define ``ret_1d`` and the ``ret_fwd_*`` labels, which look ahead and must not feed features."""
    offsets = {
        "ret_1d": (-1, 0),
        "ret_fwd_1d": (0, 1),
        "ret_fwd_5d": (0, LABEL_HORIZON_ROWS),
    }
    return price_changes(offsets, fill)


def volatility(window_sizes: Sequence[int] = (10, 20, 60)) -> FeatureSet:
    """Define ``vol_<n>d``, the annualised sample stddev of ``n`` log returns, null if any is null."""
    return FeatureSet(
        {f"_daily_{n}": RollingStat("stddev", "log_ret_1d", n) for n in window_sizes},
        {f"vol_{n}d": annualise_volatility(f"_daily_{n}") for n in window_sizes},
    )


def with_returns(
    bars: DataFrame, series: WindowSpec | None = None, fill: bool = True
) -> DataFrame:
    """Add the simple and log daily returns, the two forward labels and ``vol_20d``."""
    feature_sets = (simple_returns(fill), volatility([VOLATILITY_WINDOW_ROWS]))
    return with_features(with_log_return(bars, series), *feature_sets, series=series)


def processed_prices(bars: DataFrame, fill: bool = True) -> DataFrame:
    """Build the processed price table: eight bar columns, five return columns, then any extras."""
    return move_columns_first(
        with_returns(clean_bars(bars), fill=fill), PROCESSED_COLUMNS
    )
