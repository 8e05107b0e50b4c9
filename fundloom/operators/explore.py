"""Exploratory analysis of prices: previews, growth curves and return distributions."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.dates import month_start
from fundloom.functions.numbers import relative_change
from fundloom.operators.large_groups import Groups, with_running_totals
from fundloom.operators.rolling import forward_fill
from fundloom.sources.schemas import BAR_KEY, BAR_VALUES

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def preview(df: DataFrame, order_by: Sequence[str], size: int = 5) -> DataFrame:
    """Return the first and last rows with their positions and the row count, without a full sort."""

    def take_rows(side: str, direction: Callable[[str], Column]) -> DataFrame:
        keys = [direction(name) for name in order_by]
        row_pos = (
            F.row_number()
            .over(Window.partitionBy(F.lit(0)).orderBy(*keys))
            .cast("bigint")
        )
        top_rows = df.orderBy(keys).limit(size)
        return top_rows.select(F.lit(side).alias("side"), row_pos.alias("row_pos"), "*")

    row_pos = F.expr("IF(side = 'head', row_pos, total_rows + 1 - row_pos)")
    return (
        take_rows("head", F.asc)
        .unionByName(take_rows("tail", F.desc))
        .withColumn("total_rows", df.select(F.count("*")).scalar())
        .withColumn("row_pos", row_pos)
    )


def with_global_row_number(bars: DataFrame, max_rows_per_part: int) -> DataFrame:
    """Add a global ``row_pos`` by ticker and date, and assign bars to sorted ``part`` partitions.

    Only the per-ticker row counts need a global running total. The bars are then shuffled directly
    to their target partition. A ticker never spans partitions, and part names sort in row order.
    """
    n_rows = bars.count()
    parallelism = bars.sparkSession.sparkContext.defaultParallelism
    n_parts = max(parallelism, math.ceil(n_rows / max_rows_per_part))
    sizes = bars.groupBy("ticker").count()
    totals = with_running_totals(
        sizes, Groups.measure(sizes), ["ticker"], {"end": F.col("count")}
    )
    offsets = totals.selectExpr("ticker", "end - count AS rows_before").withColumn(
        "task", F.expr(f"int(rows_before div {n_rows // n_parts + 1})")
    )
    window = (
        Window.partitionBy("task")
        .orderBy(*BAR_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_pos = F.first("rows_before").over(window) + F.row_number().over(window)
    return (
        bars.join(offsets, "ticker")
        .repartitionById(n_parts, "task")
        .select(
            row_pos.alias("row_pos"),
            *bars.columns,
            F.expr("lpad(task, 8, '0') AS part"),
        )
        .sortWithinPartitions("part", "row_pos")
    )


def complete_case_returns(file_bars: DataFrame) -> DataFrame:
    """Convert values to returns, keeping only dates on which every series in the file has one.

    Files are processed independently, and a file with a duplicate date is skipped. Each file is read
    as a single value, so its row count is bounded, and one shuffle by file serves all the windows.
    """
    file_window = Window.partitionBy("file_id")
    date_window = Window.partitionBy("file_id", "date")
    series_window = Window.partitionBy("file_id", "ticker").orderBy("date")
    valid_bars = (
        file_bars.repartition("file_id")
        .withColumn("_traded", F.count(F.coalesce(*BAR_VALUES)).over(date_window) > 0)
        .withColumn(
            "_repeat", F.col("date").eqNullSafe(F.lag("date").over(series_window))
        )
        .withColumn("_repeat", F.bool_or("_repeat").over(file_window))
        .filter("_traded AND NOT _repeat")
    )
    filled = valid_bars.withColumns(
        {name: forward_fill(name, series_window) for name in BAR_VALUES}
    )
    returns = filled.withColumns(
        {
            name: relative_change(name, F.lag(name).over(series_window))
            for name in BAR_VALUES
        }
    )
    no_nulls = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in BAR_VALUES))
    complete = returns.withColumn(
        "_complete", F.bool_and(no_nulls).over(date_window)
    ).filter("_complete")
    return complete.select("file_id", *BAR_KEY, *BAR_VALUES)


def growth_of_one(returns: DataFrame) -> DataFrame:
    """Compound the output of ``complete_case_returns`` into cumulative growth per series."""
    series_window = Window.partitionBy("file_id", "ticker").orderBy("date")
    cumulative = series_window.rowsBetween(Window.unboundedPreceding, 0)
    growth_cols = (
        F.product(1 + F.col(name)).over(cumulative).alias(f"{name}_growth")
        for name in BAR_VALUES
    )
    return returns.select("file_id", *BAR_KEY, *growth_cols)


def histogram(
    prices: DataFrame, value_col: str = "ret_1d", bins: int = 50
) -> DataFrame:
    """Count each ticker's values in equal-width bins, including empty bins.

    The last bin includes the maximum, and a constant series is given a range of width 1.
    """
    window = Window.partitionBy("ticker")
    min_value = F.min(value_col).over(window)
    max_value = F.max(value_col).over(window)
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    bin_idx = F.floor(
        F.try_divide(F.col(value_col) - F.col("lo"), F.expr("hi - lo")) * bins
    )
    counts = (
        prices.filter(F.col(value_col).isNotNull())
        .withColumns({"lo": min_value - margin, "hi": max_value + margin})
        .groupBy(
            "ticker",
            "lo",
            "hi",
            F.least(bin_idx, F.lit(bins - 1)).cast("int").alias("bin"),
        )
        .count()
        .groupBy("ticker", "lo", "hi")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    return counts.withColumn("bin", F.explode(F.lit(list(range(bins))))).selectExpr(
        "ticker",
        "bin",
        f"lo + bin * (hi - lo) / {bins} AS bin_low",
        f"lo + (bin + 1) * (hi - lo) / {bins} AS bin_high",
        "coalesce(counts[bin], 0) AS n_returns",
    )


def monthly_return_quantiles(
    prices: DataFrame,
    percents: Sequence[int] = QUANTILE_PERCENTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate quantiles of all funds' daily returns per month.

    The relative rank error is at most ``1 / accuracy``. Only mergeable sketches are shuffled, so no
    single task has to sort a whole month of returns.
    """
    probabilities = [percent / 100 for percent in percents]
    monthly = (
        prices.filter(F.col("ret_1d").isNotNull())
        .groupBy(month_start("date").alias("month"))
        .agg(
            F.count("*").alias("n_returns"),
            F.percentile_approx("ret_1d", probabilities, accuracy).alias("estimates"),
        )
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "estimates"))
    quantiles = monthly.select(
        "month", "n_returns", by_percent.alias("percent", "estimate")
    )
    return quantiles.select("month", "percent", "n_returns", "estimate")
