"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.columns import ColumnOrName
from fundloom.operators.keys import lookup_join
from fundloom.sources.files import materialize


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row.

    Rows are range-partitioned evenly, regardless of group boundaries. One window sums within each
    partition and another over the partition totals, so no group has to fit in a single task.
    """
    ranged_df = df.repartitionByRange(*group_cols, *order_cols)
    partitioned_df = materialize(
        ranged_df.withColumn("_slice", F.spark_partition_id()), "slices"
    )
    keys = [*group_cols, "_slice"]
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = (
        Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(*cumulative_frame)
    )
    partition_window = (
        Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(*cumulative_frame)
    )
    totals_df = partitioned_df.groupBy(*keys).agg(F.sum(amount).alias("_total"))
    offsets_df = totals_df.select(
        *keys, (F.sum("_total").over(group_window) - F.col("_total")).alias("_before")
    )
    running_total = F.col("_before") + F.sum(amount).over(partition_window)
    return (
        lookup_join(partitioned_df, offsets_df, keys)
        .withColumn(output_col, running_total)
        .drop("_slice", "_before")
    )


def hash_uniform(*keys: ColumnOrName) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, row_count: int, max_rows: int, sample_key: Column
) -> DataFrame:
    """Sample up to ``max_rows`` of ``row_count`` rows by lowest ``hash_uniform`` sample key."""
    return (
        df.filter(sample_key < max_rows / max(row_count, 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )
