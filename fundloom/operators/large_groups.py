"""Ordered window operations over groups that may be too large for one task.

A window function processes each group in a single task. That works for one ticker's daily bars,
which are bounded by the number of dates, but not for all tickers on a date or all versions of one
bar. These operators use a plain window if the largest group fits in a task, and otherwise
range-partition the groups into ordered slices. Both strategies give the same result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundloom.operators.keys import first_per_key
from fundloom.settings import get_shuffle_partitions
from fundloom.sources.files import materialize

# Config key for the maximum rows of one group per task. Defaults to the average shuffle partition
# size, which slicing could not improve on, with a lower bound of SMALL_GROUP_ROWS.
MAX_WINDOW_ROWS_SETTING = "spark.fundloom.maxWindowRows"
SMALL_GROUP_ROWS = 100_000
MIN_CHUNK_ROWS = 10_000


@dataclass(frozen=True)
class Groups:
    """A grouping by non-null keys, and whether every group is known to fit in one task."""

    keys: tuple[str, ...]
    fit: bool
    chunk_rows: int

    @classmethod
    def measure(cls, rows: DataFrame, *keys: str) -> "Groups":
        """Measure the group sizes of ``rows``. The result is reusable for tables with smaller groups."""
        spark = rows.sparkSession
        sizes = rows.groupBy(*keys).count()
        max_size, total = sizes.selectExpr(
            "nvl(max(count), 0)", "nvl(sum(count), 0)"
        ).first()
        conf_limit = int(spark.conf.get(MAX_WINDOW_ROWS_SETTING, "0"))
        limit = conf_limit or max(
            SMALL_GROUP_ROWS, total // get_shuffle_partitions(spark)
        )
        return cls(
            keys,
            max_size <= limit,
            conf_limit or max(MIN_CHUNK_ROWS, math.isqrt(max_size)),
        )

    def split_by(self, *keys: str) -> "Groups":
        """Return a copy with additional grouping keys."""
        return replace(self, keys=(*self.keys, *keys))

    @property
    def window(self) -> WindowSpec:
        """An unordered window partitioned by the grouping keys."""
        return Window.partitionBy(*self.keys or [F.lit(0)])


def with_row_number(
    rows: DataFrame,
    groups: Groups,
    order: Sequence[str],
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group and, optionally, the group's row count as ``size``."""
    if groups.fit:
        df = rows
        row_number = F.row_number().over(groups.window.orderBy(*order)).cast("bigint")
        count = F.count("*").over(groups.window)
    else:
        df = _range_partition_with_offsets(rows, groups, order, {"rows": F.lit(1)})
        row_number = F.expr("_before_rows + _serial - _first_serial + 1")
        count = F.col("_all_rows")
    return df.select(
        *rows.columns,
        row_number.alias(output_col),
        *([count.alias(size)] if size else []),
    )


def with_running_totals(
    rows: DataFrame, groups: Groups, order: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum per group for each non-null amount, including the current row."""

    def cumsum(amount: Column, window: WindowSpec) -> Column:
        return F.sum(amount).over(
            window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        )

    if groups.fit:
        return rows.withColumns(
            {name: cumsum(amounts[name], groups.window) for name in amounts}
        )
    slice_window = groups.split_by("_slice").window
    totals = (
        (F.col(f"_before_{name}") + cumsum(amount, slice_window)).alias(name)
        for name, amount in amounts.items()
    )
    return _range_partition_with_offsets(rows, groups, order, amounts).select(
        *rows.columns, *totals
    )


def with_average_ranks(
    rows: DataFrame, groups: Groups, value_col: str, rank_masks: Mapping[str, str]
) -> DataFrame:
    """Add 1-based ranks of a non-null column within each group, giving ties their average rank.

    Several rankings share one sort. ``rank_masks`` maps each output column to a mask column, and
    only rows where that mask column is not null count towards the ranking.
    """
    if groups.fit:
        ordered_window = groups.window.orderBy(value_col)
        tie_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
        ranks = {
            name: F.count(mask).over(ordered_window)
            - (F.count(mask).over(tie_window) - 1) / 2
            for name, mask in rank_masks.items()
        }
        return rows.withColumns(ranks)

    indicators = {
        name: F.isnotnull(mask).cast("int") for name, mask in rank_masks.items()
    }
    ranked = with_running_totals(rows, groups, [value_col], indicators)
    tie_key = [*groups.keys, value_col]
    avg_ranks = (
        (F.max(name) - (F.count(mask) - 1) / 2).alias(f"_tied_{name}")
        for name, mask in rank_masks.items()
    )
    ties = (
        ranked.groupBy(*tie_key)
        .agg(F.count("*").alias("_ties"), *avg_ranks)
        .filter("_ties > 1")
    )
    ranks = (F.coalesce(f"_tied_{name}", name).alias(name) for name in rank_masks)
    return ranked.join(materialize(ties, "ties"), tie_key, "left").select(
        *rows.columns, *ranks
    )


def apply_series_window(
    rows: DataFrame,
    groups: Groups,
    order: Sequence[str],
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    *,
    before: int = 0,
    after: int = 0,
    carried: str | None = None,
) -> DataFrame:
    """Apply a window transformation to ordered series of any length.

    ``transform(rows, window)`` must pass unknown columns through. It may look ``before`` rows back
    and ``after`` rows ahead, and may forward-fill the column ``carried`` over any distance. A long
    series is split into overlapping chunks, each padded with exactly the rows it needs from the
    other chunks.
    """
    if groups.fit:
        return transform(rows, groups.window.orderBy(*order))

    chunk_size = max(groups.chunk_rows, before, after)

    def chunk_id(offset: int = 0) -> Column:
        return F.expr(f"greatest(_position - 1 + {offset}, 0) div {chunk_size}")

    numbered = with_row_number(rows, groups, order, "_position", size="_length")
    padded = numbered.withColumn(
        "_chunk", F.explode(F.sequence(chunk_id(-after), chunk_id(before)))
    )
    if carried:
        # Among non-null rows whose last copy is in the same chunk, only the latest can forward-fill
        # later chunks. Replicate it to those chunks until the next such row supersedes it.
        non_null = numbered.filter(F.col(carried).isNotNull()).withColumn(
            "_chunk", chunk_id(before)
        )
        next_chunk = F.lead("_chunk").over(groups.window.orderBy("_chunk"))
        padded = padded.unionByName(
            first_per_key(non_null, [*groups.keys, "_chunk"], [F.desc("_position")])
            .withColumn(
                "_until", F.coalesce(next_chunk, F.expr(f"_length div {chunk_size}"))
            )
            .filter("_until > _chunk")
            .select(
                *numbered.columns,
                F.expr("explode(sequence(_chunk + 1, _until)) AS _chunk"),
            )
        )
    result = transform(padded, groups.split_by("_chunk").window.orderBy("_position"))
    return result.filter(F.col("_chunk") == chunk_id()).drop(
        "_chunk", "_position", "_length"
    )


def _range_partition_with_offsets(
    rows: DataFrame, groups: Groups, order: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Range-partition rows into evenly sized slices and add each slice's offsets within its group.

    Salting with a hash of the whole row lets large runs of ties span slices; only exact duplicates
    stay together. Range boundaries are sampled, so the slices are materialized before aggregation.
    """
    sliced = materialize(
        rows.withColumn("_salt", F.xxhash64(*rows.columns))
        .repartitionByRange(*groups.keys, *order, "_salt")
        .sortWithinPartitions(*groups.keys, *order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
        .drop("_salt"),
        "slices",
    )
    slice_key = [*groups.keys, "_slice"]
    sums = (F.sum(amount).alias(f"_in_{name}") for name, amount in amounts.items())
    totals = sliced.groupBy(*slice_key).agg(
        F.min("_serial").alias("_first_serial"), *sums
    )
    offsets = {}
    for name in amounts:
        subtotal = F.col(f"_in_{name}")
        offsets[f"_before_{name}"] = (
            F.sum(subtotal).over(groups.window.orderBy("_slice")) - subtotal
        )
        offsets[f"_all_{name}"] = F.sum(subtotal).over(groups.window)
    return sliced.join(totals.withColumns(offsets), slice_key)
