"""Null-safe deduplication, top-N selection and joins by key.

These joins also tolerate hot keys. Adaptive query execution only splits a skewed partition if
neither an input nor the downstream operator shares the join's partitioning, and a null-safe join
always has its own partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.columns import ColumnOrName, unique_column_name

# Maximum number of 64-bit words (one per row) in a bitmap filter, regardless of the key count.
BITMAP_FILTER_WORDS = 1 << 20


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle, so each task emits at
    most ``limit`` rows per key regardless of skew. This applies to limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in ``order_by`` order."""
    rank_col = unique_column_name(df, "_place")
    return top_n_per_key(df, keys, order_by, 1, rank_col).drop(rank_col)


def lookup_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``other`` using a null-safe join on ``keys``."""
    aliases = {name: f"_other_{name}" for name in keys}
    condition = " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    return df.join(other.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return rows with a null-safe match in ``wanted``, joining on all of its columns."""
    return lookup_join(df, wanted, wanted.columns, "left_semi")


def anti_join(df: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Return rows with no null-safe match in ``unwanted``, joining on all of its columns."""
    return lookup_join(df, unwanted, unwanted.columns, "left_anti")


def bitmap_prefilter(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Approximate ``semi_join`` without shuffling ``df``, with false positives but no false negatives.

    The keys in ``wanted`` are hashed into a bitmap of bounded size, which can be broadcast even when
    the key set is too large. The key columns must have the same types in both DataFrames.
    """
    return split_by_bitmap_filter(df, wanted)[0]


def split_by_bitmap_filter(
    df: DataFrame, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into rows that pass ``bitmap_prefilter`` and rows that cannot match ``wanted``."""
    key_hash = f"xxhash64({', '.join(wanted.columns)})"
    word = F.expr(f"pmod({key_hash} >> 6, {BITMAP_FILTER_WORDS})")
    bit = F.expr(f"1L << int({key_hash} & 63)")
    bitmap = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    is_set = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    candidates, unmatched = (
        df.join(F.broadcast(bitmap), is_set, how) for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched
