"""Data clustering, so that a lookup reads only the Parquet pages that may contain its keys.

Each clustering column is mapped to an integer bucket: dates by day, timestamps by hour, and all
other types by hash. Files are sorted by these buckets and written with small pages. The buckets of
a batch are then turned into a predicate, which Parquet uses to skip pages via its page index.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import time_bucket

SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}

HASH_BUCKETS = 1 << 16

# Maximum number of ranges per predicate. Beyond this, ranges are merged across the smallest gaps.
MAX_RANGES = 64

PruningPredicates = Mapping[str, str]


def cluster_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a bucket column for each clustering column and sort each partition by the buckets."""
    bucket_columns = _numbers(df, columns)
    return df.withColumns(bucket_columns).sortWithinPartitions(*bucket_columns)


def build_pruning_predicates(
    wanted: DataFrame, columns: Sequence[str]
) -> PruningPredicates:
    """Build a predicate covering all rows of ``wanted`` for each clustering column it contains.

    The data collected to the driver is bounded by the date range and the number of hash buckets.
    """
    bucket_columns = _numbers(
        wanted, [name for name in columns if name in wanted.columns]
    )
    if not bucket_columns:
        return {}
    distinct_buckets = wanted.select(
        *map(F.collect_set, bucket_columns.values())
    ).first()
    return {
        name: _covering_ranges_sql(name, np.sort(values))
        for name, values in zip(bucket_columns, distinct_buckets)
    }


def apply_pruning_predicates(df: DataFrame, predicates: PruningPredicates) -> DataFrame:
    """Filter by the predicates, keeping rows with a null bucket, and drop the bucket columns."""
    for name in predicates.keys() & set(df.columns):
        df = df.filter(f"{name} IS NULL OR {predicates[name]}")
    return df.drop(*(name for name in df.columns if name.startswith("_cluster_")))


def _numbers(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    def to_bucket(name: str) -> Column:
        type_name = df.schema[name].dataType.typeName()
        if type_name == "date":
            return F.unix_date(name)
        if type_name == "timestamp":
            return time_bucket(name, 1)
        return F.pmod(F.hash(name), F.lit(HASH_BUCKETS))

    return {f"_cluster_{name}": to_bucket(name) for name in columns}


def _covering_ranges_sql(column: str, values: np.ndarray) -> str:
    """Build a SQL predicate of ranges that cover all the sorted values.

    The ranges are nested as a binary search tree, so each row is tested against only a few of them.
    """

    def build_tree(ranges: list[np.ndarray]) -> str:
        bounds = f"{column} >= {ranges[0][0]} AND {column} <= {ranges[-1][-1]}"
        mid = len(ranges) // 2
        return (
            f"({bounds} AND ({build_tree(ranges[:mid])} OR {build_tree(ranges[mid:])}))"
            if mid
            else bounds
        )

    if not len(values):
        return "false"
    gaps = np.diff(values) - 1
    widest_gap_indices = np.argsort(-gaps)[
        : min(MAX_RANGES - 1, np.count_nonzero(gaps))
    ]
    should_split = 4 * gaps[widest_gap_indices].sum() > values[-1] - values[0]
    return build_tree(
        np.split(values, np.sort(widest_gap_indices) + 1) if should_split else [values]
    )
