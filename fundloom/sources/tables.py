"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundloom.sources.files import Folder
from fundloom.sources.schemas import INPUT_SCHEMAS

MAX_LOOKUP_BYTES = 16 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = table_path(data_dir, name)
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    # The default maxFileAge would skip files modified more than a week before the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(INPUT_SCHEMAS[name]).parquet(path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model coefficients) via Arrow, avoiding Python workers."""
    column_names, rows = StructType.fromDDL(schema).names, list(rows)
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(column_names)}
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def collect_if_small(df: DataFrame, text_col: str, max_rows: int) -> list[Row] | None:
    """Collect a lookup table, or return None if it has too many rows or ``text_col`` bytes.

    Both limits apply before data reaches the driver, so this is safe on a table of any size.
    """
    text_bytes = F.octet_length(text_col)
    row_if_small = F.when(
        text_bytes <= MAX_LOOKUP_BYTES // (max_rows + 1), F.struct("*")
    )
    head = df.select(text_bytes, row_if_small).take(max_rows + 1)
    if len(head) > max_rows or sum(length for length, _ in head) > MAX_LOOKUP_BYTES:
        return None
    small_rows = [row for _, row in head if row is not None]
    return small_rows if len(small_rows) == len(head) else df.collect()


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive work.

    Partitions round-robin, or by ``keys``, which should have a bounded number of rows each. A scan
    that already has at least one partition per core is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
