"""Helpers for running NumPy and Python code inside Spark tasks with bounded memory."""

import ctypes
import functools
import itertools
import operator
import platform
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundloom.llm.words import CHUNK_BYTES, chunks, sanitize_text
from fundloom.operators.vector_sums import Batches
from fundloom.sources.tables import repartition_small_scan

Columns = Mapping[str, Sequence | np.ndarray | pa.Array | int]

_ROWS_PER_BATCH = 1024
_BYTES_PER_BATCH = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_for_python(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores, and limit the session's Arrow batch size.

    By default a batch holds up to 64 MB of text, and each task keeps several off-heap copies of it.
    A limit that is already set on the session is not overridden.
    """
    conf = df.sparkSession.conf
    conf.set(
        _BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(_BYTES_PER_BATCH))
    )
    return repartition_small_scan(df, key)


def apply_text_udf(
    column: str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk of complete texts at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks(texts)])

    # Mark as nondeterministic, or Spark would inline the UDF into filters on its result and rerun it.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        sanitize_text(column)
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which maps named tuples to tuples matching ``schema``.

    Array values are passed as NumPy arrays.
    """
    names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for results in iter_row_batches(
            func(iter_named_tuples(batches, names)), _BYTES_PER_BATCH
        ):
            yield pa.record_batch(list(map(list, zip(*results))), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Like ``applyInArrow``, but efficient for many small groups. The caller must bound group size."""

    def process_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in itertools.groupby(sorted_rows, operator.attrgetter(*keys)):
            yield from func(list(group))

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def map_cogroups(
    dfs: Sequence[DataFrame],
    num_tasks: int,
    func: Callable[..., Iterable[Columns]],
    schema: str,
    sort_keys: Sequence[str] = (),
) -> DataFrame:
    """Cogroup several DataFrames by their zero-based ``task`` column, streaming the last one.

    ``func`` receives an Arrow table for each DataFrame but the last, whose size the caller must
    bound, followed by the rows of the last one as named tuples, ordered by ``sort_keys``.
    """
    names = [df.columns for df in dfs]
    last_side = len(dfs) - 1

    def process_partition(batches: Batches) -> Iterable[Columns]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if batch["_side"][-1].as_py() == last_side:
                break
        if not buffered:
            return ()
        head = pa.Table.from_batches(buffered)
        bounds = np.searchsorted(head["_side"].to_numpy(), range(last_side + 2))
        *tables, stream_head = (
            head[a:b].select(cols) for a, b, cols in zip(bounds, bounds[1:], names)
        )
        stream = itertools.chain(
            stream_head.to_batches(), (batch.select(names[-1]) for batch in batches)
        )
        return func(*tables, iter_named_tuples(stream, names[-1]))

    tagged = (df.withColumn("_side", F.lit(index)) for index, df in enumerate(dfs))
    union_df = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged
    )
    partitioned = union_df.repartitionById(num_tasks, F.col("task").cast("int"))
    # Spark takes quadratic time to write consecutive null arrays to Arrow, so use empty ones instead.
    array_columns = (
        (name, dtype) for name, dtype in union_df.dtypes if dtype.startswith("array")
    )
    filled = {
        name: F.coalesce(name, F.array().cast(dtype)) for name, dtype in array_columns
    }
    return map_columns(
        partitioned.sortWithinPartitions("_side", *sort_keys).withColumns(filled),
        process_partition,
        schema,
    )


def map_columns(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields mappings from column name to values.

    A scalar integer is repeated for every row, and a missing column is filled with nulls.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(columns: Columns) -> pa.RecordBatch:
        num_rows = max(
            len(values) for values in columns.values() if not isinstance(values, int)
        )
        arrays = (
            (
                pa.repeat(pa.scalar(values, field.type), num_rows)
                if (values := columns.get(field.name)) is None
                or isinstance(values, int)
                else pa.array(values, field.type)
            )
            for field in arrow_schema
        )
        return pa.record_batch(list(arrays), schema=arrow_schema)

    def process_partition(batches: Batches) -> Batches:
        yield from map(to_record_batch, func(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def iter_tables(batches: Batches, max_bytes: int) -> Iterator[pa.Table]:
    """Group consecutive rows into tables that each hold about ``max_bytes`` of ``text``."""
    buffer, size = [], 0
    for batch in batches:
        for chunk in chunks(batch["text"], min(max_bytes, CHUNK_BYTES)):
            buffer.append(batch[chunk])
            size += buffer[-1].nbytes + 256 * len(buffer[-1])
            if size >= max_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_row_batches(rows: Iterable[tuple], max_bytes: int) -> Iterator[list[tuple]]:
    """Group consecutive rows into lists, flushing each once its estimated size reaches ``max_bytes``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += 256 + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        size += sum(value.nbytes for value in row if isinstance(value, np.ndarray))
        if size >= max_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def iter_named_tuples(batches: Batches, names: Sequence[str]) -> Iterator[tuple]:
    """Yield rows as named tuples with the given field names, with array values as NumPy arrays."""
    record_type = namedtuple("Record", names)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            columns = batch.slice(start, _ROWS_PER_BATCH).columns
            yield from map(record_type, *map(_column_values, columns))


def _column_values(column: pa.Array) -> Sequence:
    if pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()
