"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import io
import json
import tempfile
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pytest import approx

from fundloom.models.scorers import CLASSES, BatchModel
from fundloom.plans.definitions import build_definition_sql
from fundloom.sources.outputs import Output
from fundloom.sources.schemas import BAR_VALUES, INPUT_SCHEMAS

FIRST_DAY = dt.date(2024, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def date_at(day_offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=day_offset)


def timestamp_at(hours: float) -> dt.datetime:
    return dt.datetime.combine(FIRST_DAY, dt.time(), dt.UTC) + dt.timedelta(hours=hours)


def make_bar_rows(ticker, prices, volumes=None) -> list[dict]:
    """Build one bar per price on consecutive days, using that price in every price column."""
    volumes = volumes or [1.0] * len(prices)
    return [
        {
            "ticker": ticker,
            "date": date_at(day_offset),
            **dict.fromkeys(BAR_VALUES, price),
            "volume": volume,
        }
        for day_offset, (price, volume) in enumerate(zip(prices, volumes, strict=True))
    ]


def make_bar_delivery(bar_id, ticker, date, close, fetched=0, **overrides) -> dict:
    row = {"bar_id": bar_id, "ticker": ticker, "date": date, "close": close}
    return {**row, "fetched_at": timestamp_at(fetched), **overrides}


def make_hit(hit_id, link, ticker="AAA", fetched=0, published=0, **overrides) -> dict:
    search_fields = {
        "query": "AAA ETF",
        "query_type": "etf",
        "query_pos": 0,
        "result_pos": 0,
    }
    timestamps = {
        "fetched_at": timestamp_at(fetched),
        "published_at": timestamp_at(published).isoformat(),
    }
    return {
        "hit_id": hit_id,
        "link": link,
        "ticker": ticker,
        "title": "up",
        **search_fields,
        **timestamps,
        **overrides,
    }


def create_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an input table from tuples or dicts. Columns omitted from a dict are null."""
    fields = [field.split() for field in INPUT_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_input_df(spark, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write the given rows to a data directory. Unspecified tables are created empty."""
    for name in INPUT_SCHEMAS:
        append_input_file(
            data_dir, name, create_arrow_table(name, tables.get(name, []))
        )
    return str(data_dir)


def append_input_file(data_dir, table_name: str, table: pa.Table) -> Path:
    """Add a file to an input table atomically, so a running stream never sees a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / "_landing")
    return (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, build_definition_sql(name))


def split_into_random_batches(
    data_dir: str, table_name: str, num_batches: int
) -> list[pa.Table]:
    """Randomly split all rows of an input table into batches."""
    table = run_sql(data_dir, f"FROM {table_name}")
    permutation = np.random.default_rng(0).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(permutation, num_batches)]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(output_name: str):
    """Crash any job after it writes the named output's files but before it commits them."""
    original_publish = Output.publish

    def publish_or_crash(output, write):
        def write_and_crash(path):
            write(path)
            raise SimulatedCrash(path)

        return original_publish(
            output, write_and_crash if Path(output.path).name == output_name else write
        )

    with mock.patch.object(Output, "publish", publish_or_crash):
        yield


class RecordingModel:
    """A stub sentiment model that returns uniform scores and records its input texts to disk."""

    class_order = CLASSES

    def __init__(self, log_dir: Path):
        def predict(texts):
            (log_dir / f"{uuid.uuid4().hex}.seen").write_text("\n".join(texts))
            return np.zeros((len(texts), 3))

        self._folder = log_dir
        self.with_logits = BatchModel(lambda: predict, CLASSES).with_logits

    def texts(self) -> list[str]:
        files = self._folder.glob("*.seen")
        return sorted(
            text.strip() for file in files for text in file.read_text().split("\n")
        )


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def capture_spark_events(spark, action) -> list[dict]:
    """Return the Spark events logged while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp())
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().addToEventLogQueue(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (log_dir / "events").read_text().splitlines()))


def capture_task_metrics(spark, action) -> list[dict]:
    """Return the metrics of each task that finishes while ``action`` runs."""
    return [
        e["Task Metrics"]
        for e in capture_spark_events(spark, action)
        if "Task Metrics" in e
    ]


def measure_shuffle_write(spark, action, unit: str = "Records") -> int:
    """Return the total shuffle write, in ``Records`` or ``Bytes``, while ``action`` runs."""
    write_metrics = (
        task["Shuffle Write Metrics"] for task in capture_task_metrics(spark, action)
    )
    return sum(metrics[f"Shuffle {unit} Written"] for metrics in write_metrics)


def count_scanned_rows(spark, action) -> int:
    """Count the rows output by Parquet scans while ``action`` runs."""

    def find_scan_accumulators(node):
        if node["nodeName"].startswith("Scan parquet"):
            yield from (
                m["accumulatorId"]
                for m in node["metrics"]
                if "output rows" in m["name"]
            )
        for child in node["children"]:
            yield from find_scan_accumulators(child)

    events = capture_spark_events(spark, action)
    plans = (event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event)
    accumulator_ids = {
        acc_id for plan in plans for acc_id in find_scan_accumulators(plan)
    }
    tasks = (
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    )
    updates = (update for task in tasks for update in task["Accumulables"])
    return sum(
        int(update["Update"]) for update in updates if update["ID"] in accumulator_ids
    )


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column as a list, sorted by ``order_by`` or, by default, by the column itself."""
    return [
        row[0] for row in df.orderBy(*order_by or [column]).select(column).collect()
    ]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    records = df.select(*columns or ["*"]).toArrow().to_pylist()
    return sorted((tuple(record.values()) for record in records), key=_nulls_first_key)


def approx_rows(*rows: tuple) -> list[tuple]:
    """Wrap the floats in expected rows with ``approx`` to tolerate rounding errors."""
    return [
        tuple(approx(v) if isinstance(v, float) else v for v in row) for row in rows
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-11, err_msg=name)
        elif not left.equals(right):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                name, next(pair for pair in pairs if pair[0][name] != pair[1][name])
            )


def _normalize_table(data) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = dict(zip(table.column_names, table.columns, strict=True))
    for name, column in columns.items():
        if pa.types.is_list(column.type):
            columns[name] = pc.binary_join(column.cast(pa.list_(pa.string())), "\x1f")
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
