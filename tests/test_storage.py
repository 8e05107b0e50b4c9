"""Tests for versioned outputs, keyed tables, CSV I/O and the shared scratch directory."""

import csv
import datetime as dt
import itertools
from functools import partial
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pandas as pd
import pytest

from fundloom.errors import MissingOutputError
from fundloom.settings import preferring
from fundloom.sources import keyed_table
from fundloom.sources.csv_files import read_csv, read_external_csv, write_csv
from fundloom.sources.files import materialize, new_scratch_path, temporary_scratch
from fundloom.sources.keyed_table import KeyedTable, AppendOnlyTable
from fundloom.sources.outputs import OutputStore
from fundloom.sources.schemas import NEWS_SCHEMA, NEWS_COLUMNS
from fundloom.sources.tables import create_local_table
from tests.support import count_scanned_rows, to_sorted_tuples, values


@pytest.fixture
def outputs(spark, store):
    return OutputStore(spark, store)


def test_failed_write_keeps_previous_version(spark, outputs):
    output = outputs["numbers"]
    with pytest.raises(MissingOutputError):
        output.read()
    output.write(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        output.write(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('lost')) AS id")
        )
    assert values(output.read(), "id") == [0, 1, 2]
    assert output.write(spark.range(1), counted=True).n_rows == 1
    assert values(output.read(), "id") == [0]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_counts_rows_without_scanning_output(spark, outputs, file_format):
    output = outputs["rows"]
    source_df = spark.range(9).selectExpr("nullif(id % 3, 0) AS a", "a AS b")
    empty_agg_df = source_df.groupBy("a").count().where("count > 3")
    for df, expected_count in (
        (source_df, 9),
        (source_df.limit(0), 0),
        (empty_agg_df, 0),
    ):
        assert (
            count_scanned_rows(
                spark, partial(output.write, df, file_format, counted=True)
            )
            == 0
        )
        assert output.current().n_rows == output.read().count() == expected_count


def test_uncommitted_files_are_neither_read_nor_deleted(spark, outputs):
    uncommitted_path = f"{outputs.path}/numbers/v00000001"
    spark.range(9).write.parquet(uncommitted_path)
    assert not outputs["numbers"].exists()
    assert values(outputs["numbers"].save(spark.range(1)), "id") == [0]
    assert outputs.superseded() == [uncommitted_path]
    assert spark.read.parquet(uncommitted_path).count() == 9


def test_keyed_table_upserts_match_dict_semantics_across_compactions(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 3)
    table = KeyedTable(outputs["table"], ["key"])
    rng = Random(0)
    state, snapshots = {}, {}
    for step, batch_size in enumerate([14, 2, 2, 2, 0, 3, 9, 9, 1]):
        keys = rng.sample([None, *range(14)], batch_size)
        rows = [(key, step, rng.random() < 0.3) for key in keys]
        previous_version = table.version
        table.upsert(
            create_local_table(spark, rows, "key int, value int, _deleted boolean")
        )
        upserted = {key: value for key, value, deleted in rows if not deleted}
        state = {
            key: value for key, value in state.items() if key not in keys
        } | upserted
        snapshots[table.version] = state
        assert dict(to_sorted_tuples(table.changes(previous_version))) == upserted
        assert sorted(to_sorted_tuples(table.read()), key=str) == sorted(
            state.items(), key=str
        )
        layers = outputs["table"].layers()
        assert len(layers) <= 3
        assert (
            step > 5 or layers[-1].number == 1
        ), "small changes must not rewrite the large layer"
    for version, expected in snapshots.items():
        assert dict(to_sorted_tuples(table.read(as_of=version))) == expected
    assert outputs.superseded()
    assert not set(outputs.superseded()) & {layer.path for layer in layers}


def test_append_only_table_deduplicates_by_key(spark, outputs, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    table = AppendOnlyTable(outputs["ledger"], ["id"])
    for start, end in [(4, 7), (6, 9), (0, 0), (0, 5), (0, 10)]:
        table.add(spark.range(start, end).union(spark.range(start, end)))
    assert values(table.read(), "id") == list(range(10))


def test_csv_round_trips_special_character_combinations(spark, tmp_path):
    special_chars = ['"', "\\", ",", "\n", "\r", " ", "\t", "#", "\ufeff", "é"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    texts += ["N/A", "None", "nan", "null", "a\x00b", "😀" * 20_000]
    timestamp = dt.datetime(2024, 1, 5, 23, 59, 59, 1, dt.UTC)
    rows = [
        (text, timestamp, [text, ""] if len(text) < 3 else [], text) for text in texts
    ]
    schema = "first string, date timestamp, words array<string>, last string"
    write_csv(create_local_table(spark, rows, schema), str(tmp_path / "out"))

    assert to_sorted_tuples(read_csv(spark, str(tmp_path / "out"), schema)) == sorted(
        rows
    )
    (file,) = (tmp_path / "out").glob("*.csv")
    with file.open(newline="", encoding="utf-8") as lines:
        assert [row["last"] for row in csv.DictReader(lines)] == texts


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_news_csv_written_by_pandas(spark, tmp_path, line_end):
    published_at = dt.datetime(2025, 11, 3, 14, 30, tzinfo=dt.UTC)
    article = (
        '"Up", again',
        None,
        published_at,
        "a\nb",
        "link",
        "A",
        "A ETF",
        "etf",
        ["s&p", "it's"],
    )
    articles_pdf = pd.DataFrame([article], columns=NEWS_COLUMNS)
    articles_pdf.to_csv(tmp_path / "news.csv", index=False, lineterminator=line_end)
    assert to_sorted_tuples(
        read_external_csv(spark, str(tmp_path / "news.csv"), NEWS_SCHEMA)
    ) == [article]


def test_rejects_csv_header_that_does_not_match_schema(spark, tmp_path):
    (tmp_path / "other.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "other.csv"), "a int, b int").collect()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_temporary_scratch_deletes_only_its_own_temporary_tables(spark):
    existing_df = materialize(spark.range(1), "earlier")
    with temporary_scratch():
        retained_df = materialize(
            materialize(existing_df, "passing"), "lasting", lasting=True
        )
    assert existing_df.count() == retained_df.count() == 1
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("passing-*"))


def test_lookup_with_more_keys_than_ranges_returns_all_matches(spark, outputs):
    table = KeyedTable(outputs["table"], ["date", "id"])
    df = spark.range(3000).selectExpr(
        "date_from_unix_date(nullif(int(id % 700), 0)) AS date", "id"
    )
    table.upsert(df)
    for keys_df in (df.where("id % 7 = 0"), df.where("id = 700"), df.limit(0)):
        assert to_sorted_tuples(table.matching(keys_df)) == to_sorted_tuples(keys_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "numbers"
        )


def test_preferred_settings_are_temporary_and_do_not_override_session_config(
    spark, settings
):
    with settings({"spark.test.chosen": "mine"}):
        with preferring(
            spark, {"spark.test.chosen": "other", "spark.test.open": "other"}
        ):
            assert spark.conf.get("spark.test.chosen") == "mine"
            assert spark.conf.get("spark.test.open") == "other"
        assert spark.conf.get("spark.test.open", None) is None
