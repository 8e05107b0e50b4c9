"""Tests for the price jobs: stored outputs, quarantined records, output reuse and validation."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fundloom.errors import DataQualityError, MissingColumnsError, MissingOutputError
from fundloom.plans import price_jobs
from fundloom.plans.price_reports import validate_price_files, wide_prices_to_long
from fundloom.sources import wide_csv
from fundloom.sources.outputs import COMMIT_FILE, OutputStore
from fundloom.sources.processed_store import ProcessedStore
from fundloom.sources.schemas import FEED_VALUES, PROCESSED_COLUMNS
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    date_at,
    make_bar_delivery,
    create_input_df,
    to_sorted_tuples,
    values,
    write_tables,
)

# The price files in these tests are synthetic, and some are intentionally malformed.
CSV_HEADER = "Price,Open,High,Low,Close,Volume\nTicker,A,A,A,A,A\n"
CSV_DATA_LINE = "2024-01-01,1,2,0.5,1.5,100\n"
CSV_WITH_EXTRA_FIELDS = (
    "Price,Open,High,Low,Close,Volume,Fair Value,Date\nTicker,B,B,B,B,B,B,B\n"
    "2024-01-01,1,1,1,1,1,7,8\n2024-01-09,2,2,2,2,2,,9\n"
)


def write_price_folder(path, *contents):
    files = [
        (file_id, f"{file_id}.csv", content) for file_id, content in enumerate(contents)
    ]
    return write_tables(path, price_files=files)


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def test_file_status_reports_first_failed_check(spark, tmp_path):
    statuses = {
        None: "empty",
        "Price,Open\r\n\r\n": "empty",
        "Date,Open\n2024-01-01,1\n": "bad_header",
        "Price,Open,OPEN\nTicker,A,A\nx": "bad_header",
        "Price,Open,Open,Open\nTicker,A": "ragged",
        CSV_HEADER + CSV_DATA_LINE[:-6]: "ragged",
        "Price,Close\nTicker,A\nx,y": "missing_field",
        CSV_HEADER + "2024-02-30,1,2,3,4,x": "bad_date",
        CSV_HEADER + CSV_DATA_LINE + "Date,,,,,": "bad_date",
        CSV_HEADER + "2024-01-01,1,2,3,4, 5": "bad_number",
        CSV_HEADER + "2024-01-01,1,2,3,nan,5": "bad_number",
        CSV_HEADER + "2024-01-01,1,2,3,4d,5": "bad_number",
        CSV_HEADER + "2024-01-01,-1.,+.2,3E-2,NaN,": "ok",
        CSV_HEADER + ",,,,,": "ok",
    }
    report = validate_price_files(spark, write_price_folder(tmp_path, *statuses))
    assert values(report, "status", "file_id") == list(statuses.values())


def test_adj_close_falls_back_to_close_only_if_file_lacks_the_field(spark, tmp_path):
    header = "Price,Open,High,Low,Close,Volume,Adj Close\nTicker,A,A,A,A,A,B\n"
    partial_csv = header + "2024-01-01,1,1,1,3,1,\n"
    bars = wide_prices_to_long(
        spark, write_price_folder(tmp_path, CSV_HEADER + CSV_DATA_LINE, partial_csv)
    )
    assert to_sorted_tuples(bars, "file_id", "ticker", "close", "adj_close") == [
        (0, "A", 1.5, 1.5),
        (1, "A", 3.0, None),
        (1, "B", None, None),
    ]


def test_unpivot_keeps_values_aligned_across_thousands_of_tickers(spark, tmp_path):
    columns = [(field, str(i)) for field in FEED_VALUES for i in range(5000)]
    fields, tickers = (",".join(cells) for cells in zip(*columns))
    content = f"Price,{fields}\nTicker,{tickers}\n2024-01-01,{tickers}"
    bars = wide_prices_to_long(spark, write_price_folder(tmp_path, content))
    assert bars.where("double(ticker) = open AND open = volume").count() == 5000


def test_landed_files_use_vendor_layout_and_feed_the_build(spark, tmp_path, store):
    closes = [
        ("A", 0, 0.1 + 0.2),
        ("B", 0, None),
        ("A", 1, None),
        ("B", 2, 1e-9),
        ("C", 2, 3e9),
    ]
    feed = [
        make_bar_delivery(n, ticker, date_at(day), close)
        for n, (ticker, day, close) in enumerate(closes)
    ]
    universe = [("A",), ("B",), ("C",), ("D", "2024-02-30"), ("E", None, "open")]
    data_dir = write_tables(tmp_path, bar_feed=feed, fund_universe=universe)
    price_jobs.land_raw_prices(spark, data_dir, store=store, tickers_per_file=2)

    outputs = OutputStore(spark, store)
    first_file, _ = sorted(Path(outputs["raw_prices"].current().path).rglob("part-*"))
    wide_pdf = pd.read_csv(
        first_file, header=[0, 1], index_col=0, float_precision="round_trip"
    )
    assert wide_pdf["Close"].fillna(-1).to_dict("index") == {
        "2024-01-01": {"A": 0.1 + 0.2, "B": -1},
        "2024-01-03": {"A": -1, "B": 1e-9},
    }
    rejected = to_sorted_tuples(outputs["rejected_funds"].read(), "ticker", "reason")
    assert rejected == [("D", "bad_start_date"), ("E", "bad_end_date")]
    processed_df = price_jobs.build_processed_prices(spark, data_dir, store=store)
    assert values(processed_df, "ticker") == ["A", "A", "B", "B", "C", "C"]


def test_landing_with_ticker_and_date_filters_replaces_previous_files(
    spark, tmp_path, store
):
    feed = [make_bar_delivery(n, "AB"[n // 5], date_at(n % 5), 1.0) for n in range(10)]
    data_dir = write_tables(tmp_path, bar_feed=feed, fund_universe=[("A",)])
    assert price_jobs.land_raw_prices(spark, data_dir, store=store).count() == 5
    filtered_df = price_jobs.land_raw_prices(
        spark,
        data_dir,
        store=store,
        tickers=["B"],
        start="2024-01-02",
        end="2024-01-04",
    )
    assert to_sorted_tuples(filtered_df, "ticker", "date") == [
        ("B", date_at(1)),
        ("B", date_at(2)),
    ]


def test_landing_quarantines_only_bars_incompatible_with_csv_layout(
    spark, tmp_path, store
):
    epoch_day_in_year_20240 = 6_673_000
    bars = [
        ("A", date_at(0)),
        ("A", date_at(1)),
        ("A", epoch_day_in_year_20240),
        ("A,B", date_at(2)),
        ("C\n", date_at(2)),
    ]
    feed = [
        make_bar_delivery(bar_id, ticker, date, 1.0)
        for bar_id, (ticker, date) in enumerate(bars)
    ]
    data_dir = write_tables(
        tmp_path, bar_feed=feed, fund_universe=[("A",), ("A,B",), ("C\n",)]
    )
    landed_df = price_jobs.land_raw_prices(spark, data_dir, store=store)
    assert to_sorted_tuples(landed_df, "ticker", "date") == bars[:2]
    reasons = values(
        OutputStore(spark, store)["unlandable_bars"].read(), "reason", "bar_id"
    )
    assert reasons == [
        "date_out_of_range",
        "separator_in_ticker",
        "separator_in_ticker",
    ]


def test_failed_round_trip_check_keeps_previous_version(
    spark, tmp_path, store, monkeypatch
):
    feed = [
        make_bar_delivery(1, "A", date_at(0), 1.0),
        make_bar_delivery(2, "A,B", date_at(0), 1.0),
    ]
    data_dir = write_tables(tmp_path, bar_feed=feed)
    price_jobs.land_raw_prices(spark, data_dir, store=store, tickers=["A"])
    monkeypatch.setattr(wide_csv, "layout_defect", lambda: F.lit(None).cast("string"))
    with pytest.raises(DataQualityError, match="does not read back"):
        price_jobs.land_raw_prices(spark, data_dir, store=store, tickers=["A,B"])
    assert OutputStore(spark, store)["raw_prices"].current().number == 1


@pytest.mark.parametrize(
    "job", [price_jobs.load_processed_prices, price_jobs.build_technical_features]
)
def test_missing_processed_prices_are_built_from_landed_files(
    spark, tmp_path, store, job
):
    feed = [make_bar_delivery(1, "LANDED", date_at(0), 1.0)]
    daily_bars = make_bar_rows("STORED", [1.0])
    data_dir = write_tables(tmp_path, bar_feed=feed, daily_bars=daily_bars)
    price_jobs.land_raw_prices(spark, data_dir, store=store, tickers=["LANDED"])
    assert values(job(spark, data_dir, store=store), "ticker") == ["LANDED"]


def test_null_filling_is_optional_in_price_and_feature_builds(spark, tmp_path):
    content = CSV_HEADER + CSV_DATA_LINE + "2024-01-02,,,,,\n"
    bars = make_bar_rows("A", [1.0] * 5 + [None])
    data_dir = write_tables(
        tmp_path, price_files=[(1, "a.csv", content)], daily_bars=bars
    )
    for fill, expected_return in [(True, 0.0), (False, None)]:
        prices = price_jobs.build_processed_prices(
            spark, data_dir, fill=fill, warn=False
        )
        features = price_jobs.build_technical_features(spark, data_dir, fill=fill)
        assert values(prices, "ret_1d", "date") == [None, expected_return]
        assert to_sorted_tuples(features, "date", "ret_1d", "mom_5")[-1] == (
            date_at(5),
            expected_return,
            expected_return,
        )


def test_preserves_any_number_of_extra_fields(spark, tmp_path, store):
    extra_fields = {f"field_{i}": float(i) for i in range(1001)}
    extra_cells = (extra_fields, "A" * len(extra_fields), extra_fields.values())
    lines = zip((CSV_HEADER + CSV_DATA_LINE).splitlines(), extra_cells)
    content = "\n".join(",".join([line, *map(str, cells)]) for line, cells in lines)
    price_jobs.build_processed_prices(
        spark, write_price_folder(tmp_path, content, CSV_WITH_EXTRA_FIELDS), store=store
    )
    stored_df, _ = ProcessedStore(OutputStore(spark, store)).load()
    stored_fields = values(stored_df, "extra_fields", "ticker", "date")
    assert stored_fields[:2] == [extra_fields, {"fair_value": 7, "date": 8}]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_build_quarantines_invalid_data_logs_warnings_and_keeps_extra_fields(
    spark, tmp_path, store, caplog, file_format
):
    data_dir = write_price_folder(
        tmp_path,
        CSV_HEADER + CSV_DATA_LINE,
        CSV_HEADER + CSV_DATA_LINE,
        "junk",
        CSV_WITH_EXTRA_FIELDS,
    )
    prices = price_jobs.build_processed_prices(
        spark, data_dir, store=store, file_format=file_format
    )
    assert to_sorted_tuples(prices, "ticker", "ret_1d") == [("B", None), ("B", 1.0)]

    outputs = OutputStore(spark, store)
    assert to_sorted_tuples(outputs["rejected_price_files"].read()) == [
        (2, "2.csv", "empty")
    ]
    assert to_sorted_tuples(outputs["repeated_bars"].read()) == [("A", date_at(0), 1)]
    assert "calendar_gap: 1 findings, at most 8 for B" in caplog.text
    assert "null_count" in caplog.text
    stored_df, source_format = ProcessedStore(outputs).load()
    assert source_format == file_format
    assert stored_df.columns == [*PROCESSED_COLUMNS, "extra_fields"]

    assert (
        len(price_jobs.build_technical_features(spark, data_dir, store=store).columns)
        == 34
    )
    extra_fields = values(outputs["technical_features"].read(), "extra_fields", "date")
    assert extra_fields == [
        {"fair_value": 7.0, "date": 8.0},
        {"fair_value": None, "date": 9.0},
    ]


@pytest.mark.parametrize(
    "content", [CSV_HEADER + CSV_DATA_LINE + CSV_DATA_LINE, "junk"]
)
def test_strict_build_fails_before_writing(spark, tmp_path, store, content):
    data_dir = write_price_folder(tmp_path, content)
    with pytest.raises(DataQualityError):
        price_jobs.build_processed_prices(spark, data_dir, store=store, strict=True)
    assert not ProcessedStore(OutputStore(spark, store)).exists()


def test_stored_build_is_reused_until_rebuild_refreshes_all_formats(
    spark, tmp_path, store
):
    old_dir = write_price_folder(tmp_path / "old", CSV_HEADER + CSV_DATA_LINE)
    new_dir = write_price_folder(tmp_path / "new", CSV_WITH_EXTRA_FIELDS)
    price_jobs.build_processed_prices(spark, old_dir, store=store, warn=False)
    assert values(
        price_jobs.build_processed_prices(spark, new_dir, store=store), "ticker"
    ) == ["A"]
    price_jobs.build_processed_prices(
        spark, new_dir, store=store, rebuild=True, file_format="csv"
    )
    loaded_df = price_jobs.load_processed_prices(spark, new_dir, store=store)
    assert (
        to_sorted_tuples(loaded_df, "ticker", "served_from") == [("B", "parquet")] * 2
    )


def test_build_reads_raw_file_and_raises_if_missing(spark, tmp_path, empty_dir):
    file = tmp_path / "download.csv"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        price_jobs.build_processed_prices(spark, empty_dir, raw_files=str(file))
    file.write_text(CSV_HEADER + CSV_DATA_LINE)
    assert (
        price_jobs.build_processed_prices(spark, empty_dir, raw_files=str(file)).count()
        == 1
    )


def test_load_returns_same_rows_from_every_source(spark, tmp_path, store):
    bars = (
        make_bar_rows("A", [1 / 3, None, 1e-320])
        + make_bar_rows("", [1.0])
        + make_bar_rows(' "N/A", ', [2.0])
    )
    data_dir = write_tables(tmp_path, daily_bars=bars)

    def load_rows(expected_source, **options):
        df = price_jobs.load_processed_prices(spark, data_dir, store=store, **options)
        assert set(values(df, "served_from")) == {expected_source}
        return to_sorted_tuples(df.drop("served_from"))

    with pytest.raises(MissingOutputError, match="building is off"):
        load_rows(None, build=False)
    built_rows = load_rows("built")
    price_jobs.export_processed_csv(spark, data_dir, store=store)
    mtimes_before = get_file_mtimes(store)
    assert load_rows("parquet") == built_rows
    assert get_file_mtimes(store) == mtimes_before

    for commit_file in Path(store, "processed_prices_parquet").glob(f"*/{COMMIT_FILE}"):
        commit_file.unlink()
    assert load_rows("csv") == built_rows


def test_feature_build_requires_all_processed_columns(spark, empty_dir, store):
    ProcessedStore(OutputStore(spark, store)).save(
        create_input_df(spark, "daily_bars", [])
    )
    with pytest.raises(MissingColumnsError):
        price_jobs.build_technical_features(spark, empty_dir, store=store)


def test_strict_quality_report_fails_only_on_duplicate_keys(spark, tmp_path, store):
    feed = [
        make_bar_delivery(1, "A", date_at(0), 1.0),
        make_bar_delivery(2, "A", date_at(9), None),
        make_bar_delivery(3, None, None, 1.0),
    ]
    unique_keys_dir = write_tables(tmp_path / "sound", bar_feed=feed)
    report = price_jobs.price_quality_report(
        spark, unique_keys_dir, store=store, strict=True
    )
    assert set(values(report, "severity")) == {"warning"}
    assert values(OutputStore(spark, store)["keyless_bars"].read(), "bar_id") == [3]
    duplicate_keys_dir = write_tables(tmp_path / "repeated", bar_feed=feed * 2)
    with pytest.raises(DataQualityError, match="2 delivered bars"):
        price_jobs.price_quality_report(spark, duplicate_keys_dir, strict=True)


def test_export_is_sorted_within_and_across_files(spark, awkward_dir, store):
    exported_df = price_jobs.sorted_panel_export(
        spark, awkward_dir, store=store, max_rows_per_part=100
    )
    files = sorted(Path(store).rglob("part-*.parquet"))
    positions = [
        n for file in files for n in pq.ParquetFile(file).read()["row_pos"].to_pylist()
    ]
    assert len(files) > 5
    assert positions == list(range(1, exported_df.count() + 1))
    assert_same_rows(exported_df, price_jobs.sorted_panel_export(spark, awkward_dir))
