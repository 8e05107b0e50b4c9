"""Read and write the vendor's wide price CSVs: one column per field and ticker, one line per day.

::

    Price,Close,Close,Volume,Volume
    Ticker,AAA,BBB,AAA,BBB
    Date,,,,
    2024-01-02,100.0,,1000,

The third header line is optional and values are unquoted. Columns differ between files, so no
single CSV schema fits them all. Each file is instead read as one text row and parsed with array
expressions, which handles any number of layouts in one scan without a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.dates import parse_day
from fundloom.functions.numbers import finite_or_null
from fundloom.operators.large_groups import Groups, with_row_number
from fundloom.sources.schemas import BAR_COLUMNS, BAR_VALUES, FEED_VALUES

TICKERS_PER_FILE = 64

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INVALID_VALUE_CELL = rf",(?!(?:{_NUMBER}|NaN)?(?:,|\z))"


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files at ``path``, one row each: ``file_id, file_name, content``."""
    file_path = F.col("_metadata.file_path")
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64(file_path).alias("file_id"),
        file_path.alias("file_name"),
        F.col("value").alias("content"),
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Split each file into ``fields``, ``tickers`` and data ``lines``, and assign a ``status``.

    The status is ``ok`` or the first validation error: ``empty``, ``bad_header``, ``ragged``,
    ``missing_field``, ``bad_date`` or ``bad_number``. Field names are lowercased, with spaces
    replaced by underscores.
    """
    all_lines = F.col("_all_lines")
    field_line, ticker_line, third_line = (
        F.get(all_lines, index) for index in range(3)
    )
    has_date_header = third_line.rlike(r"\A[^,]*+,*+\z") & ~_starts_with_date(
        third_line
    )
    first_data_line = F.when(has_date_header, 4).otherwise(3)
    split_df = files.withColumn(
        "_all_lines", F.array_remove(F.split("content", r"\r?\n"), "")
    )
    split_df = split_df.withColumns(
        {
            "fields": _value_cells(F.translate(F.lower(field_line), " ", "_")),
            "tickers": _value_cells(ticker_line),
            "lines": F.slice(all_lines, first_data_line, F.array_size(all_lines)),
        }
    )
    column_keys = F.expr(
        "array_compact(zip_with(fields, tickers, (f, t) -> f || ',' || t))"
    )
    has_duplicate_columns = F.size(F.array_distinct(column_keys)) < F.size(column_keys)
    status = (
        F.when(ticker_line.isNull(), "empty")
        .when(_starts_with_date(ticker_line) | has_duplicate_columns, "bad_header")
        .when(
            F.exists(all_lines, lambda line: _count_commas(line) != F.size("fields")),
            "ragged",
        )
        .when(
            F.size(F.array_except(F.lit(list(FEED_VALUES)), "fields")) > 0,
            "missing_field",
        )
        .when(~F.forall("lines", _starts_with_date), "bad_date")
        .when(
            F.exists("lines", lambda line: line.rlike(_INVALID_VALUE_CELL)),
            "bad_number",
        )
        .otherwise("ok")
    )
    # The inline generator blocks predicate pushdown on the status, which would parse twice.
    result = F.struct(status.alias("status"), "fields", "tickers", "lines")
    return split_df.select("file_id", "file_name", F.inline(F.array(result)))


def build_file_report(validated_df: DataFrame) -> DataFrame:
    """Return each file's status and, for valid files, the ticker and data line counts."""
    is_valid = F.col("status") == "ok"
    return validated_df.select(
        "file_id",
        "status",
        F.when(is_valid, F.size(F.array_distinct("tickers")))
        .cast("bigint")
        .alias("n_tickers"),
        F.when(is_valid, F.size("lines")).cast("bigint").alias("n_lines"),
    )


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, each with its ``reason``."""
    return validated_df.filter("status != 'ok'").selectExpr(
        "file_id", "file_name", "status AS reason"
    )


def to_long(validated_df: DataFrame) -> DataFrame:
    """Unpivot valid files to one typed bar per data line and ticker, including all-null bars.

    ``adj_close`` falls back to ``close`` only in files that have no ``adj_close`` field at all.
    """
    bars = _explode_bars(
        validated_df.filter("status = 'ok'"), F.array().cast("array<string>")
    )
    return bars.select("file_id", *BAR_COLUMNS)


def parse_bars_and_rejects(validated_df: DataFrame) -> DataFrame:
    """Return the bars from ``to_long`` plus one row per rejected file, in a single pass.

    ``extra_fields`` maps the name of each non-standard field in the file to the bar's value.
    """
    bars = _explode_bars(
        validated_df, F.array_except("fields", F.lit(list(BAR_VALUES)))
    )
    extra_indices = F.slice("_places", len(BAR_VALUES) + 1, F.size("_extras"))
    extra_values = F.map_from_arrays(
        "_extras", F.transform(extra_indices, _parse_number_at)
    )
    return bars.select(
        "file_id",
        F.when(F.col("status") != "ok", F.col("file_name")).alias("file_name"),
        "status",
        *BAR_COLUMNS,
        F.when(F.size("_extras") > 0, extra_values).alias("extra_fields"),
    )


def layout_defect() -> Column:
    """Return the reason a bar cannot be written to an unquoted wide file, or null if it can."""
    bad_ticker = F.when(F.col("ticker").rlike(r"[,\r\n]"), "separator_in_ticker")
    return bad_ticker.when(~F.year("date").between(1, 9999), "date_out_of_range")


def write_price_files(
    bars: DataFrame, path: str, tickers_per_file: int = TICKERS_PER_FILE
) -> None:
    """Write bars as wide files under a new directory.

    Bars must be unique per ticker and date and have no ``layout_defect``. Tickers are assigned to
    files alphabetically, so file size is bounded by the number of dates. Every file has a line for
    every date in ``bars``, so a ticker reads back the same regardless of which file it is in.
    """
    tickers = bars.select("ticker").distinct()
    file_assignments = with_row_number(
        tickers, Groups.measure(tickers), ["ticker"], "number"
    ).select("ticker", F.expr(f"(number - 1) div {tickers_per_file} AS file"))
    files = file_assignments.groupBy("file").agg(
        F.sort_array(F.collect_list("ticker")).alias("tickers")
    )
    header = F.array(
        _line(F.lit("Price"), "tickers", lambda field, ticker: F.lit(field.title())),
        _line(F.lit("Ticker"), "tickers", lambda field, ticker: ticker),
        _line(F.lit("Date"), "tickers", lambda field, ticker: F.lit("")),
    )
    header_lines = files.select(
        "file", F.posexplode(header).alias("header_line", "text")
    )

    dates = bars.select(F.collect_set("date")).scalar()
    bars_by_ticker = F.map_from_entries(
        F.collect_list(F.struct("ticker", F.struct(*FEED_VALUES)))
    )
    line_text = _line(
        F.col("date"), "bars", lambda field, bar: F.concat_ws("", bar[field])
    )
    data_lines = (
        bars.join(file_assignments, "ticker")
        .groupBy("file", "date")
        .agg(bars_by_ticker.alias("bars"))
        .join(files.withColumn("date", F.explode(dates)), ["file", "date"], "right")
        .withColumn(
            "bars", F.transform("tickers", lambda ticker: F.col("bars")[ticker])
        )
        .select("file", "date", line_text.alias("text"))
    )
    (
        header_lines.unionByName(data_lines, allowMissingColumns=True)
        .repartition("file")
        .sortWithinPartitions("file", F.asc_nulls_first("date"), "header_line")
        .select("file", "text")
        .write.partitionBy("file")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )


def _explode_bars(validated_df: DataFrame, extra_fields: Column) -> DataFrame:
    """Explode to one row per data line and ticker. ``_places`` indexes its values in ``_cells``."""
    fields = {name: F.lit(name) for name in BAR_VALUES}
    fields["adj_close"] = F.expr(
        "IF(array_contains(fields, 'adj_close'), 'adj_close', 'close')"
    )
    is_valid = F.col("status") == "ok"
    file_cols = ("file_id", "file_name", "status", "_extras")
    layout = F.when(
        is_valid, _layout(F.concat(F.array(*fields.values()), extra_fields))
    )
    lines = F.when(is_valid, F.col("lines")).otherwise(F.array(F.lit(None)))
    return (
        validated_df.withColumns({"_layout": layout, "_extras": extra_fields})
        .select(*file_cols, "_layout", F.explode(lines).alias("_line"))
        .withColumns(
            {"date": _first_cell("_line").cast("date"), "_cells": _value_cells("_line")}
        )
        .select(
            *file_cols,
            "date",
            "_cells",
            F.explode_outer("_layout").alias("ticker", "_places"),
        )
        .withColumns(
            {
                name: _parse_number_at(F.col("_places")[i])
                for i, name in enumerate(fields)
            }
        )
    )


def _parse_number_at(place: Column) -> Column:
    return finite_or_null(F.get("_cells", place).try_cast("double"))


def _line(
    first_cell: Column, array_col: str, format_cell: Callable[[str, Column], Column]
) -> Column:
    """Build a CSV line with one cell per field and element of the per-ticker ``array_col``."""

    def format_cells(field: str) -> Column:
        return F.transform(array_col, lambda element: format_cell(field, element))

    return F.concat_ws(",", first_cell, *map(format_cells, FEED_VALUES))


def _layout(fields: Column) -> Column:
    """Map each ticker in a file to its cell index for each of ``fields``, or null if missing."""

    def add_field(layout: Column, field: Column) -> Column:
        columns = F.transform("tickers", lambda ticker, index: F.struct(ticker, index))
        field_columns = F.filter(
            columns, lambda _, index: F.get("fields", index) == field
        )
        return F.map_zip_with(
            layout,
            F.map_from_entries(field_columns),
            lambda _, indices, index: F.array_append(indices, index),
        )

    empty_entries = "transform(array_distinct(tickers), t -> struct(t, cast(array() AS array<int>)))"
    initial_layout = F.map_from_entries(F.expr(empty_entries)).cast(
        "map<string, array<int>>"
    )
    return F.aggregate(fields, initial_layout, add_field)


def _first_cell(line: Column | str) -> Column:
    return F.substring_index(line, ",", 1)


def _value_cells(line: Column | str) -> Column:
    return F.slice(F.split(line, ","), 2, F.octet_length(line))


def _count_commas(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))


def _starts_with_date(line: Column) -> Column:
    return parse_day(_first_cell(line)).isNotNull()
