"""Jobs that ingest, validate, build and update the stored price tables."""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.errors import DataQualityError
from fundloom.incremental.batches import split_by_fetch_time
from fundloom.incremental.prices import PriceHistory
from fundloom.operators import quality
from fundloom.operators.bars import (
    drop_empty_dates,
    has_bar_key,
    get_latest_bars,
    filter_to_universe,
)
from fundloom.operators.explore import with_global_row_number
from fundloom.operators.features import with_technical_features
from fundloom.operators.keys import anti_join
from fundloom.operators.returns import processed_prices
from fundloom.plans.inputs import InputTables
from fundloom.plans.steps import select_funds, set_aside
from fundloom.sources import wide_csv
from fundloom.sources.files import materialize
from fundloom.sources.outputs import OutputStore
from fundloom.sources.processed_store import ProcessedStore
from fundloom.sources.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUES,
    FEED_VALUES,
    PROCESSED_COLUMNS,
)

log = logging.getLogger(__name__)


def land_raw_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    tickers: Sequence[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    tickers_per_file: int = wide_csv.TICKERS_PER_FILE,
) -> DataFrame:
    """Write the latest vendor bars for the selected funds and dates as wide raw price files.

    The end date is exclusive, and dates on which no fund has a value are dropped. Bars that the
    wide format cannot represent are quarantined. The new files replace the previous ones only if
    all of them pass read-back validation. Returns the bars read back, excluding all-null ones.
    """
    inputs = InputTables(spark, data_dir)
    outputs = OutputStore(spark, store)
    funds = select_funds(inputs, outputs, tickers, start, end)
    latest_bars = get_latest_bars(filter_to_universe(inputs.table("bar_feed"), funds))
    latest_bars = materialize(
        latest_bars.withColumn("reason", wide_csv.layout_defect()), "bars"
    )
    invalid_bars = latest_bars.filter("reason IS NOT NULL")
    set_aside(
        invalid_bars, outputs["unlandable_bars"], "bars that a wide file cannot hold"
    )

    def write_and_validate(path: str) -> None:
        valid_bars = drop_empty_dates(latest_bars.filter("reason IS NULL"))
        wide_csv.write_price_files(valid_bars, path, tickers_per_file)
        if rejected := wide_csv.get_rejected_files(
            _inspect_files_at(spark, path)
        ).first():
            raise DataQualityError(
                f"{rejected.file_name} does not read back: {rejected.reason}"
            )

    bars = wide_csv.to_long(
        _inspect_files_at(spark, outputs["raw_prices"].publish(write_and_validate).path)
    )
    return bars.select("date", "ticker", *FEED_VALUES).dropna(
        how="all", subset=FEED_VALUES
    )


def build_processed_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    raw_files: str | None = None,
    file_format: str = "parquet",
    rebuild: bool = False,
    strict: bool = False,
    warn: bool = True,
    fill: bool = True,
) -> DataFrame:
    """Build and store the validated table of bars, returns and forward labels from wide files.

    Reads ``raw_files`` if given, falling back to the store's raw price files and then to the
    ``price_files`` table. An existing table is reused unless ``rebuild`` is set. Invalid files and
    tickers with duplicate dates are quarantined; with ``strict``, either fails the job before the
    table is written. Extra vendor fields are stored in a map column but not returned. With
    ``fill=False``, missing prices are not forward-filled when computing returns.
    """
    outputs = OutputStore(spark, store)
    processed_store = ProcessedStore(outputs)
    if processed_store.exists() and not rebuild:
        return processed_store.load().prices.select(*PROCESSED_COLUMNS)

    if raw_files is None and outputs["raw_prices"].exists():
        raw_files = outputs["raw_prices"].current().path
    files = (
        _inspect_files_at(spark, raw_files)
        if raw_files
        else InputTables(spark, data_dir).price_files()
    )
    prices = processed_store.save(
        processed_prices(_load_valid_bars(files, outputs, strict), fill), file_format
    )
    if warn:
        _store_findings(quality.check_prices(prices), outputs)
    return prices.select(*PROCESSED_COLUMNS)


def load_processed_prices(
    spark: SparkSession, data_dir: str, *, store: str | None = None, build: bool = True
) -> DataFrame:
    """Load the processed prices from Parquet, falling back to CSV and then to building them.

    The build uses the store's raw price files if there are any, otherwise ``daily_bars``.
    ``served_from`` records the source used. With ``build=False``, a missing table raises an error.
    """
    outputs = OutputStore(spark, store)
    build_fallback = partial(
        _build_fallback_prices, InputTables(spark, data_dir), outputs
    )
    loaded = ProcessedStore(outputs).load(build_fallback if build else None)
    return loaded.prices.withColumn("served_from", F.lit(loaded.route))


def export_processed_csv(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Export the processed daily bars as CSV for non-Parquet consumers, then load the store."""
    outputs = OutputStore(spark, store)
    ProcessedStore(outputs).save(InputTables(spark, data_dir).prices(), "csv")
    return load_processed_prices(spark, data_dir, store=outputs.path, build=False)


def price_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check the vendor feed for duplicate keys, missing values and long calendar gaps.

    Only duplicate keys count as errors, and they fail the job only with ``strict``.
    """
    outputs = OutputStore(spark, store)
    feed = InputTables(spark, data_dir).table("bar_feed")
    set_aside(
        feed.filter(~has_bar_key()),
        outputs["keyless_bars"],
        "bars without ticker or date",
    )
    findings = _store_findings(
        quality.check_deliveries(feed), outputs, "delivery_findings"
    )
    if strict and (error := findings.filter("severity = 'error'").first()):
        raise DataQualityError(
            f"{error.amount} delivered bars repeat a ticker and date"
        )
    return findings


def build_technical_features(
    spark: SparkSession, data_dir: str, *, store: str | None = None, fill: bool = True
) -> DataFrame:
    """Compute and store the full feature table, building the processed prices first if missing.

    Extra columns of the processed table are stored but not returned. With ``fill=False``, nothing
    computed by this job forward-fills missing prices.
    """
    outputs = OutputStore(spark, store)
    build_fallback = partial(
        _build_fallback_prices, InputTables(spark, data_dir), outputs, fill
    )
    prices = ProcessedStore(outputs).load(build_fallback).prices
    features = outputs["technical_features"].save(with_technical_features(prices, fill))
    return features.drop(*set(prices.columns).difference(PROCESSED_COLUMNS))


def feed_to_technical_features(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    tickers: Sequence[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Run the full price pipeline: ingest vendor bars, build processed prices and add features.

    The result has a row for every ingested fund and date, with null values where there is no bar.
    """
    store = OutputStore(spark, store).path
    land_raw_prices(spark, data_dir, store=store, tickers=tickers, start=start, end=end)
    build_processed_prices(spark, data_dir, store=store, rebuild=True, strict=True)
    return build_technical_features(spark, data_dir, store=store)


def sorted_panel_export(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    max_rows_per_part: int = 5_000_000,
) -> DataFrame:
    """Export the daily bars globally sorted by ticker and date, with a global row number.

    Reading the files in name order yields ascending ``row_pos``.
    """
    bars = InputTables(spark, data_dir).bars()
    rows_per_core = bars.count() // spark.sparkContext.defaultParallelism + 1
    sorted_bars = with_global_row_number(bars, min(rows_per_core, max_rows_per_part))
    version = OutputStore(spark, store)["sorted_panel"].publish(
        sorted_bars.write.partitionBy("part").parquet
    )
    return spark.read.schema(sorted_bars.schema).parquet(version.path).drop("part")


def upsert_price_bars(
    spark: SparkSession, data_dir: str, *, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert new, late-arriving and corrected vendor bars into the stored price history.

    ``change`` marks each bar as ``inserted``, ``updated`` or ``unchanged`` relative to
    ``daily_bars``, and ``bar_id`` identifies its source record in the feed.
    """
    inputs = InputTables(spark, data_dir)
    history = PriceHistory(OutputStore(spark, store))
    history.seed(inputs.table("daily_bars"))
    for batch in split_by_fetch_time(inputs.table("bar_feed"), batches):
        history.merge(batch)

    bar_values = F.struct(*BAR_VALUES)
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == bar_values, "unchanged")
        .otherwise("updated")
    )
    original_bars = inputs.bars().select(*BAR_KEY, bar_values.alias("before"))
    merged = history.bars.read().join(original_bars, list(BAR_KEY), "left")
    return merged.select(*BAR_COLUMNS, "bar_id", change_type.alias("change"))


def refresh_technical_features(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Merge the vendor feed into the stored bars and recompute only the affected features."""
    inputs = InputTables(spark, data_dir)
    history = PriceHistory(OutputStore(spark, store))
    history.seed(inputs.table("daily_bars"))
    history.refresh_features()
    history.merge(inputs.table("bar_feed"))
    history.refresh_features()
    return history.features.read()


def _inspect_files_at(spark: SparkSession, path: str) -> DataFrame:
    return wide_csv.validate_files(wide_csv.read_price_files(spark, path))


def _load_valid_bars(
    files: DataFrame, outputs: OutputStore, strict: bool = False
) -> DataFrame:
    """Parse the files into bars, quarantining invalid files and tickers with duplicate dates.

    Duplicates are detected before any window function runs, because a ticker's window partition is
    bounded in size only if its dates are unique.
    """
    parsed = materialize(wide_csv.parse_bars_and_rejects(files), "bars")
    rejected_files = wide_csv.get_rejected_files(parsed)
    duplicates_output = outputs["repeated_bars"]
    set_aside(
        rejected_files,
        outputs["rejected_price_files"],
        "unloadable price files",
        strict,
    )
    bars = parsed.filter("status = 'ok'").select(*BAR_COLUMNS, "extra_fields")
    set_aside(
        quality.find_duplicate_keys(bars),
        duplicates_output,
        "dates that a ticker has twice",
        strict,
    )
    return anti_join(bars, duplicates_output.read().select("ticker"))


def _build_fallback_prices(
    inputs: InputTables, outputs: OutputStore, fill: bool = True
) -> DataFrame:
    """Build processed prices from the store's raw price files, falling back to the daily bars."""
    if not outputs["raw_prices"].exists():
        return processed_prices(inputs.histories(), fill)
    files = _inspect_files_at(inputs.spark, outputs["raw_prices"].current().path)
    return processed_prices(_load_valid_bars(files, outputs), fill)


def _store_findings(
    findings: DataFrame, outputs: OutputStore, name: str = "price_findings"
) -> DataFrame:
    """Store the findings and log only a summary per check, as they grow with the fund universe."""
    stored_findings = outputs[name].save(findings)
    worst_finding = F.max(F.struct("amount", "subject"))
    summary = stored_findings.groupBy("check_name").agg(F.count("*"), worst_finding)
    for check_name, count, (amount, subject) in summary.collect():
        log.warning(
            "%s: %d findings, at most %d for %s", check_name, count, amount, subject
        )
    return stored_findings
