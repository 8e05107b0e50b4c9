"""The fund universe: the tickers to process and their date ranges."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.defaults import START_DATE
from fundloom.functions.dates import as_day, parse_day
from fundloom.sources.schemas import INPUT_SCHEMAS
from fundloom.sources.tables import create_local_table


def create_universe(spark: SparkSession, tickers: Sequence[str]) -> DataFrame:
    """Create a universe table for the given tickers, with the default start and no end date."""
    funds = [(ticker, None, None) for ticker in dict.fromkeys(tickers)]
    return create_local_table(spark, funds, INPUT_SCHEMAS["fund_universe"])


def with_date_bounds(
    universe: DataFrame, start: str | dt.date | None, end: str | dt.date | None
) -> DataFrame:
    """Override the start date, end date or both for all funds. Invalid dates raise immediately."""
    bounds = {"start_date": start, "end_date": end}
    return universe.withColumns(
        {
            name: F.lit(as_day(day).isoformat())
            for name, day in bounds.items()
            if day is not None
        }
    )


def get_valid_funds(universe: DataFrame) -> DataFrame:
    """Return funds with valid bounds, parsed as dates. A null ``end_date`` means open-ended."""
    return universe.filter(_rejection_reason().isNull()).select(
        "ticker",
        F.coalesce(parse_day("start_date"), F.lit(START_DATE)).alias("start_date"),
        parse_day("end_date").alias("end_date"),
    )


def rejected_funds(universe: DataFrame) -> DataFrame:
    """Return funds with a bound that is not a valid YYYY-MM-DD date, with the rejection reason."""
    return universe.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def _rejection_reason() -> Column:
    def is_invalid_date(col_name: str) -> Column:
        return F.col(col_name).isNotNull() & parse_day(col_name).isNull()

    return F.when(is_invalid_date("start_date"), "bad_start_date").when(
        is_invalid_date("end_date"), "bad_end_date"
    )
