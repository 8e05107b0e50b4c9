"""Strict date and timestamp parsing, and UTC date arithmetic."""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TZ_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_STRICT_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_TZ_OFFSET_PATTERN})\z"
)
_LENIENT_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN})(?:[T ](\d\d:\d\d)(:\d\d(?:[.,]\d+)?)?({_TZ_OFFSET_PATTERN})?)?\z"


def as_day(value: str | dt.date) -> dt.date:
    """Convert a job parameter to a date. Strings must be valid dates in YYYY-MM-DD format."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not re.fullmatch(_DATE_PATTERN, value):
        raise ValueError(f"{value!r} is not a YYYY-MM-DD date")
    return dt.date.fromisoformat(value)


def parse_day(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date, or return null. A plain cast is much more lenient."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text).try_cast("date")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or timestamp, or return null. Assume UTC if there is no offset."""
    text = as_column(text)

    def extract_group(group: int, default: str) -> Column:
        extracted = F.regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, group)
        return F.regexp_replace(extracted, r"\A\z", default)

    normalized = F.concat(
        extract_group(1, "invalid"),
        F.lit("T"),
        extract_group(2, "00:00"),
        F.translate(extract_group(3, ":00"), ",", "."),
        extract_group(4, "Z"),
    )
    return (
        F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def time_bucket(timestamp: ColumnOrName, hours: int) -> Column:
    """Return the index of a timestamp's ``hours``-long bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / (hours * SECONDS_PER_HOUR))


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")
