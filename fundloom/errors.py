"""Errors raised when an input cannot be processed safely."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """An input table is missing columns that an operator requires."""


class DataQualityError(ValueError):
    """A job in strict mode found data that it would otherwise quarantine or report."""


class MissingOutputError(FileNotFoundError):
    """A job tried to read an output that no run has committed."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has all the given columns."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
