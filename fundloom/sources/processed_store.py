"""Storage for the processed price table, as Parquet, CSV or both."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from fundloom.errors import MissingOutputError
from fundloom.sources.csv_files import restore_empty_tickers
from fundloom.sources.outputs import FILE_FORMATS, OutputStore


class LoadedPrices(NamedTuple):
    """The processed prices and their source (``route``): ``parquet``, ``csv`` or ``built``."""

    prices: DataFrame
    route: str


class ProcessedStore:
    """Stored copies of the processed price table, one per format. Ignores uncommitted writes."""

    def __init__(self, store: OutputStore):
        self._path = store.path
        self._copies = {
            name: store[f"processed_prices_{name}"] for name in FILE_FORMATS
        }

    def exists(self) -> bool:
        """Check whether a committed copy exists in any format."""
        return any(output.exists() for output in self._copies.values())

    def save(self, prices: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Write the table and read it back, also refreshing any copy in the other format."""
        if file_format not in self._copies:
            raise ValueError(
                f"file format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        for format_name, output in self._copies.items():
            if format_name == file_format or output.exists():
                prices = restore_empty_tickers(output.save(prices, format_name))
        return prices

    def load(self, build: Callable[[], DataFrame] | None = None) -> LoadedPrices:
        """Load Parquet, falling back to CSV, then to saving ``build()``. Raise if none applies."""
        for format_name, output in self._copies.items():
            if output.exists():
                return LoadedPrices(restore_empty_tickers(output.read()), format_name)
        if build is None:
            raise MissingOutputError(
                f"no processed prices in {self._path}, and building is off"
            )
        return LoadedPrices(self.save(build()), "built")
