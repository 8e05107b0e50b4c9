"""Versioned job outputs with atomic commits.

An output is a directory of numbered versions: ``v00000001``, ``v00000002`` and so on. A version is
committed once its ``_commit.json`` exists, and readers use the latest committed version. An
interrupted run therefore leaves the previous version in use. Nothing is overwritten or deleted.
"""

import json
import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundloom.errors import MissingOutputError
from fundloom.settings import WRITE_CONF, preferring
from fundloom.sources.csv_files import read_csv, write_csv
from fundloom.sources.files import Folder, new_scratch_path

FILE_FORMATS = ("parquet", "csv")
COMMIT_FILE = "_commit.json"


class Version(NamedTuple):
    """A committed write, with its commit metadata in ``notes``."""

    number: int
    path: str
    notes: dict[str, Any]

    @property
    def schema(self) -> StructType:
        """The schema that the rows were written with."""
        return StructType.fromJson(self.notes["schema"])

    @property
    def n_rows(self) -> int:
        """The row count, available only if the version was written with ``counted=True``."""
        return self.notes["rows"]


class Output:
    """A named job output. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(None, map(self._version, sorted(self._numbers(), reverse=True)))

    def layers(self, number: int | None = None) -> list[Version]:
        """Return a version (the current one by default), then its ancestors via ``extends``."""
        chain = [self.current() if number is None else self._version(number)]
        while chain[-1] and (parent_version := chain[-1].notes.get("extends")):
            chain.append(self._version(parent_version))
        if chain[-1] is None:
            raise MissingOutputError(
                f"a version that is still needed is missing from {self.path}"
            )
        return chain

    def superseded(self) -> list[str]:
        """Return the paths of older versions that the current version does not depend on."""
        live = {version.number for version in self.layers()} if self.exists() else {0}
        older = (number for number in sorted(self._numbers()) if number < max(live))
        return [
            f"{self.path}/{_name(number)}" for number in older if number not in live
        ]

    def exists(self) -> bool:
        """Check whether the output has a committed version."""
        return next(self.versions(), None) is not None

    def current(self) -> Version:
        """Return the latest committed version."""
        version = next(self.versions(), None)
        if version is None:
            raise MissingOutputError(f"no completed output in {self.path}")
        return version

    def publish(self, write_fn: Callable[[str], dict[str, Any] | None]) -> Version:
        """Call ``write_fn`` with a new version's path, then commit with the metadata it returns."""
        number = max(self._numbers(), default=0) + 1
        path = f"{self.path}/{_name(number)}"
        metadata = write_fn(path) or {}
        self._folder.publish_text(
            f"{_name(number)}/{COMMIT_FILE}", json.dumps(metadata)
        )
        return Version(number, path, metadata)

    def write(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        counted: bool = False,
        **metadata: Any,
    ) -> Version:
        """Commit ``rows`` as a new version. ``counted`` records the row count during the write."""
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"file format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        metadata.update(format=file_format, schema=rows.schema.jsonValue())
        observation = Observation()
        if counted:
            rows = rows.observe(observation, F.count("*").alias("rows"))

        def write_files(path: str) -> dict[str, Any]:
            if file_format == "csv":
                write_csv(rows, path)
            else:
                rows.write.parquet(path)
            if counted:
                metadata["rows"] = observation.get["rows"]
            return metadata

        with preferring(rows.sparkSession, WRITE_CONF):
            return self.publish(write_files)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (the current one by default) using its recorded schema."""
        version = version or self.current()
        return self._read_files(version.path, version.notes["format"], version.schema)

    def save(self, rows: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Write the rows and read them back, so that downstream steps do not recompute them."""
        return self.read(self.write(rows, file_format))

    def derive(
        self, source: "Output", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Materialize a transformation of the source's current version, unless up to date."""
        upstream = source.current()
        if (
            not self.exists()
            or self.current().notes.get("source_version") != upstream.number
        ):
            self.write(transform(source.read(upstream)), source_version=upstream.number)

    def _read_files(self, path: str, file_format: str, schema: StructType) -> DataFrame:
        if file_format == "csv":
            return read_csv(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)

    def _version(self, number: int) -> Version | None:
        commit_json = self._folder.read_text(f"{_name(number)}/{COMMIT_FILE}")
        return (
            Version(number, f"{self.path}/{_name(number)}", json.loads(commit_json))
            if commit_json
            else None
        )

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self._folder.names()
            if re.fullmatch(r"v\d{8}", name)
        ]


class OutputStore:
    """The root directory of a job's outputs. Defaults to a new directory in shared scratch."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "store")

    def __getitem__(self, name: str) -> Output:
        return Output(self.spark, f"{self.path}/{name}")

    def superseded(self) -> list[str]:
        """Return the paths that a retention job may delete once the store's jobs have finished."""
        names = sorted(Folder(self.spark, self.path).names())
        return [path for name in names for path in self[name].superseded()]


def _name(number: int) -> str:
    return f"v{number:08d}"
