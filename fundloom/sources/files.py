"""Helpers for directories on any Hadoop file system and for a session's shared scratch space."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_temporary_tables: ContextVar[list["Folder"] | None] = ContextVar(
    "temporary_tables", default=None
)


class Folder:
    """Hadoop FileSystem wrapper for file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def is_file(self) -> bool:
        """Return whether the path is a regular file rather than a directory."""
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the entry names in the directory, or an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file in the directory, or None if it does not exist."""
        file_path = self._path.suffix(f"/{name}")
        if not self._fs.exists(file_path):
            return None
        stream = self._fs.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path.suffix(f"/{temp_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within the directory."""
        if not self._fs.rename(
            self._path.suffix(f"/{name}"), self._path.suffix(f"/{new_name}")
        ):
            raise OSError(f"could not publish {new_name} in {self._path.toString()}")

    def _remove(self) -> None:
        self._fs.delete(self._path, True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str, lasting: bool = False) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory and read it back.

    This truncates the lineage and freezes the values, and the copy survives executor loss. Inside a
    ``temporary_scratch`` block, the copy is deleted on exit unless ``lasting`` is set.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, prefix), lasting)


class IterationCheckpoint:
    """Checkpoint for a large table rewritten on each iteration. Only the latest copy is kept."""

    def __init__(self, prefix: str):
        self._label, self._path = prefix, None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint, which they may depend on."""
        path = new_scratch_path(rows.sparkSession, self._label)
        checkpointed_df = _store(rows, path, lasting=False)
        if self._path:
            Folder(rows.sparkSession, self._path)._remove()
        self._path = path
        return checkpointed_df


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the temporary tables that ``materialize`` created inside the block."""
    tables: list[Folder] = []
    token = _temporary_tables.set(tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for table in tables:
            table._remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _store(rows: DataFrame, path: str, lasting: bool) -> DataFrame:
    rows.write.parquet(path)
    if not lasting and (tables := _temporary_tables.get()) is not None:
        tables.append(Folder(rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundloom-"))
    return sc.getCheckpointDir()
