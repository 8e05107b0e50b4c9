"""Spark configuration for the jobs. These defaults never override explicit session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

WRITE_CONF = {
    # The JVM does not JIT-compile methods over 8000 bytes, and a stage that computes all features
    # exceeds that. With this limit Spark runs such a stage as smaller methods, about twice as fast.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike the default INT96 encoding, this allows data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Without this, shuffle files from iterative jobs accumulate until the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Streaming state that is not bounded by a watermark must be kept off the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Without this, every state store preallocates megabytes of disk per partition, regardless of size.
ROCKSDB_NO_PREALLOCATION_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}

# Allows streaming deduplication of rows partitioned by a subset of the key columns. Spark marks
# this setting internal because state is lost if the partitioning ever changes: use it only after a
# ``repartition`` whose columns and partition count are fixed for the life of the checkpoint.
RELAXED_STATE_DISTRIBUTION_CONF = {
    "spark.sql.streaming.statefulOperator.useStrictDistribution": "false"
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def only_named_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins, so only explicit ``broadcast`` hints apply.

    Spark estimates table size from file size, but a table of row numbers is many times larger in
    memory than on disk.
    """
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
