"""Helpers for running checkpointed streaming queries that resume from the previous run."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fundloom.settings import ROCKSDB_STATE_CONF, preferring
from fundloom.sources.files import temporary_scratch
from fundloom.sources.outputs import OutputStore

FILES_PER_BATCH = 1000


def run_stream(
    writer: DataStreamWriter,
    store: OutputStore,
    checkpoint_name: str,
    poll_seconds: int | None,
) -> None:
    """Process all available files and stop, or poll for new ones if ``poll_seconds`` is set."""
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with preferring(store.spark, ROCKSDB_STATE_CONF):
        query = writer.option(
            "checkpointLocation", f"{store.path}/_progress/{checkpoint_name}"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def create_merge_writer(
    stream_df: DataFrame, merge_fn: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Create a writer that calls ``merge_fn`` on each micro-batch.

    The last batch may be replayed after a restart.
    """
    return create_merge_writer_with_batch_id(
        stream_df, lambda batch_df, _: merge_fn(batch_df)
    )


def create_merge_writer_with_batch_id(
    stream_df: DataFrame, merge_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Like ``create_merge_writer``, but also pass the batch ID to ``merge_fn``.

    The writer uses update mode, so aggregations emit only the rows that changed.
    """

    def merge_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch():
            merge_fn(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(merge_and_clean_up)
