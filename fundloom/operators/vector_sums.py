"""Tree aggregation of per-partition NumPy vectors, for statistics too wide to store as columns."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundloom.settings import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_TREE_FAN_IN = 8


def tree_sum_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Sum one vector per partition, using a tree reduction to limit fan-in at tasks and the driver."""

    def sum_vectors(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        vectors = (
            np.frombuffer(vector.as_py())
            for batch in batches
            for vector in batch["vector"]
        )
        return sum(vectors, np.zeros(length))

    def aggregate_partitions(
        input_df: DataFrame, agg_fn: Callable[[Batches], np.ndarray]
    ) -> DataFrame:
        def map_partition(batches: Batches) -> Batches:
            yield pa.record_batch(
                {"vector": [agg_fn(batches).astype(np.float64).tobytes()]}
            )

        return input_df.mapInArrow(map_partition, "vector binary")

    partial_sums = aggregate_partitions(df, partition_fn)
    n_partitions = max(get_shuffle_partitions(df.sparkSession), _TREE_FAN_IN + 1)
    while n_partitions > _TREE_FAN_IN:
        n_partitions = math.isqrt(n_partitions)
        partial_sums = aggregate_partitions(
            partial_sums.repartition(n_partitions), sum_vectors
        )
    return sum_vectors(partial_sums.toArrow().to_batches())
