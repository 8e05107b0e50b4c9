"""Split a backlog of input records into batches."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_fetch_time(df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Yield batches covering equal ``fetched_at`` intervals, oldest first."""
    if num_batches < 1:
        raise ValueError(f"the number of batches must be at least 1, not {num_batches}")
    micros = F.unix_micros("fetched_at")
    min_micros, max_micros = df.select(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        yield df
        return
    bounds = (
        min_micros + (max_micros + 1 - min_micros) * i // num_batches
        for i in range(num_batches + 1)
    )
    for start, end in pairwise(F.timestamp_micros(F.lit(bound)) for bound in bounds):
        yield df.filter((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))
