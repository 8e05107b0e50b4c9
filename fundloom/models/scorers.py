"""Models that map each text to one logit per sentiment class."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fundloom.settings import get_shuffle_partitions
from fundloom.sources.files import materialize
from fundloom.sources.tables import collect_if_small

CLASSES = ("negative", "neutral", "positive")

# Maximum input length, measured in each sentiment model's own tokens.
MAX_TOKENS = 128

MAX_BROADCAST_WORDS = 500_000

_WORD_PATTERN = "[A-Za-z0-9]+"

# Maps ASCII letters and digits to their lower case, and every other byte to a space.
_WORD_BYTE_TABLE = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


class SentimentModel(Protocol):
    """Model interface required by the scoring operators."""

    class_order: Sequence[str]

    def with_logits(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add an array of logits in ``class_order``. A null text is not scored and gets null."""


@dataclass(frozen=True)
class BatchModel:
    """Batch inference with an arbitrary Python model, loaded once per worker.

    ``load`` runs on the executors. It returns a function from an array of texts to a matrix with a
    row of logits per text. Inference costs far more than a shuffle, so texts are deduplicated,
    repartitioned across all cores and sorted by length to minimise padding.
    """

    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    class_order: Sequence[str]
    batch_size: int = 64

    def with_logits(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        logits_type = ArrayType(DoubleType())
        predict_udf = predict_batch_udf(
            self.load, return_type=logits_type, batch_size=self.batch_size
        )
        n_partitions = get_shuffle_partitions(df.sparkSession)
        texts = _distinct_texts(df, text).repartition(n_partitions, "_digest")
        sorted_texts = texts.sortWithinPartitions(F.length("text"))
        return _join_logits(
            df,
            text,
            sorted_texts.select("_digest", predict_udf("text").alias(output_col)),
        )


class WordWeightModel:
    """A linear bag-of-words model that sums the weights of a text's first ``MAX_TOKENS`` words.

    Words are runs of ASCII letters and digits, lower-cased. A weight table within the broadcast
    limits is looked up inside each task; a larger one is joined to the exploded words instead.
    """

    class_order = CLASSES

    def __init__(self, weights: DataFrame, max_broadcast: int = MAX_BROADCAST_WORDS):
        """``weights`` must have a unique ``token`` key and one ``w_<class>`` column per class."""
        weight_cols = (F.col(f"w_{label}").alias(label) for label in CLASSES)
        self._weights = weights.filter("token != ''").select("token", *weight_cols)
        self._small = collect_if_small(self._weights, "token", max_broadcast)

    def with_logits(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        if self._small is None:
            return self._with_joined_logits(df, text, output_col)
        vocab = pa.array([row.token for row in self._small], pa.string())
        weights = np.array([*(row[1:] for row in self._small), (0.0, 0.0, 0.0)])

        @F.arrow_udf("array<double>")
        def word_logits(texts: pa.Array) -> pa.Array:
            words = _tokenize_batch(texts.fill_null(""))
            text_indices = pc.list_parent_indices(words).to_numpy()
            token_ids = (
                pc.index_in(words.flatten(), vocab).fill_null(len(vocab)).to_numpy()
            )
            logits = [
                np.bincount(text_indices, column[token_ids], len(texts))
                for column in weights.T
            ]
            flat_logits = np.column_stack(logits).ravel().astype(float)
            offsets = np.arange(0, len(flat_logits) + 1, len(CLASSES))
            return pa.ListArray.from_arrays(offsets, flat_logits, mask=texts.is_null())

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a score filter.
        return df.withColumn(output_col, word_logits.asNondeterministic()(text))

    def _with_joined_logits(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        words = F.slice(
            F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0), 1, MAX_TOKENS
        )
        logits = (
            _distinct_texts(df, text)
            .select("_digest", F.explode(words).alias("word"))
            .join(self._weights, F.lower("word") == F.col("token"))
            .groupBy("_digest")
            .agg(F.array(*(F.sum(label) for label in CLASSES)).alias(output_col))
        )
        default_logits = F.when(text.isNotNull(), F.lit([0.0] * len(CLASSES)))
        return _join_logits(df, text, logits).withColumn(
            output_col, F.coalesce(output_col, default_logits)
        )


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _distinct_texts(df: DataFrame, text: Column) -> DataFrame:
    texts = df.select(text.alias("text")).dropna().distinct()
    return texts.withColumn("_digest", _digest("text"))


def _join_logits(df: DataFrame, text: Column, logits: DataFrame) -> DataFrame:
    """Join logits on the text digest, materializing them so later actions do not rerun inference."""
    materialized = materialize(logits, "logits")
    return df.join(materialized, _digest(text) == F.col("_digest"), "left").drop(
        "_digest"
    )


def _tokenize_batch(texts: pa.Array) -> pa.ListArray:
    """Split a batch of texts into words, using a byte translation table instead of a regex."""
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_WORD_BYTE_TABLE)),
    ]
    normalised = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    return pc.list_slice(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalised)), 0, MAX_TOKENS
    )
