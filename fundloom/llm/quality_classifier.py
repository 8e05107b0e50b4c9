"""Document quality classification with co-training (Blum and Mitchell, 1998).

One logistic regression model uses only text features and another only metadata. In each round both
score every unlabelled document, and each is refitted with the other's high-confidence
pseudo-labels. Their log-odds are calibrated on held-out labels and combined into one probability.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fundloom.llm.arrays import segment_ids, sigmoid
from fundloom.llm.frames import bounded_sample, hash_uniform
from fundloom.llm.tasks import apply_text_udf
from fundloom.llm.words import TokenizedTexts, text_scoped_keys
from fundloom.operators.keys import lookup_join
from fundloom.sources.files import materialize

VIEWS = ("content", "metadata")

_WORD_BUCKETS, _METADATA_BUCKETS = 128, 256
_NUM_CONTENT_FEATURES = 128 + _WORD_BUCKETS + 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Metadata columns and co-training hyperparameters.

    Each view uses at most ``max_labelled`` hand-labelled rows, of which ``calibration_share`` is
    held out, and at most ``max_pseudo_labelled`` rows labelled by the other view with a probability
    of at least ``confidence``. The pseudo-label limit ramps up linearly to that maximum over the
    ``rounds``.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    rounds: int = 3
    confidence: float = 0.9
    pseudo_label_weight: float = 0.3
    max_labelled: int = 20_000
    max_pseudo_labelled: int = 10_000
    calibration_share: float = 0.25
    min_probability: float = 0.5


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return doc_id, score, kept, content_score and metadata_score for each document.

    Scores are probabilities. ``labels`` has doc_id and quality (0 or 1); other quality values and
    conflicting labels for a document are ignored. Null text is treated as empty, texts are not
    truncated, and null metadata is its own category. Without labels every score is 0.5, and the
    threshold is inclusive. Duplicate rows and null ids each produce an output row, extra columns
    are ignored, and empty input gives empty output.
    """
    features = materialize(_build_features(docs, labels, config.metadata), "features")
    labelled = features.where("label IS NOT NULL")
    unlabelled = features.where("label IS NULL")
    sample = bounded_sample(
        labelled, labelled.count(), config.max_labelled, hash_uniform("doc_id")
    )
    sample = sample.toArrow()
    held_out = sample[: int(len(sample) * config.calibration_share)]
    train = sample[len(held_out) :]
    n_positive = sample["label"].to_numpy().sum()
    base_log_odds = math.log((n_positive + 1) / (len(sample) - n_positive + 1))

    weights = {
        view: _fit_view(view, train, train[:0], held_out, config) for view in VIEWS
    }
    for round_num in range(1, config.rounds + 1):
        pseudo_labels = _select_pseudo_labels(
            _with_log_odds(unlabelled, weights), base_log_odds, round_num, config
        )
        weights = {
            view: _fit_view(view, train, pseudo_labels[view], held_out, config)
            for view in VIEWS
        }

    view_log_odds = np.column_stack(
        [_predict_log_odds(view, held_out[view], weights[view]) for view in VIEWS]
    )
    *coefs, intercept = fit_logistic(
        view_log_odds, held_out["label"].to_numpy(), prior=0.5
    ).tolist()
    combined = (
        sum(F.col(f"{view}_odds") * coef for view, coef in zip(VIEWS, coefs))
        + intercept
    )
    return _with_log_odds(features, weights).select(
        "doc_id",
        _sigmoid_column(combined).alias("score"),
        (_sigmoid_column(combined) >= config.min_probability).alias("kept"),
        *(
            _sigmoid_column(F.col(f"{view}_odds")).alias(f"{view}_score")
            for view in VIEWS
        ),
    )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray | float = 1,
    prior: float = 0,
) -> np.ndarray:
    """Fit weights and intercept by damped Newton steps, with a unit L2 penalty around ``prior``."""
    design = np.column_stack((features, np.ones(len(features))))
    prior_mean = np.append(np.full(features.shape[1], float(prior)), 0)

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        log_loss = np.sum(
            sample_weight * (np.logaddexp(0, log_odds) - labels * log_odds)
        )
        return log_loss + np.sum((weights - prior_mean) ** 2) / 2

    weights = prior_mean
    while True:
        probs = sigmoid(design @ weights)
        gradient = design.T @ (sample_weight * (probs - labels)) + weights - prior_mean
        scaled = design * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.eye(len(weights)), gradient)
        if gradient @ step < 1e-4:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step


def _build_features(
    docs: DataFrame, labels: DataFrame, metadata_cols: Sequence[str]
) -> DataFrame:
    def hash_bucket(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.floor(2 * F.log2(F.abs(value.cast("double")) + 1))
        return F.pmod(F.xxhash64(F.lit(name), value), _METADATA_BUCKETS)

    labels_by_doc = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent_labels = labels_by_doc.agg(F.avg("quality").alias("label")).where(
        "label IN (0, 1)"
    )
    content = apply_text_udf("text", _content_features, "binary").alias("content")
    features = docs.select(
        "doc_id", content, F.array(*map(hash_bucket, metadata_cols)).alias("metadata")
    )
    return lookup_join(features, consistent_labels, ["doc_id"])


def _content_features(texts: pa.Array) -> pa.Array:
    """Pack square-root character and hashed-word frequencies and four style features as float16."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    byte_counts = words.byte_counts()
    n_words = np.maximum(words.counts, 1)
    char_counts = np.column_stack(
        (byte_counts[:, :127], byte_counts[:, 127:].sum(axis=1))
    )
    flat_indices = segment_ids(words.counts) * _WORD_BUCKETS + (
        hashes % _WORD_BUCKETS
    ).view(np.int64)
    term_counts = np.bincount(
        flat_indices, minlength=len(words) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    n_duplicates = words.per_text(
        pd.Index(text_scoped_keys(hashes, words.counts)).duplicated()
    )
    features = np.column_stack(
        (
            8 * np.sqrt(char_counts / np.diff(words.text_bounds)[:, None]),
            2 * np.sqrt(term_counts / n_words[:, None]),
            8 * n_duplicates / n_words,
            8 / np.sqrt(n_words),
            np.log(np.diff(words.text_bounds) / n_words),
            np.log(n_words / (byte_counts[:, ord("\n")] + 1)) / 2,
        )
    )
    return pa.array([row.tobytes() for row in features.astype("<f2")], pa.binary())


def _feature_matrix(view: str, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if view == "content":
        packed = np.frombuffer(b"".join(values.to_pylist()), "<f2")
        return packed.reshape(-1, _NUM_CONTENT_FEATURES).astype(np.float32)
    matrix = np.zeros((len(values), _METADATA_BUCKETS), np.float32)
    rows = segment_ids(pc.list_value_length(values).to_numpy())
    matrix[rows, pc.list_flatten(values).to_numpy()] = 1
    return matrix


def _predict_log_odds(
    view: str, values: pa.Array | pa.ChunkedArray, weights: np.ndarray
) -> np.ndarray:
    return _feature_matrix(view, values) @ weights[:-1] + weights[-1]


def _fit_view(
    view: str,
    train: pa.Table,
    pseudo_labelled: pa.Table,
    held_out: pa.Table,
    config: CoTrainingConfig,
) -> np.ndarray:
    """Fit one view's weights and calibrate them on the held-out labels (Platt scaling)."""
    features = np.concatenate(
        [_feature_matrix(view, table[view]) for table in (train, pseudo_labelled)]
    )
    labels = np.concatenate(
        [table["label"].to_numpy() for table in (train, pseudo_labelled)]
    )
    sample_weight = np.repeat(
        [1, config.pseudo_label_weight], [len(train), len(pseudo_labelled)]
    )
    weights = fit_logistic(features, labels, sample_weight)
    raw_log_odds = _predict_log_odds(view, held_out[view], weights)[:, None]
    scale, shift = fit_logistic(raw_log_odds, held_out["label"].to_numpy(), prior=1)
    return np.append(scale * weights[:-1], scale * weights[-1] + shift)


def _with_log_odds(df: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    def log_odds_column(view: str) -> Column:
        def predict(values: pa.Array) -> pa.Array:
            return pa.array(_predict_log_odds(view, values, weights[view]))

        return F.arrow_udf(predict, "double").asNondeterministic()(view)

    return df.withColumns({f"{view}_odds": log_odds_column(view) for view in VIEWS})


def _select_pseudo_labels(
    scored: DataFrame, base_log_odds: float, round_num: int, config: CoTrainingConfig
) -> dict[str, pa.Table]:
    """For each view, sample the rows that the other view labels with high confidence.

    The thresholds account for the base rate. Otherwise an uninformative view could reach the
    required confidence from class imbalance alone and label every document as good.
    """
    margin = math.log(config.confidence / (1 - config.confidence))

    def pseudo_label_column(view: str) -> Column:
        log_odds = F.col(f"{view}_odds")
        positive = F.when(log_odds >= max(base_log_odds, 0) + margin, 1.0)
        return positive.when(log_odds <= min(base_log_odds, 0) - margin, 0.0)

    label_cols = {
        student: pseudo_label_column(teacher)
        for student, teacher in (VIEWS, VIEWS[::-1])
    }
    counts = scored.select(*(F.count(label) for label in label_cols.values())).first()
    limit = config.max_pseudo_labelled * round_num // config.rounds
    pseudo_labels = {}
    for (student, label), count in zip(label_cols.items(), counts):
        candidates = scored.select("doc_id", student, label.alias("label")).where(
            "label IS NOT NULL"
        )
        sample_key = hash_uniform("doc_id", F.lit(round_num))
        pseudo_labels[student] = bounded_sample(
            candidates, count, min(limit, count), sample_key
        ).toArrow()
    return pseudo_labels


def _sigmoid_column(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
