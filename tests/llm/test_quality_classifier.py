"""Tests for the co-trained quality classifier on unlabelled documents."""

import numpy as np
from pyspark.sql import functions as F

from fundloom.llm.frames import hash_uniform
from fundloom.llm.quality_classifier import (
    VIEWS,
    CoTrainingConfig,
    _build_features,
    _feature_matrix,
    classify_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    junk,
    prose,
    records,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_content_model_learns_unlabelled_junk_type_from_metadata(spark):
    def make_numeric_junk(seed):
        return " ".join(
            word if n % 3 else str(n * seed)
            for n, word in enumerate(prose(seed).split(" "))
        )

    texts = [
        *map(prose, range(400)),
        *map(junk, range(400)),
        *map(make_numeric_junk, range(400, 700)),
    ]
    docs = create_documents_df(spark, texts, sources=["press"] * 400 + ["farm"] * 700)
    labels = table(spark, [(i, int(i < 400)) for i in range(0, 800, 2)], LABELS_SCHEMA)
    configs = (CoTrainingConfig(["source"], rounds) for rounds in (0, 2))
    baseline_rows, cotrained_rows = (
        records(classify_quality(docs, labels, config)) for config in configs
    )
    assert [row["kept"] for row in cotrained_rows] == [True] * 400 + [False] * 700
    assert all(row["content_score"] > 0.5 for row in baseline_rows[800:])
    assert all(row["content_score"] < 0.5 for row in cotrained_rows[800:])


def test_scores_match_reference_co_training(spark):
    is_good = np.arange(240) % 3 > 0
    texts = [prose(i, 60) if is_good[i] else junk(i // 3) for i in range(240)]
    sources = [
        "both" if i % 7 == 0 else ("farm", "press")[int(is_good[i])] for i in range(240)
    ]
    docs = create_documents_df(spark, texts, sources=sources)
    labels = table(spark, [(i, int(is_good[i])) for i in range(120)], LABELS_SCHEMA)
    feature_table = _build_features(docs, labels, ["source"]).withColumn(
        "lot", hash_uniform(F.col("doc_id"))
    )
    feature_table = feature_table.toArrow().sort_by("doc_id")
    holdout_idx, train_idx = np.split(
        np.argsort(feature_table["lot"].to_numpy()[:120]), [30]
    )

    def fit_predict_logits(features, fit_idx, targets, sample_weight=1.0, prior=0.0):
        design = np.column_stack((features, np.ones(240)))
        weights = prior_mean = np.append(np.full(design.shape[1] - 1, prior), 0)
        for _ in range(60):
            x_fit = design[fit_idx]
            probs = 1 / (1 + np.exp(-design[fit_idx] @ weights))
            gradient = (
                x_fit.T @ (sample_weight * (probs - targets[fit_idx]))
                + weights
                - prior_mean
            )
            hessian = x_fit.T * sample_weight * probs * (1 - probs) @ x_fit + np.eye(
                len(weights)
            )
            weights = weights - np.linalg.solve(hessian, gradient) / 2
        return design @ weights

    def compute_view_logits(view, pseudo_idx, targets):
        sample_weight = np.repeat([1, 0.3], [len(train_idx), len(pseudo_idx)])
        raw_logits = fit_predict_logits(
            _feature_matrix(view, feature_table[view]),
            [*train_idx, *pseudo_idx],
            targets,
            sample_weight,
        )
        return fit_predict_logits(raw_logits, holdout_idx, is_good, prior=1)

    def select_pseudo_labels(logits):
        is_confident = (logits >= np.log(9 * 81 / 41)) | (logits <= -np.log(9))
        return 120 + np.flatnonzero(is_confident[120:]), np.append(
            is_good[:120], logits[120:] > 0
        )

    baseline_logits = [compute_view_logits(view, [], is_good) for view in VIEWS]
    assert all(len(select_pseudo_labels(logits)[0]) for logits in baseline_logits)
    cotrained_logits = [
        compute_view_logits(view, *select_pseudo_labels(logits))
        for view, logits in zip(VIEWS, baseline_logits[::-1])
    ]
    combined_logits = fit_predict_logits(
        np.column_stack(cotrained_logits), holdout_idx, is_good, prior=0.5
    )
    rows = records(
        classify_quality(docs, labels, CoTrainingConfig(["source"], rounds=1))
    )
    scores = [row["score"] for row in rows]
    np.testing.assert_allclose(scores, 1 / (1 + np.exp(-combined_logits)), atol=1e-3)


def test_tolerates_uninformative_metadata_and_label_noise(spark):
    texts = [junk(i) if i % 10 == 0 else prose(i) for i in range(900)]
    docs = create_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS], sources=["a", "b", None] * 303
    )
    labels = table(
        spark,
        [(i, int((i % 10 > 0) != (i % 41 == 1))) for i in range(400)],
        LABELS_SCHEMA,
    )
    rows = records(
        classify_quality(
            docs, labels, CoTrainingConfig(["source", "lang"], max_labelled=300)
        )
    )
    assert [row["kept"] for row in rows[400:900]] == [
        i % 10 > 0 for i in range(400, 900)
    ]
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_scores_are_neutral_without_valid_labels(spark):
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, "a", "a"],
        [None, *range(len(EDGE_CASE_TEXTS) - 1), 9, 9],
    )
    labels = table(
        spark, [(None, 0), (1, None), (2, 7), (3, 0), (3, 1), (77, 0)], LABELS_SCHEMA
    )
    docs = with_clashing_columns(docs, "label", "quality", "content", "score")
    rows = records(classify_quality(docs, labels, CoTrainingConfig(rounds=1)))
    assert [(row["score"], row["kept"]) for row in rows] == [(0.5, True)] * 9


def test_empty_input_returns_no_rows(spark):
    labels = table(spark, [], LABELS_SCHEMA)
    assert (
        classify_quality(
            create_documents_df(spark, []), labels, CoTrainingConfig(rounds=1)
        ).count()
        == 0
    )
