"""Tests for text signals against a Python reference and the label model against known accuracies."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fundloom.llm.quality_rules import (
    RULES,
    QualityThresholds,
    estimate_accuracies,
    evaluate_documents,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    junk,
    prose,
    records,
    with_clashing_columns,
    split_words,
)


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_signals_match_python_reference(spark):
    half_repeated = " ".join(map(str, [*range(25), *range(100, 150), *range(25)]))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a a a",
        half_repeated,
        prose(1, 49),
        prose(2, 50_000),
    ]
    texts += [junk(seed) for seed in range(3)]
    for text, row in zip(
        texts,
        records(evaluate_documents(create_documents_df(spark, texts))),
        strict=True,
    ):
        assert reference_signals(text).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_rejects_junk_but_tolerates_single_failed_rule(spark):
    unpunctuated = prose("odd").replace(".", "")
    texts = [unpunctuated, *map(prose, range(150)), *map(junk, range(30))]
    rows = records(evaluate_documents(create_documents_df(spark, texts)))
    assert [row["kept"] for row in rows] == [True] * 151 + [False] * 30
    assert rows[0]["objections"] == "sentences"


def test_posterior_matches_naive_bayes_and_threshold_is_inclusive(spark):
    docs = create_documents_df(spark, [*map(junk, range(6)), *map(prose, range(20))])
    votes = F.array(*(rule.vote(F.struct("*")) for rule in RULES)).alias("votes")
    rows = records(
        evaluate_documents(docs).select("doc_id", "quality_probability", votes)
    )
    votes = np.array([row["votes"] for row in rows])
    model = estimate_accuracies(votes, np.ones(len(votes)))

    def likelihood(label, accuracy):
        return np.select(
            [votes == label, votes == -label], [accuracy, 1 - accuracy], 1
        ).prod(axis=1)

    joint_good = model.good_share * likelihood(1, model.right_on_good)
    joint_bad = (1 - model.good_share) * likelihood(-1, model.right_on_bad)
    posteriors = [row["quality_probability"] for row in rows]
    np.testing.assert_allclose(
        posteriors, joint_good / (joint_good + joint_bad), rtol=1e-6
    )
    assert records(
        evaluate_documents(
            docs, limits=QualityThresholds(min_probability=posteriors[0])
        )
    )[0]["kept"]


def test_filter_preserves_clean_rows_and_input_columns(spark):
    texts = [prose(0), prose(0), prose(1), *map(prose, range(2, 40)), None]
    docs = create_documents_df(spark, texts, ids=[7, 7, None, *range(10, 49)])
    docs = with_clashing_columns(docs, "signals", "Signals_", "kept", "n_words")
    assert records(filter_by_quality(docs)) == records(docs.filter("text IS NOT NULL"))
    assert evaluate_documents(docs).filter("kept").count() == 41


def test_recovers_rule_accuracies_from_unlabelled_votes():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.7, 0.97])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.55, 0.7])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.right_on_good, accuracy_on_good, atol=0.02)
    np.testing.assert_allclose(model.right_on_bad, accuracy_on_bad, atol=0.02)
    assert abs(model.good_share - 0.7) < 0.02


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(create_documents_df(spark, [])).count() == 0
