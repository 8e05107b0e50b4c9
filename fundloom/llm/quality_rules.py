"""Rule-based quality filtering with weak supervision.

Each rule casts a positive or negative vote on a document, or abstains. Expectation-maximisation
estimates each rule's accuracy from the votes alone (Dawid and Skene, 1979). Documents are filtered
on their posterior probability of being good, so a single noisy negative vote does not drop one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.columns import unique_column_name
from fundloom.llm.arrays import concat_ranges, sigmoid
from fundloom.llm.tasks import apply_text_udf
from fundloom.llm.words import (
    TokenizedTexts,
    rolling_hashes,
    text_scoped_keys,
    hash_words,
)
from fundloom.sources.files import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_letter_words",
    "n_stop_words",
    "n_sentences",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that it for on was as with be by are this at from have
    der die und den von zu das mit sich des auf ist nicht ein eine dem
    de la le et les en un une du que est pour qui dans par sur au
    el y los del se las por con no una su para al
""".split()


@dataclass(frozen=True)
class QualityRule:
    """A labelling rule on ``signal / per``: positive in ``good``, negative outside ``tolerable``."""

    name: str
    signal: str
    per: str | None
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, signals: Column) -> Column:
        """Return 1 (positive), -1 (negative) or 0 (abstain). Abstains on a zero denominator."""
        value = F.try_divide(
            signals[self.signal], signals[self.per] if self.per else F.lit(1)
        )
        out_of_range = ~value.between(*self.tolerable)
        return F.when(value.between(*self.good), 1).when(out_of_range, -1).otherwise(0)


RULES = (
    QualityRule("length", "n_words", None, (100, math.inf), (50, math.inf)),
    QualityRule("word_length", "word_chars", "n_words", (3.5, 7), (3, 10)),
    QualityRule("symbols", "n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    QualityRule("letters", "n_letters", "word_chars", (0.88, 1), (0.7, 1)),
    QualityRule("letter_words", "n_letter_words", "n_words", (0.9, 1), (0.8, 1)),
    QualityRule("capitals", "n_capitals", "n_letters", (0, 0.1), (0, 0.4)),
    QualityRule("stop_words", "n_stop_words", "n_words", (0.1, 0.7), (0.03, 0.9)),
    QualityRule("sentences", "n_sentences", "n_words", (0.02, 0.25), (0.005, 0.5)),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.4)),
    QualityRule("repeated_words", "n_repeat_words", "n_words", (0, 0.15), (0, 0.4)),
)


@dataclass(frozen=True)
class QualityThresholds:
    """Hard limits that apply regardless of votes, and the minimum posterior to keep a document."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds and the log-likelihood ratios of positive and negative votes."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document is good, ignoring abstentions."""
        prior, pos_weights, neg_weights = self.evidence()
        log_odds = F.lit(prior)
        for vote, pos_weight, neg_weight in zip(
            votes, pos_weights.tolist(), neg_weights.tolist(), strict=True
        ):
            log_odds += (
                F.when(vote > 0, pos_weight).when(vote < 0, neg_weight).otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return doc_id, ``SIGNALS``, base_failed, kept, quality_probability and objections per row.

    Null text has no words and fails the hard limits. Texts are never truncated. Duplicate rows and
    null ids are evaluated like any other row, extra columns are ignored, and empty input gives
    empty output. The probability threshold is inclusive.
    """
    signals_df = materialize(
        docs.select("doc_id", text_signals("text").alias("signals")), "signals"
    )
    signals = F.col("signals")
    model = fit_label_model(signals_df, rules)
    failed_rules = F.array(
        *(F.when(rule.vote(signals) < 0, rule.name) for rule in rules)
    )
    decision_cols = _decision_columns(signals, model, rules, limits)
    return signals_df.select(
        "doc_id",
        "signals.*",
        *(column.alias(name) for name, column in decision_cols.items()),
        F.concat_ws(",", failed_rules).alias("objections"),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their columns.

    Signals are computed twice, once to fit and once to filter, to avoid shuffling the texts.
    """
    model = fit_label_model(docs.select(text_signals("text").alias("signals")), rules)
    signals_col = unique_column_name(docs, "signals")
    is_kept = _decision_columns(F.col(signals_col), model, rules, limits)["kept"]
    return (
        docs.withColumn(signals_col, text_signals("text"))
        .where(is_kept)
        .drop(signals_col)
    )


def text_signals(column: str) -> Column:
    """Compute the ``SIGNALS`` of a text column as a struct.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words in any three-word window that occurs
    more than once in the text. Every non-ASCII character counts as a letter.
    """
    return apply_text_udf(
        column, _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )


def fit_label_model(signals_df: DataFrame, rules: Sequence[QualityRule]) -> LabelModel:
    """Estimate rule accuracies from the ``signals`` column of all rows.

    Only the row count per vote pattern is collected, which is all the estimation needs. There are
    at most ``3 ** len(rules)`` patterns regardless of corpus size.
    """
    pattern = F.array(*(rule.vote(F.col("signals")) for rule in rules))
    pattern_counts = signals_df.groupBy(pattern.alias("votes")).count().collect()
    votes = np.array([row["votes"] for row in pattern_counts]).reshape(-1, len(rules))
    return estimate_accuracies(
        votes, np.array([row["count"] for row in pattern_counts], float)
    )


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation on vote patterns until the posteriors converge.

    The initial model also acts as a weak prior. It determines which class is the good one, and
    prevents a corpus with no bad documents from being split into two classes.
    """
    initial = LabelModel(
        0.8, np.full(votes.shape[1], 0.98), np.full(votes.shape[1], 0.4)
    )
    pseudo_count = 10 + 0.002 * counts.sum()
    pos_votes = (votes > 0).astype(float)
    neg_votes = (votes < 0).astype(float)

    def smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior_rate: np.ndarray
    ) -> np.ndarray:
        return (successes + pseudo_count * prior_rate) / (trials + pseudo_count)

    model = initial
    prev_posterior = np.full(len(counts), np.inf)
    while True:
        prior, pos_weights, neg_weights = model.evidence()
        posterior = sigmoid(prior + pos_votes @ pos_weights + neg_votes @ neg_weights)
        if np.abs(posterior - prev_posterior).max(initial=0) < 1e-9:
            return model
        n_good = counts * posterior
        n_bad = counts * (1 - posterior)
        prev_posterior = posterior
        sensitivity = smoothed_rate(
            n_good @ pos_votes, n_good @ (pos_votes + neg_votes), initial.right_on_good
        )
        specificity = smoothed_rate(
            n_bad @ neg_votes, n_bad @ (pos_votes + neg_votes), initial.right_on_bad
        )
        model = LabelModel(
            smoothed_rate(n_good.sum(), counts.sum(), initial.good_share),
            sensitivity,
            specificity,
        )


def _decision_columns(
    signals: Column,
    model: LabelModel,
    rules: Sequence[QualityRule],
    limits: QualityThresholds,
) -> dict[str, Column]:
    n_words = signals["n_words"]
    n_repeats = signals["n_repeat_words"]
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeats > limits.max_repeat_percent * n_words
    )
    probability = model.probability([rule.vote(signals) for rule in rules])
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & (probability >= limits.min_probability),
        "quality_probability": probability,
    }


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    byte_counts = words.byte_counts()
    byte = np.arange(256)
    is_capital = (byte >= ord("A")) & (byte <= ord("Z"))
    is_letter = is_capital | ((byte >= ord("a")) & (byte <= ord("z"))) | (byte >= 0xC0)
    ends_sentence = np.isin(byte, list(b".!?"))
    signals = {
        "n_words": words.counts,
        "word_chars": words.per_text(words.ends - words.starts)
        - byte_counts[:, 0x80:0xC0].sum(axis=1),
        "n_symbols": byte_counts[:, list(SYMBOLS)].sum(axis=1),
        "n_repeat_words": words.per_text(_in_repeated_window(words, hashes)),
        "n_letters": byte_counts[:, is_letter].sum(axis=1),
        "n_capitals": byte_counts[:, is_capital].sum(axis=1),
        "n_letter_words": words.per_text(is_letter[words.data[words.starts]]),
        "n_stop_words": words.per_text(pd.Index(hashes).isin(hash_words(STOP_WORDS))),
        "n_sentences": words.per_text(ends_sentence[words.data[words.ends - 1]]),
        **_line_counts(words),
    }
    return pa.StructArray.from_arrays([signals[name] for name in SIGNALS], SIGNALS)


def _in_repeated_window(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    window_counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    keys = text_scoped_keys(
        rolling_hashes(hashes, REPEAT_WINDOW)[window_starts], window_counts
    )
    repeated_starts = window_starts[pd.Index(keys).duplicated(keep=False)]
    mask = np.zeros(len(hashes), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _line_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate(([0], ends + 1))[:-1]
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    n_lines = np.diff(np.searchsorted(starts, words.text_bounds))
    is_duplicate = pd.Index(
        text_scoped_keys(words.span_hashes(starts, ends), n_lines)
    ).duplicated()
    n_dup_lines = np.diff(np.searchsorted(starts[is_duplicate], words.text_bounds))
    return {"n_lines": n_lines, "n_dup_lines": n_dup_lines}
