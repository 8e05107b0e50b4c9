"""Tests for language model counts and scores against Python references and on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundloom.llm.language_model import (
    LanguageModelConfig,
    _TokenBatch,
    score_documents,
    train_language_model,
)
from fundloom.llm.log_bilinear import ParameterLayout
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    records,
    with_clashing_columns,
    split_words,
)


def generate_markov_text(seed):
    """Generate words from a Markov chain in which each word has three possible successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(300):
        state = (state + rng.choice((1, 2, 3))) % 24
        words.append(f"w{state}")
    return words


def test_counts_match_reference_with_broadcast_and_join(spark):
    train_texts = [*EDGE_CASE_TEXTS, prose("long", 40_000), *map(prose, range(30))]
    texts = [*train_texts, "ONE unseen WORD", prose("other"), prose("other")]
    ids = [None, *range(len(texts) - 3), 99, 99]
    model = train_language_model(
        create_documents_df(spark, train_texts),
        LanguageModelConfig(min_count=200, rounds=1),
    )
    docs_df = with_clashing_columns(
        create_documents_df(spark, texts, ids), "score", "rare", "row"
    )
    broadcast_rows, joined_rows = (
        records(score_documents(docs_df, model, limit)) for limit in (1 << 20, 20)
    )

    counts = Counter(
        word for text in train_texts for word in [*split_words(text, True), None]
    )
    for text, row, joined_row in zip(texts, broadcast_rows, joined_rows, strict=True):
        token_counts = [counts[word] for word in [*split_words(text, True), None]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            counts.total(),
            pytest.approx(base_score),
        )
        assert row["score"] < 0 and joined_row == pytest.approx(row)


def test_model_learns_word_order(spark):
    model = train_language_model(
        create_documents_df(
            spark, [" ".join(generate_markov_text(seed)) for seed in range(600)]
        )
    )
    words = generate_markov_text("held out")
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    ordered, shuffled = records(
        score_documents(create_documents_df(spark, texts), model)
    )
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert shuffled["score"] < ordered["base_score"] < ordered["score"]
    assert 3 < ordered["perplexity"] < 4.5


def test_score_matches_reference_forward_pass(spark):
    corpus = [prose(seed, 300) for seed in range(60)]
    model = train_language_model(
        create_documents_df(spark, corpus), LanguageModelConfig(rounds=1)
    )
    vocabulary = model.vocabulary
    params = model.table.astype(float)
    layout = vocabulary.layout(model.training)

    def get_suffix(word):
        return _TokenBatch(pa.array([word])).endings[0]

    def get_symbol(word):
        if counts[word] < 3:
            return vocabulary.shared_symbols[get_suffix(word)]
        return vocabulary.own_symbols[
            vocabulary.tokens == _TokenBatch(pa.array([word])).hashes[0]
        ][0]

    counts = Counter(word for text in corpus for word in split_words(text))
    rare_suffix_counts = Counter(
        get_suffix(word) for word, n in counts.items() if n < 3 for _ in range(n + 1)
    )
    assert len(vocabulary.tokens) == sum(n >= 3 for n in counts.values()) > 2000

    text = f"{prose('new', 80)} unseen"
    context = [get_symbol("")] * 2
    expected = 0
    for word in [*split_words(text), ""]:
        suffix_embeddings = params[layout.as_family + vocabulary.endings[context]]
        inputs = (
            params[layout.as_context + np.array(context)] + suffix_embeddings
        ).ravel()
        exp_logits = np.exp(
            params @ np.append((inputs @ params[layout.positions :])[:-1], 1)
        )
        prob, row = 1, get_symbol(word)
        for _ in ("symbol", "class", "block"):
            siblings = np.flatnonzero(layout.parents == layout.parents[row])
            prob = prob * exp_logits[row] / exp_logits[siblings].sum()
            row = layout.parents[row]
        if word and counts[word] < 3:
            prob *= (counts[word] + 1) / (rare_suffix_counts[get_suffix(word)] + 1)
        context = [get_symbol(word), context[0]]
        expected = expected + math.log10(prob)
    (row,) = records(score_documents(create_documents_df(spark, [text]), model))
    assert row["score"] == pytest.approx(expected, rel=1e-5)


def test_model_is_independent_of_partition_count(spark):
    texts = [" ".join(generate_markov_text(seed)) for seed in range(400)]
    config = LanguageModelConfig(rounds=2, stream_tokens=20_000)
    single_partition_model, multi_partition_model = (
        train_language_model(create_documents_df(spark, texts, partitions=n), config)
        for n in (1, 64)
    )
    np.testing.assert_allclose(
        single_partition_model.table, multi_partition_model.table, atol=1e-5
    )
    (row,) = records(
        score_documents(
            create_documents_df(spark, [" ".join(generate_markov_text("held out"))]),
            multi_partition_model,
        )
    )
    assert row["perplexity"] < 4.5


def test_conditional_probabilities_sum_to_one():
    layout = ParameterLayout(
        np.arange(500) // 200, np.full(500, 0.002), context=2, dimensions=4
    )
    params = np.random.default_rng(0).normal(size=layout.shape).astype(np.float32)
    assert len(set(layout.parents)) > 10
    for context in ([0, 1], [499, 0], [0, 1]):
        log_probs = layout.log_probabilities(
            params, np.tile(context, (500, 1)), np.arange(500)[::-1]
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_log_probabilities_stay_finite_when_probabilities_underflow_float32():
    layout = ParameterLayout(
        np.arange(500) // 200, np.full(500, 0.002), context=2, dimensions=4
    )
    params = 5 * np.random.default_rng(0).normal(size=layout.shape).astype(np.float32)
    log_probs = layout.log_probabilities(
        params, np.tile([0, 1], (500, 1)), np.arange(500)
    )
    assert np.isfinite(log_probs).all() and log_probs.min() < -200
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-3)


def test_held_out_scores_are_robust_to_many_training_streams(spark):
    def generate_text(seed):
        """Generate Markov chain text with one rare bigram inserted."""
        words = generate_markov_text(seed)
        bigram_id = random.Random(seed).randrange(12)
        return " ".join(
            [*words[:100], f"rare{bigram_id}", f"{bigram_id}next", *words[100:]]
        )

    docs_df = create_documents_df(spark, list(map(generate_text, range(1600))))
    model = train_language_model(docs_df, LanguageModelConfig(stream_tokens=2000))
    swapped_texts = [
        " ".join(f"{n}next rare{(n + step) % 12}" for n in range(12)) for step in (3, 5)
    ]
    rows = records(
        score_documents(
            create_documents_df(spark, [generate_text("held out"), *swapped_texts]),
            model,
        )
    )
    gains = [(row["score"] - row["base_score"]) / row["n_tokens"] for row in rows]
    assert gains[0] > 0 and min(gains) > -1


def test_model_trained_on_empty_input_can_score(spark):
    model = train_language_model(
        create_documents_df(spark, []), LanguageModelConfig(rounds=1)
    )
    (row,) = records(score_documents(create_documents_df(spark, ["a b"]), model))
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert (
        -20 < row["score"] < 0
        and score_documents(create_documents_df(spark, []), model).count() == 0
    )
