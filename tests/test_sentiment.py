"""Tests for sentiment scoring with the word-weight model, custom models and ONNX models."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from fundloom.models.scorers import CLASSES, BatchModel, WordWeightModel
from fundloom.models.transformer import load_onnx_model
from fundloom.operators.sentiment import with_sentiment
from fundloom.plans import news_jobs, sentiment_jobs
from fundloom.sources.outputs import OutputStore
from fundloom.sources.schemas import ARTICLE_COLUMNS, NEWS_COLUMNS, SCORE_COLUMNS
from fundloom.sources.tables import read_table, create_local_table
from tests.support import (
    RecordingModel,
    assert_same_rows,
    date_at,
    run_reference_sql,
    create_input_df,
    make_hit,
    to_sorted_tuples,
    write_tables,
)
from tests.tiny_network import write_tiny_network


def score_titles(spark, model, *titles):
    """Return a (positive, negative, neutral, label) tuple for each title, in input order."""
    articles = create_local_table(
        spark, [(title, None) for title in titles], "title string, desc string"
    )
    scored_rows = to_sorted_tuples(
        with_sentiment(articles, model), "title", *SCORE_COLUMNS
    )
    return [row[1:] for title in titles for row in scored_rows if row[0] == title]


def make_constant_model(logits, class_order=CLASSES):
    return BatchModel(
        lambda: lambda texts: np.tile(logits, (len(texts), 1)), class_order
    )


@pytest.fixture(params=[100, 0], ids=["broadcast", "joined"])
def word_model(spark, request):
    weights = [
        ("up", 0.0, 0.0, 1.0),
        ("k", 1.0, 0.0, 0.0),
        ("boom", 1000.0, 1000.0, 1000.0),
    ]
    return WordWeightModel(
        create_input_df(spark, "model_weights", weights), request.param
    )


def test_word_model_scores_first_128_ascii_alphanumeric_tokens(spark, word_model):
    e = math.e
    uniform_scores = (1 / 3, 1 / 3, 1 / 3, 0)
    one_match_scores = (e / (e + 2), 1 / (e + 2), 1 / (e + 2), 1)
    expected = {
        "UP": one_match_scores,
        "éup_": one_match_scores,
        "upup up2": uniform_scores,
        "\N{KELVIN SIGN}": uniform_scores,
        "boom": uniform_scores,
        "..." + "x " * 127 + "up up": one_match_scores,
        " \n": (0, 0, 1, 0),
        None: (0, 0, 1, 0),
    }
    assert score_titles(spark, word_model, *expected) == [
        approx(scores) for scores in expected.values()
    ]


def test_scores_with_joined_weights_match_reference_sql(spark, awkward_dir):
    model = WordWeightModel(
        read_table(spark, awkward_dir, "model_weights"), max_broadcast=0
    )
    scored_df = sentiment_jobs.score_articles(spark, awkward_dir, model=model)
    assert_same_rows(scored_df, run_reference_sql(awkward_dir, "score_articles"))


def test_scores_follow_model_class_order_and_label_ignores_neutral(spark):
    model = make_constant_model(
        np.log([0.06, 0.04, 0.9]), ["positive", "negative", "neutral"]
    )
    assert score_titles(spark, model, "text", " ") == [
        approx((0.06, 0.04, 0.9, 1)),
        (0, 0, 1, 0),
    ]


def test_rejects_model_with_unknown_classes(spark):
    with pytest.raises(ValueError, match="classes"):
        score_titles(
            spark, make_constant_model([0, 0, 0], ["good", "bad", "neutral"]), "text"
        )


def test_inference_deduplicates_texts_and_skips_blanks(spark, tmp_path, store):
    titles = ["first", "second", " ", None]
    hits = [make_hit(n, f"link{n % 4}", title=titles[n % 4]) for n in range(8)]
    hits.append(make_hit(8, "reprint", title="first"))
    model = RecordingModel(tmp_path)
    data_dir = write_tables(tmp_path, news_hits=hits)
    daily_df = sentiment_jobs.build_daily_sentiment(
        spark, data_dir, store=store, model=model
    )
    assert model.texts() == ["first", "second"]
    assert to_sorted_tuples(daily_df, "date", "n_articles") == [(date_at(0), 4)]


def test_rerun_replaces_both_csv_outputs(spark, tmp_path, store):
    for count in (3, 1):
        hits = [make_hit(n, f"link{n}", published=24 * n) for n in range(count)]
        data_dir = write_tables(tmp_path / str(count), news_hits=hits)
        sentiment_jobs.build_daily_sentiment(spark, data_dir, store=store)
    for name in ("scored_articles_csv", "daily_sentiment_csv"):
        files = Path(OutputStore(spark, store)[name].current().path).glob("*.csv")
        assert len(pd.concat(map(pd.read_csv, files))) == 1


def test_scored_articles_are_stored_with_article_columns(spark, awkward_dir, store):
    sentiment_jobs.score_articles(spark, awkward_dir, store=store)
    stored_df = OutputStore(spark, store)["scored_articles"].read()
    assert set(stored_df.columns) >= {*ARTICLE_COLUMNS, *SCORE_COLUMNS}


def test_sentiment_job_reads_collected_news_csv(spark, awkward_dir, store):
    news_jobs.collect_universe_news(spark, awkward_dir, store=store)
    news_csv = OutputStore(spark, store)["news_csv"].current().path
    daily_df = sentiment_jobs.build_daily_sentiment(
        spark, awkward_dir, news_csv=news_csv
    )
    assert_same_rows(
        daily_df, run_reference_sql(awkward_dir, "responses_to_daily_sentiment")
    )


def test_onnx_model_receives_padded_and_truncated_batches(spark, tmp_path):
    write_tiny_network(tmp_path, {"good": [1, 0, 0], "bad": [0, 1, 0]})
    config = {"id2label": {"2": "Neutral", "0": "Positive", "1": "Negative"}}
    (tmp_path / "config.json").write_text(json.dumps(config))
    texts = ("good", "bad and bad", "so " * 127 + "good bad bad")
    good_scores, bad_scores, truncated_scores = score_titles(
        spark, load_onnx_model(str(tmp_path)), *texts
    )
    assert (
        good_scores
        == truncated_scores
        == approx((math.e / (math.e + 2), 1 / (math.e + 2), 1 / (math.e + 2), 1))
    )
    assert bad_scores[-1] == -1


def test_news_csv_preserves_extra_columns_and_scores_null_text_placeholder(
    spark, tmp_path, store
):
    article = dict.fromkeys(NEWS_COLUMNS) | {
        "date": "2024-01-01",
        "ticker": "A",
        "note, 1.": "kept",
    }
    articles_pdf = pd.DataFrame(
        [{"rank": n, **article, "title": f"t{n}"} for n in range(40)]
    )
    articles_pdf.to_csv(tmp_path / "news.csv", index=False)
    model = RecordingModel(tmp_path)
    data_dir = write_tables(tmp_path)
    options = {
        "model": model,
        "news_csv": str(tmp_path / "news.csv"),
        "null_text": "nan",
    }
    daily_df = sentiment_jobs.build_daily_sentiment(
        spark, data_dir, store=store, **options
    )
    scored_df = OutputStore(spark, store)["scored_articles_csv"].read()
    assert to_sorted_tuples(daily_df, "date", "n_articles") == [(date_at(0), 40)]
    assert to_sorted_tuples(scored_df, "rank", "`note, 1.`") == sorted(
        (str(n), "kept") for n in range(40)
    )
    assert model.texts() == sorted(f"t{n} nan" for n in range(40))
    assert len(scored_df.inputFiles()) > 1
