"""Test URL rules against plain Python and the model on held-out URLs. All data is synthetic."""

import random
import re

import numpy as np
import pytest

from fundloom.llm import url_filter
from fundloom.llm.url_filter import fit_url_model, classify_urls
from fundloom.llm.url_model import UrlModel, UrlTrainingConfig
from tests.llm.corpus import prose, records, table, with_clashing_columns

PAGES = "page_id long, url string"
LABELS = "url string, verdict string"
RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("com", "/", "allow"),
    ("Example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("test", None, "block"),
    ("a.test", "/", "allow"),
    ("test", "/xy", "block"),
    ("both.example", "/", "allow"),
    ("both.example", "/", "block"),
    ("both.example", "/", "block"),
    *[
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
        ("org", "/", "maybe"),
    ],
]
EXPECTED_VERDICTS = {
    "HTTP://WWW.Example.COM/en/A?x=/de/#y": ("www.example.com/en/", "allow"),
    "http://m.example.com/en/": ("example.com/en/", "block"),
    "http://example.com/EN/": ("com/", "allow"),
    "http://myexample.com/en/": ("com/", "allow"),
    "http://example.com?next=http://example.com/en/": (None, "allow"),
    "http://example.com:80/en/": (None, "allow"),
    "x\n://É.\nexample.com/en/\n#": ("com/", "allow"),
    "http://test": ("test", "block"),
    "http://a.test/xy": ("a.test/", "allow"),
    "http://both.example/": ("both.example/", "block"),
    "http://example.org/": (None, "allow"),
    f"http://{'a.' * 30_000}example.com/en/{'b' * 70_000}": (
        "example.com/en/",
        "block",
    ),
    **dict.fromkeys([None, "", "://", "example.com/en/"], (None, "allow")),
}


def plain_parts(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return host.encode().lower().decode(), slash + path


def labelled(seed):
    rng = random.Random(seed)
    parts = prose(seed, 4).split()
    if blocked := seed % 3 == 0:
        parts[rng.randrange(4)] += rng.choice(["casino", "-pills", "xxx", "лото"])
    return "http://{}-{}.example/{}/{}".format(*parts), "block" if blocked else "allow"


@pytest.mark.parametrize("max_inline", [100, 0], ids=["inline", "joined"])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, max_inline):
    monkeypatch.setattr(url_filter, "MAX_INLINE_RULES", max_inline)
    urls = list(EXPECTED_VERDICTS)
    rows = [(None, urls[1]), *enumerate(urls), (99, urls[0]), (99, urls[0])]
    pages_df = with_clashing_columns(
        table(spark, rows, PAGES), "host", "best", "verdict", "domain"
    )
    untrained_model = fit_url_model(table(spark, [], LABELS))
    actual = records(
        classify_urls(pages_df, table(spark, RULES, RULES_SCHEMA), untrained_model)
    )
    expected = [(i, *plain_parts(url), *EXPECTED_VERDICTS[url], 0.5) for i, url in rows]
    assert [tuple(row.values()) for row in actual] == expected


def test_model_classifies_unseen_urls_without_matching_rule(spark):
    invalid_labels = [
        (None, "allow"),
        ("http://a.example/", None),
        ("http://a.example/", "maybe"),
    ]
    labels_df = table(
        spark, [*map(labelled, range(900)), labelled(0), *invalid_labels], LABELS
    )
    model = fit_url_model(labels_df, UrlTrainingConfig(max_labelled=600))
    single_partition_model = fit_url_model(
        labels_df.coalesce(1), UrlTrainingConfig(max_labelled=600)
    )
    assert (model.weights == single_partition_model.weights).all()

    urls, verdicts = zip(*map(labelled, range(1000, 1300)))
    pages_df = table(spark, list(enumerate(urls)), PAGES)
    actual = records(classify_urls(pages_df, table(spark, [], RULES_SCHEMA), model))
    assert (
        np.mean([row["verdict"] == verdict for row, verdict in zip(actual, verdicts)])
        > 0.97
    )


def test_fit_matches_logistic_regression_on_unhashed_ngrams():
    urls, verdicts = zip(*map(labelled, range(12)), (None, "allow"))
    parts = list(map(plain_parts, urls))
    blocked = np.array(verdicts) == "block"
    vocabulary = {}
    features = np.zeros((len(urls), 1500))
    for row, url_parts in zip(features, parts):
        for field, text in enumerate(f"^{text}$" for text in url_parts):
            ngrams = [
                text[i : i + n] for n in (3, 4, 5) for i in range(len(text) - n + 1)
            ]
            for ngram in ngrams:
                row[vocabulary.setdefault((field, ngram), len(vocabulary))] += (
                    len(ngrams) ** -0.5
                )
    features[:, -1], weights = 1, np.zeros(1500)
    for _ in range(3000):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        weights -= 0.2 * (features.T @ (probabilities - blocked) + 0.05 * weights)

    config = UrlTrainingConfig(buckets=1 << 24, ridge=0.05, min_uses=1)
    model = UrlModel.fit(*zip(*parts), blocked, config)
    assert model.block_probability(*zip(*parts)) == pytest.approx(
        probabilities, abs=1e-3
    )


def test_empty_input_returns_no_rows(spark):
    model = fit_url_model(table(spark, [labelled(0)], LABELS))
    assert (
        classify_urls(
            table(spark, [], PAGES), table(spark, RULES, RULES_SCHEMA), model
        ).count()
        == 0
    )
