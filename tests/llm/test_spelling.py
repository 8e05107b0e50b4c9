"""Test spelling variant detection against brute-force comparison and hand-computed results."""

import itertools
import random
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pytest

from fundloom.llm.pivots import choose_pivots, find_near_pairs
from fundloom.llm.spelling import VariantConfig, group_variants, extract_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    records,
    table,
    with_clashing_columns,
)


def one_edit_apart(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def reference_variants(counts: Counter):
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    # With at least six characters, one edit preserves either the first three or the last three.
    by_prefix = defaultdict(set)
    by_suffix = defaultdict(set)
    for word in counts:
        by_prefix[word[:3]].add(word)
        by_suffix[word[-3:]].add(word)
    neighbours = {
        w: [c for c in by_prefix[w[:3]] | by_suffix[w[-3:]] if one_edit_apart(w, c)]
        for w in counts
    }
    most_frequent = {
        w: min(candidates, key=lambda c: (-counts[c], c))
        for w, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= 5 * counts[word]
    }
    for word in sorted(counts):
        root, form = word, forms.get(word)
        while root in forms:
            root = forms[root]
        yield word, form, root, counts[word], len(neighbours[word]), counts.get(form)


def test_near_pairs_match_brute_force(spark):
    rng = random.Random(0)
    words = {
        "".join(letters)
        for n in range(4, 9)
        for letters in itertools.product("ab", repeat=n)
    }
    words |= {"x" * 300, "x" * 301, "x" * 150 + "y" + "x" * 150}
    for _ in range(120):
        word = rng.choices("abcdeé😀", k=rng.choice((5, 7, 12, 32, 40)))
        for _ in range(6):
            words.add("".join(word))
            position = rng.randrange(len(word) + 1)
            word[position : position + rng.randrange(2)] = rng.choices(
                "aé😀", k=rng.randrange(2)
            )
    words = sorted(word for word in words if len(word) >= 4)

    actual = find_near_pairs(
        table(spark, list(enumerate(words)), "id long, word string")
    ).collect()
    pairs = itertools.combinations(range(len(words)), 2)
    expected = [[i, j] for i, j in pairs if one_edit_apart(words[i], words[j])]
    assert sorted(map(sorted, actual)) == expected and len(expected) > 3000


@pytest.mark.parametrize("count", [2, 3])
def test_pivots_are_lowest_cost_disjoint_ngrams(count):
    rng = np.random.default_rng(0)
    positions = np.array([rng.permutation(8)[: 2 * count - 1] for _ in range(200)])
    costs = rng.random(positions.shape)
    for row_positions, row_costs, pivots in zip(
        positions, costs, choose_pivots(positions, costs, count)
    ):
        disjoint = [
            c
            for c in itertools.combinations(sorted(row_positions), count)
            if min(np.diff(c)) >= 2
        ]
        assert tuple(pivots) == min(
            disjoint, key=lambda subset: row_costs[np.isin(row_positions, subset)].sum()
        )


def test_variants_resolve_to_root_form(spark):
    # The words are misspelled on purpose.
    chain = {
        "seperat": 5,
        "seperate": 25,
        "separate": 125,
        "separated": 625,
        "separater": 3125,
    }
    others = {
        "colour": 5,
        "colours": 25,
        "colouré": 25,
        "almost": 6,
        "almosts": 29,
        "seldom": 4,
    }
    counts = Counter(
        chain | others | {"Éclair": 5, "éclair": 25, "short": 99, "x" * 70_000: 5}
    )
    tokens = [word.title() if word.isascii() else word for word in counts.elements()][
        :-1
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "1".join(tokens[::2]),
        "’".join(tokens[1::2]),
        *["REPEATED"] * 5,
    ]
    docs_df = create_documents_df(
        spark, texts, [None, *range(len(EDGE_CASE_TEXTS) + 1), *[99] * 5]
    )
    words_df = extract_words(with_clashing_columns(docs_df, "word", "run"))
    actual = records(group_variants(with_clashing_columns(words_df, "n", "id", "form")))

    expected = list(reference_variants(counts + Counter(repeated=5)))
    assert [tuple(row.values()) for row in actual] == expected
    assert {
        ("seperat", "seperate", "separater", 5, 1, 25),
        ("colour", "colours", "colours", 5, 2, 25),
        ("almost", None, "almost", 6, 1, None),
        ("Éclair", "éclair", "éclair", 5, 1, 25),
        ("repeated", None, "repeated", 5, 0, None),
    } <= set(expected)


def test_rejects_config_that_could_miss_pairs_or_loop_forever():
    for options in ({"min_length": 3}, {"ratio": 1}):
        with pytest.raises(ValueError):
            VariantConfig(**options)


def test_empty_input_returns_no_rows(spark):
    assert group_variants(extract_words(create_documents_df(spark, []))).count() == 0
