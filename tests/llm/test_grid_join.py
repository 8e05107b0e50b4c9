"""Tests for the grid join, checked against brute-force pairwise cosine similarity."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from fundloom.llm.grid_join import (
    GridJoinConfig,
    group_similar_vectors,
    candidate_interval_pairs,
)
from tests.llm.corpus import (
    find_connected_components,
    records,
    table,
    with_clashing_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_groups(rows):
    def is_valid(vector):
        return (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )

    valid_rows = [
        (i, np.float32(v).astype(float), label)
        for i, v, label in rows
        if label is not None and is_valid(v)
    ]
    edges = [
        (i, j)
        for (i, a, label_a), (j, b, label_b) in itertools.combinations(valid_rows, 2)
        if (label_a, len(a)) == (label_b, len(b))
        and a @ b / math.sqrt((a @ a) * (b @ b)) >= 0.93
    ]
    degrees = Counter(itertools.chain(*edges))
    roots = find_connected_components([row[0] for row in rows], edges)
    return sorted((i, degrees[i], root, root == i) for i, root in roots.items())


@pytest.mark.parametrize(
    "join", [GridJoinConfig(), GridJoinConfig(axes=3, block_rows=12, leaf_rows=4)]
)
def test_links_and_groups_match_brute_force(spark, join):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(350, 5)) * rng.uniform(0.01, 100, (350, 1))
    clustered = 1 + rng.normal(0, 0.2, (120, 5))
    edge_cases = [
        None,
        [],
        [0.0] * 5,
        [1.0, None, 1, 1, 1],
        [math.nan] * 5,
        [math.inf] * 5,
        [1.0] * 3,
    ]
    vectors = [
        *scattered.tolist(),
        *clustered.tolist(),
        *[[1e30] * 5, [1e-30] * 5] * 8,
        *edge_cases * 5,
    ]
    labels = rng.choice([0, 0, 0, 0, 1, None], len(vectors))
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, labels))
    vectors_df = table(spark, [*rows, rows[0], (None, [1.0] * 5, 0)], VECTORS_SCHEMA)
    groups_df = group_similar_vectors(
        with_clashing_columns(vectors_df, "space", "node", "kept"), join
    )
    assert [tuple(row.values()) for row in records(groups_df)] == brute_force_groups(
        rows
    )


def test_cosine_threshold_is_inclusive(spark):
    vectors_df = table(
        spark,
        [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.001], 0)],
        VECTORS_SCHEMA,
    )
    groups = records(group_similar_vectors(vectors_df, GridJoinConfig(min_cosine=0.8)))
    assert [row["component_id"] for row in groups] == [1, 1, 3]


def test_distinguishes_cosines_closer_than_float32_precision(spark):
    rng, rows = np.random.default_rng(0), []
    for label in range(60):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        cosine = 0.93 + (1e-11 if label % 2 else -1e-11)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * label, base.tolist(), label),
            (2 * label + 1, rotated.tolist(), label),
        ]
    groups = records(
        group_similar_vectors(
            table(spark, rows, VECTORS_SCHEMA.replace("float", "double"))
        )
    )
    assert [row["n_links"] for row in groups] == [0, 0, 1, 1] * 30


def test_distant_intervals_are_pruned():
    points = np.linspace(-1, 1, 1024)[:, None]
    full_range = slice(0, 1024)
    config = GridJoinConfig(min_cosine=0.9999, leaf_rows=16)
    assert (
        len(list(candidate_interval_pairs(points, full_range, full_range, config)))
        == 64 + 63
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(table(spark, [], VECTORS_SCHEMA)).count() == 0
