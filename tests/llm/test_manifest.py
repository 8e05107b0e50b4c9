"""Tests for manifests, checked against a reference Merkle tree built level by level in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fundloom.llm.manifest import (
    MerkleConfig,
    build_merkle_manifest,
    proof_digest,
    verify_rows,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    records,
    table,
    with_clashing_columns,
)

COLUMNS = (
    "doc_id",
    "leaf",
    "subroot",
    "root",
    "proof_sha256",
    "folded_root",
    "verified",
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(nodes, arity):
    """Return the root and each leaf's proof path, as (left siblings, right siblings) per level."""
    positions, paths = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, path in zip(positions, paths):
            start = position - position % arity
            path.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], paths


def reference_manifest(rows, arity=2, to_presented_row=lambda row: row):
    langs = sorted(
        {row[2] for row in rows}, key=lambda lang: (lang is not None, lang or "")
    )
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_hash(*row)))
    groups = [[row for row in rows if row[2] == lang] for lang in langs]
    subtrees = [
        reference_merkle_tree([leaf_hash(*row) for row in group], arity)
        for group in groups
    ]
    root, subroot_paths = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for group, (subroot, paths), subroot_path in zip(groups, subtrees, subroot_paths):
        for row, path in zip(group, paths):
            node = leaf_hash(*to_presented_row(row))
            for left, right in path + subroot_path:
                node = digest(left, node, right)
            proof = digest(*map("".join, path + subroot_path))
            yield row[0], leaf_hash(*row), subroot, root, proof, node, node == root


def as_tuples(manifest_df):
    rows = (
        manifest_df.withColumn("proof_sha256", proof_digest("proof"))
        .select(*COLUMNS)
        .collect()
    )
    return sorted(map(tuple, rows), key=str)


def make_edge_case_rows():
    rows_per_lang = {None: 1, "": 2, "en": 37, "Z": 4, "é": 16, "😀": 17, "\uffff": 5}
    langs = [lang for lang, count in rows_per_lang.items() for _ in range(count)]
    rows = [
        (
            i * 7 % 83 - 9,
            EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
            lang,
            (None, "-")[i % 2],
            i % 5 or None,
        )
        for i, lang in enumerate(langs)
    ]
    extra_rows = [
        (None, "no id", "en", "a", 5),
        ((1 << 62) + 1, "large id", "en", "a", 8),
    ]
    return [*rows, *extra_rows, rows[9], (rows[10][0], "same id", "en", None, None)]


@pytest.mark.parametrize("arity, levels", [(2, 2), (3, 1), (2, 10)])
def test_manifest_matches_reference_for_any_superblock_size(spark, arity, levels):
    rows = make_edge_case_rows()
    docs_df = with_clashing_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "key", "digest", "proof", "leaf"
    )
    docs_df = docs_df.withColumn(
        "found", F.when(F.col("n_chars") != 3, F.col("n_chars"))
    )
    config = MerkleConfig(arity=arity, superblock_levels=levels)
    manifest_df = build_merkle_manifest(docs_df, config, presented={"n_chars": "found"})
    expected = list(
        reference_manifest(rows, arity, lambda r: (*r[:4], None if r[4] == 3 else r[4]))
    )
    assert as_tuples(manifest_df) == sorted(expected, key=str)
    assert sum(not row[-1] for row in expected) == sum(row[4] == 3 for row in rows) > 0


def test_single_leaf_is_the_root(spark):
    row = (1, "a", None, None, 1)
    leaf = leaf_hash(*row)
    assert leaf == digest("1:1--1:11:a")
    actual = as_tuples(build_merkle_manifest(table(spark, [row], DOCUMENTS_SCHEMA)))
    assert actual == [(1, leaf, leaf, leaf, digest(), leaf, True)]


def test_verifies_partial_copy_against_trusted_root(spark):
    rows = [(i, f"text {i}", "ab"[i % 2], None, i) for i in range(9)]
    manifest_df = build_merkle_manifest(table(spark, rows, DOCUMENTS_SCHEMA))
    root = next(reference_manifest(rows))[3]
    # The third row is deliberately tampered with, and the fourth is not in the original dataset.
    partial_copy = [rows[0], rows[0], (1, "", "b", None, 1), (99, *rows[2][1:])]
    partial_copy = table(spark, partial_copy, DOCUMENTS_SCHEMA)
    verified_flags = [
        row["verified"] for row in records(verify_rows(partial_copy, manifest_df, root))
    ]
    assert verified_flags == [True, True, False, False]
    assert (
        verify_rows(partial_copy, manifest_df, digest("another root"))
        .filter("verified")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert build_merkle_manifest(table(spark, [], DOCUMENTS_SCHEMA)).count() == 0
