"""End-to-end tests for each query on small tables. Texts, sites and addresses are synthetic."""

import hashlib
import math
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundloom.llm import queries
from fundloom.llm.__main__ import main
from tests.llm.corpus import create_documents_df, junk, prose, records, table

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, **tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return [tuple(row.values()) for row in records(query(spark, str(tmp_path)))]

    return run_query


def test_packing_splits_at_4096_tokens_and_checksums_each_piece(spark, ask):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    token_ids = np.array(
        [*tokenizer.encode("the " * 4100, add_special_tokens=False).ids, 2], "<u4"
    )
    result = ask(
        queries.retrieval_packing,
        documents=create_documents_df(spark, ["the " * 4100, None]),
    )
    assert sorted(row[:5] + row[6:7] for row in result) == [
        (0, 0, 4096, zlib.crc32(token_ids[:4096]), 4101, 0),
        (0, 4096, 5, zlib.crc32(token_ids[4096:]), 4101, 1),
        (1, 0, 1, zlib.crc32(token_ids[-1:]), 1, 0),
    ]


def test_main_text_length_is_measured_in_code_points(spark, ask):
    body_text = " ".join(prose(0, 48).split())
    html = f"<nav><a>Home</a></nav><article><h1>Caf&eacute; 😀</h1><p>{body_text}</article>"
    pages = table(spark, [(1, "u", html), (2, None, None)], PAGES_SCHEMA)
    result = ask(queries.page_main_text, pages=pages)
    assert result == [
        (1, "u", f"Café 😀 {body_text}", 7 + len(body_text)),
        (2, None, "", 0),
    ]


def test_classifier_trains_on_labels_table(spark, ask):
    docs = create_documents_df(
        spark, [prose(i) if i % 2 else junk(i) for i in range(80)]
    )
    labels = table(spark, [(i, i % 2) for i in range(60)], "doc_id long, quality int")
    result = ask(queries.cotrained_quality, documents=docs, labels=labels)
    assert [row[2] for row in result] == [False, True] * 40


def test_rule_votes_returns_signal_columns_before_verdict(spark, ask):
    docs = create_documents_df(spark, ["é# b c\né# b c\nd", prose(0, 50)])
    short_row, min_length_row = ask(queries.rule_votes, documents=docs)
    assert short_row[:8] == (0, 7, 9, 2, 1, 6, True, False) and min_length_row[6:8] == (
        False,
        True,
    )


def test_groups_same_label_embeddings_at_93_percent_cosine_similarity(spark, ask):
    angles = np.cumsum([0, math.acos(0.931), math.acos(0.929), 0])
    rows = [(i, [math.cos(a), math.sin(a)], i // 3) for i, a in enumerate(angles)]
    vectors = table(spark, rows, "vec_id long, embedding array<float>, label int")
    result = ask(queries.embedding_groups, embeddings=vectors)
    assert result == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 0, 3, True),
    ]


def test_mixture_weights_sources_3_1_2_and_targets_150_percent_of_input(spark, ask):
    docs = create_documents_df(
        spark, ["w " * 6, "w " * 4, "w " * 6], sources=["a", "b", None]
    )
    result = ask(queries.source_mixture, documents=docs)
    assert [row[:4] for row in result] == [(0, 6, 6, 12), (1, 4, 4, 4), (2, 6, 6, 8)]
    assert [row[4] for row in result] in ([12, 4, 6], [12, 4, 12])


def test_language_model_excludes_held_out_documents_from_training(spark, ask):
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(20)]
    docs = create_documents_df(spark, [f"A w{i}" for i in range(20)])
    num_train = held_out.count(False)
    result = ask(queries.language_model_scores, documents=docs)
    assert num_train < 20
    for i, (row, is_held_out) in enumerate(zip(result, held_out, strict=True)):
        base_log_prob = math.log10(
            (num_train + 1) ** 2 * (2 - is_held_out) / (4 * num_train + 3) ** 3
        )
        assert row[:6] == (
            i,
            is_held_out,
            3,
            3 - is_held_out,
            3 * num_train,
            pytest.approx(base_log_prob),
        )


def test_near_duplicates_use_four_word_shingles(spark, ask):
    # These share 4 of 5 four-word shingles, but only 3 of 4 five-word ones.
    docs = create_documents_df(spark, ["a b c d e f g", "A b c d e f g h"])
    result = ask(queries.near_duplicate_groups, documents=docs)
    assert [row[:4] for row in result] == [(0, 4, 0, True), (1, 5, 0, False)]


def test_manifest_has_merkle_proof_for_every_document(spark, ask):
    first_row, second_row = ask(
        queries.dataset_manifest, documents=create_documents_df(spark, ["a", None])
    )
    root = hashlib.sha256((first_row[1] + second_row[1]).encode()).hexdigest()
    assert first_row[2:] == (root, root, [f"*{second_row[1]}"], root, True)
    assert second_row[2:] == (root, root, [f"{first_row[1]}*"], root, True)


def test_url_verdicts_use_rules_and_labels_tables(spark, ask):
    site_verdicts = {"casino": "block", "garden": "allow"}
    rule = ("test", "/", "allow")
    labels = [
        (f"http://{name}{n}.example/", site_verdicts[name])
        for name in site_verdicts
        for n in range(3)
    ]
    urls = ["http://casino.example/", "http://casino.test/", "http://garden.example/"]
    result = ask(
        queries.url_verdicts,
        pages=table(
            spark, [(i, url, None) for i, url in enumerate(urls)], PAGES_SCHEMA
        ),
        url_labels=table(spark, labels, "url string, verdict string"),
        url_rules=table(spark, [rule], "host string, path string, verdict string"),
    )
    assert [row[3:5] for row in result] == [
        (None, "block"),
        ("test/", "allow"),
        (None, "allow"),
    ]


def test_maps_rare_spelling_to_common_variant(spark, ask):
    docs = create_documents_df(spark, ["Colours, " * 25, "colors " * 5])
    assert ask(queries.spelling_variants, documents=docs) == [
        ("colors", "colours", "colours", 5, 1, 25),
        ("colours", None, "colours", 25, 1, None),
    ]


def test_pii_counts_and_digest_exclude_obfuscated_spans(spark, tmp_path, store):
    texts = ["192.0.2.1 jo@example.com, jo [at] example.com", None]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    main(["personal_data_spans", str(tmp_path), store])
    pii_row, null_row = records(spark.read.parquet(store))
    assert (
        pii_row["n_email"],
        pii_row["n_ip"],
        pii_row["n_card"],
        pii_row["n_phone"],
    ) == (1, 1, 0, 0)
    assert pii_row["base_sha256"] == hashlib.sha256(b"email:10:24,ip:0:9").hexdigest()
    assert pii_row["spans"] == "email:10:24,email:26:45,ip:0:9"
    assert (null_row["base_sha256"], null_row["spans"]) == (
        hashlib.sha256().hexdigest(),
        "",
    )
