"""Tests for sequence packing: token IDs against the tokenizer, order against a greedy packer."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fundloom.llm import tokens
from fundloom.llm.packing import PackingConfig, assemble_sequences, pack_documents
from fundloom.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    records,
    with_clashing_columns,
)
from tests.llm.plain_bm25 import reference_bm25_scores, generate_zipf_texts
from tests.support import capture_spark_events


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def concat_token_ids(pieces, group_cols, position_col):
    """Concatenate the token IDs of each group of pieces, asserting that they are contiguous."""
    ids_by_group = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        group_ids = ids_by_group[tuple(piece[col] for col in group_cols)]
        assert piece[position_col] == len(group_ids) and 0 < 4 * piece["length"] == len(
            piece["ids"]
        )
        group_ids += np.frombuffer(piece["ids"], "<u4").tolist()
    return ids_by_group


def collect_sequences(pieces):
    """Return each sequence as a list of (doc_id, length) tuples."""
    sequences = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        sequences[piece["sequence_id"]].append((piece["doc_id"], piece["length"]))
    return list(sequences.values())


@pytest.mark.parametrize(
    "name, shard_words", [("word_bpe_49k.json", 24_000), ("byte_bpe_50k.json", 1 << 20)]
)
def test_every_token_is_packed_exactly_once(spark, name, shard_words):
    special_text = "It's <|endoftext|>x <|ENDOFTEXT|> e\u0301 \u0301ΟΔΟΣ 12,5"
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                special_text,
                prose("long", 20_000),
                *map(prose, range(200)),
            ]
        )
    )
    texts[None] = "no id"
    doc_ids = [*texts, 7, 7]
    docs = create_documents_df(spark, [texts[i] for i in doc_ids], doc_ids)
    docs = with_clashing_columns(docs, "shard", "row", "tokens", "start", "ids")
    packed_df = pack_documents(
        docs, tokenizer_path(name), PackingConfig(512, 2, shard_words, passes=2)
    )
    pieces = records(packed_df)

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokens_by_doc = {
        i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        for i, t in texts.items()
    }
    expected = {
        (i, copy): tokens_by_doc[i]
        for i, count in Counter(doc_ids).items()
        for copy in range(count)
    }
    assert concat_token_ids(pieces, ["doc_id", "copy"], "start") == expected
    assert all(
        piece["doc_tokens"] == len(tokens_by_doc[piece["doc_id"]]) for piece in pieces
    )

    sequences = concat_token_ids(pieces, ["sequence_id"], "offset")
    assert max(map(len, sequences.values())) == 512
    assert sum(len(sequence) < 512 for sequence in sequences.values()) <= 1
    for row in records(assemble_sequences(packed_df)):
        assert (
            np.frombuffer(row["ids"], "<u4").tolist()
            == sequences[(row["sequence_id"],)]
        )


def test_per_word_encoding_matches_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 2000)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(0)
    encoder = tokens.Encoder(tokenizer.to_str())
    fragments = [
        *"   \naAsSÉéİΣ'.,!?#<1\u0301\u0338\u00a0\x00😀",
        "<|endoftext|>",
        "<|EndOfText|>",
    ]
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
        ]
        words = TokenizedTexts(pa.array(texts))
        actual = encoder.encode([words], pd.factorize(words.hashes())[0])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in actual] == expected


def test_sequences_group_by_topic_without_duplicate_documents(spark):
    topic_words = [
        [f"{letter}{letter}{suffix}" for suffix in "abcdefghijkl"]
        for letter in "pqrstu"
    ]
    texts = [prose(seed, 30, topic_words[seed % 6]) for seed in range(240)] * 2
    single_partition_df, multi_partition_df = (
        create_documents_df(spark, texts, [*range(240)] * 2, partitions=count)
        for count in (1, 5)
    )
    pieces = records(
        pack_documents(single_partition_df, tokenizer_path(), PackingConfig(window=256))
    )
    assert pieces == records(
        pack_documents(multi_partition_df, tokenizer_path(), PackingConfig(window=256))
    )
    doc_ids_by_sequence = pd.DataFrame(pieces).groupby("sequence_id")["doc_id"]
    assert doc_ids_by_sequence.agg(lambda ids: (ids % 6).nunique() == 1).mean() > 0.85
    assert doc_ids_by_sequence.agg(lambda ids: ids.is_unique).all()


def test_small_corpus_matches_reference_greedy_packer(spark):
    # Distinct lengths fix the seed order. The first two texts share no words with any other text.
    texts = [
        "0",
        "1 2",
        *{
            len(text.split()): text for text in generate_zipf_texts(200, 20, 150)
        }.values(),
    ]
    pieces = records(
        pack_documents(
            create_documents_df(spark, texts),
            tokenizer_path(),
            PackingConfig(window=400),
        )
    )

    scores = reference_bm25_scores(texts)
    expected = []
    remaining = {piece["doc_id"]: piece["doc_tokens"] for piece in pieces}
    while any(remaining.values()):
        sequence, capacity, queue = [], 400, []
        while capacity and (unpacked_ids := [i for i in remaining if remaining[i]]):
            if not queue:
                seed = min(unpacked_ids, key=lambda i: len(texts[i].split()))
                queue = [
                    i
                    for i in np.argsort(-scores[seed])
                    if remaining[i] and scores[seed, i]
                ]
                queue.insert(0, seed)
            doc_id = queue.pop(0)
            sequence.append((doc_id, length := min(remaining[doc_id], capacity)))
            remaining[doc_id], capacity = remaining[doc_id] - length, capacity - length
        expected.append(sequence)
    assert collect_sequences(pieces) == expected


def test_seeds_get_best_unused_neighbour_across_fifty_shards(spark):
    texts = generate_zipf_texts(1500, 200, 500)
    config = PackingConfig(2048, shard_words=11_000, passes=3)
    assert sum(len(text.split()) + 32 for text in texts) > 50 * config.shard_words
    pieces = records(
        pack_documents(create_documents_df(spark, texts), tokenizer_path(), config)
    )

    scores = reference_bm25_scores(texts)
    unused_mask = np.ones(len(texts))
    is_best_match = []
    for sequence in collect_sequences(pieces):
        seed, *neighbours = (doc_id for doc_id, _ in sequence)
        is_best_match += [
            scores[seed, doc_id] >= (scores[seed] * unused_mask).max() - 0.01
            for doc_id in neighbours[:1]
        ]
        unused_mask[[seed, *neighbours]] = 0
    assert np.mean(is_best_match) >= 0.9
    assert sum(piece["length"] for piece in pieces) > 0.99 * 2048 * len(
        collect_sequences(pieces)
    )


def test_packing_with_ties_and_skew_is_independent_of_partitioning(spark):
    texts = [prose("same", 20)] * 60 + [prose("flood", 20)] * 200 + [None] * 20
    doc_ids = [*range(60), *[60] * 200, *range(61, 81)]
    config = PackingConfig(256, 2, 6000, passes=1)
    single_partition_pieces, multi_partition_pieces = (
        sorted(pack_documents(docs, tokenizer_path(), config).drop("ids").collect())
        for docs in (
            create_documents_df(spark, texts, doc_ids, partitions=count)
            for count in (1, 5)
        )
    )
    assert single_partition_pieces == multi_partition_pieces
    token_counts = Counter()
    for piece in single_partition_pieces:
        token_counts[piece.doc_id, piece.copy, piece.doc_tokens] += piece.length
    assert len(token_counts) == len(doc_ids) and all(
        key[2] == length for key, length in token_counts.items()
    )
    assert token_counts.total() > 0.9 * 256 * len(
        {piece.sequence_id for piece in single_partition_pieces}
    )


def test_only_shard_tables_are_broadcast(spark):
    docs = create_documents_df(spark, generate_zipf_texts(120, 20, 60))
    config = PackingConfig(256, 2, 7500, passes=1)
    events = capture_spark_events(
        spark, lambda: pack_documents(docs, tokenizer_path(), config).collect()
    )

    def flatten_plan(plan):
        return [
            plan["simpleString"],
            *(n for child in plan["children"] for n in flatten_plan(child)),
        ]

    plan_nodes = [
        n
        for e in events
        if "sparkPlanInfo" in e
        for n in flatten_plan(e["sparkPlanInfo"])
    ]
    join_keys = re.findall(r"BroadcastHashJoin \[(\w+)", "\n".join(plan_nodes))
    assert set(join_keys) == {"shard", "old_shard"}
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_documents_df(spark, []), tokenizer_path()).count() == 0
