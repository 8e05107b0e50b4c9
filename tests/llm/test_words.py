"""Test tokenization and word hashing against a regex-based reference."""

import hypothesis
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundloom.llm.frames import with_running_total
from fundloom.llm.words import TokenizedTexts, chunks, sanitize_text
from tests.llm.corpus import records, table, split_words


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    st.lists(st.text("abA\x00é \t\n\x1c", max_size=60), max_size=6), st.booleans()
)
def test_hashes_are_equal_iff_words_are_equal(texts, lower_case):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), lower_case)
    expected = [split_words(text, lower_case) for text in texts]
    all_words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == 41


def test_chunks_cover_all_texts_in_order():
    texts = pa.array(["x" * size for size in (0, 500, 3, 2000, 0, 70)])
    assert (
        sum((texts[chunk].to_pylist() for chunk in chunks(texts, 200)), [])
        == texts.to_pylist()
    )


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    assert invalid_df.select(sanitize_text("text")).first()[0] == "a\ufffdb"


def test_running_total_spans_partitions(spark, settings):
    df = table(
        spark, [(n, None if n % 10 else "rare") for n in range(200)], "n long, g string"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = records(with_running_total(df, "total", F.col("n"), ["g"], ["n"]))
    for row in actual:
        assert row["total"] == sum(
            r["n"] for r in actual[: row["n"] + 1] if r["g"] == row["g"]
        )
