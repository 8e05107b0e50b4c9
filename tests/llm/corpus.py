"""Synthetic text generators and DataFrame helpers for the corpus operator tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï\u00a0çode\u2003stays 😀😀 whole\x00 İ ẞ \x1c\x85",
    "a b\n\na b\n a b\na b\r\n \n \na b",
    "x" * 70_000,
]

_COMMON_WORDS = "the of and to in a is that it for".split()
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def prose(seed, count: int = 120, vocabulary: list[str] | None = None) -> str:
    """Generate sentences of synthetic words with a realistic proportion of stop words."""
    rng, parts = random.Random(seed), []
    for position in range(1, count + 1):
        content_word = (
            rng.choice(vocabulary)
            if vocabulary
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else content_word
        parts.append(
            word
            + (".\n" if position % 36 == 0 else ". " if position % 12 == 0 else " ")
        )
    return "".join(parts).strip()


def junk(seed: int) -> str:
    """Generate deliberately corrupted text, using one of three patterns chosen by the seed."""
    words = prose(seed).split()
    if seed % 3 == 0:
        return " ".join(f"{word}###" for word in words)
    if seed % 3 == 1:
        return " | ".join(word for word in words if len(word) > 4)
    return " ".join(words[:6] * 20).upper()


def replace_random_words(text: str, seed, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None, lower_case: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower_case else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def table(spark, rows, schema: str, partitions: int = 3) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).repartition(partitions)


def create_documents_df(
    spark, texts, ids=None, sources=None, partitions: int = 3
) -> DataFrame:
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, None, source, len(text) if text else None)
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA, partitions)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in names})


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by the first column with nulls first."""
    key = df.columns[0]
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is not None, row[key])
    )


def find_connected_components(ids, edges) -> dict:
    roots = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
