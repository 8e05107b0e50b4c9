"""Match a dictionary of phrases against texts without a cross join.

Phrases match as plain substrings: word boundaries are ignored, and nested or overlapping matches
all count. This rules out both a join on tokens and a regular expression.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.operators.keys import first_per_key, lookup_join, bitmap_prefilter
from fundloom.sources.files import materialize
from fundloom.sources.tables import collect_if_small

MAX_BROADCAST_PHRASES = 100_000

# Allowed lengths, in bytes, of a phrase's anchor n-gram.
ANCHOR_WIDTHS = (1, 2, 4, 8, 16)


class PhraseMatcher:
    """Multi-phrase matcher that checks the dictionary size once and is reusable across DataFrames.

    A dictionary within the broadcast limits is compiled into an Aho-Corasick automaton in each
    task, which scans each text once and needs no shuffle. A larger one stays distributed: each
    phrase is indexed by its rarest byte n-gram (its anchor), texts are joined to the anchors they
    contain, and the resulting candidates are verified. Both strategies are exact.
    """

    def __init__(self, phrases: DataFrame, max_broadcast: int = MAX_BROADCAST_PHRASES):
        """``phrases`` must have one string column. Case, duplicates and empty phrases are ignored."""
        lowercased = phrases.toDF("phrase").select(F.lower("phrase").alias("phrase"))
        self._phrases = lowercased.filter("phrase != ''").distinct()
        self._small = collect_if_small(self._phrases, "phrase", max_broadcast)

    def tag(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add a sorted array of the lower-cased phrases found in ``text``, which must be non-null."""
        text = F.lower(text)
        if self._small is None:
            return self._tag_by_join(df, text, output_col)
        if not self._small:
            return df.withColumn(output_col, F.array().cast("array<string>"))
        return df.withColumn(
            output_col,
            _build_aho_corasick_udf([row.phrase for row in self._small])(text),
        )

    @cached_property
    def _anchors(self) -> DataFrame:
        return materialize(
            _select_rarest_anchors(self._phrases), "anchors", lasting=True
        )

    def _tag_by_join(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        anchors = self._anchors
        widths = [row.width for row in anchors.select("width").distinct().collect()]
        texts = df.select(
            text.alias("text"), F.xxhash64(text).alias("_text_id")
        ).distinct()
        ngrams = _explode_ngrams(
            texts.withColumn("width", F.explode(F.lit(widths))), "text"
        )
        candidates = (
            bitmap_prefilter(ngrams, anchors.select("gram"))
            .join(anchors, "gram")
            .groupBy("_text_id")
            .agg(F.collect_set("phrase").alias("_candidates"))
        )
        verified = F.filter(
            F.coalesce("_candidates", F.array()), lambda p: text.contains(p)
        )
        return (
            lookup_join(
                df.withColumn("_text_id", F.xxhash64(text)), candidates, ["_text_id"]
            )
            .withColumn(output_col, F.sort_array(verified))
            .drop("_text_id", "_candidates")
        )


def _explode_ngrams(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a text column into one row per n-gram of ``width`` bytes, hashed as ``gram``."""
    return (
        df.withColumn("_bytes", F.col(text_col).cast("binary"))
        .filter("length(_bytes) >= width")
        .withColumn(
            "_start", F.expr("explode(sequence(1, length(_bytes) - width + 1))")
        )
        .withColumn("gram", F.expr("xxhash64(substring(_bytes, _start, width))"))
        .drop("_bytes", "_start")
    )


def _select_rarest_anchors(phrases: DataFrame) -> DataFrame:
    """Select each phrase's least frequent n-gram at the largest anchor width that fits."""
    valid_widths = F.filter(
        F.lit(list(ANCHOR_WIDTHS)), lambda width: width <= F.octet_length("phrase")
    )
    ngrams = _explode_ngrams(
        phrases.withColumn("width", F.array_max(valid_widths)), "phrase"
    )
    with_counts = lookup_join(ngrams, ngrams.groupBy("gram").count(), ["gram"])
    return first_per_key(with_counts, ["phrase"], ["count", "gram"]).drop("count")


def _build_aho_corasick_udf(phrases: list[str]) -> Callable[[Column], Column]:
    @F.arrow_udf("array<string>")
    def find_phrases(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase in phrases:
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()
        for batch in batches:
            texts = batch.to_numpy(zero_copy_only=False)
            matches = [
                sorted({phrase for _, phrase in automaton.iter(text)}) for text in texts
            ]
            yield pa.array(matches, pa.list_(pa.string()))

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF to filter on its result.
    return find_phrases.asNondeterministic()
