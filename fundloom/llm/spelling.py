"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.pivots import MIN_LENGTH, find_near_pairs
from fundloom.llm.words import ascii_lower, sanitize_text
from fundloom.operators.keys import lookup_join
from fundloom.sources.files import materialize, temporary_scratch

LETTER = r"[A-Za-z\u00C0-\u00FF]"


@dataclass(frozen=True)
class VariantConfig:
    """Minimum word length and count, and the minimum frequency ratio of a preferred form to a word."""

    min_length: int = 6
    min_count: int = 5
    ratio: float = 5

    def __post_init__(self):
        if self.min_length < MIN_LENGTH or self.ratio <= 1:
            raise ValueError(
                f"words need {MIN_LENGTH} characters, and forms a ratio above 1"
            )


def extract_words(
    docs: DataFrame, min_length: int = VariantConfig.min_length
) -> DataFrame:
    """Return (doc_id, word) for each maximal run of at least ``min_length`` ``LETTER`` characters.

    A-Z is lowercased. Texts are not truncated, null or empty texts yield no words, and duplicate
    rows each yield their own.
    """
    tokens = F.regexp_extract_all(
        sanitize_text("text"), F.lit(f"{LETTER}{{{min_length},}}"), 0
    )
    token = F.col("run")
    # lower() is much faster than translate(), and equivalent for ASCII-only tokens.
    word = F.when(F.octet_length(token) == F.length(token), F.lower(token)).otherwise(
        ascii_lower(token)
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Aggregate ``word`` occurrences to one row per eligible word, with its preferred form and root.

    A word has ``n`` occurrences and ``n_near`` neighbours, which differ from it by one insertion,
    deletion or substitution. Its ``form`` is its most frequent neighbour, with ties broken by code
    point order, provided that neighbour is at least ``ratio`` times as frequent; otherwise ``form``
    and ``form_n`` are null. Following forms transitively gives the ``root``, which is the word
    itself if it has no form.

    Null and empty words are dropped as too short, there is no maximum word length, and duplicate
    rows are each counted. Other columns are ignored, and empty input gives empty output.
    """
    counts = occurrences.groupBy(sanitize_text("word").alias("word")).agg(
        F.count("*").alias("n")
    )
    counts = counts.filter(F.col("n") >= config.min_count)
    counts = counts.filter(F.length("word") >= config.min_length)
    with temporary_scratch():
        words = materialize(
            counts.withColumn("id", F.monotonically_increasing_id()), "words"
        )
        edges = find_near_pairs(words).selectExpr(
            "stack(2, id, other_id, other_id, id) AS (own, id)"
        )
        neighbour_stats = (
            lookup_join(edges, words, ["id"])
            .groupBy(F.col("own").alias("id"))
            .agg(
                F.count("*").alias("n_near"),
                F.min(F.struct((-F.col("n")).alias("minus_n"), "word")).alias("best"),
            )
        )
        meets_ratio = -F.col("best.minus_n") >= F.col("n") * config.ratio
        forms = words.join(neighbour_stats, "id", "left").select(
            "word",
            F.when(meets_ratio, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(meets_ratio, -F.col("best.minus_n")).alias("form_n"),
        )
        forms = materialize(forms, "forms")
        root = F.coalesce("root", "word").alias("root")
        variants = forms.join(_resolve_roots(forms), "word", "left")
        variants = variants.select("word", "form", root, "n", "n_near", "form_n")
        return materialize(variants, "variants", lasting=True)


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the root of each word that has a form by pointer jumping, doubling the hops each pass."""
    edges = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = materialize(
            lookup_join(edges, edges.toDF("root", "further"), ["root"]), "roots"
        )
        edges = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return edges
