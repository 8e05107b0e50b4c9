"""Tag articles with terms from the keyword lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.text import article_text
from fundloom.operators.phrases import PhraseMatcher
from fundloom.sources.files import materialize


def vocabulary(lexicon: DataFrame) -> DataFrame:
    """Return the distinct lower-cased terms with their categories, entry counts and ticker counts."""
    return (
        lexicon.filter("term != ''")
        .groupBy(F.lower("term").alias("keyword"))
        .agg(
            F.sort_array(F.collect_set("category")).alias("categories"),
            F.count("*").alias("n_entries"),
            F.count_distinct("ticker").alias("n_tickers"),
        )
    )


def build_keyword_matcher(lexicon: DataFrame) -> PhraseMatcher:
    """Build a matcher for the whole lexicon, so articles are matched against every fund's terms."""
    return PhraseMatcher(lexicon.select("term"))


def with_keywords(articles: DataFrame, matcher: PhraseMatcher) -> DataFrame:
    """Add ``relevant_keywords``: the terms that occur anywhere in ``title`` and ``desc``."""
    return matcher.tag(articles, article_text(), "relevant_keywords")


def dominant_tags(tagged: DataFrame, share_denom: int = 1000) -> DataFrame:
    """Return the ticker and keyword pairs that make up at least ``1 / share_denom`` of all tags.

    Partial aggregation already reduces each task's tags to its distinct pairs, so exact counts cost
    about as much as a sketch.
    """
    tags = tagged.select("ticker", F.explode("relevant_keywords").alias("keyword"))
    counts = materialize(
        tags.groupBy("ticker", "keyword").agg(F.count("*").alias("n_tags")), "tags"
    )
    total = counts.select(F.sum("n_tags")).scalar()
    return counts.withColumn("total_tags", total).filter(
        f"n_tags * {share_denom} >= total_tags"
    )
