"""Build search requests for funds and deduplicate the results by ticker and link.

Links are compared exactly, and a ticker's null links are treated as equal. An article that matches
several funds is kept once for each fund.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import parse_instant, to_utc_date
from fundloom.functions.text import article_text, count_occurrences, outlet_name
from fundloom.operators.keys import first_per_key, lookup_join, top_n_per_key
from fundloom.operators.large_groups import Groups, with_row_number
from fundloom.operators.phrases import PhraseMatcher
from fundloom.sources.files import materialize
from fundloom.sources.responses import UNUSABLE_OUTCOMES
from fundloom.sources.schemas import ARTICLE_KEY, NEWS_COLUMNS

PAGE_SIZE = 50
SEARCH_LANGUAGE = "en"

# Sort orders for deduplication. The first row for each ticker and link is kept.
HIT_ORDER = ("fetched_at", "query_pos", "result_pos", "hit_id")
RESPONSE_ORDER = ("query_pos", "response_id", "result_pos")
ARCHIVE_ORDER = ("query_pos", "result_pos")


def expand_requests(
    funds: DataFrame, phrases: DataFrame, run_date: dt.date
) -> DataFrame:
    """Build one request per valid fund and phrase, using ``<ticker> ETF`` if a fund has none."""
    return funds.join(phrases, "ticker", "left").select(
        "ticker",
        F.expr("coalesce(query_pos, 0) AS query_pos"),
        F.expr("coalesce(query, ticker || ' ETF') AS query"),
        F.expr("coalesce(query_type, 'etf') AS query_type"),
        F.col("start_date").alias("from_date"),
        F.coalesce("end_date", F.lit(run_date)).alias("to_date"),
    )


def get_pending_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the date range still to fetch for each query, ranked by last success, oldest first.

    ``responses`` must already be parsed. The date of a query's last success is fetched again,
    because more articles may have been published later that day.
    """
    succeeded = ~F.col("outcome").isin(*UNUSABLE_OUTCOMES)
    attempts = responses.select(
        "response_id", "query", "fetched_at", succeeded.alias("succeeded")
    )
    attempts = materialize(attempts.distinct(), "answers")
    successes = attempts.filter("succeeded").groupBy("query")
    successes = successes.agg(F.max("fetched_at").alias("last_success"))
    failures = lookup_join(attempts.filter("NOT succeeded"), successes, ["query"])
    recent_failures = failures.filter(
        "last_success IS NULL OR fetched_at > last_success"
    )
    pending = (
        lookup_join(requests, successes, ["query"])
        .withColumn("from_date", F.greatest("from_date", to_utc_date("last_success")))
        .filter("from_date <= to_date")
        .groupBy("query")
        .agg(
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            F.count_distinct("ticker").alias("n_tickers"),
            F.max("last_success").alias("last_success"),
        )
    )
    with_counts = pending.join(
        recent_failures.groupBy("query").count(), "query", "left"
    )
    plan = materialize(
        with_counts.selectExpr(*pending.columns, "nvl(count, 0) AS n_failures"), "plan"
    )
    ranked = with_row_number(
        plan, Groups.measure(plan), ["last_success", "query"], "priority"
    )
    return ranked.select("query", "priority", *plan.columns[1:])


def join_articles_to_requests(
    articles: DataFrame, requests: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each response article to every fund that requested its query."""
    fund_queries = requests.select("query", "ticker", "query_pos", "query_type")
    return lookup_join(articles, fund_queries, ["query"], how)


def hits_to_articles(hits: DataFrame) -> DataFrame:
    """Map search hits to the news table's column names: ``desc`` and a parsed ``date``."""
    parsed = hits.withColumn("published_at", parse_instant("published_at"))
    return parsed.withColumnsRenamed({"description": "desc", "published_at": "date"})


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Keep the first hit per ticker and link as an article, even if a later one is more complete."""
    return hits_to_articles(first_per_key(hits, ARTICLE_KEY, HIT_ORDER))


def find_phrase_mentions(archive: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per English article and lower-cased ``phrase`` it contains, ignoring case.

    Each article is scanned once for all phrases.
    """
    articles = (
        archive.filter(F.col("lang") == SEARCH_LANGUAGE)
        .withColumnRenamed("description", "desc")
        .withColumn("date", parse_instant("published_at"))
    )
    tagged = PhraseMatcher(phrases).tag(articles, article_text(), "phrases")
    return tagged.withColumn("phrase", F.explode("phrases")).drop("phrases")


def search_archive(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every English article that matches a request's phrase and date range."""
    return (
        find_phrase_mentions(archive, requests.select("query"))
        .withColumn("occurrences", count_occurrences(F.lower(article_text()), "phrase"))
        .join(requests.withColumn("phrase", F.lower("query")), "phrase")
        .filter(to_utc_date("date").between(F.col("from_date"), F.col("to_date")))
        .drop("phrase")
    )


def rank_search_results(
    archive: DataFrame, requests: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the most relevant articles for each request, with a zero-based ``result_pos``.

    Articles are ranked by phrase occurrences, then by recency. Identical searches run once, and
    only the final page of results is joined back to each fund.
    """
    search_key = ["query", "from_date", "to_date"]
    # Materialize the searches so Spark knows their size and can pick the correct side to broadcast.
    matches = search_archive(
        archive, materialize(requests.select(search_key).distinct(), "searches")
    )
    relevance_order = [
        F.desc("occurrences"),
        F.desc("date"),
        F.asc_nulls_last("link"),
        "article_id",
    ]
    pages = top_n_per_key(matches, search_key, relevance_order, page_size, "result_pos")
    pages = pages.withColumn("result_pos", F.col("result_pos") - 1)
    return lookup_join(requests, pages, search_key, "inner")


def get_archive_articles(
    archive: DataFrame, requests: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Run the requests against the archive and keep the first article per ticker and link."""
    deduped = first_per_key(
        rank_search_results(archive, requests, page_size), ARTICLE_KEY, ARCHIVE_ORDER
    )
    return deduped.withColumn("media", outlet_name("source"))


def get_holdings_articles(archive: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return news rows for articles matching a fund's lexicon terms, plus category and article_id.

    The earliest article per ticker, category and link is kept. ``relevant_keywords`` lists the
    matched terms. Article text is joined last to avoid duplicating it for each term.
    """
    terms = lexicon.dropna(subset="ticker").selectExpr(
        "ticker", "category", "lower(term) AS phrase"
    )
    mentions = find_phrase_mentions(archive, terms.select("phrase")).dropna(
        subset="date"
    )
    matches = lookup_join(mentions, terms.distinct(), ["phrase"], "inner")
    matches = matches.groupBy("ticker", "category", "link", "date", "article_id")
    with_keywords = matches.agg(
        F.sort_array(F.collect_set("phrase")).alias("relevant_keywords")
    )
    deduped = first_per_key(
        with_keywords, ["ticker", "category", "link"], ["date", "article_id"]
    )
    texts = archive.selectExpr("article_id", "title", "description AS desc", "source")
    derived_cols = {
        "media": outlet_name("source"),
        "query": F.col("relevant_keywords")[0],
        "query_type": F.lit("holdings"),
    }
    articles = lookup_join(deduped, texts, ["article_id"], "inner").withColumns(
        derived_cols
    )
    return articles.select(*NEWS_COLUMNS, "category", "article_id")
