"""Jobs that ingest articles and maintain the news tables."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundloom.defaults import RUN_DATE
from fundloom.functions.dates import as_day, to_utc_date
from fundloom.incremental.batches import split_by_fetch_time
from fundloom.incremental.news import ArticleFetchStats
from fundloom.operators.keys import first_per_key
from fundloom.operators.keywords import with_keywords
from fundloom.operators.news import (
    RESPONSE_ORDER,
    get_archive_articles,
    join_articles_to_requests,
    expand_requests,
    get_pending_requests,
)
from fundloom.plans.inputs import InputTables
from fundloom.plans.steps import select_funds, set_aside
from fundloom.sources.files import cached
from fundloom.sources.outputs import OutputStore
from fundloom.sources.responses import (
    parse_responses,
    explode_response_articles,
    unusable_responses,
)
from fundloom.sources.schemas import ARTICLE_COLUMNS, ARTICLE_KEY, NEWS_COLUMNS

log = logging.getLogger(__name__)


def search_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    tickers: Sequence[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    run_date: dt.date | str = RUN_DATE,
) -> DataFrame:
    """Expand the funds into ordered search requests. A null end date defaults to ``run_date``."""
    inputs = InputTables(spark, data_dir)
    funds = select_funds(inputs, OutputStore(spark, store), tickers, start, end)
    return expand_requests(funds, inputs.table("search_phrases"), as_day(run_date))


def plan_news_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_date: dt.date | str = RUN_DATE,
) -> DataFrame:
    """Plan the next fetch run: one request per phrase, covering only the dates still needed.

    Requests are rate-limited, so ``priority`` puts the phrases that have gone longest without a
    successful response first. ``n_failures`` counts failed attempts since a phrase's last success.
    """
    requests = search_requests(spark, data_dir, store=store, run_date=run_date)
    responses_to_date = (
        InputTables(spark, data_dir)
        .responses()
        .filter(to_utc_date("fetched_at") <= as_day(run_date))
    )
    return get_pending_requests(requests, parse_responses(responses_to_date))


def collect_universe_news(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    tickers: Sequence[str] | None = None,
    csv: bool = True,
) -> DataFrame:
    """Build the news table from raw search responses: join to funds, deduplicate and tag keywords.

    The search service has already applied the date filter and page size. Unusable responses are
    quarantined, and responses with no matching request are ignored. The table is written as
    Parquet, which unlike the ``csv`` copy distinguishes empty strings from nulls.
    """
    inputs = InputTables(spark, data_dir)
    outputs = OutputStore(spark, store)
    requests = search_requests(spark, data_dir, store=outputs.path, tickers=tickers)
    news_table = outputs["news"]
    keyword_matcher = inputs.keywords()
    with cached(parse_responses(inputs.responses())) as responses:
        set_aside(
            unusable_responses(responses),
            outputs["unusable_responses"],
            "search responses",
        )
        matched_articles = join_articles_to_requests(
            explode_response_articles(responses), requests
        )
        articles = with_keywords(
            first_per_key(matched_articles, ARTICLE_KEY, RESPONSE_ORDER),
            keyword_matcher,
        )
        version = news_table.write(articles.select(*NEWS_COLUMNS), counted=True)
    log.info("stored %d articles in %s", version.n_rows, version.path)
    if csv:
        outputs["news_csv"].write(news_table.read(version), "csv")
    return news_table.read(version)


def collect_archive_news(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    tickers: Sequence[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    run_date: dt.date | str = RUN_DATE,
) -> DataFrame:
    """Collect the funds' news from the article archive, using the news table schema.

    Each phrase contributes its 50 most relevant articles within the fund's date range (inclusive).
    """
    inputs = InputTables(spark, data_dir)
    requests = search_requests(
        spark,
        data_dir,
        store=store,
        tickers=tickers,
        start=start,
        end=end,
        run_date=run_date,
    )
    articles = get_archive_articles(inputs.table("news_archive"), requests)
    return with_keywords(articles, inputs.keywords()).select(*NEWS_COLUMNS)


def collect_ticker_news(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str = "ZORVA",
    start: dt.date | str = "2024-06-01",
    end: dt.date | str | None = None,
    run_date: dt.date | str = RUN_DATE,
) -> DataFrame:
    """Collect one fund's news for a date range from the article archive."""
    return collect_archive_news(
        spark, data_dir, tickers=[ticker], start=start, end=end, run_date=run_date
    )


def news_csv_round_trip(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Write all keyword-tagged hits to CSV and return the data read back from the files."""
    tagged_hits = InputTables(spark, data_dir).tagged_hits(*ARTICLE_COLUMNS)
    return OutputStore(spark, store)["tagged_hits_csv"].save(tagged_hits, "csv")


def merge_news_runs(
    spark: SparkSession, data_dir: str, *, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert fetch runs into a table that tracks when each article was first and last seen.

    Comparing the first and last titles reveals edited headlines. The merge is idempotent.
    """
    fetch_stats = ArticleFetchStats(OutputStore(spark, store))
    for batch in split_by_fetch_time(
        InputTables(spark, data_dir).table("news_hits"), batches
    ):
        fetch_stats.merge(batch)
    return fetch_stats.links.read()
