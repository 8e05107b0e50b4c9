"""Jobs that score articles and store their sentiment.

Unless a ``model`` is passed, they use the word weights in ``model_weights``.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.dates import as_day
from fundloom.functions.text import article_text
from fundloom.incremental.news import DailySentiment
from fundloom.models.scorers import SentimentModel
from fundloom.models.transformer import load_pretrained_model
from fundloom.operators.news import deduplicate_hits, get_holdings_articles
from fundloom.operators.sentiment import category_totals, daily_totals, with_sentiment
from fundloom.plans.inputs import InputTables
from fundloom.plans.news_jobs import collect_universe_news
from fundloom.sources.csv_files import read_external_csv, restore_empty_tickers
from fundloom.sources.outputs import OutputStore
from fundloom.sources.schemas import NEWS_SCHEMA, SCORE_COLUMNS
from fundloom.sources.tables import repartition_small_scan


def score_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    model: SentimentModel | None = None,
    null_text: str = "",
) -> DataFrame:
    """Score the first search hit per ticker and link, and store it with all its news columns."""
    scored_df = InputTables(spark, data_dir).scored_articles(model, null_text)
    stored_df = OutputStore(spark, store)["scored_articles"].save(scored_df)
    return stored_df.select("hit_id", "ticker", "link", "date", *SCORE_COLUMNS)


def transformer_sentiment(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Score all articles with the pretrained financial language model, which must be installed."""
    return score_articles(spark, data_dir, store=store, model=load_pretrained_model())


def build_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    model: SentimentModel | None = None,
    news_csv: str | None = None,
    null_text: str = "",
) -> DataFrame:
    """Score a news CSV and write the scored articles and daily per-ticker aggregates as CSV.

    Without ``news_csv``, the deduplicated search hits are first saved as the input CSV. Extra
    columns pass through to the scored articles, and ``null_text`` replaces a null title or
    description. Aggregates are computed from the stored scores, so each article is scored once.
    """
    inputs = InputTables(spark, data_dir)
    outputs = OutputStore(spark, store)
    if news_csv:
        # Multiline CSV is not splittable. Repartition after the read so that only parsing runs in a
        # single task.
        news_df = repartition_small_scan(
            read_external_csv(spark, news_csv, NEWS_SCHEMA)
        )
    else:
        news_df = outputs["articles_csv"].save(
            deduplicate_hits(inputs.table("news_hits")), "csv"
        )
    scored_df = with_sentiment(
        news_df, model or inputs.word_model(), article_text(null_text=null_text)
    )
    stored_df = outputs["scored_articles_csv"].save(scored_df, "csv")
    return restore_empty_tickers(
        outputs["daily_sentiment_csv"].save(daily_totals(stored_df), "csv")
    )


def holdings_news_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    model: SentimentModel | None = None,
    null_text: str = "",
) -> DataFrame:
    """Aggregate daily sentiment for archived news about each fund's companies and industries.

    These articles affect a fund without mentioning it. They are saved as a news CSV and scored from
    that copy; both scores and aggregates are stored. ``null_text`` replaces a null title or
    description.
    """
    inputs = InputTables(spark, data_dir)
    outputs = OutputStore(spark, store)
    articles_df = get_holdings_articles(
        inputs.table("news_archive"), inputs.table("keyword_lexicon")
    )
    news_df = (
        outputs["holdings_news_csv"]
        .save(articles_df, "csv")
        .fillna("", ["ticker", "category"])
    )
    scored_df = with_sentiment(
        news_df, model or inputs.word_model(), article_text(null_text=null_text)
    )
    stored_df = outputs["scored_holdings_news"].save(scored_df)
    return outputs["holdings_sentiment"].save(category_totals(stored_df))


def responses_to_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    model: SentimentModel | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Run the full news pipeline from raw responses to daily sentiment, resuming if interrupted.

    A completed stage is reused if it was built from the current output of its upstream stage. Pass
    ``rebuild`` to rerun every stage, which is required for new responses or a different model.
    """
    outputs = OutputStore(spark, store)
    news_output = outputs["news"]
    scored_output = outputs["scored_news"]
    daily_output = outputs["daily_sentiment"]
    if rebuild or not news_output.exists():
        collect_universe_news(spark, data_dir, store=outputs.path, csv=False)
    model = model or InputTables(spark, data_dir).word_model()
    scored_output.derive(
        news_output, lambda articles_df: with_sentiment(articles_df, model)
    )
    daily_output.derive(scored_output, daily_totals)
    return daily_output.read()


def refresh_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    model: SentimentModel | None = None,
    since: dt.date | str = "2025-01-01",
) -> DataFrame:
    """Score only articles first fetched on or after ``since`` (UTC) and upsert the affected days.

    An empty store is first backfilled with the earlier hits. ``change`` marks each day as
    ``inserted``, ``updated`` or ``unchanged`` by the articles fetched from ``since`` onwards. It is
    derived from the stored fetch times, so retries and replays report the same result.
    """
    inputs = InputTables(spark, data_dir)
    daily_sentiment = DailySentiment(
        OutputStore(spark, store), model or inputs.word_model()
    )
    hits_df = inputs.table("news_hits")
    cutoff = dt.datetime.combine(as_day(since), dt.time(), dt.UTC)
    if not daily_sentiment.days.version:
        daily_sentiment.merge(hits_df.filter(F.col("fetched_at") < cutoff))
    daily_sentiment.merge(hits_df.filter(F.col("fetched_at") >= cutoff))

    change_type = (
        F.when(F.col("first_fetch") >= cutoff, "inserted")
        .when(F.col("last_fetch") >= cutoff, "updated")
        .otherwise("unchanged")
    )
    return (
        daily_sentiment.days.read()
        .withColumn("change", change_type)
        .drop("first_fetch", "last_fetch")
    )


def price_sentiment_panel(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Store the modelling table: each bar's features and labels joined with its news sentiment.

    News from weekends and holidays is assigned to the fund's next bar.
    """
    return OutputStore(spark, store)["price_sentiment_panel"].save(
        InputTables(spark, data_dir).panel()
    )
