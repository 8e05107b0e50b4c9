"""Streaming jobs. Each returns its stored table after processing all available files.

Late data is never dropped, and results are independent of batch boundaries, arrival order,
duplicate deliveries and restarts. To resume, rerun the job with the same ``store``. With
``poll_seconds``, a job keeps running and polls for new files at that interval.
"""

from pyspark.sql import DataFrame, SparkSession

from fundloom.incremental.news import (
    NewsSessionWindows,
    DailySentiment,
    KeywordWindows,
    IncrementalNews,
)
from fundloom.incremental.prices import LatestFeatures
from fundloom.models.scorers import SentimentModel
from fundloom.plans.inputs import InputTables
from fundloom.settings import (
    ROCKSDB_NO_PREALLOCATION_CONF,
    RELAXED_STATE_DISTRIBUTION_CONF,
    preferring,
)
from fundloom.sources.outputs import OutputStore
from fundloom.sources.schemas import NEWS_COLUMNS
from fundloom.sources.tables import stream_table
from fundloom.streaming.first_rows import (
    get_first_article_updates,
    get_first_hit_updates,
)
from fundloom.streaming.moves import join_moves_to_headlines, estimate_salt_buckets
from fundloom.streaming.runner import (
    FILES_PER_BATCH,
    create_merge_writer,
    create_merge_writer_with_batch_id,
    run_stream,
)


def stream_news_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert incoming search responses into the news table, quarantining unusable ones.

    The earliest fetched article is kept for each ticker and link, even if it arrives last.
    """
    inputs = InputTables(spark, data_dir)
    outputs = OutputStore(spark, store)
    news = IncrementalNews(outputs, inputs.keywords())
    responses = stream_table(spark, data_dir, "news_responses", files_per_batch)
    changes = get_first_article_updates(responses, inputs.requests())
    run_stream(
        create_merge_writer(changes, news.apply),
        outputs,
        "first_articles",
        poll_seconds,
    )
    return news.articles.read().select(*NEWS_COLUMNS, "fetched_at")


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Incrementally update the sentiment totals per ticker and day from incoming search hits.

    A hit that sorts before the stored hit for its link replaces it in the totals.
    """
    outputs = OutputStore(spark, store)
    sentiment = DailySentiment(
        outputs, model or InputTables(spark, data_dir).word_model(), "streamed"
    )
    changes = get_first_hit_updates(
        stream_table(spark, data_dir, "news_hits", files_per_batch)
    )
    run_stream(
        create_merge_writer_with_batch_id(changes, sentiment.apply),
        outputs,
        "first_hits",
        poll_seconds,
    )
    return sentiment.totals()


def stream_price_features(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain one row per fund with the features of its latest bar as new bars arrive.

    Corrections and late bars are applied, so the result matches a full rebuild.
    """
    outputs = OutputStore(spark, store)
    latest_features = LatestFeatures(outputs)
    feed = stream_table(spark, data_dir, "bar_feed", files_per_batch)
    run_stream(
        create_merge_writer(feed, latest_features.merge),
        outputs,
        "price_features",
        poll_seconds,
    )
    return latest_features.read()


def stream_keyword_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count hits and funds per keyword in 24-hour sliding windows with a 6-hour slide.

    The windows are based on fetch time and show intraday keyword trends.
    """
    outputs = OutputStore(spark, store)
    windows = KeywordWindows(outputs, InputTables(spark, data_dir).keywords())
    hits = stream_table(spark, data_dir, "news_hits", files_per_batch)
    run_stream(
        create_merge_writer(hits, windows.merge),
        outputs,
        "keyword_windows",
        poll_seconds,
    )
    return windows.counts.read()


def stream_news_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Group each fund's hits into session windows (bursts) separated by gaps of over 6 hours.

    A session roughly corresponds to one news story. A late hit can merge two sessions.
    """
    outputs = OutputStore(spark, store)
    sessions = NewsSessionWindows(outputs)
    hits = stream_table(spark, data_dir, "news_hits", files_per_batch)
    run_stream(
        create_merge_writer(hits, sessions.merge), outputs, "bursts", poll_seconds
    )
    return sessions.bursts.read()


def stream_news_price_join(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    lanes: int | None = None,
) -> DataFrame:
    """Join price moves of 3% or more to headlines from the same day and the previous day.

    These headlines are the first candidates for explaining the move. The output is append-only.
    ``lanes`` is the number of salt buckets per fund and day, estimated by default from the hits
    available so far. The state is keyed by salt, so the bucket and partition counts are fixed when
    the store is created.
    """
    outputs = OutputStore(spark, store)
    salt_config = outputs["move_lanes"]
    partition_config = outputs["move_partitions"]
    if not salt_config.exists():
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partition_config.publish(lambda _: {"partitions": partitions})
        existing_hits = InputTables(spark, data_dir).table("news_hits")
        salt_config.publish(
            lambda _: {"lanes": lanes or estimate_salt_buckets(existing_hits)}
        )
    matches = join_moves_to_headlines(
        stream_table(spark, data_dir, "bar_feed", files_per_batch),
        stream_table(spark, data_dir, "news_hits", files_per_batch),
        salt_config.current().notes["lanes"],
        # Older stores have no recorded partition count and keep deduplicating by hit_id alone.
        partitions=(
            partition_config.current().notes["partitions"]
            if partition_config.exists()
            else None
        ),
    )
    path = f"{outputs.path}/move_headlines"
    writer = matches.writeStream.format("parquet").option("path", path)
    with preferring(
        spark, ROCKSDB_NO_PREALLOCATION_CONF | RELAXED_STATE_DISTRIBUTION_CONF
    ):
        run_stream(writer, outputs, "moves", poll_seconds)
    return spark.read.schema(matches.schema).parquet(path)
