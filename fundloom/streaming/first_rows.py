"""Streaming deduplication that keeps the first row per key by sort order, not arrival order.

``dropDuplicates`` would keep whichever row arrives first. Instead, a streaming aggregation keeps
the minimum row per key in Spark's state store. Each micro-batch costs one lookup per key regardless
of state size, and hot keys are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import to_utc_date
from fundloom.operators.news import (
    HIT_ORDER,
    RESPONSE_ORDER,
    join_articles_to_requests,
    hits_to_articles,
)
from fundloom.sources.responses import (
    UNUSABLE_OUTCOMES,
    parse_responses,
    explode_response_articles,
)
from fundloom.sources.schemas import ARTICLE_KEY


def get_first_row_updates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Emit, in update mode, each batch's rows that sort before all previous rows for their key.

    ``replaces`` is true if the key appeared in an earlier batch, and ``extra_aggs`` aggregate over
    all of the key's rows so far. Redelivered rows are not emitted again.
    """
    # In a stream this is the batch timestamp, which is checkpointed and stable across replays.
    batch_timestamp = F.current_timestamp()
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    state_df = (
        df.withColumn("_batch", batch_timestamp)
        .groupBy(*keys)
        .agg(
            F.min(F.struct(*order, "_batch", *value_cols)).alias("_first"),
            (F.min("_batch") != F.max("_batch")).alias("replaces"),
            *extra_aggs,
        )
    )
    updates_df = state_df.filter(F.col("_first._batch") == batch_timestamp)
    return updates_df.select("*", "_first.*").drop("_first", "_batch")


def get_first_hit_updates(hits: DataFrame) -> DataFrame:
    """Emit each new first hit per ticker and link as an article.

    ``vacated`` lists every date the link may have been counted on so far, or is null for new links.
    """
    seen_dates = F.collect_set(to_utc_date("date")).alias("vacated")
    updates_df = get_first_row_updates(
        hits_to_articles(hits), ARTICLE_KEY, HIT_ORDER, seen_dates
    )
    return updates_df.withColumn("vacated", F.expr("IF(replaces, vacated, NULL)")).drop(
        "replaces"
    )


def get_first_article_updates(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Emit each new first article per ticker and link, plus rows for new unusable responses.

    Both share one stream so that each body is parsed once. ``outcome`` distinguishes them.
    """
    joined_df = join_articles_to_requests(
        explode_response_articles(parse_responses(responses), outer=True),
        requests,
        "left",
    )
    unusable_id = F.when(
        F.col("outcome").isin(*UNUSABLE_OUTCOMES), F.col("response_id")
    )
    candidates_df = joined_df.withColumn("unusable_id", unusable_id)
    candidates_df = candidates_df.filter(
        "unusable_id IS NOT NULL OR outcome = 'ok' AND ticker IS NOT NULL"
    )
    updates_df = get_first_row_updates(
        candidates_df, [*ARTICLE_KEY, "unusable_id"], ["fetched_at", *RESPONSE_ORDER]
    )
    return updates_df.drop("unusable_id", "replaces")
