"""A salted stream-stream join of large price moves to recent headlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import to_utc_date
from fundloom.functions.numbers import is_positive
from fundloom.operators.bars import has_bar_key
from fundloom.operators.news import hits_to_articles

MIN_MOVE = 0.03

MIN_SALT_BUCKETS = 8
HITS_PER_LANE = 20_000

SALTED_JOIN_KEY = ("ticker", "day", "lane")


def estimate_salt_buckets(hits: DataFrame) -> int:
    """Estimate the number of salt buckets from the highest hit count of any ticker and day."""
    daily_counts = (
        hits_to_articles(hits)
        .dropna(subset="date")
        .groupBy("ticker", to_utc_date("date"))
        .count()
    )
    (max_count,) = daily_counts.select(F.max("count")).first()
    return max(MIN_SALT_BUCKETS, (max_count or 0) // HITS_PER_LANE + 1)


def join_moves_to_headlines(
    feed: DataFrame,
    hits: DataFrame,
    lanes: int = MIN_SALT_BUCKETS,
    min_move: float = MIN_MOVE,
    partitions: int | None = None,
) -> DataFrame:
    """Join each large open-to-close move to its ticker's hits from that day and the day before.

    Moves are rare, so each is replicated to both days and all ``lanes`` salt buckets. This turns
    the range join into an equi-join and spreads skewed days across tasks. Either side may arrive
    arbitrarily late, so there is no watermark and state is unbounded: use an on-disk state store.

    Duplicate hits share a join key. When ``partitions`` is the stream's state partition count and
    ``RELAXED_STATE_DISTRIBUTION_CONF`` is set, deduplication and the join share one shuffle of the
    hits.
    """
    large_moves = (
        feed.filter(has_bar_key() & is_positive("open") & is_positive("close"))
        .selectExpr("bar_id", "ticker", "date", "try_divide(close, open) - 1 AS move")
        .filter(F.abs("move") >= min_move)
        .dropDuplicates(["bar_id"])
        .withColumn("day", F.explode(F.array("date", F.date_sub("date", 1))))
        .withColumn("lane", F.explode(F.lit(list(range(lanes)))))
    )
    headlines = (
        hits_to_articles(hits)
        .selectExpr("hit_id", "ticker", "date AS published", "title")
        .dropna(subset="published")
        .withColumns(
            {
                "day": to_utc_date("published"),
                "lane": F.pmod(F.hash("hit_id"), F.lit(lanes)),
            }
        )
    )
    if partitions:
        deduped_headlines = headlines.repartition(
            partitions, *SALTED_JOIN_KEY
        ).dropDuplicates([*SALTED_JOIN_KEY, "hit_id"])
    else:
        deduped_headlines = headlines.dropDuplicates(["hit_id"])
    matches = large_moves.join(deduped_headlines, list(SALTED_JOIN_KEY))
    return matches.select(
        "bar_id", "hit_id", "ticker", "date", "move", "published", "title"
    )
