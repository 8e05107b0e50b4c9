"""Incremental news tables that handle late and duplicate responses and search hits.

A watermark would have to drop late rows to bound its state. These tables instead retain their
state indefinitely and recompute only the groups affected by each batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.dates import SECONDS_PER_HOUR, time_bucket, to_utc_date
from fundloom.models.scorers import SentimentModel
from fundloom.operators.keys import semi_join, anti_join, lookup_join
from fundloom.operators.keywords import with_keywords
from fundloom.operators.news import HIT_ORDER, hits_to_articles
from fundloom.operators.phrases import PhraseMatcher
from fundloom.operators.sentiment import daily_totals, with_sentiment
from fundloom.sources.files import materialize, temporary_scratch
from fundloom.sources.keyed_table import KeyedTable, AppendOnlyTable
from fundloom.sources.outputs import OutputStore
from fundloom.sources.schemas import ARTICLE_KEY, BAR_KEY


class IncrementalNews:
    """Maintain the earliest article per ticker and link, and quarantine unusable responses."""

    def __init__(self, store: OutputStore, keyword_matcher: PhraseMatcher):
        self.articles = KeyedTable(store["live_news"], ARTICLE_KEY)
        self.set_aside = AppendOnlyTable(
            store["live_unusable_responses"], ["response_id"]
        )
        self._keywords = keyword_matcher

    def apply(self, updates: DataFrame) -> None:
        """Write a batch from ``get_first_article_updates`` without reading the stored articles."""
        updates = materialize(updates, "changes")
        response_cols = ("response_id", "query", "fetched_at", "outcome", "message")
        self.set_aside.add(updates.filter("outcome != 'ok'").select(*response_cols))
        articles = updates.filter("outcome = 'ok'").drop("outcome", "message")
        self.articles.upsert(with_keywords(articles, self._keywords))


class ArticleFetchStats:
    """Track when and how often each ticker and link was fetched."""

    def __init__(self, store: OutputStore):
        self._hits = AppendOnlyTable(
            store["sighted_hits"], ["hit_id"], clustered_by=ARTICLE_KEY
        )
        self.links = KeyedTable(store["sighted_links"], ARTICLE_KEY)

    def merge(self, hits: DataFrame) -> None:
        """Merge search hits, inserting new links and updating existing ones.

        The stored hits for these links are read once and reused for deduplication and aggregation.
        """

        def recompute_affected_links(last_version: int) -> DataFrame:
            new_hits = self._hits.changes(last_version)
            return self._summed(
                new_hits.unionByName(
                    semi_join(stored_hits, new_hits.select(*ARTICLE_KEY))
                )
            )

        self.links.follow(self._hits, self._links_of_stopped_merge)
        hits = hits.select(*ARTICLE_KEY, *HIT_ORDER, "title")
        with temporary_scratch():
            stored_hits = hits.limit(0)
            if self._hits.version:
                stored_hits = materialize(
                    self._hits.matching(hits.select(*ARTICLE_KEY)), "known-hits"
                )
            self._hits.upsert(self._hits.winners(hits, (), stored_hits))
            self.links.follow(self._hits, recompute_affected_links)

    def _links_of_stopped_merge(self, last_version: int) -> DataFrame:
        return self._summed(
            self._hits.matching(self._hits.changes(last_version).select(*ARTICLE_KEY))
        )

    @staticmethod
    def _summed(hits: DataFrame) -> DataFrame:
        hit = F.struct(*HIT_ORDER, "title")
        first_hit, last_hit = F.min(hit), F.max(hit)
        return hits.groupBy(*ARTICLE_KEY).agg(
            first_hit["hit_id"].alias("first_hit_id"),
            first_hit["fetched_at"].alias("first_seen"),
            last_hit["fetched_at"].alias("last_seen"),
            first_hit["title"].alias("first_title"),
            last_hit["title"].alias("last_title"),
            F.count("*").alias("n_hits"),
            F.count_distinct("fetched_at").alias("n_runs"),
        )


class DailySentiment:
    """Maintain the scored earliest hit per ticker and link, and daily totals per ticker.

    New articles are added to their day's stored totals. A day is only re-aggregated from the stored
    articles if it is listed in ``vacated``, meaning an earlier hit replaced one of its articles.
    """

    def __init__(self, store: OutputStore, model: SentimentModel, name: str = "live"):
        self._scored = store[f"{name}_scored_articles"]
        self.articles = KeyedTable(self._scored, ARTICLE_KEY)
        self.days = KeyedTable(
            store[f"{name}_daily_sentiment"], BAR_KEY, ["date", "ticker"]
        )
        self._model = model

    def totals(self) -> DataFrame:
        """Return the daily totals without the first and last fetch timestamps."""
        return self.days.read().drop("first_fetch", "last_fetch")

    def merge(self, hits: DataFrame) -> None:
        """Score only hits that are new or precede a stored hit, and update their daily totals."""
        self._score(hits_to_articles(self._winners(hits)))
        self.days.follow(self.articles, self._touched_days)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Like ``merge``, for a store written only by a single ``get_first_hit_updates`` stream.

        The stream's state identifies new hits, so no lookup of stored articles is needed for that.
        The batch ID is committed with its articles, so a replayed batch is not counted twice.
        """
        if self._scored.exists() and self._scored.current().notes["batch"] == batch_id:
            # A replayed batch must still be consumed so that the stream can commit its state.
            updates.write.format("noop").mode("append").save()
        else:
            self._score(updates, batch=batch_id)
        self.days.follow(self.articles, self._touched_days)

    def _score(self, articles: DataFrame, **commit_metadata: int) -> None:
        scored = with_sentiment(articles, self._model)
        self.articles.upsert(
            scored.withColumn("day", to_utc_date("date")), **commit_metadata
        )

    def _winners(self, hits: DataFrame) -> DataFrame:
        if not self.articles.version:
            first_hits = self.articles.winners(hits, HIT_ORDER)
            return first_hits.withColumn("vacated", F.lit(None).cast("array<date>"))
        existing = self.articles.rivals(hits).select(
            *ARTICLE_KEY, *HIT_ORDER, "day", "vacated"
        )
        existing = materialize(existing, "rivals")
        previous_days = F.array_union(
            F.collect_set("day"), F.flatten(F.collect_set("vacated"))
        )
        stale_days = existing.groupBy(*ARTICLE_KEY).agg(previous_days.alias("vacated"))
        return lookup_join(
            self.articles.winners(hits, HIT_ORDER, existing), stale_days, ARTICLE_KEY
        )

    def _touched_days(self, last_version: int) -> DataFrame:
        def aggregate_daily(articles: DataFrame) -> DataFrame:
            fetch_time_aggs = (
                "min(fetched_at) AS first_fetch",
                "max(fetched_at) AS last_fetch",
            )
            return daily_totals(articles, further=list(map(F.expr, fetch_time_aggs)))

        if not last_version:
            return aggregate_daily(self.articles.read())
        upserted = self.articles.changes(last_version)
        stale_days = upserted.select("ticker", F.explode("vacated").alias("day"))
        appended = anti_join(upserted, stale_days)
        partial_totals = (
            aggregate_daily(appended.unionByName(self.articles.matching(stale_days)))
            .unionByName(
                self.days.matching(appended.select("ticker", "day").toDF(*BAR_KEY))
            )
            .unionByName(stale_days.toDF(*BAR_KEY), allowMissingColumns=True)
        )
        agg_funcs = dict.fromkeys(partial_totals.drop(*BAR_KEY).columns, F.sum)
        agg_funcs.update(first_fetch=F.min, last_fetch=F.max)
        updated_totals = partial_totals.groupBy(*BAR_KEY).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )
        return updated_totals.withColumn("_deleted", F.col("n_articles").isNull())


class KeywordWindows:
    """Count hits and distinct tickers per keyword over sliding windows of fetch time."""

    SLIDE_HOURS = 6
    SLOTS_PER_WINDOW = 4

    def __init__(self, store: OutputStore, keyword_matcher: PhraseMatcher):
        self._hits = AppendOnlyTable(
            store["tagged_hits"], ["hit_id"], clustered_by=["slot"]
        )
        self.counts = KeyedTable(store["keyword_windows"], ["window_start", "keyword"])
        self._keywords = keyword_matcher

    def merge(self, hits: DataFrame) -> None:
        """Tag new hits with keywords and recompute the windows that contain them."""
        new_hits = self._hits.unseen(
            hits.withColumn("slot", time_bucket("fetched_at", self.SLIDE_HOURS))
        )
        tagged = with_keywords(hits_to_articles(new_hits), self._keywords)
        self._hits.upsert(
            tagged.select("hit_id", "ticker", "slot", "relevant_keywords")
        )
        self.counts.follow(self._hits, self._touched_windows)

    def _touched_windows(self, last_version: int) -> DataFrame:
        new_hits = self._hits.changes(last_version)
        tags = self._window_tags(new_hits)
        if last_version:
            margin = self.SLOTS_PER_WINDOW - 1
            nearby_slots = F.explode(
                F.sequence(F.col("slot") - margin, F.col("slot") + margin)
            )
            nearby_hits = self._hits.matching(
                new_hits.select(nearby_slots.alias("slot"))
            )
            affected_keys = tags.select("first_slot", "keyword").distinct()
            tags = semi_join(self._window_tags(nearby_hits), affected_keys)
        first_slot = F.col("first_slot")
        slide_seconds = self.SLIDE_HOURS * SECONDS_PER_HOUR
        return tags.groupBy(
            F.timestamp_seconds(first_slot * slide_seconds).alias("window_start"),
            F.timestamp_seconds(
                (first_slot + self.SLOTS_PER_WINDOW) * slide_seconds
            ).alias("window_end"),
            "keyword",
        ).agg(
            F.sum("count").alias("n_hits"),
            F.count_if("first_of_ticker").alias("n_tickers"),
        )

    def _window_tags(self, hits: DataFrame) -> DataFrame:
        """Pre-aggregate tags per slot and ticker, then explode them into the slot's windows.

        Flagging a ticker's first slot in each window avoids a distinct count.
        """
        tags = hits.select(
            "slot", "ticker", F.explode("relevant_keywords").alias("keyword")
        )
        slot_window = Window.partitionBy("ticker", "keyword").orderBy("slot")
        window_starts = F.sequence(F.col("slot") - (self.SLOTS_PER_WINDOW - 1), "slot")
        return (
            tags.groupBy(tags.columns)
            .count()
            .withColumn("previous", F.lag("slot").over(slot_window))
            .withColumn("first_slot", F.explode(window_starts))
            .withColumn(
                "first_of_ticker", F.expr("previous IS NULL OR previous < first_slot")
            )
        )


class NewsSessionWindows:
    """Sessionize each ticker's hits by publication time, with a gap of ``QUIET_HOURS``.

    Two hits in the same gap-length slot always share a session (a "burst" in the stored table).
    Hits are therefore pre-aggregated by slot, and only a ticker's slots and stored sessions are
    sorted. Their number is bounded by the time range rather than by the number of hits.
    """

    QUIET_HOURS = 6

    def __init__(self, store: OutputStore):
        self._hits = AppendOnlyTable(
            store["timed_hits"], ["hit_id"], clustered_by=["slot", "ticker"]
        )
        self.bursts = KeyedTable(store["news_bursts"], ["ticker", "first_at"])

    def merge(self, hits: DataFrame) -> None:
        """Merge search hits, which may start, extend or combine sessions."""
        dated_hits = (
            hits_to_articles(hits)
            .select("hit_id", "ticker", "link", "date")
            .dropna(subset="date")
        )
        self._hits.add(
            dated_hits.withColumn("slot", time_bucket("date", self.QUIET_HOURS))
        )
        self.bursts.follow(self._hits, self._touched_bursts)

    def _touched_bursts(self, last_version: int) -> DataFrame:
        new_hits = self._hits.changes(last_version)
        new_spans = new_hits.groupBy("ticker", "slot").agg(
            F.min("date").alias("start"),
            F.max("date").alias("end"),
            F.lit(True).alias("is_new"),
        )
        if not last_version:
            return self._count(self._slots_of(self._merge_spans(new_spans)), new_hits)

        stored_sessions = self.bursts.matching(new_hits.select("ticker"))
        stored_spans = stored_sessions.selectExpr(
            "ticker", "first_at AS start", "last_at AS end"
        )
        all_spans = new_spans.unionByName(stored_spans, allowMissingColumns=True)
        merged_spans = materialize(self._merge_spans(all_spans), "spans")
        slots = self._slots_of(merged_spans)
        updated_sessions = self._count(
            slots, self._hits.matching(slots.select("ticker", "slot"))
        )
        superseded_spans = merged_spans.filter("is_new IS NULL AND start > first_at")
        deleted_keys = superseded_spans.selectExpr("ticker", "start AS first_at")
        changes = updated_sessions.unionByName(deleted_keys, allowMissingColumns=True)
        return changes.withColumn("_deleted", F.col("n_hits").isNull())

    def _slots_of(self, merged_spans: DataFrame) -> DataFrame:
        """Explode each session into one row per slot that it covers."""
        slot_bounds = (
            time_bucket(bound, self.QUIET_HOURS) for bound in ("first_at", "last_at")
        )
        sessions = merged_spans.select("ticker", "first_at", "last_at").distinct()
        return sessions.withColumn("slot", F.explode(F.sequence(*slot_bounds)))

    @staticmethod
    def _count(slots: DataFrame, hits: DataFrame) -> DataFrame:
        return (
            lookup_join(hits, slots, ["ticker", "slot"], "inner")
            .groupBy("ticker", "first_at", "last_at")
            .agg(
                F.count("*").alias("n_hits"), F.count_distinct("link").alias("n_links")
            )
        )

    def _merge_spans(self, spans: DataFrame) -> DataFrame:
        """Add the session bounds to each span, keeping only sessions that contain a new span."""
        time_window = Window.partitionBy("ticker").orderBy("start", "end")
        max_previous_end = F.max("end").over(
            time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = F.col("start") > max_previous_end + F.expr(
            f"INTERVAL {self.QUIET_HOURS} HOURS"
        )
        session_window = Window.partitionBy("ticker", "burst")
        session_cols = {
            "first_at": F.min("start").over(session_window),
            "last_at": F.max("end").over(session_window),
            "touched": F.bool_or("is_new").over(session_window),
        }
        sessionized = spans.withColumn(
            "burst", F.count_if(is_session_start).over(time_window)
        )
        return sessionized.withColumns(session_cols).filter("touched")
