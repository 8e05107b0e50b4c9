"""Incremental tables reach the same state regardless of batching, ordering, crashes or replays."""

import shutil
from functools import partial
from random import Random

import pytest

from fundloom.incremental.news import (
    NewsSessionWindows,
    DailySentiment,
    ArticleFetchStats,
)
from fundloom.incremental.prices import PriceHistory
from fundloom.plans.inputs import InputTables
from fundloom.plans.sentiment_jobs import refresh_daily_sentiment
from fundloom.sources import keyed_table
from fundloom.sources.outputs import OutputStore
from fundloom.sources.schemas import BAR_VALUES
from fundloom.sources.tables import read_table
from tests.support import (
    RecordingModel,
    SimulatedCrash,
    assert_same_rows,
    make_bar_rows,
    date_at,
    run_reference_sql,
    make_bar_delivery,
    create_input_df,
    make_hit,
    timestamp_at,
    count_scanned_rows,
    measure_shuffle_write,
    split_into_random_batches,
    stopping_before_commit,
    to_sorted_tuples,
    values,
    write_tables,
)


def test_price_history_handles_out_of_order_batches_crashes_and_replays(
    spark, awkward_dir, store
):
    history = PriceHistory(OutputStore(spark, store))
    history.seed(read_table(spark, awkward_dir, "daily_bars"))
    history.refresh_features()
    first, second, third = map(
        spark.createDataFrame, split_into_random_batches(awkward_dir, "bar_feed", 3)
    )

    history.merge(first)
    committed_rows = to_sorted_tuples(history.bars.read())
    with stopping_before_commit("price_history"), pytest.raises(SimulatedCrash):
        history.merge(second)
    assert to_sorted_tuples(history.bars.read()) == committed_rows
    with stopping_before_commit("feature_history"), pytest.raises(SimulatedCrash):
        history.refresh_features()
    for batch in (third, second):
        history.merge(batch)
        history.refresh_features()

    versions = {
        table: table.version
        for table in (history.bars, history.features, history.quarantine)
    }
    history.merge(first)
    history.refresh_features()
    assert all(table.changes(version).isEmpty() for table, version in versions.items())
    assert_same_rows(
        history.features.read(),
        run_reference_sql(awkward_dir, "refresh_technical_features"),
    )


def test_deliveries_missing_ticker_date_or_close_are_quarantined(spark, store):
    history = PriceHistory(OutputStore(spark, store))
    history.seed(create_input_df(spark, "daily_bars", make_bar_rows("A", [1.0])))
    nan = float("nan")
    feed = [
        make_bar_delivery(1, None, date_at(0), 2.0),
        make_bar_delivery(2, "A", None, 2.0),
        make_bar_delivery(3, "A", date_at(0), nan),
    ]
    history.merge(create_input_df(spark, "bar_feed", feed * 2))
    assert values(history.quarantine.read(), "bar_id") == [1, 2, 3]
    assert values(history.bars.read(), "close") == [1.0]


@pytest.mark.parametrize(
    ("holes", "last_rewritten"),
    [((), 499), (range(301, 560), 758), (range(50, 299), 499)],
    ids=["no hole", "carried far ahead", "carried from far behind"],
)
def test_restated_bar_rewrites_only_affected_rows(
    spark, tmp_path, holes, last_rewritten
):
    rng = Random(0)
    prices = [None if day in holes else rng.uniform(9, 11) for day in range(800)]
    bars = make_bar_rows("A", prices) + make_bar_rows("B", prices)
    feed = [make_bar_delivery(1, "A", date_at(300), 20.0)]
    history = PriceHistory(OutputStore(spark))
    history.seed(create_input_df(spark, "daily_bars", bars))
    history.refresh_features()
    base_version = history.features.version
    history.merge(create_input_df(spark, "bar_feed", feed))
    history.refresh_features()

    rewritten_keys = to_sorted_tuples(
        history.features.changes(base_version), "ticker", "date"
    )
    assert rewritten_keys == [
        ("A", date_at(day)) for day in range(295, last_rewritten + 1)
    ]
    data_dir = write_tables(tmp_path, daily_bars=bars, bar_feed=feed)
    assert_same_rows(
        history.features.read(),
        run_reference_sql(data_dir, "refresh_technical_features"),
    )


def test_refresh_skips_unchanged_bar_and_rows_between_changes(spark):
    history = PriceHistory(OutputStore(spark))
    history.seed(create_input_df(spark, "daily_bars", make_bar_rows("A", [1.0] * 600)))
    history.refresh_features()
    base_version = history.features.version
    unchanged_bar = make_bar_delivery(
        2, "A", date_at(400), 1.0, open=1.0, high=1.0, low=1.0, volume=1.0
    )
    feed = [
        make_bar_delivery(1, "A", date_at(0), 2.0),
        unchanged_bar,
        make_bar_delivery(3, "A", date_at(600), 2.0),
    ]
    history.merge(create_input_df(spark, "bar_feed", feed))
    history.refresh_features()
    affected_days = [*range(200), *range(595, 601)]
    assert values(history.features.changes(base_version), "date") == [
        date_at(n) for n in affected_days
    ]


def test_scattered_restatements_scan_stored_bars_once(spark):
    num_rows = 20_000
    value_exprs = (f"1D AS {name}" for name in BAR_VALUES)
    key_exprs = (
        "string(id % 200) AS ticker",
        "date_add(DATE '2024-01-01', int(id div 200)) AS date",
    )
    history = PriceHistory(OutputStore(spark))
    history.seed(spark.range(num_rows).selectExpr(*key_exprs, *value_exprs))
    history.refresh_features()
    feed_df = create_input_df(
        spark,
        "bar_feed",
        [make_bar_delivery(n, "7", date_at(n), 2.0) for n in range(100)],
    )
    assert count_scanned_rows(spark, partial(history.merge, feed_df)) < num_rows / 10
    assert count_scanned_rows(spark, history.refresh_features) < 1.1 * num_rows
    assert history.features.read().filter("close = 2").count() == 100


def test_change_detection_handles_null_values_ids_and_timestamps(spark):
    history = PriceHistory(OutputStore(spark))
    bars = [
        {"ticker": ticker, "date": date_at(0), "close": 1.0, "adj_close": 1.0}
        for ticker in "ABCDEF"
    ]
    history.seed(create_input_df(spark, "daily_bars", bars))
    history.refresh_features()
    base_version = history.features.version
    feed = [
        make_bar_delivery(1, "A", date_at(0), 1.0),
        make_bar_delivery(2, "B", date_at(0), 1.0, volume=0.0),
        make_bar_delivery(3, "C", date_at(-1), 1.0),
        make_bar_delivery(None, "D", date_at(0), 2.0),
        make_bar_delivery(4, "E", date_at(0), 2.0, fetched_at=None),
    ]
    for batch in (
        feed * 2,
        [],
        [make_bar_delivery(None, "F", date_at(0), 2.0, fetched_at=None)],
    ):
        history.merge(create_input_df(spark, "bar_feed", batch))
    history.refresh_features()
    assert values(history.features.changes(base_version), "ticker") == list("BCCDE")
    assert values(history.features.read(), "close", "ticker") == [1, 1, 1, 1, 2, 2, 1]


def test_large_table_read_shuffles_only_changed_keys(spark, settings, monkeypatch):
    monkeypatch.setattr(keyed_table, "SIEVE_ABOVE_ROWS", 1000)
    table = keyed_table.KeyedTable(OutputStore(spark)["table"], ["key"])
    table.upsert(spark.range(5000).selectExpr("nullif(id, 0) AS key", "'old' AS value"))
    table.upsert(
        spark.range(0, 6000, 100).selectExpr("nullif(id, 0) AS key", "'new' AS value")
    )
    actual = []
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffle_write(spark, lambda: actual.extend(table.read().collect()))
            < 500
        )
    expected = {n or None: "old" for n in range(5000)}
    expected |= {n or None: "new" for n in range(0, 6000, 100)}
    assert len(actual) == len(expected) and dict(actual) == expected
    lookup_keys_df = spark.createDataFrame(
        [(None,), (1,), (100,), (5100,), (5101,)], "key long"
    )
    assert to_sorted_tuples(table.matching(lookup_keys_df)) == [
        (key, expected[key]) for key in (None, 1, 100, 5100)
    ]


def test_fetch_stats_handle_out_of_order_batches_crashes_and_replays(
    spark, awkward_dir, store
):
    fetch_stats = ArticleFetchStats(OutputStore(spark, store))
    first, second, third = map(
        spark.createDataFrame, split_into_random_batches(awkward_dir, "news_hits", 3)
    )
    fetch_stats.merge(first)
    committed_rows = to_sorted_tuples(fetch_stats.links.read())
    with stopping_before_commit("sighted_links"), pytest.raises(SimulatedCrash):
        fetch_stats.merge(second)
    assert to_sorted_tuples(fetch_stats.links.read()) == committed_rows
    for batch in (third, second, first):
        fetch_stats.merge(batch)
    assert_same_rows(
        fetch_stats.links.read(), run_reference_sql(awkward_dir, "merge_news_runs")
    )


@pytest.mark.parametrize("stopped", [False, True])
def test_refresh_scores_only_new_articles_and_is_idempotent(
    spark, tmp_path, store, stopped
):
    hits = [
        make_hit(1, "a", title="kept"),
        make_hit(2, "b", title="quiet", published=24),
        make_hit(3, "a", title="edited", fetched=100, published=24),
        make_hit(4, "c", title="late", fetched=100),
        make_hit(5, "d", title="fresh", fetched=100, published=99),
    ]
    data_dir = write_tables(tmp_path, news_hits=hits)
    model = RecordingModel(tmp_path)

    def run_refresh():
        totals_df = refresh_daily_sentiment(
            spark, data_dir, store=store, model=model, since=date_at(3)
        )
        return to_sorted_tuples(totals_df, "date", "n_articles", "change")

    expected_changes = [
        (date_at(0), 2, "updated"),
        (date_at(1), 1, "unchanged"),
        (date_at(4), 1, "inserted"),
    ]
    if stopped:
        DailySentiment(OutputStore(spark, store), model).merge(
            create_input_df(spark, "news_hits", hits[:2])
        )
        with stopping_before_commit("live_daily_sentiment"), pytest.raises(
            SimulatedCrash
        ):
            run_refresh()
    assert run_refresh() == expected_changes
    assert run_refresh() == expected_changes
    assert model.texts() == ["fresh", "kept", "late", "quiet"]


def test_earlier_hit_replaces_later_hit_and_drops_empty_day(spark, tmp_path, store):
    sentiment = DailySentiment(OutputStore(spark, store), RecordingModel(tmp_path))
    sentiment.merge(
        create_input_df(spark, "news_hits", [make_hit(2, "a", fetched=9, published=24)])
    )
    sentiment.merge(create_input_df(spark, "news_hits", [make_hit(1, "a")]))
    assert to_sorted_tuples(sentiment.totals(), "date", "n_articles") == [
        (date_at(0), 1)
    ]


def test_article_redated_twice_while_totals_are_stale_is_counted_once(
    spark, tmp_path, store
):
    sentiment = DailySentiment(OutputStore(spark, store), RecordingModel(tmp_path))
    sentiment.merge(
        create_input_df(
            spark, "news_hits", [make_hit(3, "a", fetched=9), make_hit(4, "b")]
        )
    )
    with stopping_before_commit("live_daily_sentiment"), pytest.raises(SimulatedCrash):
        sentiment.merge(
            create_input_df(
                spark, "news_hits", [make_hit(2, "a", fetched=5, published=24)]
            )
        )
    sentiment.merge(
        create_input_df(
            spark, "news_hits", [make_hit(1, "a", published=48), make_hit(5, "c")]
        )
    )
    assert to_sorted_tuples(sentiment.totals(), "date", "n_articles") == [
        (date_at(0), 2),
        (date_at(2), 1),
    ]


def test_small_batch_avoids_full_scan_of_large_store(spark, empty_dir, store, settings):
    num_rows = 200_000
    small_batch = create_input_df(
        spark, "news_hits", [make_hit(num_rows, "new", ticker="7")]
    )
    column_exprs = {
        "hit_id": "id",
        "link": "string(id)",
        "ticker": "string(id % 200)",
        "published_at": "string(date_add(DATE '2024-01-01', int(id % 499)))",
    }
    large_batch = spark.range(num_rows).crossJoin(small_batch.drop(*column_exprs))
    large_batch = large_batch.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in small_batch.columns)
    )
    outputs = OutputStore(spark, store)
    sentiment = DailySentiment(outputs, InputTables(spark, empty_dir).word_model())
    for table in (sentiment, ArticleFetchStats(outputs), NewsSessionWindows(outputs)):
        with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            table.merge(large_batch)
        assert (
            count_scanned_rows(spark, partial(table.merge, small_batch)) < num_rows / 10
        )
    assert sum(values(sentiment.totals(), "n_articles")) == num_rows + 1


def test_scattered_hits_scan_fetch_stats_once(spark, store):
    num_rows = 20_000
    fetch_stats = ArticleFetchStats(OutputStore(spark, store))
    fetch_stats.merge(
        create_input_df(
            spark, "news_hits", [make_hit(n, f"link{n}") for n in range(num_rows)]
        )
    )
    refetched_hits = [
        make_hit(num_rows + n, f"link{n}", fetched=9) for n in range(0, num_rows, 50)
    ]
    batch = create_input_df(spark, "news_hits", [*refetched_hits, make_hit(0, "link0")])
    assert count_scanned_rows(spark, partial(fetch_stats.merge, batch)) < 1.2 * num_rows
    assert sorted(values(fetch_stats.links.read().filter("n_hits > 1"), "n_hits")) == [
        2
    ] * len(refetched_hits)


def test_old_restated_bar_does_not_scan_all_later_history(spark, store):
    num_rows = 200_000
    value_exprs = (f"1D AS {name}" for name in BAR_VALUES)
    key_exprs = (
        "string(id % 400) AS ticker",
        "date_add(DATE '2024-01-01', int(id div 400)) AS date",
    )
    history = PriceHistory(OutputStore(spark, store))
    history.seed(spark.range(num_rows).selectExpr(*key_exprs, *value_exprs))
    feed_df = create_input_df(
        spark,
        "bar_feed",
        [
            make_bar_delivery(1, "7", date_at(0), 2.0),
            make_bar_delivery(2, "9", date_at(499), 2.0),
        ],
    )
    assert count_scanned_rows(spark, partial(history.merge, feed_df)) < num_rows / 50
    assert history.bars.read().filter("close = 2").count() == 2


def test_store_works_after_superseded_versions_are_deleted(
    spark, awkward_dir, store, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    outputs = OutputStore(spark, store)
    sentiment = DailySentiment(outputs, InputTables(spark, awkward_dir).word_model())
    for batch in split_into_random_batches(awkward_dir, "news_hits", 5):
        sentiment.merge(spark.createDataFrame(batch))
        for version_dir in outputs.superseded():
            shutil.rmtree(version_dir)
    assert_same_rows(
        sentiment.totals(), run_reference_sql(awkward_dir, "build_daily_sentiment")
    )


def test_late_hit_merges_sessions_across_gaps_of_exactly_six_hours(spark, store):
    sessions = NewsSessionWindows(OutputStore(spark, store))
    isolated_hits = [
        make_hit(1, "a"),
        make_hit(2, "a", published=12),
        make_hit(3, None, published=18.001),
    ]
    sessions.merge(create_input_df(spark, "news_hits", isolated_hits))
    assert sessions.bursts.read().count() == 3
    sessions.merge(create_input_df(spark, "news_hits", [make_hit(4, "b", published=6)]))
    assert to_sorted_tuples(sessions.bursts.read()) == [
        ("AAA", timestamp_at(0), timestamp_at(12), 3, 2),
        ("AAA", timestamp_at(18.001), timestamp_at(18.001), 1, 0),
    ]
