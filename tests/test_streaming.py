"""Tests that streams match the reference SQL despite out-of-order files, duplicates and restarts."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fundloom.catalog import JOBS
from fundloom.sources import keyed_table
from fundloom.sources.keyed_table import AppendOnlyTable
from fundloom.sources.outputs import OutputStore
from fundloom.sources.schemas import INPUT_SCHEMAS
from fundloom.streaming import moves
from tests.support import (
    RecordingModel,
    create_arrow_table,
    assert_same_rows,
    date_at,
    run_reference_sql,
    make_bar_delivery,
    create_input_df,
    make_hit,
    append_input_file,
    timestamp_at,
    count_scanned_rows,
    run_sql,
    measure_shuffle_write,
    split_into_random_batches,
    stopping_before_commit,
    to_sorted_tuples,
    values,
    write_tables,
)

# Modification time that simulates a file restored from an old backup.
OLD_MTIME = 1_000_000_000

# (streaming job, source table, last output committed in each micro-batch)
STREAMS = [
    ("stream_news_ingest", "news_responses", "live_news"),
    ("stream_daily_sentiment", "news_hits", "streamed_daily_sentiment"),
    ("stream_price_features", "bar_feed", "latest_features"),
    ("stream_keyword_windows", "news_hits", "keyword_windows"),
    ("stream_news_bursts", "news_hits", "news_bursts"),
]


def copy_static_tables(source: str, target: Path, *streaming_tables: str) -> str:
    for name in INPUT_SCHEMAS.keys() - set(streaming_tables):
        append_input_file(target, name, run_sql(source, f"FROM {name}"))
    return str(target)


@pytest.mark.parametrize(("name", "table", "last_output"), STREAMS)
def test_stream_recovers_from_failure_before_commit(
    spark, awkward_dir, tmp_path, store, name, table, last_output
):
    data_dir = copy_static_tables(awkward_dir, tmp_path, table)
    first_batch, second_batch, third_batch = split_into_random_batches(
        awkward_dir, table, 3
    )

    append_input_file(data_dir, table, first_batch)
    assert_same_rows(
        JOBS[name](spark, data_dir, store=store), run_reference_sql(data_dir, name)
    )
    append_input_file(data_dir, table, second_batch)
    with stopping_before_commit(last_output), pytest.raises(StreamingQueryException):
        JOBS[name](spark, data_dir, store=store)
    os.utime(append_input_file(data_dir, table, third_batch), (OLD_MTIME, OLD_MTIME))
    append_input_file(data_dir, table, first_batch)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_tables = set(checkpoint_dir.iterdir())
    result = JOBS[name](spark, data_dir, store=store, files_per_batch=1)
    assert set(checkpoint_dir.iterdir()) == scratch_tables
    assert_same_rows(result, run_reference_sql(awkward_dir, name))


@pytest.mark.parametrize(("name", "table"), [stream[:2] for stream in STREAMS])
def test_prefiltering_large_tables_does_not_change_results(
    spark, awkward_dir, tmp_path, monkeypatch, name, table
):
    monkeypatch.setattr(keyed_table, "SIEVE_ABOVE_ROWS", 0)
    data_dir = copy_static_tables(awkward_dir, tmp_path, table)
    for batch in split_into_random_batches(awkward_dir, table, 2):
        append_input_file(data_dir, table, batch)
    result = JOBS[name](spark, data_dir, files_per_batch=1)
    assert_same_rows(result, run_reference_sql(awkward_dir, name))


def many_hits(numbers, fetched):
    def get_published_hour(n):
        return fetched - 24 * (n % (3 if fetched else 50))

    return [
        make_hit(n, f"link{n}", f"T{n % 3}", fetched, get_published_hour(n))
        for n in numbers
    ]


def many_responses(numbers, fetched):
    pages = (numbers[start : start + 50] for start in range(0, len(numbers), 50))
    bodies = {
        page[0]: json.dumps(
            {"status": "ok", "articles": [{"url": f"link{n}"} for n in page]}
        )
        for page in pages
    }
    rows = [(-1, None), *bodies.items()]
    return [
        {
            "response_id": n + fetched,
            "query": "T0 ETF",
            "fetched_at": timestamp_at(fetched),
            "body": body,
        }
        for n, body in rows
    ]


@pytest.mark.parametrize(
    ("name", "table", "rows"),
    [(*STREAMS[0][:2], many_responses), (*STREAMS[1][:2], many_hits)],
)
def test_sparse_link_lookup_avoids_full_scan_of_stored_articles(
    spark, empty_dir, tmp_path, store, name, table, rows
):
    num_articles = 30_000
    data_dir = copy_static_tables(empty_dir, tmp_path, table, "fund_universe")
    append_input_file(
        data_dir,
        "fund_universe",
        create_arrow_table("fund_universe", [("T0", "2024-01-01", None)]),
    )
    append_input_file(
        data_dir, table, create_arrow_table(table, rows(range(num_articles), 0))
    )
    JOBS[name](spark, data_dir, store=store)

    # 300 of these 400 links are already stored.
    append_input_file(
        data_dir,
        table,
        create_arrow_table(table, rows(range(0, num_articles + 10_000, 100), 24)),
    )
    assert (
        count_scanned_rows(spark, lambda: JOBS[name](spark, data_dir, store=store))
        < num_articles / 10
    )
    result = JOBS[name](spark, data_dir, store=store)
    if table == "news_hits":
        assert sum(values(result, "n_articles")) == num_articles + 100
    else:
        quarantined_df = AppendOnlyTable(
            OutputStore(spark, store)["live_unusable_responses"], ["response_id"]
        ).read()
        assert to_sorted_tuples(quarantined_df, "response_id", "outcome") == [
            (-1, "failed"),
            (23, "failed"),
        ]
        assert result.count() == num_articles + 100


def test_earlier_hit_updates_article_date_and_only_earliest_hits_are_scored(
    spark, tmp_path, store
):
    (tmp_path / "texts").mkdir()
    model = RecordingModel(tmp_path / "texts")
    later_hit = make_hit(2, "a", fetched=9, published=24)
    batches = [
        [later_hit],
        [later_hit, make_hit(3, "a", fetched=20, title="later")],
        [make_hit(1, "a", title="early")],
    ]
    for batch, expected_day in zip(batches, (1, 1, 0)):
        append_input_file(tmp_path, "news_hits", create_arrow_table("news_hits", batch))
        daily_df = JOBS["stream_daily_sentiment"](
            spark, str(tmp_path), store=store, model=model
        )
        assert to_sorted_tuples(daily_df, "date", "n_articles") == [
            (date_at(expected_day), 1)
        ]
    assert model.texts() == ["early", "up"]


def test_polling_stream_processes_new_files_while_running(
    spark, awkward_dir, tmp_path, store
):
    name = "stream_price_features"
    output = OutputStore(spark, store)["latest_features"]
    first_batch, second_batch = split_into_random_batches(awkward_dir, "bar_feed", 2)

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while len(list(output.versions())) < count:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    append_input_file(tmp_path, "bar_feed", first_batch)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS[name], spark, str(tmp_path), store=store, poll_seconds=1
        )
        try:
            wait_for_batches(1)
            append_input_file(tmp_path, "bar_feed", second_batch)
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result(), run_reference_sql(awkward_dir, name))


def test_stream_join_handles_either_side_arriving_first(
    spark, awkward_dir, tmp_path, store
):
    name = "stream_news_price_join"
    data_dir = copy_static_tables(awkward_dir, tmp_path, "bar_feed", "news_hits")
    bars, hits = (
        split_into_random_batches(awkward_dir, table, 2)
        for table in ("bar_feed", "news_hits")
    )

    def append_batches_and_run(*batch_indices, salt_buckets):
        for index in batch_indices:
            append_input_file(data_dir, "bar_feed", bars[index])
            append_input_file(data_dir, "news_hits", hits[index])
        return JOBS[name](spark, data_dir, store=store, lanes=salt_buckets)

    assert_same_rows(
        append_batches_and_run(0, salt_buckets=3), run_reference_sql(data_dir, name)
    )
    # Delete the checkpoint commits to simulate a crash just after the batch was written.
    for commit_file in Path(store, "_progress", "moves", "commits").iterdir():
        commit_file.unlink()
    assert_same_rows(
        append_batches_and_run(1, 0, salt_buckets=5),
        run_reference_sql(awkward_dir, name),
    )
    assert OutputStore(spark, store)["move_lanes"].current().notes == {"lanes": 3}


def test_stream_join_shuffles_each_hit_once(spark, run):
    num_hits, matches = 2000, []
    tables = {
        "bar_feed": [
            make_bar_delivery(bar_id, "AAA", date_at(0), 2.0, open=1.0)
            for bar_id in range(3)
        ],
        "news_hits": [make_hit(hit_id, "link") for hit_id in range(num_hits)],
    }
    shuffled_rows = measure_shuffle_write(
        spark, lambda: matches.extend(run("stream_news_price_join", **tables).collect())
    )
    assert shuffled_rows < 1.1 * num_hits
    assert len(matches) == 3 * num_hits


@pytest.mark.parametrize("older_store", [False, True])
def test_stream_join_deduplicates_hits_after_shuffle_partitions_change(
    spark, tmp_path, store, settings, older_store
):
    feed = [
        make_bar_delivery(1, "AAA", date_at(0), 2.0, open=1.0),
        make_bar_delivery(2, None, date_at(0), 2.0, open=1.0),
    ]
    edge_case_hits = [
        make_hit(None, "a", title=None),
        make_hit(-1, "a", ticker=None),
        make_hit(-2, "a", published_at="?"),
    ]
    if older_store:
        OutputStore(spark, store)["move_lanes"].publish(lambda _: {"lanes": 3})
    for num_partitions, num_hits in ((4, 20), (3, 40)):
        hits = edge_case_hits + [make_hit(hit_id, "a") for hit_id in range(num_hits)]
        data_dir = write_tables(tmp_path, bar_feed=feed * 2, news_hits=hits * 2)
        with settings({"spark.sql.shuffle.partitions": str(num_partitions)}):
            matches = JOBS["stream_news_price_join"](spark, data_dir, store=store)
        expected = [(1, None, None), *((1, hit_id, "up") for hit_id in range(num_hits))]
        assert to_sorted_tuples(matches, "bar_id", "hit_id", "title") == expected


def test_stream_join_state_store_does_not_preallocate_disk_space(spark, run):
    conf = spark.sparkContext._jsc.sc().getConf()
    local_dir = Path(spark._jvm.org.apache.spark.util.Utils.getLocalDir(conf))
    existing_state_dirs = set(local_dir.glob("StateStoreId*"))
    feed = [make_bar_delivery(1, "AAA", date_at(0), 2.0, open=1.0)]
    assert (
        run(
            "stream_news_price_join", bar_feed=feed, news_hits=[make_hit(1, "a")]
        ).count()
        == 1
    )
    new_state_dirs = set(local_dir.glob("StateStoreId*")) - existing_state_dirs
    block_counts = [
        file.stat().st_blocks
        for state_dir in new_state_dirs
        for file in state_dir.glob("work*/MANIFEST*")
    ]
    assert 512 * max(block_counts) < 1 << 20


def test_salt_bucket_count_scales_with_peak_daily_hits(spark, monkeypatch):
    monkeypatch.setattr(moves, "HITS_PER_LANE", 2)
    hits = [
        make_hit(hit_id, "link", published=24 * (hit_id >= 40)) for hit_id in range(50)
    ]
    assert moves.estimate_salt_buckets(create_input_df(spark, "news_hits", hits)) == 21
