"""Test streaming jobs with uneven input batches, restarts and batch replays."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from feedlens import Warehouse
from feedlens.operators.joins import BROADCAST_SETTING
from feedlens.plans.loading.duckdb_sql import ALL_SLICES
from feedlens.streaming import duckdb_sql, jobs
from feedlens.streaming.running import TriggerConfig
from feedlens.streaming.state import CounterStore
from tests.building import (
    utc_time,
    append_input_files,
    make_feed_line,
    make_raw_lines,
    make_message,
    generate_edge_case_tables,
    view,
)
from tests.comparing import assert_matches_sql, collect_rows, list_data_files
from tests.measuring import shuffled_rows

STATEMENTS = {
    jobs.stream_anomaly_alerts: duckdb_sql.CLOSED_BUCKET_ALERTS,
    jobs.stream_daily_slices: ALL_SLICES,
    jobs.stream_experiment_monitor: duckdb_sql.CURRENT_CTR_TESTS,
    jobs.stream_user_sessions: duckdb_sql.CLOSED_SESSIONS,
    jobs.stream_bucket_metrics: duckdb_sql.CLOSED_BUCKETS,
    jobs.stream_trending_posts: duckdb_sql.TRENDING_POSTS,
    jobs.stream_cross_users: duckdb_sql.CROSS_USERS,
}


def delete_last_commit(warehouse, stream_name):
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    commits_dir = (
        Path(urlparse(warehouse.checkpoint_location(stream_name)).path) / "commits"
    )
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def make_out_of_order_batches(tables):
    """Yield batches in which first the feed, then the message log, lags by days.

    A future-dated row arrives before the final batch of late rows.
    """

    def get_rows_loaded_between(table_name, start, end):
        return [
            row
            for row in tables[table_name][150:]
            if utc_time(start) <= row["loaded_at"] < utc_time(end)
        ]

    feed, messages = "feed_actions", "message_actions"
    yield {
        feed: get_rows_loaded_between(feed, "01-01", "04-05 17:07"),
        messages: get_rows_loaded_between(messages, "01-01", "04-11"),
    }
    yield {
        feed: [
            *get_rows_loaded_between(feed, "04-05 17:07", "12-31"),
            view(1, "12-24", loaded="04-24"),
        ]
    }
    late_messages = tables[messages][:150] + get_rows_loaded_between(
        messages, "04-11", "12-31"
    )
    yield {feed: tables[feed][:150], messages: late_messages}


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    """Run the selected streams concurrently, since each leaves most cores idle."""

    def run_with_restarts(job, data_dir):
        session = spark.newSession()
        tables = generate_edge_case_tables()
        warehouse = Warehouse.scratch(session)
        append_input_files(data_dir, experiments=tables["experiments"])
        for batch_index, batch in enumerate(make_out_of_order_batches(tables)):
            result = job(
                session,
                append_input_files(data_dir, **batch),
                warehouse=warehouse,
                table="result",
            )
            if batch_index == 1:
                delete_last_commit(warehouse, "result")
                session.conf.set(BROADCAST_SETTING, 0)
        return result, warehouse, str(data_dir)

    items = (
        item
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    )
    selected_jobs = [item.callspec.params["job"] for item in items]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            job: pool.submit(run_with_restarts, job, tmp_path_factory.mktemp("logs"))
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", STATEMENTS)
def test_results_are_unaffected_by_batching_restarts_and_replays(interrupted_runs, job):
    result, warehouse, data_dir = interrupted_runs[job].result()
    assert not result.isEmpty()
    assert_matches_sql(result, STATEMENTS[job], data_dir)
    if job is jobs.stream_anomaly_alerts:
        published = warehouse.read("outbox").filter(
            "message IS NOT NULL AND size(chart) > 0"
        )
        assert collect_rows(published, "subject", "ts") == collect_rows(
            result, "metric", "ts"
        )


def test_state_is_compacted_and_lookup_returns_only_matching_keys(spark, warehouse):
    date_col = F.lit(date(2022, 4, 1)).alias("date")
    for batch_id in [*range(16), *range(15, 30)]:
        state = CounterStore(warehouse, "state", "id bigint", ["n"], batch_id)
        ids = spark.range(batch_id * 100, batch_id * 100 + 100).union(
            spark.range(-1, 0)
        )
        state.add(ids.select(date_col, "id", F.lit(1).alias("n")))

    state = CounterStore(warehouse, "state", "id bigint", ["n"], 30)
    matched_state = state.matching(spark.range(-1, 2).select(date_col, "id"))
    assert collect_rows(state.summed(matched_state), "id", "n") == [
        (-1, 30),
        (0, 1),
        (1, 1),
    ]
    # The 30 batches are compacted into segments of 16, 8, 4 and 2 batches.
    assert matched_state.count() == 4 + 2
    table = warehouse.table("state", "id bigint", ["date", "slot"])
    assert len({Path(file).parent for file in list_data_files(table)}) <= 5


def test_shuffle_volume_scales_with_batch_size_not_state_size(
    spark, warehouse, tmp_path
):
    for batch_id in range(30):
        users = range(batch_id * 500, batch_id * 500 + 500)
        feed = [view(user, "04-01") for user in users]
        messages = [make_message(user - 500, 1, "04-01") for user in users]
        data_dir = append_input_files(
            tmp_path, feed_actions=feed, message_actions=messages
        )
    with shuffled_rows(spark, tmp_path) as rows_by_batch:
        cross_users = jobs.stream_cross_users(
            spark, data_dir, TriggerConfig(files_per_batch=1), warehouse
        )
    assert collect_rows(cross_users, "user_id") == [(user,) for user in range(29 * 500)]
    # Only odd-numbered batches compact segments, and compaction less than doubles the total work.
    assert 0 < rows_by_batch[28] < 1.1 * rows_by_batch[2]
    assert rows_by_batch.total() < 2 * 30 * rows_by_batch[2]
    state = warehouse.table("cross_users_use", "user_id bigint", ["date", "slot"])
    assert len({Path(file).parent for file in list_data_files(state)}) <= 5


def test_ingest_deduplicates_redelivered_lines(spark, warehouse, tmp_path):
    # The last two lines are corrupted on purpose.
    duplicate_key_line = make_feed_line(x=1, y=2).replace('"y"', '"x"')
    first, second, *corrupt_lines = make_raw_lines(
        [make_feed_line(), duplicate_key_line, "{", make_feed_line(action="x")]
    )
    append_input_files(tmp_path, feed_lines=[second, second, corrupt_lines[0]])
    data_dir = append_input_files(tmp_path, feed_lines=[first, second])
    jobs.stream_ingest_feed(
        spark, data_dir, TriggerConfig(files_per_batch=1), warehouse
    )
    delete_last_commit(warehouse, "feed_actions")
    append_input_files(tmp_path, feed_lines=[first, *corrupt_lines])
    counts = jobs.stream_ingest_feed(
        spark, data_dir, TriggerConfig(files_per_batch=1), warehouse
    )
    assert_matches_sql(counts, duckdb_sql.HOURLY_LINE_COUNTS, data_dir)
    assert collect_rows(warehouse.read("feed_actions"), "line_id", "user_id") == [
        (0, 7),
        (1, 7),
    ]


def test_bucket_closes_two_hours_after_end_time(spark, warehouse, tmp_path):
    feed = [
        view(1, "04-01 10:00", loaded="04-01 11:00"),
        view(2, "04-01 10:00", "04-01 11:00:01"),
    ]
    data_dir = append_input_files(tmp_path, feed_actions=feed)
    for max_event_time, expected in (
        ("12:14:59.999999", []),
        ("12:15", [(utc_time("04-01 10:00"), 1)]),
    ):
        append_input_files(
            tmp_path, message_actions=[make_message(3, 4, f"04-01 {max_event_time}")]
        )
        closed_buckets = jobs.stream_bucket_metrics(
            spark, data_dir, warehouse=warehouse
        )
        assert collect_rows(closed_buckets, "ts", "dau_feed") == expected


def test_late_events_merge_and_reopen_sessions(spark, warehouse, tmp_path):
    def ingest_and_get_sessions(*feed):
        data_dir = append_input_files(tmp_path, feed_actions=feed)
        closed_sessions = jobs.stream_user_sessions(
            spark, data_dir, warehouse=warehouse
        )
        return collect_rows(closed_sessions, "started_at", "feed_rows")

    first_session = (utc_time("04-01 09:30"), 1)
    assert (
        ingest_and_get_sessions(
            *(view(1, f"04-01 {time}") for time in ("09:30", "10:00", "10:50"))
        )
        == []
    )
    assert ingest_and_get_sessions(
        view(1, "04-01 10:25", "04-01 11:25"), view(2, "04-01 13:20")
    ) == [first_session]
    assert ingest_and_get_sessions(view(2, "04-01 13:20:00.0005")) == [
        first_session,
        (utc_time("04-01 10:00"), 3),
    ]
    assert ingest_and_get_sessions(view(1, "04-01 09:45")) == [
        (utc_time("04-01 09:30"), 5)
    ]
    assert ingest_and_get_sessions(view(1, "04-01 11:19")) == []


def test_out_of_order_row_is_counted_in_closed_bucket(spark, warehouse, tmp_path):
    for time in ("04-01 18:00", "04-01 10:00"):
        data_dir = append_input_files(tmp_path, feed_actions=[view(1, time)])
        closed_buckets = jobs.stream_bucket_metrics(
            spark, data_dir, warehouse=warehouse
        )
    assert collect_rows(closed_buckets, "ts", "views") == [(utc_time("04-01 10:00"), 1)]


def test_stream_with_processing_time_trigger_runs_until_stopped(
    spark, warehouse, tmp_path
):
    data_dir = append_input_files(tmp_path, feed_actions=[view(1, "04-01")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_cross_users, spark, data_dir, TriggerConfig(1), warehouse
        )
        while not spark.streams.active and not future.done():
            wait([future], timeout=0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_input_files(tmp_path, message_actions=[make_message(1, 2, "04-01")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(future.result(), "user_id") == [(1,)]


def test_rankings_are_recomputed_when_files_arrive_out_of_order(
    spark, warehouse, tmp_path
):
    newer_rows = [view(1, "04-01 10:50"), view(1, "04-01 18:00")]
    older_rows = [view(1, "04-01 10:05"), view(2, "04-01 10:50", post_id=2)]
    for feed in (newer_rows, older_rows):
        data_dir = append_input_files(tmp_path, feed_actions=feed)
        rankings = jobs.stream_trending_posts(spark, data_dir, warehouse=warehouse)
    assert_matches_sql(rankings, duckdb_sql.TRENDING_POSTS, data_dir)
