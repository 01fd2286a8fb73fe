"""Check that rows per task stay bounded even when the session has few shuffle partitions."""

from datetime import timedelta

import pytest

from feedlens.operators.sizing import ROWS_PER_TASK_CONF
from feedlens.plans.engagement import duckdb_sql as engagement_sql
from feedlens.plans.engagement import jobs as engagement
from feedlens.plans.loading import duckdb_sql as loading_sql
from feedlens.plans.loading import jobs as loading
from feedlens.plans.monitoring.alerts import slice_series
from feedlens.plans.reporting import duckdb_sql as reporting_sql
from feedlens.plans.reporting import jobs as reporting
from feedlens.sources.inputs import read_feed
from feedlens.sources.shared import materialize
from feedlens.streaming import duckdb_sql as streaming_sql
from feedlens.streaming import jobs as streaming
from feedlens.streaming.state import CounterStore
from tests.building import utc_time, append_input_files, view
from tests.comparing import assert_matches_sql, collect_rows
from tests.measuring import most_rows_in_a_task

LOG_ROWS, TASK_ROWS = 20_000, 1000


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write a skewed feed log with one view per user and 10% of the views on a single post."""
    start = utc_time("04-01")
    step = timedelta(seconds=3)
    feed = [
        view(n, start + n * step, post_id=n % 2000 if n % 10 else 0)
        for n in range(LOG_ROWS)
    ]
    return append_input_files(tmp_path_factory.mktemp("busy"), feed_actions=feed)


@pytest.fixture(autouse=True)
def small_tasks(configure) -> None:
    configure({ROWS_PER_TASK_CONF: TASK_ROWS})


def test_trending_posts_task_size_is_bounded(spark, busy_dir, tmp_path):
    with most_rows_in_a_task(spark, tmp_path) as max_task_rows:
        rankings = streaming.stream_trending_posts(spark, busy_dir)
    assert_matches_sql(rankings, streaming_sql.TRENDING_POSTS, busy_dir)
    # The log is a single file, so one task scans all of its rows.
    assert max_task_rows["made"] == LOG_ROWS


def test_state_compaction_task_size_is_bounded(spark, warehouse, tmp_path):
    def open_store(batch_id):
        return CounterStore(warehouse, "state", "id bigint", ["n"], batch_id)

    ids = spark.range(LOG_ROWS, numPartitions=LOG_ROWS // TASK_ROWS)
    deltas = materialize(ids.selectExpr("1L AS n", "id", "DATE '2022-04-01' AS date"))
    open_store(0).add(deltas)
    with most_rows_in_a_task(spark, tmp_path) as max_task_rows:
        open_store(1).add(deltas.selectExpr("if(id < 2, n, -n) AS n", "id", "date"))
    assert collect_rows(open_store(2).matching(deltas.select("date")), "id", "n") == [
        (0, 2),
        (1, 2),
    ]
    assert 0 < max_task_rows["read"] < 1.5 * TASK_ROWS


def test_audience_cube_task_size_is_bounded(spark, busy_dir, tmp_path):
    with most_rows_in_a_task(spark, tmp_path) as max_task_rows:
        cube = reporting.audience_cube(spark, busy_dir)
        assert_matches_sql(cube, reporting_sql.AUDIENCE_CUBE, busy_dir)
    assert max_task_rows["made"] == LOG_ROWS


@pytest.mark.parametrize("repeats", [0, 5 * TASK_ROWS])
def test_duplicate_detection_task_size_is_bounded(spark, tmp_path, repeats):
    feed = [view(user, "04-01") for user in range(LOG_ROWS)] + [
        view(1, "04-01", os=None)
    ] * repeats
    data_dir = append_input_files(tmp_path, feed_actions=feed)
    with most_rows_in_a_task(spark, tmp_path) as max_task_rows:
        audit = loading.log_quality_audit(spark, data_dir)
    assert_matches_sql(audit, loading_sql.LOG_QUALITY, data_dir)
    assert 0 < max_task_rows["read"] < 1.5 * TASK_ROWS


def test_post_performance_sort_task_size_is_bounded(
    spark, configure, busy_dir, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    with most_rows_in_a_task(spark, tmp_path) as max_task_rows:
        posts = engagement.post_performance(spark, busy_dir)
        assert_matches_sql(posts, engagement_sql.POST_LIFETIMES, busy_dir)
    assert 0 < max_task_rows["read"] < 1.5 * TASK_ROWS


def test_slice_series_task_size_is_bounded(spark, busy_dir, tmp_path):
    with most_rows_in_a_task(spark, tmp_path) as max_task_rows:
        series = slice_series(read_feed(spark, busy_dir))
        user_counts = collect_rows(
            series.filter("metric = 'dau_feed'").groupBy("slice").sum("value")
        )
    assert user_counts == [
        (name, LOG_ROWS) for name in ("age - 20", "gender - male", "os - iOS")
    ]
    assert max_task_rows["made"] == LOG_ROWS
