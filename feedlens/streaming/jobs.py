"""Streaming job entry points. Each resumes from its checkpoint and returns its stored result."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedlens.defaults import RECIPIENT
from feedlens.operators.bands import DEFAULT_RULE, BandRule
from feedlens.operators.events import app_events
from feedlens.plans.engagement.sessions import SESSION_GAP_MINUTES
from feedlens.plans.loading.ingest import Ingestion
from feedlens.plans.loading.slices import read_slices, get_or_create_slice_table
from feedlens.plans.monitoring.buckets import METRICS
from feedlens.sources.inputs import read_experiments, stream_input
from feedlens.sources.lines import FEED_FIELDS, parse_feed_lines
from feedlens.sources.warehouse import Warehouse
from feedlens.streaming import (
    alerts,
    buckets,
    cross_users,
    experiments,
    sessions,
    slices,
    trending,
)
from feedlens.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    stream_logs,
)


def stream_bucket_metrics(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    warehouse: Warehouse | None = None,
    table: str = "closed_buckets",
) -> DataFrame:
    """Compute the six monitored metrics continuously, storing each bucket once it closes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    events = buckets.select_bucket_inputs(
        app_events(*stream_logs(spark, data_dir, pace))
    )
    run_stream(
        events,
        partial(buckets.update_buckets, warehouse, table),
        warehouse,
        table,
        pace,
    )
    return buckets.get_series_table(warehouse, table).read().drop("date")


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    recipient: str = RECIPIENT,
    rule: BandRule = DEFAULT_RULE,
    pace: TriggerConfig = AVAILABLE_NOW,
    warehouse: Warehouse | None = None,
    table: str = "alerts",
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Check each bucket for anomalies as it closes, and publish each alert once.

    An alert is retracted if rows from a lagging log invalidate it.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    events = buckets.select_bucket_inputs(
        app_events(*stream_logs(spark, data_dir, pace))
    )
    monitor = alerts.AlertMonitor(warehouse, table, rule, metrics, recipient)
    run_stream(events, monitor.update, warehouse, table, pace)
    return monitor.alerts.read().drop("date")


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
    pace: TriggerConfig = AVAILABLE_NOW,
    warehouse: Warehouse | None = None,
    table: str = "closed_sessions",
) -> DataFrame:
    """Sessionize each user's feed and messenger events, emitting sessions as they close."""
    warehouse = warehouse or Warehouse.scratch(spark)
    events = sessions.select_session_inputs(
        app_events(*stream_logs(spark, data_dir, pace))
    )
    process_batch = partial(
        sessions.update_sessions, warehouse, table, timedelta(minutes=gap_minutes)
    )
    run_stream(events, process_batch, warehouse, table, pace)
    return sessions.get_session_table(warehouse, table).read().drop("date")


def stream_trending_posts(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    pace: TriggerConfig = AVAILABLE_NOW,
    warehouse: Warehouse | None = None,
    table: str = "trending_posts",
) -> DataFrame:
    """Rank the top ``k`` posts by viewers over a one-hour window that slides every 15 minutes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = stream_input(spark, data_dir, "feed_actions", pace.files_per_batch)
    process_batch = partial(trending.update_rankings, warehouse, table, k)
    run_stream(trending.filter_valid_views(feed), process_batch, warehouse, table, pace)
    return trending.get_ranking_table(warehouse, table).read().drop("date")


def stream_ingest_feed(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    warehouse: Warehouse | None = None,
    table: str = "feed_actions",
) -> DataFrame:
    """Continuously ingest and deduplicate raw feed lines, and return hourly stored line counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ingestion = Ingestion(warehouse, table, FEED_FIELDS, parse_feed_lines)
    lines = stream_input(spark, data_dir, "feed_lines", pace.files_per_batch)
    run_stream(lines, lambda batch, _: ingestion.load(batch), warehouse, table, pace)
    return ingestion.hourly_counts()


def stream_daily_slices(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    warehouse: Warehouse | None = None,
    table: str = "live_slices",
) -> DataFrame:
    """Update a slice table incrementally from both streams instead of in a daily batch load."""
    warehouse = warehouse or Warehouse.scratch(spark)
    events = slices.select_slice_inputs(*stream_logs(spark, data_dir, pace))
    run_stream(
        events, partial(slices.update_slices, warehouse, table), warehouse, table, pace
    )
    return read_slices(get_or_create_slice_table(warehouse, table))


def stream_cross_users(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    warehouse: Warehouse | None = None,
    table: str = "cross_users",
) -> DataFrame:
    """Detect each user who uses the feed and sends a message on the same day."""
    warehouse = warehouse or Warehouse.scratch(spark)
    events = cross_users.select_service_usage(
        app_events(*stream_logs(spark, data_dir, pace))
    )
    run_stream(
        events,
        partial(cross_users.update_cross_users, warehouse, table),
        warehouse,
        table,
        pace,
    )
    return (
        cross_users.get_cross_user_table(warehouse, table)
        .read()
        .select("date", "user_id")
    )


def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    warehouse: Warehouse | None = None,
    table: str = "experiment_monitor",
) -> DataFrame:
    """Monitor running experiments, keeping per-unit counters as state and refreshing CTR tests.

    Experiments are read at the start of a run and only count rows that arrive from then on.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = stream_input(spark, data_dir, "feed_actions", pace.files_per_batch)
    experiments_df = read_experiments(spark, data_dir)
    process_batch = partial(
        experiments.update_monitor, warehouse, table, experiments_df
    )
    run_stream(
        experiments.join_actions_to_experiments(feed, experiments_df),
        process_batch,
        warehouse,
        table,
        pace,
    )
    return experiments.get_monitor_table(warehouse, table).read()
