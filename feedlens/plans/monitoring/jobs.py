"""Entry points for the 15-minute metrics, alerts and backtests."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedlens.defaults import NOW, POLLS, RECIPIENT
from feedlens.functions.labels import PROFILE_COLUMNS
from feedlens.operators.bands import (
    DEFAULT_RULE,
    BandRule,
    with_centred_bands,
    flag_anomalies,
)
from feedlens.operators.events import app_events
from feedlens.operators.runs import get_started_runs
from feedlens.operators.series import unpivot_metrics
from feedlens.plans.monitoring import (
    alerts,
    buckets,
    incidents,
    movers,
    replay,
    seasonal,
    tuning,
)
from feedlens.sources.inputs import read_feed, read_input, read_logs
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Warehouse


def _load_metric_series(
    spark: SparkSession, data_dir: str, metrics: Sequence[str]
) -> DataFrame:
    events = app_events(*read_logs(spark, data_dir))
    return alerts.metric_series(buckets.bucket_metrics(events), metrics)


def bucket_metrics(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute the six monitored metrics for yesterday's and today's closed 15-minute buckets."""
    return buckets.polled_metrics(*read_logs(spark, data_dir), now)


def anomaly_alert_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    recipient: str = RECIPIENT,
    rule: BandRule = DEFAULT_RULE,
    keep_empty: bool = False,
    warehouse: Warehouse | None = None,
    metrics: Sequence[str] = buckets.METRICS,
) -> DataFrame:
    """Run one poll: evaluate the metrics of the latest closed bucket and publish any alerts.

    With ``keep_empty``, buckets without feed rows are evaluated too, so a full outage alerts.
    """
    polled = buckets.polled_metrics(*read_logs(spark, data_dir), now, keep_empty)
    series = alerts.metric_series(materialize(polled), metrics)
    evaluations = materialize(alerts.evaluate_latest_bucket(series, rule))
    alerts.publish_alerts(
        evaluations, series, rule, recipient, warehouse or Warehouse.scratch(spark)
    )
    return evaluations


def bucket_refresh(
    spark: SparkSession,
    data_dir: str,
    polls: Sequence[datetime] = POLLS,
    warehouse: Warehouse | None = None,
    table: str = "buckets",
) -> DataFrame:
    """Refresh the 15-minute metrics table as of each poll time and return its contents.

    Each poll recomputes yesterday and today to pick up late-arriving rows.
    """
    target = buckets.get_or_create_bucket_table(
        warehouse or Warehouse.scratch(spark), table
    )
    feed, messages = read_logs(spark, data_dir)
    is_new = target.is_new()
    for poll_index, now in enumerate(polls):
        buckets.refresh_buckets(
            feed, messages, target, now, is_first=is_new and poll_index == 0
        )
    return target.read().drop("date")


def bucket_metrics_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics on a gap-filled 15-minute grid, so full outages are visible."""
    return buckets.gap_filled_metrics(app_events(*read_logs(spark, data_dir)))


def anomaly_bands(
    spark: SparkSession,
    data_dir: str,
    rule: BandRule = DEFAULT_RULE,
    metrics: Sequence[str] = buckets.METRICS,
) -> DataFrame:
    """Return the alert chart data: each metric with its trailing statistics and centred band."""
    return with_centred_bands(
        _load_metric_series(spark, data_dir, metrics), ["metric"], rule
    )


def anomaly_history(
    spark: SparkSession,
    data_dir: str,
    rule: BandRule = DEFAULT_RULE,
    metrics: Sequence[str] = buckets.METRICS,
) -> DataFrame:
    """Backtest the alert rule by evaluating each bucket as if it were the latest one."""
    return flag_anomalies(
        _load_metric_series(spark, data_dir, metrics), ["metric"], rule
    )


def slice_anomaly_history(
    spark: SparkSession,
    data_dir: str,
    rule: BandRule = DEFAULT_RULE,
    dims: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Detect anomalies in each gender, OS and age slice of the feed, which totals can hide."""
    series = alerts.slice_series(read_feed(spark, data_dir), dims)
    return (
        flag_anomalies(series, ["slice", "metric"], rule).filter("alert").drop("alert")
    )


def alert_polls_replay(
    spark: SparkSession, data_dir: str, rule: BandRule = DEFAULT_RULE
) -> DataFrame:
    """Replay each scheduled poll on the rows that had arrived, exposing alerts due to late data."""
    polls = get_started_runs(read_input(spark, data_dir, "job_runs"), [replay.POLL_JOB])
    return replay.replay_polls(read_feed(spark, data_dir), polls, rule)


def metric_change_drivers(
    spark: SparkSession, data_dir: str, min_percent: int = 30
) -> DataFrame:
    """Find the gender, OS, age, user and post contributing most to each sharp change in views."""
    return movers.find_top_movers(read_feed(spark, data_dir), min_percent)


def seasonal_anomalies(
    spark: SparkSession, data_dir: str, days: int = 9, width: float = 3.5
) -> DataFrame:
    """Detect anomalies in views, likes and messages against the same bucket on previous days."""
    counts = buckets.gap_filled_counts(app_events(*read_logs(spark, data_dir)))
    series = unpivot_metrics(counts, ["ts"], buckets.COUNTED_METRICS)
    return seasonal.detect_seasonal_anomalies(series, days, width)


def alert_threshold_tuning(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[float] = tuning.WIDTHS,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Tune the band width for each service against the reported incidents."""
    events = app_events(*read_logs(spark, data_dir))
    return tuning.score_widths(
        events, read_input(spark, data_dir, "incidents"), rule, widths
    )


def incident_impact(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = incidents.IMPACT_METRICS,
    dims: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Measure each reported incident's impact on the metrics, overall and by slice."""
    events = app_events(*read_logs(spark, data_dir))
    reported_incidents = read_input(spark, data_dir, "incidents")
    return incidents.compute_incident_impact(events, reported_incidents, metrics, dims)
