"""Entry points for active users, churn, retention and cohorts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.periods import PERIODS
from feedlens.operators.events import app_events, feed_events
from feedlens.operators.ranges import between
from feedlens.plans.audience import cohorts, flow, funnel, sketches
from feedlens.sources.inputs import read_feed, read_logs
from feedlens.sources.warehouse import Warehouse


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness, per service and for the whole app."""
    return flow.rolling_audiences(app_events(*read_logs(spark, data_dir)))


def user_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and churned users for each service, per day and per week."""
    return flow.audience_flow(app_events(*read_logs(spark, data_dir)))


def dashboard_retention(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "dashboard_retention",
    period: str = "day",
) -> DataFrame:
    """Refresh the dashboard table of feed retention by cohort.

    ``period`` is ``day``, ``week`` or ``month``; the offset column is named ``<period>_offset``.
    """
    retention = cohorts.compute_retention(
        feed_events(read_feed(spark, data_dir)), period
    )
    return (warehouse or Warehouse.scratch(spark)).store(table, retention)


def cohort_metrics(
    spark: SparkSession, data_dir: str, period: str = "week"
) -> DataFrame:
    """Compute active users, views, likes and CTR over time for daily, weekly or monthly cohorts."""
    return cohorts.cohort_metrics(read_feed(spark, data_dir), period)


def activation_funnel(
    spark: SparkSession, data_dir: str, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Compute the view-like-message funnel and next-period retention for each new-user cohort."""
    return funnel.activation_funnel(app_events(*read_logs(spark, data_dir)), periods)


def retention_by_first_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the retention of users who start with the feed, the messenger or both."""
    return cohorts.retention_by_first_service(app_events(*read_logs(spark, data_dir)))


def user_survival(spark: SparkSession, data_dir: str, idle_days: int = 7) -> DataFrame:
    """Compute each weekly cohort's survival curve, treating still-active users as censored."""
    return cohorts.survival_curves(app_events(*read_logs(spark, data_dir)), idle_days)


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    warehouse: Warehouse | None = None,
    table: str = "user_sketches",
) -> DataFrame:
    """Estimate DAU, WAU and MAU from stored daily HyperLogLog sketches.

    Sketches are rebuilt and upserted only for dates on or after ``since`` (all dates by default).
    """
    logs = (between(log, since) for log in read_logs(spark, data_dir))
    daily_sketches = sketches.build_daily_user_sketches(app_events(*logs))
    sketch_table = (warehouse or Warehouse.scratch(spark)).table(
        table, daily_sketches.schema, ["month"]
    )
    sketch_table.upsert(daily_sketches, ["log", "date"])
    return sketches.estimate_audiences(sketch_table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise overlap of weekly audiences, within and across services."""
    return sketches.estimate_overlaps(app_events(*read_logs(spark, data_dir)))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of daily activity per user, which averages hide."""
    return sketches.activity_quantiles(app_events(*read_logs(spark, data_dir)))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and posts that dominate each day's traffic and skew its metrics."""
    feed, messages = read_logs(spark, data_dir)
    feed_hitters = sketches.find_heavy_hitters(
        feed, feed_user="user_id", post="post_id"
    )
    message_hitters = sketches.find_heavy_hitters(
        messages, sender="user_id", receiver="receiver_id"
    )
    return feed_hitters.unionByName(message_hitters)
