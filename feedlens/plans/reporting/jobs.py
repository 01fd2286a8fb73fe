"""Entry points for KPIs, reports and dashboards."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.defaults import NOW, RECIPIENT, RUN_DAY
from feedlens.functions.metrics import action_counts, ctr, round_half_even
from feedlens.functions.periods import utc_date
from feedlens.operators.events import app_events, message_events
from feedlens.operators.ordered import add_row_numbers
from feedlens.operators.ranges import filter_previous_days
from feedlens.plans.reporting import dashboards, kpis, reports
from feedlens.plans.reporting.statements import RECIPIENTS_IN_FEED, WEEKLY_ACTIONS
from feedlens.sources.inputs import read_feed, read_input, read_logs, read_messages
from feedlens.sources.shared import materialize
from feedlens.sources.statements import copy_log_to_catalog, run_statement
from feedlens.sources.warehouse import Warehouse


def feed_report(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    recipient: str = RECIPIENT,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the morning feed report: yesterday's DAU, views, likes and CTR, with 7-day trends."""
    report = materialize(reports.feed_report(read_feed(spark, data_dir), run_day))
    warehouse = warehouse or Warehouse.scratch(spark)
    reports.publish_report(report, reports.FEED_REPORT, recipient, warehouse)
    return report


def app_report(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    recipient: str = RECIPIENT,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the morning app report covering feed, messenger and cross-service usage."""
    report = materialize(reports.app_report(*read_logs(spark, data_dir), run_day))
    warehouse = warehouse or Warehouse.scratch(spark)
    reports.publish_report(report, reports.APP_REPORT, recipient, warehouse)
    return report


def report_outbox_replay(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "replayed_outbox",
) -> DataFrame:
    """Rebuild the history of scheduled reports as they were sent, deduplicating retries."""
    sent_reports = reports.reconstruct_sent_reports(
        app_events(*read_logs(spark, data_dir)), read_input(spark, data_dir, "job_runs")
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table(
        table, sent_reports.schema, partition_by=["job", "report_date"]
    )
    target.replace(sent_reports)
    return target.read().select(*sent_reports.columns)


def source_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = WEEKLY_ACTIONS,
    source: str = "feed_actions",
    run_day: date = RUN_DAY,
    parameters: dict[str, object] | None = None,
    number_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run ad hoc SQL on one table; by default, count last week's events by day and action.

    ``source`` is an input table or a ``database.table``. With ``number_by``, rows are sorted by
    those columns (nulls last; prefix a name with ``-`` for descending) and get a 1-based
    ``position``. Unlike ``row_number()`` in the statement, this avoids a single-partition shuffle.
    """
    sql_params = {"run_day": run_day, **(parameters or {})}
    result = run_statement(spark, data_dir, statement, {"source": source}, sql_params)
    if number_by is None and statement == WEEKLY_ACTIONS:
        number_by = ["-date", "action"]
    if not number_by:
        return result
    sort_order = [
        F.desc(name[1:]) if name[0] == "-" else F.asc_nulls_last(name)
        for name in number_by
    ]
    numbered = add_row_numbers(materialize(result), [], sort_order, "position")
    position = (F.col("position") + 1).alias("position")
    return numbered.select(position, *result.columns).orderBy("position")


def catalog_statement(
    spark: SparkSession,
    data_dir: str,
    statement: str = RECIPIENTS_IN_FEED,
    sources: dict[str, str] | None = None,
    parameters: dict[str, object] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Copy both logs to catalog tables and run ad hoc SQL across them.

    The default query counts each day's message recipients who go on to use the feed. The tables
    are stored in the warehouse's database and exposed as the sources ``feed`` and ``messages``.
    ``sources`` can override or extend these with ``database.table`` names.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    log_tables = {
        "feed": copy_log_to_catalog(warehouse, data_dir, "feed_actions"),
        "messages": copy_log_to_catalog(warehouse, data_dir, "message_actions"),
    }
    return run_statement(
        spark, data_dir, statement, log_tables | (sources or {}), parameters
    )


def daily_feed_kpis(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, days: int = 7
) -> DataFrame:
    """Compute feed DAU, likes, views, CTR, users by OS and posts for each recent day with data."""
    return kpis.compute_feed_kpis(
        filter_previous_days(read_feed(spark, data_dir), run_day, days)
    ).orderBy("date")


def daily_message_kpis(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, days: int = 7
) -> DataFrame:
    """Count senders, messages and senders by OS for each recent day with data."""
    events = message_events(
        filter_previous_days(read_messages(spark, data_dir), run_day, days)
    )
    return kpis.compute_daily_kpis(events).selectExpr(
        "date", "dau_msg", "msg_cnt", "msg_ios AS ios", "msg_android AS android"
    )


def daily_cross_users(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, days: int = 7
) -> DataFrame:
    """Count users who used the feed and sent a message per recent day, omitting days with none."""
    logs = (
        filter_previous_days(log, run_day, days) for log in read_logs(spark, data_dir)
    )
    return (
        kpis.compute_daily_kpis(app_events(*logs))
        .select("date", "user_cnt")
        .filter("user_cnt > 0")
    )


def daily_dau(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, days: int = 7
) -> DataFrame:
    """Count active feed users for each recent day with data."""
    feed = filter_previous_days(read_feed(spark, data_dir), run_day, days)
    return feed.groupBy(utc_date().alias("date")).agg(
        F.count_distinct("user_id").alias("dau")
    )


def daily_actions(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, days: int = 7
) -> DataFrame:
    """Count recent feed events by day and action, including unrecognized actions."""
    feed = filter_previous_days(read_feed(spark, data_dir), run_day, days)
    return feed.groupBy(utc_date().alias("date"), "action").agg(
        F.count("*").alias("events")
    )


def daily_ctr(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, days: int = 7
) -> DataFrame:
    """Compute feed CTR, rounded to four decimal places, for each recent day with data."""
    feed = filter_previous_days(read_feed(spark, data_dir), run_day, days)
    daily = feed.groupBy(utc_date().alias("date")).agg(*action_counts())
    return daily.select("date", round_half_even(ctr(), 4).alias("ctr"))


def kpi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs with day-over-day and week-over-week changes and a rolling 7-day range."""
    return kpis.with_prior_periods(
        kpis.build_kpi_series(app_events(*read_logs(spark, data_dir)))
    )


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed metrics for every combination of the gender, OS and age filters."""
    return dashboards.build_audience_cube(read_feed(spark, data_dir))


def dashboard_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "dashboard_feed",
) -> DataFrame:
    """Refresh the main feed dashboard: audience, views, likes, CTR and posts by period."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.store(
        table, dashboards.aggregate_feed_by_period(read_feed(spark, data_dir))
    )


def dashboard_live_feed(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    warehouse: Warehouse | None = None,
    table: str = "dashboard_live_feed",
) -> DataFrame:
    """Refresh the operational dashboard: today's buckets versus yesterday's and last week's."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.store(
        table, dashboards.compute_live_feed_metrics(read_feed(spark, data_dir), now)
    )


def dashboard_feed_messages(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "dashboard_feed_messages",
) -> DataFrame:
    """Refresh the feed-and-messenger dashboard: daily users segmented by service usage."""
    events = app_events(*read_logs(spark, data_dir))
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.store(table, dashboards.aggregate_audience_by_service(events))
