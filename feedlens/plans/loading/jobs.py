"""Entry points for ingestion, the slice and user tables, and their audits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.defaults import RUN_DAY
from feedlens.functions.labels import PROFILE_COLUMNS
from feedlens.functions.periods import DAY, as_utc
from feedlens.operators.events import app_events
from feedlens.operators.ranges import filter_date_range, filter_previous_days
from feedlens.plans.loading import activity, audits, slices
from feedlens.plans.loading.ingest import Ingestion
from feedlens.plans.loading.user_state import UserState
from feedlens.sources.inputs import (
    validate_input_schema,
    read_feed,
    read_input,
    read_logs,
    read_messages,
)
from feedlens.sources.ledger import ArrivalLedger
from feedlens.sources.lines import (
    FEED_FIELDS,
    MESSAGE_FIELDS,
    parse_feed_lines,
    parse_message_lines,
)
from feedlens.sources.schemas import SCHEMAS
from feedlens.sources.warehouse import Warehouse


def ingest_feed_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "feed_actions",
) -> DataFrame:
    """Ingest raw JSON feed events, quarantine invalid ones, and return all with their status."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ingestion = Ingestion(warehouse, table, FEED_FIELDS, parse_feed_lines)
    return ingestion.load(read_input(spark, data_dir, "feed_lines")).drop(
        "received_at", "line"
    )


def ingest_message_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "message_actions",
) -> DataFrame:
    """Ingest tab-separated messages, quarantine invalid ones, and return all with their status."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ingestion = Ingestion(warehouse, table, MESSAGE_FIELDS, parse_message_lines)
    return ingestion.load(read_input(spark, data_dir, "message_lines")).drop(
        "received_at", "line"
    )


def daily_slices_load(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    warehouse: Warehouse | None = None,
    table: str = "slices",
    include_receivers: bool = False,
    dims: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """The daily load: store yesterday's activity by gender, OS and age, and return the table.

    Only users who sent something are credited with receipts, unless ``include_receivers`` is set.
    """
    target = slices.get_or_create_slice_table(
        warehouse or Warehouse.scratch(spark), table
    )
    feed, messages = (
        filter_previous_days(log, run_day) for log in read_logs(spark, data_dir)
    )
    if include_receivers:
        target.replace(
            slices.aggregate_by_slice(
                activity.activity_with_receivers(feed, messages), dims
            )
        )
    else:
        target.replace(slices.daily_slices(feed, messages, dims))
    return slices.read_slices(target)


def slices_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = slices.DAYS_PER_STEP,
    max_steps: int | None = None,
    warehouse: Warehouse | None = None,
    table: str = "slices",
    dims: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Backfill the slice table for a date range (all days by default) and return it.

    A run stops after ``max_steps``, if given. The next run loads only the days that are still
    pending or have received new rows.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    target = slices.get_or_create_slice_table(warehouse, table)
    feed, messages = (
        filter_date_range(log, first_day, last_day)
        for log in read_logs(spark, data_dir)
    )
    ledger = ArrivalLedger(warehouse, table)
    slices.backfill(feed, messages, target, ledger, days_per_step, max_steps, dims)
    return slices.read_slices(target)


def slices_backfill_with_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "slices",
) -> DataFrame:
    """Simulate failure recovery: stop a full backfill after its first step, then resume it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    slices_backfill(spark, data_dir, max_steps=1, warehouse=warehouse, table=table)
    return slices_backfill(spark, data_dir, warehouse=warehouse, table=table)


def slices_late_merge(
    spark: SparkSession,
    data_dir: str,
    loaded_since: date = RUN_DAY,
    warehouse: Warehouse | None = None,
    table: str = "slices",
    dims: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Merge new and late-arriving rows into the slice table; return it with each slice's status.

    A new table is first initialized from the rows loaded before ``loaded_since``. Only the first
    merge starts from that day; later merges resume where the previous one stopped.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    target = slices.get_or_create_slice_table(warehouse, table)
    ledger = ArrivalLedger(warehouse, f"{table}_merged")
    feed, messages = read_logs(spark, data_dir)
    if target.is_new():
        is_historical = F.col("loaded_at") < as_utc(loaded_since)
        target.replace(
            slices.daily_slices(
                feed.filter(is_historical), messages.filter(is_historical), dims
            )
        )
    changes = slices.upsert_changed_slices(
        feed, messages, target, ledger, loaded_since, dims
    )
    merged = slices.read_slices(target).join(changes, slices.SLICE_KEYS, "left")
    return merged.fillna({"status": "unchanged"})


def user_state_upsert(
    spark: SparkSession,
    data_dir: str,
    daily_from: date = RUN_DAY + DAY,
    run_day: date | None = None,
    warehouse: Warehouse | None = None,
    table: str = "users",
) -> DataFrame:
    """Incrementally update the user table from the logs and return it.

    Rows loaded before ``daily_from`` form one batch; later rows are batched by load date. The last
    batch is reapplied if it has new rows. If ``run_day`` is given, only rows loaded before that day
    are included.
    """
    events = app_events(*read_logs(spark, data_dir))
    if run_day is not None:
        events = events.filter(F.col("loaded_at") < as_utc(run_day))
    state = UserState(warehouse or Warehouse.scratch(spark), table)
    state.apply_arrivals(events, daily_from)
    return state.read()


def user_feed_day(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count yesterday's views and likes per user and profile."""
    return activity.feed_counters(
        filter_previous_days(read_feed(spark, data_dir), run_day)
    )


def user_message_day(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count yesterday's inbound and outbound messages and contacts per sender and profile."""
    messages = filter_previous_days(read_messages(spark, data_dir), run_day)
    return activity.message_counters(activity.message_links(messages))


def user_activity_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every day's per-user feed and message counters, which underlie the daily load."""
    return activity.user_activity(*read_logs(spark, data_dir))


def user_activity_with_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity including receive-only users, counting each received message once."""
    return activity.activity_with_receivers(*read_logs(spark, data_dir))


def slices_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily load's sent and received message counts for each day."""
    return activity.reconcile_receipts(read_messages(spark, data_dir))


def stale_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days whose daily load never ran, or ran before all their rows had arrived."""
    events = app_events(*read_logs(spark, data_dir))
    return audits.audit_load_completeness(
        events, read_input(spark, data_dir, "job_runs")
    )


def log_quality_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "log_quality",
) -> DataFrame:
    """Validate both log schemas and store daily duplicate, null, invalid-code and late-row counts."""

    def audit_log(label: str, input_name: str) -> DataFrame:
        validate_input_schema(spark, data_dir, input_name)
        log = read_input(spark, data_dir, input_name).select(*SCHEMAS[input_name])
        return audits.audit_log_quality(log).select(F.lit(label).alias("log"), "*")

    quality_metrics = audit_log("feed", "feed_actions").unionByName(
        audit_log("messages", "message_actions")
    )
    return (warehouse or Warehouse.scratch(spark)).store(table, quality_metrics)
