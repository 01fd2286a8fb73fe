"""The six monitored metrics per 15-minute bucket."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.metrics import ctr_percent, totals
from feedlens.functions.periods import (
    BUCKET,
    DAY,
    SECOND,
    as_utc,
    current_bucket_start,
    slot_number,
    start_of_bucket,
    utc_date,
)
from feedlens.operators.events import COUNTERS, app_events
from feedlens.operators.ranges import between, filter_closed_buckets
from feedlens.operators.series import bucket_grid, fill_gaps
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Table, Warehouse

METRICS = ("dau_feed", "views", "likes", "ctr", "dau_msgs", "messages")
COUNTED_METRICS = ("views", "likes", "messages")

SERIES_SCHEMA = """
    ts timestamp, dau_feed bigint, views bigint, likes bigint, ctr double,
    dau_msgs bigint, messages bigint
"""


def count_per_bucket(events: DataFrame, bucket: Column) -> DataFrame:
    """Compute exact distinct user counts and event totals per ``bucket``, aliased as ``ts``."""
    per_user = events.groupBy(bucket.alias("ts"), "user_id").agg(*totals(*COUNTERS))
    return per_user.groupBy("ts").agg(
        F.count_if(F.col("feed_rows") > 0).alias("dau_feed"),
        F.count_if(F.col("messages") > 0).alias("dau_msgs"),
        *totals(*COUNTED_METRICS),
    )


def to_metric_series(counts: DataFrame) -> DataFrame:
    """Add CTR to the output of ``count_per_bucket`` and select ``ts`` and the six metrics."""
    return counts.withColumn("ctr", ctr_percent()).select("ts", *METRICS)


def bucket_metrics(events: DataFrame) -> DataFrame:
    """Compute the six metrics used for alerting, for each bucket that has feed rows."""
    return to_metric_series(
        count_per_bucket(events, start_of_bucket()).filter("dau_feed > 0")
    )


def polled_metrics(
    feed: DataFrame, messages: DataFrame, now: datetime, keep_empty: bool = False
) -> DataFrame:
    """Compute the metrics for yesterday's and today's closed buckets.

    Buckets without feed rows are omitted by default, so a full outage leaves no rows to evaluate.
    With ``keep_empty`` they are included, with missing counts filled with 0.
    """
    events = app_events(
        filter_closed_buckets(feed, now), filter_closed_buckets(messages, now)
    )
    if not keep_empty:
        return bucket_metrics(events)
    grid = bucket_grid(
        feed.sparkSession, as_utc(now).date() - DAY, current_bucket_start(now)
    )
    return to_metric_series(
        grid.join(count_per_bucket(events, start_of_bucket()), "ts", "left").fillna(0)
    )


def gap_filled_counts(events: DataFrame) -> DataFrame:
    """Count views, likes and messages per bucket, filling gaps between the first and last event."""
    counts = events.groupBy(start_of_bucket().alias("ts")).agg(
        *totals(*COUNTED_METRICS)
    )
    return fill_gaps(counts, "ts", step=BUCKET // SECOND)


def gap_filled_metrics(events: DataFrame) -> DataFrame:
    """Compute the six gap-filled metrics and each log's count of consecutive empty buckets."""
    counts = fill_gaps(
        count_per_bucket(events, start_of_bucket()), "ts", step=BUCKET // SECOND
    )
    running_window = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    bucket_index = slot_number("ts", BUCKET)

    def count_consecutive_empty(users_col: str) -> Column:
        last_active_index = F.max(F.when(F.col(users_col) > 0, bucket_index)).over(
            running_window
        )
        return F.coalesce(
            bucket_index - last_active_index, F.count("*").over(running_window)
        )

    return to_metric_series(counts).withColumns(
        {
            "feed_silent": count_consecutive_empty("dau_feed"),
            "messages_silent": count_consecutive_empty("dau_msgs"),
        }
    )


def get_or_create_bucket_table(warehouse: Warehouse, name: str) -> Table:
    """Return the date-partitioned bucket metrics table, creating it if it does not exist."""
    return warehouse.table(
        name, f"{SERIES_SCHEMA}, polled_at timestamp, date date", ["date"]
    )


def refresh_buckets(
    feed: DataFrame, messages: DataFrame, table: Table, now: datetime, is_first: bool
) -> None:
    """Write the metrics for closed buckets, using only the rows loaded as of ``now``.

    The first poll backfills all history. Later polls overwrite yesterday's and today's partitions,
    which picks up late-arriving rows at the cost of reading two days of data.
    """
    now = as_utc(now)
    since = None if is_first else now.date() - DAY
    logs = (between(log, since, current_bucket_start(now)) for log in (feed, messages))
    events = app_events(*logs).filter(F.col("loaded_at") <= now)
    rows = bucket_metrics(events).withColumns(
        {"polled_at": F.lit(now), "date": utc_date("ts")}
    )
    if is_first:
        table.replace(rows)
    else:
        table.replace_where(materialize(rows), F.col("date") >= since)
