"""The slice table: the six daily activity counters by gender, by OS and by age.

The table is partitioned by day, and each partition is always recomputed and overwritten in full.
Distinct counts cannot be updated incrementally with late rows, and overwriting makes every load
idempotent.
"""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.labels import PROFILE_COLUMNS, slice_labels
from feedlens.operators.events import app_events
from feedlens.operators.ranges import on_days
from feedlens.plans.loading import activity
from feedlens.plans.loading.activity import ACTIVITY_COUNTERS
from feedlens.sources.ledger import ArrivalLedger, count_arrivals, filter_loaded_since
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Table, Warehouse

SLICE_KEYS = ["event_date", "metrics"]
DAYS_PER_STEP = 28

logger = logging.getLogger(__name__)


def get_or_create_slice_table(warehouse: Warehouse, name: str) -> Table:
    """Return the slice table, creating it if it does not exist."""
    counters_ddl = ", ".join(f"{counter} double" for counter in ACTIVITY_COUNTERS)
    return warehouse.table(
        name, f"event_date date, metrics string, {counters_ddl}", ["event_date"]
    )


def read_slices(table: Table) -> DataFrame:
    """Read the stored slices, with the key columns first."""
    return table.read().select(*SLICE_KEYS, *ACTIVITY_COUNTERS)


def aggregate_by_slice(
    counters: DataFrame, dims: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Sum the six counters by ``date``, separately for each profile dimension in ``dims``."""
    return (
        counters.withColumn("metrics", F.explode(slice_labels(dims)))
        .groupBy(F.col("date").alias("event_date"), "metrics")
        .agg(
            *(
                F.sum(counter).cast("double").alias(counter)
                for counter in ACTIVITY_COUNTERS
            )
        )
    )


def daily_slices(
    feed: DataFrame, messages: DataFrame, dims: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Compute the slices for every day in the logs.

    Views and likes are additive, so the feed is aggregated by profile and never shuffled by user.
    """
    feed_counts = activity.feed_counters(feed, per_user=False)
    message_counts = activity.message_counters(activity.message_links(messages))
    return aggregate_by_slice(
        activity.sum_counters(feed_counts, message_counts, ["date", *PROFILE_COLUMNS]),
        dims,
    )


def slices_for_days(
    feed: DataFrame,
    messages: DataFrame,
    days: Sequence[date],
    dims: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Compute the slices for the given days."""
    return daily_slices(on_days(feed, days), on_days(messages, days), dims)


def backfill(
    feed: DataFrame,
    messages: DataFrame,
    table: Table,
    ledger: ArrivalLedger,
    days_per_step: int = DAYS_PER_STEP,
    max_steps: int | None = None,
    dims: Sequence[str] = PROFILE_COLUMNS,
) -> None:
    """Load the days not yet recorded in ``ledger``, in batches, oldest first.

    A day is recorded only after it is written, so an interrupted backfill can be resumed and at
    worst overwrites one step's partitions with the same rows. A day that has received new rows
    since it was recorded is reloaded.
    """
    new_arrivals = count_arrivals(app_events(feed, messages)) - ledger.entries()
    pending_days = sorted({arrival.day for arrival in new_arrivals})
    for days in islice(batched(pending_days, days_per_step), max_steps):
        table.replace(slices_for_days(feed, messages, days, dims))
        ledger.record([arrival for arrival in new_arrivals if arrival.day in days])
        logger.info("%s: loaded %s to %s", table.name, days[0], days[-1])


def upsert_changed_slices(
    feed: DataFrame,
    messages: DataFrame,
    table: Table,
    ledger: ArrivalLedger,
    first_day: date,
    dims: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Upsert slices only for the days that have received rows since the last merge.

    The first merge processes rows loaded on or after ``first_day``. Returns the key of each slice
    for the affected days, with a ``status`` of ``inserted``, ``updated`` or ``unchanged``.
    """
    processed_arrivals = ledger.entries()
    watermark = max(
        (arrival.loaded_on for arrival in processed_arrivals), default=first_day
    )
    new_arrivals = (
        count_arrivals(filter_loaded_since(app_events(feed, messages), watermark))
        - processed_arrivals
    )
    affected_days = sorted({arrival.day for arrival in new_arrivals})
    existing = table.read().filter(F.col("event_date").isin(affected_days))
    counters = F.struct(*ACTIVITY_COUNTERS)
    status = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == counters, "unchanged")
        .otherwise("updated")
    )
    merged = materialize(
        slices_for_days(feed, messages, affected_days, dims)
        .join(
            existing.select(*SLICE_KEYS, counters.alias("before")), SLICE_KEYS, "left"
        )
        .select(*SLICE_KEYS, *ACTIVITY_COUNTERS, status.alias("status"))
    )
    table.replace(merged)
    ledger.record(new_arrivals)
    return merged.select(*SLICE_KEYS, "status")
