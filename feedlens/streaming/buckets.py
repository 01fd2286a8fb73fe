"""The six monitored metrics per closed 15-minute bucket, with exact distinct user counts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.periods import (
    BUCKET,
    is_late,
    slot_number,
    start_of_slot,
    utc_date,
)
from feedlens.operators.events import COUNTERS
from feedlens.plans.monitoring.buckets import (
    SERIES_SCHEMA,
    to_metric_series,
    count_per_bucket,
)
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Table, Warehouse
from feedlens.streaming.state import CounterStore
from feedlens.streaming.windows import find_due_windows


def select_bucket_inputs(events: DataFrame) -> DataFrame:
    """Select on-time events and only the columns to aggregate, as a sink cannot prune columns."""
    bucket = slot_number("time", BUCKET).alias("bucket")
    return events.filter(~is_late()).select(
        utc_date().alias("date"), bucket, "user_id", *COUNTERS
    )


def get_series_table(warehouse: Warehouse, name: str) -> Table:
    """Return the date-partitioned table of closed buckets with feed activity."""
    return warehouse.table(name, f"{SERIES_SCHEMA}, date date", ["date"])


def update_buckets(
    warehouse: Warehouse,
    name: str,
    batch: DataFrame,
    batch_id: int,
    on_stored: Callable[[DataFrame], None] | None = None,
) -> None:
    """Upsert the buckets a ``select_bucket_inputs`` batch closes, and any closed ones it updates.

    ``on_stored`` receives those buckets before the batch is committed, so a failure replays them.
    """
    key_schema = "bucket bigint, user_id bigint"
    state = CounterStore(warehouse, f"{name}_users", key_schema, COUNTERS, batch_id)
    increments = materialize(state.summed(batch))
    counts = count_per_bucket(
        find_due_windows(state, increments, 1).partials, start_of_slot(F.col("bucket"))
    )
    closed_buckets = materialize(
        to_metric_series(counts.filter("dau_feed > 0")).withColumn(
            "date", utc_date("ts")
        )
    )
    if not closed_buckets.isEmpty():
        get_series_table(warehouse, name).upsert(closed_buckets, ["ts"])
        if on_stored:
            on_stored(closed_buckets)
    state.add(increments)
