"""Streaming sessionization that stores each user's sessions as they close.

The state counts every session, open or closed, partitioned by end date. When new events extend or
merge sessions, the old sessions are retracted (-1) and the merged session is added (+1).
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.periods import (
    DAY,
    MICROSECOND,
    is_late,
    shift_timestamp,
    utc_date,
)
from feedlens.operators.joins import join_selective
from feedlens.plans.engagement.sessions import (
    merge_partial_sessions,
    build_partial_sessions,
)
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Table, Warehouse
from feedlens.streaming.state import CounterStore
from feedlens.streaming.windows import CLOSE_AFTER

_COUNT_COLUMNS = ["feed_rows", "messages"]
_COLUMNS = ["user_id", "started_at", "ended_at", *_COUNT_COLUMNS]
_SESSION_SCHEMA = """
    user_id bigint, started_at timestamp, ended_at timestamp, feed_rows bigint, messages bigint
"""
_MICROS_PER_DAY = DAY // MICROSECOND


def select_session_inputs(events: DataFrame) -> DataFrame:
    """Select on-time events and only the columns needed for sessionization."""
    return events.filter(~is_late()).select("user_id", "time", *_COUNT_COLUMNS)


def get_session_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table of closed sessions, partitioned by end date."""
    return warehouse.table(name, f"{_SESSION_SCHEMA}, date date", ["date"], large=True)


def _find_nearby_sessions(
    state: CounterStore, partials: DataFrame, min_start_micros: int, gap: timedelta
) -> DataFrame:
    """Find stored sessions within ``gap`` of the time range of each user's new partial sessions."""
    user_bounds = partials.groupBy("user_id").agg(
        shift_timestamp(F.min("started_at"), -gap).alias("after"),
        shift_timestamp(F.max("ended_at"), gap).alias("before"),
    )
    recent_sessions = state.on_days(
        F.unix_date("date")
        >= (min_start_micros - gap // MICROSECOND) // _MICROS_PER_DAY
    )
    candidates = join_selective(recent_sessions, user_bounds, ["user_id"], "inner")
    return materialize(
        state.summed(candidates.filter("ended_at > after AND started_at < before"))
    )


def update_sessions(
    warehouse: Warehouse, name: str, gap: timedelta, batch: DataFrame, batch_id: int
) -> None:
    """Recompute sessions affected by a ``select_session_inputs`` batch and store the closed ones.

    A session closes once its last event is more than ``gap`` plus two hours behind the stream's
    latest event time.
    """
    state = CounterStore(
        warehouse, f"{name}_visits", _SESSION_SCHEMA, ["visits"], batch_id
    )
    partials = materialize(build_partial_sessions(batch, gap, _COUNT_COLUMNS))
    end_micros = F.unix_micros("ended_at")
    min_start_micros, max_end_micros = partials.agg(
        F.min(F.unix_micros("started_at")), F.max(end_micros)
    ).first()
    if min_start_micros is None:
        return
    existing = _find_nearby_sessions(state, partials, min_start_micros, gap)
    merged = merge_partial_sessions(
        partials.unionByName(existing.select(*_COLUMNS)), gap, _COUNT_COLUMNS
    ).withColumns({"date": utc_date("ended_at"), "visits": F.lit(1)})
    deltas = materialize(state.summed(merged, existing.withColumn("visits", F.lit(-1))))

    close_delay = (gap + CLOSE_AFTER) // MICROSECOND
    previous_max_end = state.latest(end_micros)
    table = get_session_table(warehouse, name)
    closed_deltas = deltas.filter(end_micros < max_end_micros - close_delay)
    if previous_max_end is not None:
        previous_cutoff = previous_max_end - close_delay
        cutoff = max(previous_max_end, max_end_micros) - close_delay
        day_bounds = (bound // _MICROS_PER_DAY for bound in (previous_cutoff, cutoff))
        pending = state.on_days(F.unix_date("date").between(*day_bounds)).filter(
            end_micros >= previous_cutoff
        )
        closed_deltas = materialize(
            state.summed(deltas, pending).filter(end_micros < cutoff)
        )
        table.delete(closed_deltas.filter("visits < 0"), _COLUMNS)
    table.insert_missing(closed_deltas.filter("visits > 0"), _COLUMNS)
    state.add(deltas)
