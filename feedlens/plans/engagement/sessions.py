"""Sessionization of user events by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.metrics import totals
from feedlens.functions.periods import shift_timestamp, slot_number

SESSION_GAP_MINUTES = 30


def build_partial_sessions(
    events: DataFrame, gap: timedelta, counters: Sequence[str]
) -> DataFrame:
    """Aggregate ``started_at``, ``ended_at`` and counters per ``user_id`` and time bucket.

    Buckets are ``gap`` wide, so a user's events in one bucket always belong to the same session.
    The bucket count bounds the number of partial sessions per user, regardless of event volume.
    """
    time_bounds = F.min("time").alias("started_at"), F.max("time").alias("ended_at")
    time_bucket = slot_number("time", gap).alias("slot")
    return (
        events.groupBy("user_id", time_bucket)
        .agg(*time_bounds, *totals(*counters))
        .drop("slot")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, gap: timedelta, counters: Sequence[str]
) -> DataFrame:
    """Merge each user's partial sessions, which may overlap, and assign a ``session_number``."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_pause", F.col("started_at") >= shift_timestamp(previous_end, gap)
        )
        .withColumn("session_number", F.count_if("after_pause").over(user_window) + 1)
        .groupBy("user_id", "session_number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *totals(*counters),
        )
    )


def sessionize(
    events: DataFrame, gap: timedelta = timedelta(minutes=SESSION_GAP_MINUTES)
) -> DataFrame:
    """Return one row per session, starting a new session after at least ``gap`` of inactivity."""
    counters = ["events", "views", "likes", "messages"]
    partial_sessions = build_partial_sessions(
        events.withColumn("events", F.lit(1)), gap, counters
    )
    return merge_partial_sessions(partial_sessions, gap, counters)
