"""Point-in-time replay of scheduled polls, based on when feed rows were loaded.

Poll windows overlap almost entirely, so rather than duplicating rows per poll, the feed is
aggregated once into per-bucket increments between polls. Each poll sums those visible to it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.metrics import action_counts, totals
from feedlens.functions.periods import (
    BUCKET,
    DAY,
    MICROSECOND,
    slot_number,
    start_of_slot,
)
from feedlens.operators.bands import BandRule, flag_anomalies
from feedlens.operators.joins import prepare_lookup
from feedlens.operators.ordered import top_k
from feedlens.operators.series import unpivot_metrics
from feedlens.plans.monitoring.alerts import FEED_METRICS
from feedlens.sources.shared import materialize

POLL_JOB = "alerts"


def _build_poll_intervals(polls: DataFrame) -> DataFrame:
    """Return each poll start time with its bucket and the previous start in that bucket, if any."""
    starts = polls.select(
        slot_number("started_at", BUCKET).alias("slot"), "started_at"
    ).distinct()
    previous_start = F.lag("started_at").over(
        Window.partitionBy("slot").orderBy("started_at")
    )
    return starts.withColumn("previous_start", previous_start)


def _with_visible_from(df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``visible_from``: ``loaded_at`` rounded up to the next poll or its bucket's last instant.

    Rounding reduces cardinality without changing which rows are visible to any poll.
    """
    slot = slot_number("loaded_at", BUCKET)
    in_interval = F.expr(
        "loaded_at <= started_at AND coalesce(loaded_at > previous_start, true)"
    )
    slot_end = F.timestamp_micros((slot + 1) * (BUCKET // MICROSECOND) - 1)
    joined = df.join(intervals, (slot == F.col("slot")) & in_interval, "left")
    return joined.withColumn("visible_from", F.coalesce("started_at", slot_end))


def _compute_bucket_increments(feed: DataFrame, polls: DataFrame) -> DataFrame:
    """Count the users, views and likes added to each ``bucket`` at each ``visible_from``."""
    intervals = prepare_lookup(_build_poll_intervals(polls))
    rows = feed.withColumn("bucket", slot_number("time", BUCKET))
    first_loads = rows.groupBy("bucket", "user_id").agg(
        F.min("loaded_at").alias("loaded_at")
    )
    keys = ["bucket", "visible_from"]
    users = (
        _with_visible_from(first_loads, intervals)
        .groupBy(*keys)
        .agg(F.count("*").alias("dau_feed"))
    )
    actions = _with_visible_from(rows, intervals).groupBy(*keys).agg(*action_counts())
    return actions.join(users, keys, "left")


def replay_polls(feed: DataFrame, polls: DataFrame, rule: BandRule) -> DataFrame:
    """Evaluate the latest visible bucket for each poll (``run_id, started_at``) and feed metric."""
    increments = materialize(_compute_bucket_increments(feed, polls))
    first_bucket = (slot_number("started_at", DAY) - 1) * (DAY // BUCKET)
    bucket_range = F.sequence(first_bucket, slot_number("started_at", BUCKET) - 1)
    first_arrivals = increments.groupBy("bucket").agg(
        F.min("visible_from").alias("appeared_at")
    )
    visible_buckets = (
        polls.select("run_id", "started_at", F.explode(bucket_range).alias("bucket"))
        .join(prepare_lookup(first_arrivals), "bucket")
        .filter(F.col("appeared_at") <= F.col("started_at"))
    )
    snapshots = (
        top_k(visible_buckets, ["run_id"], [F.desc("bucket")], rule.lookback + 1)
        .join(increments, "bucket")
        .filter(F.col("visible_from") <= F.col("started_at"))
        .groupBy("run_id", "rank", start_of_slot(F.col("bucket")).alias("ts"))
        .agg(*totals(*FEED_METRICS))
    )
    series = unpivot_metrics(snapshots, ["run_id", "rank", "ts"], FEED_METRICS)
    evaluations = flag_anomalies(series, ["run_id", "metric"], rule).filter("rank = 1")
    return evaluations.select("run_id", "metric", "ts", "value", "low", "up", "alert")
