"""Aggregations for the feed, live and feed-and-messenger dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.labels import gender_label, service_usage_label
from feedlens.functions.metrics import (
    ANDROID,
    IOS,
    action_counts,
    ctr,
    ctr_percent,
    sum_if,
    totals,
)
from feedlens.functions.periods import (
    DAY,
    PERIODS,
    current_bucket_start,
    shift_timestamp,
    start_of_bucket,
    start_of_period,
    utc_date,
)
from feedlens.operators.events import aggregate_user_days
from feedlens.operators.ranges import on_days
from feedlens.operators.series import bucket_grid, explode_literals
from feedlens.operators.sizing import target_partition_count

_FEED_METRICS = ("users", "views", "likes", "ctr", "ios", "android", "posts")

# Live dashboard column suffixes, mapped to their lookback in days.
_LOOKBACKS = {"": 0, "_day_ago": 1, "_week_ago": 7}

# The bit set in a cube row's ``level`` when each dimension is rolled up.
_LEVEL_BITS = {"gender": 4, "os": 2, "age": 1}


def aggregate_feed_by_period(feed: DataFrame) -> DataFrame:
    """Aggregate active users, views, likes, CTR and active posts by day, week and month.

    A single scan aggregates the log to user-days and post-days. Each user or post is then counted
    once per period, on its first active day: the one with no earlier activity in that period.
    """
    is_user = F.grouping("user_id") == 0
    activity_flags = {
        "users": is_user,
        "ios": is_user & F.bool_or("on_ios"),
        "android": is_user & F.bool_or("on_android"),
        "posts": F.col("post_id").isNotNull(),
    }
    daily = (
        feed.withColumns(
            {"on_ios": F.col("os") == IOS, "on_android": F.col("os") == ANDROID}
        )
        .withColumn("date", utc_date())
        .groupingSets(
            [["date", "user_id"], ["date", "post_id"]], "date", "user_id", "post_id"
        )
        .agg(
            *action_counts(),
            *(flag.alias(name) for name, flag in activity_flags.items()),
        )
    )
    entity_window = Window.partitionBy("user_id", "post_id").orderBy("date")
    prior_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    last_active_dates = {
        f"last_{n}": F.expr(f"max(if({n}, date, NULL))").over(prior_window)
        for n in activity_flags
    }
    stack_args = (
        arg for name in PERIODS for arg in (F.lit(name), start_of_period("date", name))
    )
    distinct_counts = (
        F.expr(f"count_if({n} AND nvl(last_{n} < period_start, true)) AS {n}")
        for n in activity_flags
    )
    return (
        daily.withColumns(last_active_dates)
        .select(
            "*",
            F.stack(F.lit(len(PERIODS)), *stack_args).alias("period", "period_start"),
        )
        .groupBy("period", "period_start")
        .agg(
            *distinct_counts,
            *(sum_if(F.col("users"), name).alias(name) for name in ("views", "likes")),
        )
        .withColumn("ctr", ctr())
        .select("period", "period_start", *_FEED_METRICS)
    )


def compute_live_feed_metrics(feed: DataFrame, now: datetime) -> DataFrame:
    """Compute metrics for today's completed buckets and the same buckets a day and a week ago."""
    cutoff = current_bucket_start(now)
    today = cutoff.date()
    days_ago = F.datediff(F.lit(today), utc_date())
    per_user = (
        on_days(feed, [today - days * DAY for days in _LOOKBACKS.values()])
        .withColumns(
            {
                "days_ago": days_ago,
                "ts": shift_timestamp(start_of_bucket(), DAY, days_ago),
            }
        )
        .filter(F.col("ts") < cutoff)
        .groupBy("ts", "days_ago", "user_id")
        .agg(F.lit(1).alias("users"), *action_counts())
    )
    counts = {
        counter + suffix: sum_if(F.col("days_ago") == days, counter)
        for suffix, days in _LOOKBACKS.items()
        for counter in ("users", "views", "likes")
    }
    buckets = per_user.groupBy("ts").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    lookback_columns = [name for name in counts if name.endswith("_ago")]
    return (
        bucket_grid(feed.sparkSession, today, cutoff)
        .join(buckets, "ts", "left")
        .fillna(0)
        .select(
            "ts",
            "users",
            "views",
            "likes",
            ctr_percent().alias("ctr"),
            *lookback_columns,
        )
    )


def aggregate_audience_by_service(events: DataFrame) -> DataFrame:
    """Segment daily users by service usage, with activity totals and user share per segment."""
    segments = (
        aggregate_user_days(events)
        .groupBy("date", service_usage_label().alias("audience"))
        .agg(F.count("*").alias("users"), *totals("views", "likes", "messages"))
    )
    return segments.selectExpr(
        "*", "users / sum(users) OVER (PARTITION BY date) AS user_share"
    )


def build_audience_cube(feed: DataFrame) -> DataFrame:
    """Compute daily feed metrics with exact user counts for every subset of gender, OS and age.

    A user can have several profiles in a day, so users must be deduplicated at each level.
    Partitioning by date and user does this without shuffling all eight levels, as ``cube`` would.
    Each profile explodes into eight rows after the shuffle, so the partition count is set from the
    input size.
    """
    profiles = feed.groupBy(
        utc_date().alias("date"), "user_id", gender_label().alias("gender"), "os", "age"
    ).agg(*action_counts())
    masked_dimensions = {
        name: F.expr(f"if(level & {bit} = 0, {name}, NULL)")
        for name, bit in _LEVEL_BITS.items()
    }
    group_keys = ["date", "level", *_LEVEL_BITS]
    return (
        profiles.repartition(target_partition_count(feed), "date", "user_id")
        .withColumn("level", explode_literals(range(2 ** len(_LEVEL_BITS))))
        .withColumns(masked_dimensions)
        .groupBy(*group_keys, "user_id")
        .agg(*totals("views", "likes"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("users"), *totals("views", "likes"))
        .withColumn("ctr", ctr())
    )
