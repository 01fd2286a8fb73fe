"""Approximate metrics from bounded-size, mergeable sketches, which avoid shuffling every user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.periods import utc_date
from feedlens.operators.events import APP, SERVICES, event_service, aggregate_user_days
from feedlens.operators.joins import join_summary
from feedlens.operators.series import unpivot_metrics, explode_literals, fill_gaps
from feedlens.plans.audience.flow import MAX_WINDOW_DAYS, WINDOW_DAYS
from feedlens.sources.shared import materialize

PERCENTILES = (50, 90, 99)

# 2^14 registers: 8 KiB per sketch, and a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# 2^15 hashes: about 256 KiB per sketch, and a standard error of 0.55% of the union.
_THETA_LOG_ENTRIES = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Tracking this many IDs keeps the count error below 0.1% of all rows.
_TRACKED_IDS = 3_000
# Heavy-hitter threshold, midway between 2% (always reported) and 1% (never reported).
_HEAVY_SHARE = 0.015


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of user IDs per ``log`` and ``date``, and add ``month``."""
    daily_sketches = events.groupBy(
        event_service().alias("log"), utc_date().alias("date")
    ).agg(F.hll_sketch_agg("user_id", _HLL_LOG_REGISTERS).alias("sketch"))
    return daily_sketches.withColumn("month", F.trunc("date", "month"))


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate ``dau``, ``wau`` and ``mau`` per service and calendar day from daily sketches."""
    matches_service = (F.col("service") == F.col("log")) | (F.col("service") == APP)
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(
                F.when(matches_service & (F.col("ago") < days), F.col("sketch"))
            )
        ).alias(metric)
        for metric, days in WINDOW_DAYS.items()
    )
    rolling_counts = (
        join_summary(sketches, sketches.agg(F.max("date").alias("last_day")))
        .withColumn("ago", explode_literals(range(MAX_WINDOW_DAYS)))
        .withColumn("date", F.date_add("date", F.col("ago")))
        .filter(F.col("date") <= F.col("last_day"))
        .withColumn("service", explode_literals([*SERVICES, APP]))
        .groupBy("service", "date")
        .agg(*estimates)
    )
    return fill_gaps(rolling_counts, "date", ["service"])


def estimate_overlaps(events: DataFrame) -> DataFrame:
    """Estimate union and intersection sizes for each pair of (service, week) audiences.

    Each audience is a theta sketch joined to those of the same or later weeks, so the pair count
    scales with the number of weeks, not users. The sketches are too large to broadcast.
    """
    week = F.trunc(utc_date(), "week").alias("week")
    user_sketch = F.theta_sketch_agg("user_id", _THETA_LOG_ENTRIES).alias("users")
    audiences = materialize(
        events.groupBy(event_service().alias("service"), week).agg(user_sketch)
    )
    left, right = (
        audiences.toDF(f"service_{s}", f"week_{s}", f"users_{s}") for s in "ab"
    )
    day_offset = F.explode(
        F.sequence(F.lit(0), F.datediff("last_week", "week_a"), F.lit(7))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", _THETA_LOG_ENTRIES)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    return (
        join_summary(left, audiences.agg(F.max("week").alias("last_week")))
        .withColumn("days_later", day_offset)
        .withColumn("week_b", F.date_add("week_a", F.col("days_later")))
        .join(right.hint("merge"), "week_b")
        .filter("week_a < week_b OR service_a < service_b")
        .select(
            *("service_a", "week_a", "service_b", "week_b"),
            union_size.alias("union_users"),
            F.least(intersection_size, union_size).alias("shared_users"),
        )
    )


def activity_quantiles(events: DataFrame) -> DataFrame:
    """Estimate daily percentiles of views, likes and messages per user, excluding zero counts."""
    user_days = aggregate_user_days(events).withColumnRenamed(
        "messages", "messages_sent"
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "values")
    )
    return (
        unpivot_metrics(user_days, ["date"], ["views", "likes", "messages_sent"])
        .filter("value > 0")
        .groupBy("date", "metric")
        .agg(
            F.count("*").alias("users"),
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        .select("*", percentile_entries.alias("percentile", "value"))
        .select("date", "metric", "percentile", "users", "value")
    )


def find_heavy_hitters(log: DataFrame, **id_columns: str) -> DataFrame:
    """Find IDs that account for a large share of a day's rows, for each ``kind=column`` argument.

    An ID in at least 2% of the rows with a non-null ID is always reported; one under 1% never is.
    """
    max_candidates = int(1 / _HEAVY_SHARE) + 10
    summaries = log.groupBy(utc_date().alias("date")).agg(
        *(
            F.struct(
                F.count(column).alias("total_rows"),
                F.expr(
                    f"approx_top_k({column}, {max_candidates}, {_TRACKED_IDS})"
                ).alias("top"),
            ).alias(kind)
            for kind, column in id_columns.items()
        )
    )
    return (
        summaries.unpivot("date", list(id_columns), "kind", "summary")
        .selectExpr(
            "date",
            "kind",
            "inline(summary.top) AS (id, est_rows)",
            "summary.total_rows",
        )
        .filter(
            F.col("id").isNotNull()
            & (F.col("est_rows") >= _HEAVY_SHARE * F.col("total_rows"))
        )
    )
