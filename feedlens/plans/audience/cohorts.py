"""Cohort analysis: retention, engagement and survival by first active period or first service."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.labels import service_usage_label
from feedlens.functions.metrics import action_counts, ctr, sum_if, totals
from feedlens.functions.periods import period_number, start_of_period, utc_date
from feedlens.operators.joins import join_summary
from feedlens.operators.series import fill_gaps
from feedlens.sources.shared import materialize


def _count_active_by_offset(events: DataFrame, period: str) -> DataFrame:
    """Materialize ``active_users`` per ``cohort``, ``first_service`` and period ``offset``."""
    user_window = Window.partitionBy("user_id").orderBy("start")
    return materialize(
        events.withColumn("date", utc_date())
        .groupBy("user_id", start_of_period("date", period).alias("start"))
        .agg(*totals("feed_rows", "messages"))
        .withColumn("cohort", F.first("start").over(user_window))
        .withColumn("first_service", F.first(service_usage_label()).over(user_window))
        .groupBy("cohort", "first_service", _period_offset(period))
        .agg(F.count("*").alias("active_users"))
    )


def _period_offset(period: str) -> Column:
    return (period_number("start", period) - period_number("cohort", period)).alias(
        "offset"
    )


def _fill_cohort_offsets(counts: DataFrame, keys: list[str], period: str) -> DataFrame:
    """Fill each cohort's missing offsets through the last observed period and add ``cohort_size``."""
    cohort_period = period_number("cohort", period)
    last_period = counts.agg(F.max(cohort_period + F.col("offset"))).scalar()
    active_counts = counts.groupBy(*keys, "offset").agg(*totals("active_users"))
    curves = fill_gaps(
        active_counts, "offset", keys, through=last_period - cohort_period
    )
    with_size = curves.withColumn(
        "cohort_size", _initial_count("active_users", keys, "offset")
    )
    return with_size.withColumnRenamed("offset", f"{period}_offset")


def _initial_count(count_col: str, keys: list[str], offset_col: str) -> Column:
    return F.first(count_col).over(Window.partitionBy(*keys).orderBy(offset_col))


def compute_retention(events: DataFrame, period: str = "day") -> DataFrame:
    """Compute the fraction of each cohort active exactly ``<period>_offset`` periods later."""
    curves = _fill_cohort_offsets(
        _count_active_by_offset(events, period), ["cohort"], period
    )
    retention = (F.col("active_users") / F.col("cohort_size")).alias("retention")
    return curves.select(
        "cohort", f"{period}_offset", "cohort_size", "active_users", retention
    )


def retention_by_first_service(events: DataFrame) -> DataFrame:
    """Compute day-N retention by first-day service usage, for cohorts at least N days old."""
    return (
        _fill_cohort_offsets(
            _count_active_by_offset(events, "day"), ["first_service", "cohort"], "day"
        )
        .groupBy("first_service", "day_offset")
        .agg(F.sum("cohort_size").alias("eligible"), *totals("active_users"))
        .withColumn("retention", F.col("active_users") / F.col("eligible"))
    )


def cohort_metrics(feed: DataFrame, period: str = "week") -> DataFrame:
    """Compute users, views, likes and CTR per cohort and period, omitting inactive periods."""
    offset = F.col("offset").alias(f"{period}_offset")
    return (
        feed.withColumn("date", utc_date())
        .groupBy("user_id", start_of_period("date", period).alias("start"))
        .agg(*action_counts())
        .withColumn("cohort", F.min("start").over(Window.partitionBy("user_id")))
        .groupBy("cohort", _period_offset(period))
        .agg(F.count("*").alias("users"), *totals("views", "likes"))
        .withColumns(
            {"cohort_size": _initial_count("users", ["cohort"], "offset"), "ctr": ctr()}
        )
        .select("cohort", offset, "cohort_size", "users", "views", "likes", "ctr")
    )


def survival_curves(events: DataFrame, idle_days: int = 7) -> DataFrame:
    """Compute the Kaplan-Meier (1958) survival curve of each weekly cohort.

    Users inactive for at least ``idle_days`` at the end of the logs count as churned. The rest are
    right-censored: they are at risk through their last active day but never count as churned.
    """
    activity_spans = materialize(
        events.groupBy("user_id")
        .agg(
            utc_date(F.min("time")).alias("first"),
            utc_date(F.max("time")).alias("last"),
        )
        .groupBy("first", "last")
        .agg(F.count("*").alias("users"))
    )
    is_churned = F.datediff("logs_end", "last") >= idle_days
    survival_window = Window.partitionBy("cohort").orderBy("lifetime_days")
    at_risk_window = Window.partitionBy("cohort").orderBy(F.desc("lifetime_days"))
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(survival_window)
    return (
        join_summary(
            activity_spans, activity_spans.agg(F.max("last").alias("logs_end"))
        )
        .groupBy(
            start_of_period("first", "week").alias("cohort"),
            F.datediff("last", "first").alias("lifetime_days"),
        )
        .agg(
            sum_if(is_churned, "users").alias("churned"),
            sum_if(~is_churned, "users").alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(F.col("churned") + F.col("censored")).over(at_risk_window)
        )
        .withColumn("survival", survival)
        .select("cohort", "lifetime_days", "at_risk", "churned", "censored", "survival")
    )
