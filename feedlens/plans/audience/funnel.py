"""Activation funnel (view, like, message) for new users in their first active period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.labels import validate_choices
from feedlens.functions.periods import PERIODS, period_number, start_of_period, utc_date
from feedlens.operators.joins import join_summary, join_lookup
from feedlens.operators.series import explode_literals
from feedlens.sources.shared import materialize

_STAGES = (1, 2, 3, 4)


def _first_periods(events: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Return each user's first period per granularity; ``came_back`` flags next-period activity."""
    user_days = events.groupBy("user_id", utc_date().alias("date")).agg(
        F.expr("min(time) FILTER (WHERE views > 0) AS first_view"),
        F.expr("max(time) FILTER (WHERE messages > 0) AS last_message"),
    )
    period_structs = (
        F.struct(
            F.lit(period).alias("period"),
            start_of_period("date", period).alias("cohort"),
            period_number("date", period).alias("number"),
        )
        for period in periods
    )
    user_window = Window.partitionBy("user_id", "period").orderBy("number")
    return (
        user_days.repartition("user_id")
        .select("*", F.inline(F.array(*period_structs)))
        .groupBy("user_id", "period", "cohort", "number")
        .agg(
            F.min("first_view").alias("first_view"),
            F.max("last_message").alias("last_message"),
            F.max("date").alias("last_day"),
        )
        .withColumn(
            "came_back", F.lead("number").over(user_window) == F.col("number") + 1
        )
        .withColumn(
            "last_number", F.max("number").over(Window.partitionBy("user_id", "period"))
        )
        .withColumn("is_first", F.lag("number").over(user_window).isNull())
        .filter("is_first")
    )


def activation_funnel(events: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Compute user counts, conversion and retention per ``period``, ``cohort`` and ``stage``.

    Stage 1 is any activity. Within the first period, stage 2 requires a view, stage 3 a like at or
    after the first view, and stage 4 a message at or after the first such like. ``retained`` counts
    users active in the next period, and is null if the logs end before that period starts.

    Stages are derived from min and max timestamps, which avoids sorting each user's events.
    """
    first_periods = materialize(
        _first_periods(events, validate_choices(periods, PERIODS, "periods"))
    )
    viewers = first_periods.filter("first_view IS NOT NULL")
    first_likes = (
        join_lookup(
            events.filter("likes > 0").select("user_id", "time"),
            viewers.select("user_id", "period", "first_view", "last_day"),
            ["user_id"],
        )
        .filter(
            (F.col("time") >= F.col("first_view")) & (utc_date() <= F.col("last_day"))
        )
        .groupBy("user_id", "period")
        .agg(F.min("time").alias("first_like"))
    )
    stage_predicates = (
        "first_view IS NOT NULL",
        "first_like IS NOT NULL",
        "last_message >= first_like",
    )
    completed_stages_sql = " + ".join(
        f"if({predicate}, 1, 0)" for predicate in stage_predicates
    )
    stage_counts = (
        first_periods.join(first_likes.hint("merge"), ["user_id", "period"], "left")
        .withColumn("stage", explode_literals(_STAGES))
        .withColumn("is_in", F.expr(f"1 + {completed_stages_sql} >= stage"))
        .groupBy("period", "cohort", "number", "stage")
        .agg(
            F.expr("count_if(is_in) AS users"),
            F.expr("count_if(is_in AND came_back) AS back"),
        )
    )
    last_periods = first_periods.groupBy("period").agg(
        F.max("last_number").alias("logs_end")
    )
    prev_stage_users = F.lag("users").over(
        Window.partitionBy("period", "cohort").orderBy("stage")
    )
    return (
        join_summary(
            stage_counts.withColumn("before", prev_stage_users),
            last_periods,
            ["period"],
        )
        .withColumn("retained", F.expr("if(number < logs_end, back, NULL)"))
        .selectExpr(
            "period",
            "cohort",
            "stage",
            "users",
            "try_divide(users, before) AS conversion",
            "retained",
            "try_divide(retained, users) AS retention",
        )
    )
