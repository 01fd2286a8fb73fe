"""Rolling active users and churn, both derived from the gaps between a user's active days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.metrics import sum_if
from feedlens.functions.periods import start_of_period
from feedlens.operators.events import APP, FEED, MESSAGES, aggregate_user_days
from feedlens.operators.series import explode_literals, fill_gaps
from feedlens.sources.shared import materialize

# Rolling window length in days for each active-user metric.
WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}
MAX_WINDOW_DAYS = max(WINDOW_DAYS.values())

_ACTIVITY_PREDICATES = {FEED: "feed_rows > 0", MESSAGES: "messages > 0", APP: "true"}
_PERIOD_DAYS = {"day": 1, "week": 7}


def activity_gaps(events: DataFrame) -> DataFrame:
    """Count active ``users`` by ``service``, ``date`` and days since previous activity (``gap``).

    ``gap`` is null on a user's first active day and is capped at ``MAX_WINDOW_DAYS``.
    Every service has a row for each date with any activity, even if its own user count is 0.
    """
    user_window = Window.partitionBy("user_id").orderBy("date")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_activity_struct(is_active: Column) -> Column:
        previous_date = F.max(F.when(is_active, F.col("date"))).over(preceding_window)
        return F.struct(
            is_active.alias("active"), F.datediff("date", previous_date).alias("gap")
        )

    daily_activity = aggregate_user_days(events).select(
        "date",
        *(
            build_activity_struct(F.expr(predicate)).alias(service)
            for service, predicate in _ACTIVITY_PREDICATES.items()
        ),
    )
    capped_gap = F.when(
        F.col("visit.gap") > MAX_WINDOW_DAYS, MAX_WINDOW_DAYS
    ).otherwise(F.col("visit.gap"))
    return (
        daily_activity.unpivot("date", list(_ACTIVITY_PREDICATES), "service", "visit")
        .groupBy("service", "date", capped_gap.alias("gap"))
        .agg(F.count_if("visit.active").alias("users"))
    )


def rolling_audiences(events: DataFrame) -> DataFrame:
    """Compute exact ``dau``, ``wau``, ``mau`` and ``stickiness`` per service and calendar day.

    Each user is counted on their first active day in a window, i.e. when their previous active day
    falls outside it. This shuffles user-days once instead of once per overlapping window.
    """

    def count_active_users(window_days: int) -> Column:
        return sum_if(
            F.expr(
                f"ago < {window_days} AND (gap IS NULL OR ago + gap >= {window_days})"
            ),
            "users",
        )

    rolling_counts = (
        activity_gaps(events)
        .withColumn("last_day", F.max("date").over(Window.partitionBy("service")))
        .withColumn("ago", explode_literals(range(MAX_WINDOW_DAYS)))
        .withColumn("date", F.date_add("date", "ago"))
        .filter(F.col("date") <= F.col("last_day"))
        .groupBy("service", "date")
        .agg(
            *(
                count_active_users(days).alias(metric)
                for metric, days in WINDOW_DAYS.items()
            )
        )
    )
    gap_filled = fill_gaps(rolling_counts, "date", ["service"])
    return gap_filled.withColumn("stickiness", F.try_divide("dau", "mau"))


def _flow_for_period(gaps: DataFrame, period: str) -> DataFrame:
    period_days = _PERIOD_DAYS[period]
    period_start = start_of_period("date", period)
    days_before_start = F.col("gap") - F.datediff("date", period_start)
    status_counts = gaps.groupBy("service", period_start.alias("period_start")).agg(
        sum_if(F.col("gap").isNull(), "users").alias("new_users"),
        sum_if(days_before_start.between(1, period_days), "users").alias("retained"),
        sum_if(days_before_start > period_days, "users").alias("returned"),
    )
    active_users = F.expr("new_users + retained + returned")
    previous_users = F.lag(active_users, 1, 0).over(
        Window.partitionBy("service").orderBy("period_start")
    )
    return fill_gaps(status_counts, "period_start", ["service"], period_days).select(
        "service",
        F.lit(period).alias("period"),
        *status_counts.columns[1:],
        (previous_users - F.col("retained")).alias("churned"),
    )


def audience_flow(events: DataFrame) -> DataFrame:
    """Count new, retained, returned and churned users for each service, per day and per week."""
    gaps = materialize(
        activity_gaps(events).filter(F.col("service") != APP).filter("users > 0")
    )
    return _flow_for_period(gaps, "day").unionByName(_flow_for_period(gaps, "week"))
