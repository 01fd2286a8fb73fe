"""Measure each incident's impact on the metrics against the same time window on previous days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.labels import (
    PROFILE_COLUMNS,
    validate_choices,
    gender_label,
    slice_labels,
)
from feedlens.functions.metrics import totals
from feedlens.functions.periods import DAY, MICROSECOND, day_number
from feedlens.operators.events import COUNTERS
from feedlens.operators.joins import join_lookup
from feedlens.operators.series import unpivot_metrics, explode_literals

IMPACT_METRICS = ("dau_feed", "dau_msgs", "views", "likes", "messages")
BASELINE_DAYS = 7
EVERYONE = "all"

_MICROS_PER_DAY = DAY // MICROSECOND


def _explode_window_days(
    incidents: DataFrame, logs_start: int, logs_end: int
) -> DataFrame:
    """Explode each incident window, shifted by ``days_back``, into one row per ``day`` of the logs.

    Times are in microseconds. ``baselines`` counts the shifted windows that start within the logs.
    """
    return (
        incidents.selectExpr(
            "incident_id",
            "unix_micros(started_at) AS began",
            f"nvl(unix_micros(ended_at) - began, {_MICROS_PER_DAY // 24}) AS length",
            f"(began - {logs_start}) div {_MICROS_PER_DAY} AS days_logged",
            f"int(greatest(least(days_logged, {BASELINE_DAYS}), 0)) AS baselines",
        )
        .withColumn("days_back", explode_literals(range(BASELINE_DAYS + 1)))
        .filter("days_back <= baselines")
        .selectExpr(
            "incident_id",
            "baselines",
            "days_back",
            f"greatest(began - days_back * {_MICROS_PER_DAY}, {logs_start}) AS first",
            f"least(began - days_back * {_MICROS_PER_DAY} + length - 1, {logs_end}) AS last",
        )
        .filter("first <= last")
        .selectExpr(
            "*",
            f"explode(sequence(floor(first / {_MICROS_PER_DAY}), floor(last / {_MICROS_PER_DAY}))) AS day",
        )
    )


def compute_incident_impact(
    events: DataFrame,
    incidents: DataFrame,
    metrics: Sequence[str] = IMPACT_METRICS,
    dims: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Compute ``actual``, ``expected`` and ``change`` per incident, ``slice`` and ``metric``.

    An incident with no end time is assumed to last an hour. The expected value is the median over
    the same window on the previous seven days, limited to the available history. The slices are
    ``all`` plus those of ``dims``, which may be empty. A metric that is 0 in all windows is omitted.
    """
    metrics = validate_choices(metrics, IMPACT_METRICS, "metrics")
    slices = F.array_append(slice_labels(dims), EVERYONE) if dims else F.lit([EVERYONE])
    time_micros = F.unix_micros("time")
    bounds = events.agg(
        F.zeroifnull(F.min(time_micros)), F.zeroifnull(F.max(time_micros))
    ).first()
    rows = events.withColumn("gender", gender_label()).select(
        day_number().alias("day"), "time", "user_id", *dict.fromkeys(dims), *COUNTERS
    )
    group_keys = ["incident_id", "baselines", "slice", "days_back"]
    window_metrics = (
        join_lookup(rows, _explode_window_days(incidents, *bounds), ["day"])
        .filter(time_micros.between(F.col("first"), F.col("last")))
        .withColumn("slice", F.explode(slices))
        .groupBy(*group_keys, "user_id")
        .agg(*totals(*COUNTERS))
        .groupBy(*group_keys)
        .agg(
            F.expr("count_if(feed_rows > 0) AS dau_feed"),
            F.expr("count_if(messages > 0) AS dau_msgs"),
            *totals("views", "likes", "messages"),
        )
    )
    # Empty baselines are omitted from the descending array, so an index past the end means 0.
    lower, upper = (f"nvl(get(usual, int((baselines - {n}) div 2)), 0)" for n in (0, 1))
    return (
        unpivot_metrics(window_metrics, group_keys, metrics)
        .filter("value > 0")
        .groupBy("incident_id", "baselines", "slice", "metric")
        .agg(
            F.expr("sum(if(days_back = 0, value, 0)) AS actual"),
            F.expr(
                "sort_array(collect_list(if(days_back > 0, value, NULL)), false) AS usual"
            ),
        )
        .withColumn(
            "expected", F.expr(f"if(baselines > 0, ({lower} + {upper}) / 2, NULL)")
        )
        .withColumn("change", F.expr("try_divide(actual - expected, expected)"))
        .select("incident_id", "slice", "metric", "actual", "expected", "change")
    )
