"""Tune the alert rule's band width against reported incidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.periods import (
    BUCKET,
    HOUR,
    MICROSECOND,
    SECOND,
    bucket_sequence,
    shift_timestamp,
    start_of_bucket,
)
from feedlens.operators.bands import BandRule, flag_anomalies
from feedlens.operators.events import SERVICES, event_service
from feedlens.operators.series import explode_literals, fill_gaps
from feedlens.sources.shared import materialize

WIDTHS = (2.0, 2.5, 3.0, 3.5, 4.0, 5.0)

# Tolerance at the band boundaries, so floating-point error cannot affect which width is chosen.
_EPSILON = 1e-9
_DEFAULT_INCIDENT_DURATION = HOUR


def _detect_alerts(
    events: DataFrame, widths: Sequence[float], rule: BandRule
) -> DataFrame:
    """Return ``service, width, ts`` for each alert on a service's per-bucket row count."""
    counts = events.groupBy(
        event_service().alias("service"), start_of_bucket().alias("ts")
    ).agg(F.count("*").alias("value"))
    series = fill_gaps(counts, "ts", ["service"], BUCKET // SECOND)
    trials = series.withColumn("width", explode_literals(widths))
    evaluations = flag_anomalies(trials, ["service", "width"], rule, F.col("width"))
    is_outside_band = ~F.col("value").between(
        F.col("low") - _EPSILON, F.col("up") + _EPSILON
    )
    return evaluations.filter(F.col("alert") & is_outside_band).select(
        "service", "width", "ts"
    )


def _explode_incident_buckets(incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    """Explode each incident into the buckets it overlaps, within its service's alert time range."""
    bounds = alerts.groupBy("service").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    incident_end = F.coalesce(
        "ended_at", shift_timestamp("started_at", _DEFAULT_INCIDENT_DURATION)
    )
    start = F.greatest("started_at", "first")
    end = F.least(incident_end, shift_timestamp("last", BUCKET))
    bucket_ts = F.explode(bucket_sequence(start, shift_timestamp(end, -MICROSECOND)))
    return (
        incidents.join(bounds, "service")
        .filter(start < end)
        .select("service", "incident_id", bucket_ts.alias("ts"))
    )


def score_widths(
    events: DataFrame,
    incidents: DataFrame,
    rule: BandRule,
    widths: Sequence[float] = WIDTHS,
) -> DataFrame:
    """Compute ``alerts``, true-positive ``hits``, incidents ``caught`` and ``f1`` per service and width.

    The width with the highest F1 is ``chosen``. Ties go to the widest band, which alerts least.
    """
    widths = sorted({float(width) for width in widths})
    alerts = materialize(_detect_alerts(events, widths, rule))
    scores = (
        alerts.join(
            _explode_incident_buckets(incidents, alerts), ["service", "ts"], "left"
        )
        .groupBy("service", "width")
        .agg(
            F.count_distinct("ts").alias("alerts"),
            F.count_distinct(
                F.when(F.col("incident_id").isNotNull(), F.col("ts"))
            ).alias("hits"),
            F.count_distinct("incident_id").alias("caught"),
        )
    )
    incident_counts = incidents.agg(
        *(F.count_if(F.col("service") == name).alias(name) for name in SERVICES)
    )
    services = incident_counts.unpivot([], list(SERVICES), "service", "noted")
    candidates = services.withColumn("width", explode_literals(widths))
    # Use a single division of integers so that tied scores produce identical doubles.
    f1 = F.expr(
        "zeroifnull(try_divide(2 * hits * caught, hits * noted + caught * alerts))"
    )
    rank_window = Window.partitionBy("service").orderBy(F.desc("f1"), F.desc("width"))
    return (
        candidates.join(scores, ["service", "width"], "left")
        .fillna(0)
        .select("service", "width", "alerts", "hits", "caught", f1.alias("f1"))
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
    )
