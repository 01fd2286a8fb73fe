"""Evaluate the alert rule on the monitored time series and publish alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.labels import (
    PROFILE_COLUMNS,
    validate_choices,
    gender_label,
    slice_labels,
)
from feedlens.functions.metrics import action_counts, totals
from feedlens.functions.periods import DAY, slot_number, start_of_bucket
from feedlens.operators.bands import BandRule, with_centred_bands, flag_anomalies
from feedlens.operators.ordered import top_k
from feedlens.operators.series import unpivot_metrics
from feedlens.operators.sizing import target_partition_count
from feedlens.plans.monitoring.buckets import METRICS
from feedlens.sources import outbox
from feedlens.sources.warehouse import Warehouse

ALERT = "alert"
FEED_METRICS = ("dau_feed", "views", "likes")


def metric_series(buckets: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot the selected bucket metrics into ``metric, ts, value`` rows."""
    series = unpivot_metrics(
        buckets, ["ts"], validate_choices(metrics, METRICS, "metrics")
    )
    return series.select("metric", "ts", F.col("value").cast("double"))


def alert_message() -> Column:
    """Format the alert text with the metric, its value and its change from the previous bucket."""
    change = F.when(F.col("change").isNull(), "up from 0 in").otherwise(
        F.format_string("a change of %.2f%% from", F.col("change") * 100)
    )
    value = F.expr("format_number(value, '0.##')")
    return F.format_string(
        "Metric %s is at %s, %s the previous bucket.", "metric", value, change
    )


def evaluate_latest_bucket(series: DataFrame, rule: BandRule) -> DataFrame:
    """Evaluate the rule on each metric's latest bucket, adding a message if an alert fires."""
    latest = top_k(
        flag_anomalies(series, ["metric"], rule), ["metric"], [F.desc("ts")], 1
    ).drop("rank")
    return latest.withColumn("message", F.when(F.col("alert"), alert_message()))


def publish_alerts(
    evaluations: DataFrame,
    series: DataFrame,
    rule: BandRule,
    recipient: str,
    warehouse: Warehouse,
) -> None:
    """Publish each alert with a chart of its metric and band from the previous day to the alert."""
    day = slot_number("ts", DAY)
    alerts = evaluations.filter("alert").select(
        "metric",
        F.col("ts").alias("alert_ts"),
        alert_message().alias("message"),
        F.explode(F.array(day - 1, day)).alias("day"),
    )
    entries = (
        with_centred_bands(series, ["metric"], rule)
        .withColumn("day", day)
        .join(alerts, ["metric", "day"])
        .filter(F.col("ts") <= F.col("alert_ts"))
        .groupBy(F.col("metric").alias("subject"), "alert_ts", "message")
        .agg(outbox.collect_chart_points(banded=True))
        .withColumnRenamed("alert_ts", "ts")
    )
    outbox.publish(warehouse, ALERT, recipient, entries)


def slice_series(feed: DataFrame, dims: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Return ``slice, metric, ts, value`` for each value of ``dims``, omitting empty buckets."""
    profiles = feed.groupBy(
        start_of_bucket().alias("ts"),
        "user_id",
        gender_label().alias("gender"),
        "age",
        "os",
    ).agg(*action_counts())
    wide = (
        profiles.repartition(target_partition_count(feed), "ts", "user_id")
        .withColumn("slice", F.explode(slice_labels(dims)))
        .groupBy("slice", "ts", "user_id")
        .agg(*totals("views", "likes"))
        .groupBy("slice", "ts")
        .agg(F.count("*").alias("dau_feed"), *totals("views", "likes"))
    )
    return unpivot_metrics(wide, ["slice", "ts"], FEED_METRICS).select(
        "slice", "metric", "ts", "value"
    )
