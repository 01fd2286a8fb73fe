"""Detect anomalies by comparing each bucket with the same time of day on previous days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.periods import BUCKET, DAY, slot_number

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def detect_seasonal_anomalies(
    series: DataFrame, days: int = 9, width: float = 3.5
) -> DataFrame:
    """Add ``expected``, ``mad`` and ``alert`` to gap-filled ``metric, ts, value`` count series.

    The baseline is the median over an odd number of previous ``days``, so daily seasonality does
    not trigger alerts, and an incident that lasts for hours does not contaminate its own baseline.
    """
    if days < 1 or days % 2 == 0:
        raise ValueError("days must be odd, so that the median is one of the counts")

    def median(values: Column | str) -> Column:
        return F.when(F.size(values) == days, F.get(F.sort_array(values), days // 2))

    time_of_day = F.pmod(slot_number("ts", BUCKET), F.lit(DAY // BUCKET))
    baseline_window = (
        Window.partitionBy("metric", time_of_day).orderBy("ts").rowsBetween(-days, -1)
    )
    abs_deviations = F.transform(
        "history", lambda value: F.abs(value - F.col("expected"))
    )
    tolerance = width * _MAD_TO_SIGMA * F.greatest("mad", F.lit(1))
    alert = F.coalesce(
        F.abs(F.col("value") - F.col("expected")) > tolerance, F.lit(False)
    )
    return (
        series.withColumn("history", F.collect_list("value").over(baseline_window))
        .withColumn("expected", median("history"))
        .withColumn("mad", median(abs_deviations))
        .select("metric", "ts", "value", "expected", "mad", alert.alias("alert"))
    )
