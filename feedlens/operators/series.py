"""Gap filling and reshaping for aggregated time series.

A series has one row per day or bucket, so its size depends on the time range, not on event volume.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.periods import BUCKET, SECOND, as_utc

# Functions that convert each axis data type to and from an integer.
_AXIS_CONVERTERS = {
    "int": (F.lit, F.lit),
    "bigint": (F.lit, F.lit),
    "date": (F.unix_date, F.date_from_unix_date),
    "timestamp": (F.unix_seconds, F.timestamp_seconds),
}


def day_grid(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one row per ``date`` in ``[start, end)``."""
    offsets = spark.range(0, (end - start).days, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )


def bucket_grid(
    spark: SparkSession, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Generate one row per bucket start time ``ts`` in ``[start, end)``."""
    start_epoch, end_epoch = (int(as_utc(bound).timestamp()) for bound in (start, end))
    seconds = spark.range(start_epoch, end_epoch, BUCKET // SECOND, numPartitions=1)
    return seconds.select(F.timestamp_seconds("id").alias("ts"))


def fill_gaps(
    series: DataFrame,
    axis: str,
    keys: Sequence[str] = (),
    step: int = 1,
    through: Column | None = None,
) -> DataFrame:
    """Zero-fill the missing points between the first and last point of each series.

    ``axis`` is an integer, date (``step`` in days) or timestamp (``step`` in seconds) column.
    ``through`` extends the series to a later end point. All columns other than ``axis`` and
    ``keys`` are treated as counts.
    """
    to_number, from_number = _AXIS_CONVERTERS[dict(series.dtypes)[axis]]
    position = to_number(F.col(axis))
    gap_end = F.lead(position).over(Window.partitionBy(*keys).orderBy(axis)) - step
    fill_end = F.coalesce(gap_end, position if through is None else to_number(through))
    count_cols = [column for column in series.columns if column not in (axis, *keys)]
    is_original = F.col("_point") == position
    return (
        series.withColumn("_until", fill_end)
        .withColumn("_point", F.explode(F.sequence(position, "_until", F.lit(step))))
        .select(
            *keys,
            from_number(F.col("_point")).alias(axis),
            *(
                F.when(is_original, F.col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
    )


def unpivot_metrics(
    wide_df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into ``metric, value`` rows, keeping null values."""
    return wide_df.unpivot(list(id_cols), list(metrics), "metric", "value")


def explode_literals(values: Sequence) -> Column:
    """Explode a short list of literals, repeating each row once per value."""
    return F.explode(F.lit(list(values)))
