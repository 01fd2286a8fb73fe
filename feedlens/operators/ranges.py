"""Event-time filters that support Parquet predicate pushdown.

Each filter compares the raw ``time`` column with literals, which lets the reader skip row groups.
Logs partitioned by ``event_date`` also benefit from partition pruning.
"""

from collections.abc import Collection
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.periods import DAY, MICROSECOND, as_utc, current_bucket_start

PARTITION_COLUMN = "event_date"


def between(
    df: DataFrame,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
) -> DataFrame:
    """Filter to rows with ``start <= time < end``; either bound may be ``None``."""
    is_partitioned = PARTITION_COLUMN in df.columns
    if start is not None:
        df = df.filter(F.col("time") >= as_utc(start))
        if is_partitioned:
            df = df.filter(F.col(PARTITION_COLUMN) >= as_utc(start).date())
    if end is not None:
        df = df.filter(F.col("time") < as_utc(end))
        if is_partitioned:
            df = df.filter(
                F.col(PARTITION_COLUMN) <= (as_utc(end) - MICROSECOND).date()
            )
    return df


def filter_date_range(
    df: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter to ``first_day`` through ``last_day``, inclusive; either bound may be ``None``."""
    return between(
        df, first_day, None if last_day in (None, date.max) else last_day + DAY
    )


def filter_previous_days(df: DataFrame, run_day: date, days: int = 1) -> DataFrame:
    """Filter to the ``days`` full days before ``run_day`` (by default, the previous day)."""
    return between(df, run_day - days * DAY, run_day)


def on_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter to the given days, merging consecutive days into a single time range."""
    days = set(days)
    starts = sorted(day for day in days if day - DAY not in days)
    ends = sorted(day + DAY for day in days if day + DAY not in days)
    time = F.col("time")
    predicates = (
        (time >= as_utc(start)) & (time < as_utc(end))
        for start, end in zip(starts, ends)
    )
    if PARTITION_COLUMN in df.columns:
        df = df.filter(F.col(PARTITION_COLUMN).isin(sorted(days)))
    return df.filter(reduce(or_, predicates, F.lit(False)))


def filter_closed_buckets(df: DataFrame, now: datetime) -> DataFrame:
    """Filter to the polling window: yesterday and today, excluding the current, open bucket."""
    return between(df, as_utc(now).date() - DAY, current_bucket_start(now))
