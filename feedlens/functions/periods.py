"""Days, weeks and 15-minute buckets in UTC.

All calculations use epoch time, so results are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
BUCKET = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

LATE_THRESHOLD = HOUR
PERIODS = ("day", "week", "month")

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def current_bucket_start(now: datetime) -> datetime:
    """Return the start of the incomplete bucket containing ``now``."""
    now = as_utc(now)
    return now - (now - _EPOCH) % BUCKET


def slot_number(time: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the epoch and ``time``."""
    return F.floor(F.unix_seconds(time) / (interval // SECOND))


def day_number(time: Column | str = "time") -> Column:
    """Return a timestamp's UTC epoch day, as in ``F.unix_date``. Integers make faster join keys."""
    return slot_number(time, DAY).cast("int")


def utc_date(time: Column | str = "time") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(day_number(time))


def start_of_slot(slot: Column, interval: timedelta = BUCKET) -> Column:
    """Return the start timestamp of a slot; the inverse of ``slot_number``."""
    return F.timestamp_seconds(slot.cast("long") * (interval // SECOND))


def start_of_bucket(
    time: Column | str = "time", interval: timedelta = BUCKET
) -> Column:
    """Return the start of the half-open bucket containing ``time``."""
    return start_of_slot(slot_number(time, interval), interval)


def start_of_day(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * (DAY // SECOND))


def start_of_period(day: str, period: str) -> Column:
    """Truncate a date to its ``day``, ``week`` (starting Monday) or ``month``."""
    return F.col(day) if period == "day" else F.trunc(day, period)


def period_number(day: Column | str, period: str) -> Column:
    """Return a sequential index for the ``day``, ``week`` or ``month`` containing a date."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    if period == "month":
        return F.year(day) * 12 + F.month(day)
    # The epoch was a Thursday, so offset by 3 days to start weeks on Monday.
    return (
        F.unix_date(day)
        if period == "day"
        else F.floor((F.unix_date(day) + 3) / 7).cast("int")
    )


def shift_timestamp(
    time: Column | str, interval: timedelta, count: Column | int = 1
) -> Column:
    """Add ``count`` fixed-length intervals to ``time``, ignoring daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(interval // MICROSECOND).cast("long") * count
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def date_sequence(start: Column | str, end: Column | str) -> Column:
    """Return all dates from ``start`` to ``end``, inclusive."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end))
    return F.transform(epoch_days, F.date_from_unix_date)


def bucket_sequence(start: Column | str, end: Column | str) -> Column:
    """Return the start times of all buckets covering ``start`` to ``end``, inclusive."""
    slots = F.sequence(slot_number(start, BUCKET), slot_number(end, BUCKET))
    return F.transform(slots, lambda slot: start_of_slot(slot, BUCKET))


def is_late() -> Column:
    """Return whether a log row was loaded more than ``LATE_THRESHOLD`` after its event time."""
    return F.col("loaded_at") > shift_timestamp("time", LATE_THRESHOLD)
