"""Map the feed and message logs to a common schema so one aggregation can replace a join.

An event has the columns shared by both logs, a nullable ``post_id`` and four 0/1 counters. The
functions work on batch and streaming DataFrames, and Spark prunes the columns a job does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import LIKE, VIEW, totals
from feedlens.functions.periods import utc_date

COUNTERS = ("feed_rows", "views", "likes", "messages")
FEED, MESSAGES, APP = "feed", "messages", "app"
SERVICES = (FEED, MESSAGES)

_COMMON_COLUMNS = ("user_id", "time", "loaded_at", "gender", "age", "os")


def feed_events(feed: DataFrame) -> DataFrame:
    """Convert feed rows to events. Every row counts as user activity, regardless of its action."""
    return feed.selectExpr(
        *_COMMON_COLUMNS,
        "post_id",
        "1L AS feed_rows",
        f"bigint(action <=> '{VIEW}') AS views",
        f"bigint(action <=> '{LIKE}') AS likes",
        "0L AS messages",
    )


def message_events(messages: DataFrame) -> DataFrame:
    """Convert messages to sender events. Receiving a message does not count as activity."""
    counters = "0L AS feed_rows", "0L AS views", "0L AS likes", "1L AS messages"
    return messages.selectExpr(*_COMMON_COLUMNS, "bigint(NULL) AS post_id", *counters)


def app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the union of feed and message events."""
    return feed_events(feed).unionByName(message_events(messages))


def event_service() -> Column:
    """Return an event's source service: ``feed`` or ``messages``."""
    return F.when(F.col("feed_rows") > 0, FEED).otherwise(MESSAGES)


def aggregate_user_days(events: DataFrame) -> DataFrame:
    """Sum the counters per ``user_id`` and active ``date``.

    Each user has at most one row per day, so a window partitioned by user is safe from skew.
    """
    return events.groupBy("user_id", utc_date().alias("date")).agg(*totals(*COUNTERS))
