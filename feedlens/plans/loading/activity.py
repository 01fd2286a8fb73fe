"""Daily feed and message counters per user.

Received messages are attributed in two ways. The daily load attributes them to every profile
(gender, age and OS) under which the receiver sent a message that day, so it drops them for users
who sent nothing and double-counts them for users with two profiles. ``activity_with_receivers``
counts each received message exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.labels import PROFILE_COLUMNS, UNKNOWN, gender_label
from feedlens.functions.metrics import action_counts, totals
from feedlens.functions.periods import utc_date
from feedlens.operators.events import app_events

ACTIVITY_COUNTERS = (
    "likes",
    "views",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
LINK_KEYS = ("date", "user_id", *PROFILE_COLUMNS, "receiver_id")

_USER_DAY_KEYS = ["date", "user_id"]


def with_date_and_gender_label(log: DataFrame) -> DataFrame:
    """Add a UTC ``date`` column and replace the ``gender`` code with its label."""
    return log.withColumns({"date": utc_date(), "gender": gender_label()})


def _union_counters(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing counters with 0."""
    unioned = dfs[0]
    for df in dfs[1:]:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    return unioned.fillna(0, ACTIVITY_COUNTERS)


def feed_counters(feed: DataFrame, per_user: bool = True) -> DataFrame:
    """Count ``views`` and ``likes`` per day and profile, and by default per user."""
    keys = _USER_DAY_KEYS if per_user else ["date"]
    return (
        with_date_and_gender_label(feed)
        .groupBy(*keys, *PROFILE_COLUMNS)
        .agg(*action_counts())
    )


def message_links(messages: DataFrame) -> DataFrame:
    """Select ``LINK_KEYS`` and a ``messages`` count that can be summed over rows with equal keys."""
    return with_date_and_gender_label(messages).select(
        *LINK_KEYS, F.lit(1).alias("messages")
    )


def _count_sent(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    return links.groupBy(*keys).agg(
        F.sum("messages").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
    )


def _count_received(links: DataFrame) -> DataFrame:
    received = links.groupBy("date", "receiver_id").agg(
        F.sum("messages").alias("messages_received"),
        F.count_distinct("user_id").alias("users_received"),
    )
    return received.withColumnRenamed("receiver_id", "user_id")


def message_counters(links: DataFrame) -> DataFrame:
    """Compute the four message counters per day, sender and profile."""
    sent = _count_sent(links, [*_USER_DAY_KEYS, *PROFILE_COLUMNS])
    return sent.join(_count_received(links), _USER_DAY_KEYS, "left").fillna(
        0, ["messages_received", "users_received"]
    )


def sum_counters(
    feed_counts: DataFrame, message_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum all six counters by ``keys``. Unlike a join, this treats null keys as equal."""
    return (
        _union_counters([feed_counts, message_counts])
        .groupBy(*keys)
        .agg(*totals(*ACTIVITY_COUNTERS))
    )


def user_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the six counters per day, user and profile, using the daily load's attribution."""
    message_counts = message_counters(message_links(messages))
    return sum_counters(
        feed_counters(feed), message_counts, [*_USER_DAY_KEYS, *PROFILE_COLUMNS]
    )


def activity_with_receivers(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the six counters and latest profile per day and user, including receive-only users."""
    # The minimum struct is the latest row's; ties are broken by ascending attributes, nulls last.
    profile_sort_key = """struct(
        -unix_micros(max(time)), isnull(gender), gender, isnull(age), age, isnull(os), os
    ) AS profile"""
    profile_counts = (
        app_events(feed, messages)
        .groupBy(utc_date().alias("date"), "user_id", *PROFILE_COLUMNS)
        .agg(*totals("likes", "views"), F.expr(profile_sort_key))
    )
    links = message_links(messages)
    counter_dfs = [
        profile_counts,
        _count_sent(links, _USER_DAY_KEYS),
        _count_received(links).filter("user_id IS NOT NULL"),
    ]
    gender = F.when(F.col("profile").isNull(), UNKNOWN).otherwise(
        gender_label("profile.gender")
    )
    return (
        _union_counters(counter_dfs)
        .groupBy(*_USER_DAY_KEYS)
        .agg(F.min("profile").alias("profile"), *totals(*ACTIVITY_COUNTERS))
        .select(
            *_USER_DAY_KEYS,
            gender.alias("gender"),
            "profile.age",
            "profile.os",
            *ACTIVITY_COUNTERS
        )
    )


def reconcile_receipts(messages: DataFrame) -> DataFrame:
    """Reconcile each day's sent messages with the received messages ``credited`` by the daily load."""
    links = message_links(messages)
    profile_counts = (
        links.select(*_USER_DAY_KEYS, *PROFILE_COLUMNS)
        .distinct()
        .groupBy("date", F.col("user_id").alias("receiver_id"))
        .agg(F.count("*").alias("profiles"))
    )
    received = links.groupBy("date", "receiver_id").agg(F.count("*").alias("n"))
    return (
        received.join(profile_counts, ["date", "receiver_id"], "left")
        .groupBy("date")
        .agg(
            F.expr("sum(n) AS messages"),
            F.expr("sum(n) FILTER (WHERE receiver_id IS NULL) AS no_receiver"),
            F.expr(
                "sum(n) FILTER (WHERE receiver_id IS NOT NULL AND profiles IS NULL) AS lost"
            ),
            F.expr("sum(n * (profiles - 1)) AS extra"),
            F.expr("sum(n * profiles) AS credited"),
        )
        .fillna(0)
    )
