"""Message volume, reciprocity and reply latency for each pair of users who exchange messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.periods import seconds_between
from feedlens.operators.ordered import max_aggregate
from feedlens.operators.skew import Accumulate, apply_ordered_analysis

_CONVERSATION_KEYS = ["lesser_id", "greater_id"]


def _aggregate_pairs(rows: DataFrame, accumulate: Accumulate) -> DataFrame:
    direction_keys = [*_CONVERSATION_KEYS, "user_id", "receiver_id"]
    order_cols = ["time", "user_id"]
    gap_seconds = seconds_between("previous.time", "time")
    # Only the first of a set of duplicate messages can be a reply, so each row counts at most once.
    reply_seconds = F.when(F.col("previous.user_id") != F.col("user_id"), gap_seconds)
    running_aggs = {"previous": max_aggregate(F.struct(*order_cols))}
    return (
        accumulate(rows, _CONVERSATION_KEYS, order_cols, running_aggs)
        .groupBy(*direction_keys)
        .agg(
            F.sum("copies").alias("messages"),
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
            F.count(reply_seconds).alias("replies"),
            F.avg(reply_seconds).alias("mean_reply_seconds"),
        )
        .select(
            *("user_id", "receiver_id", "messages", "first_at", "last_at"),
            (F.count("*").over(Window.partitionBy(*_CONVERSATION_KEYS)) == 2).alias(
                "reciprocal"
            ),
            *("replies", "mean_reply_seconds"),
        )
    )


def summarize_message_pairs(messages: DataFrame) -> DataFrame:
    """Return message statistics for each sender-receiver pair, excluding self-messages.

    A message is a reply if the previous one in the conversation came from the other user.
    """
    keyed_messages = messages.filter("user_id != receiver_id").select(
        F.least("user_id", "receiver_id").alias("lesser_id"),
        F.greatest("user_id", "receiver_id").alias("greater_id"),
        "user_id",
        "receiver_id",
        "time",
    )
    return apply_ordered_analysis(keyed_messages, _CONVERSATION_KEYS, _aggregate_pairs)
