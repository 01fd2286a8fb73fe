"""Last-touch attribution of likes to views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import is_like, is_view
from feedlens.functions.periods import seconds_between
from feedlens.operators.ordered import max_aggregate
from feedlens.operators.skew import Accumulate, apply_ordered_analysis

_USER_POST_KEYS = ["user_id", "post_id"]


def _match_likes_to_views(rows: DataFrame, accumulate: Accumulate) -> DataFrame:
    last_view_agg = {
        "viewed_at": max_aggregate(F.when(~F.col("is_like"), F.col("time")))
    }
    return (
        accumulate(rows, _USER_POST_KEYS, ["time", "is_like"], last_view_agg)
        .filter("is_like")
        .groupBy(*_USER_POST_KEYS, F.col("time").alias("liked_at"))
        .agg(F.sum("copies").alias("like_rows"), F.max("viewed_at").alias("viewed_at"))
        .withColumn("delay_seconds", seconds_between("viewed_at", "liked_at"))
    )


def attribute_likes(feed: DataFrame) -> DataFrame:
    """Match each distinct like to the user's latest view of that post at or before it, if any.

    The as-of join is implemented as a running maximum over time-ordered views and likes, so each
    like matches at most one view.
    """
    post_actions = feed.filter(F.col("post_id").isNotNull() & (is_view() | is_like()))
    events = post_actions.select(*_USER_POST_KEYS, "time", is_like().alias("is_like"))
    return apply_ordered_analysis(events, _USER_POST_KEYS, _match_likes_to_views)
