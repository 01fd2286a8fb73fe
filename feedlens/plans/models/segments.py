"""User segmentation by views, likes, messages sent and active days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import totals
from feedlens.operators.events import aggregate_user_days
from feedlens.operators.significance import sample_variance
from feedlens.plans.models.fitting import assign_clusters
from feedlens.sources.shared import materialize

ACTIVITY_COLUMNS = ("views", "likes", "messages_sent", "active_days")


def segment_users(events: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Return each user's activity and k-means ``segment``, numbered from least to most active.

    Counts are log-transformed and standardized. Otherwise, a few highly active accounts would
    occupy all but one of the segments.
    """
    activity = (
        aggregate_user_days(events)
        .groupBy("user_id")
        .agg(
            *totals("views", "likes"),
            F.sum("messages").alias("messages_sent"),
            F.count("*").alias("active_days"),
        )
    )
    users = materialize(activity.sortWithinPartitions("user_id"))
    log_counts = users.select(*(F.log1p(name).alias(name) for name in ACTIVITY_COLUMNS))
    stats = log_counts.agg(
        *(F.struct(F.avg(c), F.sqrt(sample_variance(c))) for c in ACTIVITY_COLUMNS)
    ).first()
    features = F.array(
        *(
            (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(ACTIVITY_COLUMNS, stats)
        )
    )
    return assign_clusters(users, features, num_segments, seed, "segment")


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return the user count and mean activity of each segment."""
    means = (F.avg(name).alias(f"mean_{name}") for name in ACTIVITY_COLUMNS)
    return segmented.groupBy("segment").agg(F.count("*").alias("users"), *means)
