"""Entry points for post performance, like attribution and user sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.events import app_events
from feedlens.plans.engagement import attribution, posts, sessions
from feedlens.sources.inputs import read_feed, read_logs


def top_posts_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each day's ``k`` most viewed posts, with their reach and CTR."""
    return posts.daily_top_posts(read_feed(spark, data_dir), k)


def post_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime reach, CTR and view decay metrics for each post."""
    return posts.post_lifetimes(read_feed(spark, data_dir))


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like to the latest view at or before it, keeping unmatched likes."""
    return attribution.attribute_likes(read_feed(spark, data_dir))


def user_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = sessions.SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each user's feed and messenger events."""
    events = app_events(*read_logs(spark, data_dir))
    return sessions.sessionize(events, timedelta(minutes=gap_minutes))
