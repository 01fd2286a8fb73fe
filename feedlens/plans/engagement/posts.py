"""Daily post rankings and lifetime post metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import (
    action_counts,
    ctr,
    is_like,
    is_view,
    pooled_ctr,
    sum_if,
    totals,
)
from feedlens.functions.periods import DAY, day_number, shift_timestamp
from feedlens.operators.joins import prepare_lookup
from feedlens.operators.ordered import least, top_k, total
from feedlens.operators.skew import Accumulate, apply_ordered_analysis


def daily_top_posts(feed: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's ``k`` most viewed posts, with their likes, distinct viewers and CTR.

    Ranking needs only view and like counts. Distinct viewers are counted for the top posts only,
    which avoids shuffling every (post, user) pair.
    """
    events = feed.filter("post_id IS NOT NULL").withColumn("day", day_number())
    counts = events.groupBy("day", "post_id").agg(*action_counts()).filter("views > 0")
    top_posts = top_k(counts, ["day"], [F.desc("views"), F.desc("likes"), "post_id"], k)
    return (
        events.filter(is_view())
        .join(prepare_lookup(top_posts), ["day", "post_id"])
        .groupBy(
            F.date_from_unix_date("day").alias("date"),
            "rank",
            "post_id",
            "views",
            "likes",
        )
        .agg(F.count_distinct("user_id").alias("viewers"))
        .withColumn("ctr", ctr())
    )


def _aggregate_lifetimes(rows: DataFrame, accumulate: Accumulate) -> DataFrame:
    running_totals = accumulate(
        rows.selectExpr(
            "*", "if(viewed, copies, 0) AS views", "if(liked, copies, 0) AS likes"
        ),
        keys=["post_id"],
        order=["time", "user_id"],
        earlier={"views_before": total("views")},
        overall={"all_views": total("views"), "first_seen": least("time")},
    )
    reached_median_view = F.expr(
        "views > 0 AND 2 * (views_before + views) >= all_views"
    )
    per_user = running_totals.groupBy("post_id", "first_seen", "user_id").agg(
        F.max("time").alias("last_seen"),
        *totals("views", "likes"),
        sum_if(F.col("time") < shift_timestamp("first_seen", DAY), "views").alias(
            "first_day_views"
        ),
        F.min(F.when(reached_median_view, F.col("time"))).alias("half_views_at"),
    )
    return per_user.groupBy("post_id", "first_seen").agg(
        F.max("last_seen").alias("last_seen"),
        *totals("views", "likes"),
        F.count_if(F.col("views") > 0).alias("viewers"),
        F.count_if(F.col("likes") > 0).alias("likers"),
        pooled_ctr().alias("ctr"),
        *totals("first_day_views"),
        F.min("half_views_at").alias("half_views_at"),
    )


def post_lifetimes(feed: DataFrame) -> DataFrame:
    """Compute each post's time range, counts, reach, CTR, first-day views and median view time."""
    events = feed.filter("post_id IS NOT NULL").select(
        "post_id",
        "time",
        "user_id",
        is_view().alias("viewed"),
        is_like().alias("liked"),
    )
    return apply_ordered_analysis(events, ["post_id"], _aggregate_lifetimes)
