"""Daily KPIs with exact user counts.

Distinct users are counted in two stages: aggregate to one row per user and day, then count those
rows. Both stages use map-side partial aggregation, so high-volume users and days do not cause skew,
and several distinct counts cost no more than one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.metrics import ANDROID, IOS, ctr, totals
from feedlens.functions.periods import utc_date
from feedlens.operators.events import feed_events
from feedlens.operators.series import unpivot_metrics, fill_gaps

# A user belongs to an audience if any of their events matches its condition.
_AUDIENCE_CONDITIONS = {
    "dau_feed": "feed_rows > 0",
    "ios": f"feed_rows > 0 AND os = '{IOS}'",
    "android": f"feed_rows > 0 AND os = '{ANDROID}'",
    "dau_msg": "messages > 0",
    "msg_ios": f"messages > 0 AND os = '{IOS}'",
    "msg_android": f"messages > 0 AND os = '{ANDROID}'",
}

HEADLINE_KPIS = ("dau_feed", "dau_msg", "views", "likes", "msg_cnt")


def _build_user_aggregates() -> list[Column]:
    audience_flags = (
        F.expr(f"bool_or({condition}) AS {name}")
        for name, condition in _AUDIENCE_CONDITIONS.items()
    )
    return [*totals("views", "likes", "messages"), *audience_flags]


def _build_daily_aggregates() -> list[Column]:
    return [
        *(F.count_if(name).alias(name) for name in _AUDIENCE_CONDITIONS),
        *totals("views", "likes"),
        F.sum("messages").alias("msg_cnt"),
        F.expr("count_if(dau_feed AND dau_msg) AS user_cnt"),
    ]


def compute_daily_kpis(events: DataFrame) -> DataFrame:
    """Compute audience sizes, ``views``, ``likes``, ``msg_cnt`` and ``user_cnt`` per ``date``.

    ``user_cnt`` counts users of both services. A user active on iOS and Android counts toward both.
    """
    per_user = events.groupBy(utc_date().alias("date"), "user_id").agg(
        *_build_user_aggregates()
    )
    return per_user.groupBy("date").agg(*_build_daily_aggregates())


def compute_daily_kpis_and_posts(events: DataFrame) -> DataFrame:
    """Return the ``compute_daily_kpis`` metrics and the active ``posts`` count in a single scan."""
    user_metrics = F.when(
        F.grouping("user_id") == 0, F.struct(*_build_user_aggregates())
    )
    return (
        events.withColumn("date", utc_date())
        .groupingSets(
            [["date", "user_id"], ["date", "post_id"]], "date", "user_id", "post_id"
        )
        .agg(user_metrics.alias("user"))
        .select("date", "post_id", "user.*")
        .groupBy("date")
        .agg(*_build_daily_aggregates(), F.count("post_id").alias("posts"))
    )


def compute_feed_kpis(feed: DataFrame) -> DataFrame:
    """Compute ``dau_feed, likes, views, ctr, ios, android, posts`` for each ``date`` with data."""
    return compute_daily_kpis_and_posts(feed_events(feed)).select(
        "date",
        "dau_feed",
        "likes",
        "views",
        ctr().alias("ctr"),
        "ios",
        "android",
        "posts",
    )


def build_kpi_series(events: DataFrame) -> DataFrame:
    """Return the headline KPIs as ``date, metric, value`` rows, filling gaps in the date range."""
    daily = fill_gaps(compute_daily_kpis(events).select("date", *HEADLINE_KPIS), "date")
    return unpivot_metrics(daily, ["date"], HEADLINE_KPIS)


def with_prior_periods(series: DataFrame) -> DataFrame:
    """Add day-over-day and week-over-week changes and a 7-day range to gap-free daily series."""
    metric_window = Window.partitionBy("metric").orderBy("date")
    day_ago, week_ago = (
        F.lag("value", offset).over(metric_window) for offset in (1, 7)
    )
    return series.select(
        "metric",
        "date",
        "value",
        F.try_divide(F.col("value") - day_ago, day_ago).alias("day_change"),
        F.try_divide(F.col("value") - week_ago, week_ago).alias("week_change"),
        F.min("value").over(metric_window.rowsBetween(-6, 0)).alias("week_min"),
        F.max("value").over(metric_window.rowsBetween(-6, 0)).alias("week_max"),
    )
