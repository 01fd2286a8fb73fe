"""Morning reports: a digest of yesterday's metrics and a time series of the last seven days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import ctr, round_half_even, totals
from feedlens.functions.periods import DAY, WEEK, day_number, start_of_day
from feedlens.operators.events import COUNTERS, app_events, feed_events
from feedlens.operators.joins import prepare_lookup
from feedlens.operators.ranges import filter_previous_days
from feedlens.operators.runs import get_latest_daily_runs
from feedlens.operators.series import unpivot_metrics, day_grid
from feedlens.plans.reporting.kpis import (
    compute_daily_kpis,
    compute_daily_kpis_and_posts,
)
from feedlens.sources import outbox
from feedlens.sources.warehouse import Warehouse

FEED_REPORT = "feed_report"
APP_REPORT = "app_report"

_CAPTIONS = {
    "dau": "Active users",
    "dau_feed": "Feed users",
    "ios": "Feed users on iOS",
    "android": "Feed users on Android",
    "views": "Views",
    "likes": "Likes",
    "ctr": "CTR",
    "posts": "Active posts",
    "dau_msg": "Messenger users",
    "msg_cnt": "Messages sent",
    "user_cnt": "Users of both services",
}

_FEED_METRICS = ("dau", "views", "likes", "ctr")
_APP_METRICS = (
    *("dau_feed", "likes", "views", "ctr", "ios", "android", "posts"),
    *("dau_msg", "msg_cnt", "msg_ios", "msg_android", "user_cnt"),
)


def _format_digest(title: str, date_column: str, metrics: Sequence[str]) -> Column:
    """Format the digest as a title followed by one line for each metric that has a caption."""
    rounded_ctr = F.format_string("%.4f", round_half_even(ctr(), 4))
    ctr_text = F.when(F.col("views") > 0, rounded_ctr).otherwise("undefined")
    digest_metrics = [metric for metric in metrics if metric in _CAPTIONS]
    template = "\n".join(
        [f"{title} for %s", *(f"{_CAPTIONS[metric]}: %s" for metric in digest_metrics)]
    )
    values = (ctr_text if metric == "ctr" else metric for metric in digest_metrics)
    return F.format_string(template, F.col(date_column).cast("string"), *values)


def _build_report(
    daily: DataFrame, run_day: date, title: str, metrics: Sequence[str]
) -> DataFrame:
    date_spine = day_grid(daily.sparkSession, run_day - WEEK, run_day)
    message = F.when(
        F.col("date") == run_day - DAY, _format_digest(title, "date", metrics)
    )
    return (
        date_spine.join(daily, "date", "left")
        .fillna(0)
        .withColumn("ctr", ctr())
        .select("date", *metrics, message.alias("message"))
    )


def feed_report(feed: DataFrame, run_day: date) -> DataFrame:
    """Return feed metrics for the seven days before ``run_day``, with a digest on the last day."""
    daily = compute_daily_kpis(feed_events(filter_previous_days(feed, run_day, 7)))
    report = _build_report(
        daily.withColumnRenamed("dau_feed", "dau"), run_day, "Feed", _FEED_METRICS
    )
    return report.withColumn("ctr", round_half_even(F.col("ctr"), 4))


def app_report(feed: DataFrame, messages: DataFrame, run_day: date) -> DataFrame:
    """Return app metrics for the seven days before ``run_day``, with a digest on the last day."""
    feed, messages = (filter_previous_days(log, run_day, 7) for log in (feed, messages))
    daily = compute_daily_kpis_and_posts(app_events(feed, messages))
    return _build_report(daily, run_day, "App", _APP_METRICS)


def publish_report(
    report: DataFrame, kind: str, recipient: str, warehouse: Warehouse
) -> None:
    """Upsert a report's digest and time series as a single outbox entry for the report date."""
    metrics = [column for column in report.columns if column not in ("date", "message")]
    points = unpivot_metrics(
        report.withColumn("ts", start_of_day("date")), ["ts", "message"], metrics
    )
    entry = points.agg(
        F.lit("digest").alias("subject"),
        F.max("ts").alias("ts"),
        F.max("message").alias("message"),
        outbox.collect_chart_points(),
    )
    outbox.publish(warehouse, kind, recipient, entry)


def reconstruct_sent_reports(events: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Reconstruct each scheduled report's metrics as of its latest attempt.

    Only rows loaded by the time the attempt started are included, so late-arriving data can make
    the current metrics for the same day higher than these.
    """
    runs = get_latest_daily_runs(job_runs, [FEED_REPORT, APP_REPORT])
    run_metrics = (
        events.withColumn("day", day_number())
        .join(prepare_lookup(runs), "day")
        .filter(F.col("loaded_at") <= F.col("started_at"))
        .groupBy("run_id", "user_id")
        .agg(*totals(*COUNTERS))
        .groupBy("run_id")
        .agg(
            F.expr("count_if(feed_rows > 0) AS dau"),
            *totals("views", "likes", "messages"),
        )
    )
    is_app = F.col("job") == APP_REPORT
    metrics = ["dau", "views", "likes"]
    message = F.when(
        is_app, _format_digest("App", "date", [*metrics, "msg_cnt"])
    ).otherwise(_format_digest("Feed", "date", metrics))
    return (
        runs.join(run_metrics, "run_id", "left")
        .fillna(0)
        .withColumn("msg_cnt", F.when(is_app, F.col("messages")))
        .withColumns({"message": message, "report_date": F.col("date")})
        .select(
            "job", "report_date", "attempts", "run_id", *metrics, "msg_cnt", "message"
        )
    )
