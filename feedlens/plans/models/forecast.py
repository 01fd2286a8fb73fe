"""Forecast one week of 15-minute counts.

Each count is modelled as the recent level times day-of-week and time-of-day seasonal factors. The
components are based on medians and exclude outage days, so that past incidents and spikes do not
distort the forecast. The prediction interval comes from the same model's residuals on earlier
weeks.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import totals
from feedlens.functions.periods import (
    BUCKET,
    DAY,
    WEEK,
    bucket_sequence,
    shift_timestamp,
    slot_number,
    start_of_bucket,
    utc_date,
)
from feedlens.operators.events import app_events
from feedlens.operators.ranges import between
from feedlens.operators.series import bucket_grid, unpivot_metrics
from feedlens.plans.monitoring.buckets import COUNTED_METRICS
from feedlens.sources.shared import materialize

# Each expression may reference earlier ones. Week 0 is the forecast week, and its counts are never
# used for fitting.
_MODEL_EXPRESSIONS = {
    "day_mean": "avg(if(week < 0, value, NULL)) OVER (PARTITION BY metric, day)",
    "usual_day": "median(nullif(day_mean, 0)) OVER (PARTITION BY metric)",
    "day_level": "if(day_mean > usual_day / 2, day_mean, NULL)",
    "middle_day": "median(day_level) OVER (PARTITION BY metric, week)",
    "weekday_factor": "median(day_level / middle_day) OVER (PARTITION BY metric, pmod(day, 7))",
    "week_level": "median(day_level / weekday_factor) OVER (PARTITION BY metric, week)",
    "slot_factor": "median(value / day_level) OVER (PARTITION BY metric, slot)",
    "time_factor": """avg(slot_factor) OVER (
        PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
    )""",
    "recent_level": """avg(week_level) OVER (
        PARTITION BY metric ORDER BY week RANGE BETWEEN 2 PRECEDING AND 1 PRECEDING
    )""",
    "fit": "zeroifnull(coalesce(recent_level, usual_day) * nvl(weekday_factor, 1) * time_factor)",
    "errors": """percentile(
        if(day_level IS NULL, NULL, (value - fit) / sqrt(fit + 1)), array(0.05, 0.5, 0.95)
    ) OVER (PARTITION BY metric)""",
    "week_earlier": f"lag(value, {WEEK // BUCKET}) OVER (PARTITION BY metric ORDER BY ts)",
}


def forecast_week(feed: DataFrame, messages: DataFrame, week_start: date) -> DataFrame:
    """Return ``forecast``, its 90% interval ``low, up`` and ``actual`` per metric and time bucket.

    ``week_earlier`` is the seasonal naive baseline: the count seven days before. The model is
    fitted on all history before ``week_start``.
    """
    start, end = week_start - WEEK, week_start + WEEK
    events = app_events(between(feed, end=end), between(messages, end=end))
    by_bucket = events.groupBy(start_of_bucket().alias("ts"))
    counts = materialize(by_bucket.agg(*totals(*COUNTED_METRICS)))
    # A day without any rows is an outage, which the model would ignore, so the grid can skip it.
    days = counts.select(start_of_bucket("ts", DAY).alias("day")).distinct()
    history = days.select(
        F.explode(bucket_sequence("day", shift_timestamp("day", DAY - BUCKET)))
    )
    buckets = bucket_grid(feed.sparkSession, start, end).union(history).distinct()
    grid = buckets.join(counts, "ts", "left").fillna(0)
    day = F.datediff(utc_date("ts"), F.lit(week_start))
    series = (
        unpivot_metrics(grid, ["ts"], COUNTED_METRICS)
        .repartition("metric")
        .withColumns(
            {
                "day": day,
                "week": F.floor(day / 7),
                "slot": slot_number("ts", BUCKET) % (DAY // BUCKET),
            }
        )
    )
    for name, expr in _MODEL_EXPRESSIONS.items():
        series = series.withColumn(name, F.expr(expr))
    lower, median, upper = (
        f"greatest(0, fit + get(errors, {i}) * sqrt(fit + 1))" for i in range(3)
    )
    return series.filter("week = 0").selectExpr(
        "metric",
        "ts",
        "value AS actual",
        f"{median} AS forecast",
        f"{lower} AS low",
        f"{upper} AS up",
        "week_earlier",
    )


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Compute the forecast and baseline mean absolute errors and interval coverage per metric."""
    return forecasts.groupBy("metric").agg(
        F.expr("avg(actual) AS mean_actual"),
        F.expr("avg(abs(actual - forecast)) AS error"),
        F.expr("avg(abs(actual - week_earlier)) AS baseline_error"),
        F.expr("avg(int(actual BETWEEN low AND up)) AS coverage"),
    )
