"""Find the profile attributes, users and posts that contribute most to sharp changes in views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.labels import gender_label, string_or_unknown
from feedlens.functions.metrics import is_view
from feedlens.functions.periods import BUCKET, slot_number, start_of_slot
from feedlens.operators.joins import prepare_lookup
from feedlens.operators.series import fill_gaps

DIMENSIONS = ("gender", "os", "age", "user_id", "post_id")

_CHANGE_COLUMNS = ["moved", "total_change"]


def _find_sharp_changes(views: DataFrame, min_percent: int) -> DataFrame:
    """Pair each sharply changed bucket (``moved``) with itself and with the previous ``bucket``."""
    series = fill_gaps(
        views.groupBy("bucket").agg(F.count("*").alias("views")), "bucket"
    )
    return (
        series.withColumn("earlier", F.lag("views").over(Window.orderBy("bucket")))
        .selectExpr("bucket AS moved", "views - earlier AS total_change", "earlier")
        .filter(100 * F.abs("total_change") > min_percent * F.col("earlier"))
        .selectExpr(*_CHANGE_COLUMNS, "explode(array(moved - 1, moved)) AS bucket")
    )


def find_top_movers(feed: DataFrame, min_percent: int = 30) -> DataFrame:
    """For each sharp change and dimension, find the value whose views changed most in that direction.

    Sharp changes are detected on totals first, so only those buckets are aggregated by dimension.
    """
    views = feed.filter(is_view()).withColumns(
        {
            "bucket": slot_number("time", BUCKET),
            "gender": gender_label(),
            "os": string_or_unknown("os"),
        }
    )
    is_grouped = {name: F.grouping(name) == 0 for name in DIMENSIONS}
    dimension = F.coalesce(*(F.when(cond, name) for name, cond in is_grouped.items()))
    value = F.coalesce(
        *(F.when(cond, string_or_unknown(name)) for name, cond in is_grouped.items())
    )
    return (
        views.join(prepare_lookup(_find_sharp_changes(views, min_percent)), "bucket")
        .groupingSets(
            [[*_CHANGE_COLUMNS, name] for name in DIMENSIONS],
            *_CHANGE_COLUMNS,
            *DIMENSIONS
        )
        .agg(
            dimension.alias("dimension"),
            value.alias("value"),
            F.expr("sum(if(bucket = moved, 1, -1)) AS change"),
        )
        .groupBy(*_CHANGE_COLUMNS, "dimension")
        .agg(
            F.expr(
                "min(struct(if(total_change > 0, -change, change), value, change)) AS top"
            )
        )
        .select(
            start_of_slot(F.col("moved")).alias("ts"),
            "dimension",
            F.col("top.value").alias("driver"),
            F.col("top.change").alias("driver_change"),
            "total_change",
        )
    )
