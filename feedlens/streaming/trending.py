"""Rank posts by distinct viewers over one-hour sliding windows.

An exact distinct count would need four entries in Spark's state store for nearly every view.
Instead, views are pre-aggregated once by bucket, post and user, and each window is ranked from
those aggregates when it closes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.metrics import is_view, totals
from feedlens.functions.periods import (
    BUCKET,
    HOUR,
    is_late,
    slot_number,
    start_of_slot,
    utc_date,
)
from feedlens.operators.ordered import top_k
from feedlens.operators.series import explode_literals
from feedlens.operators.sizing import repartition_by_size
from feedlens.operators.skew import transform_by_group_size
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Table, Warehouse
from feedlens.streaming.state import CounterStore
from feedlens.streaming.windows import DueWindows, find_due_windows

_BUCKETS_PER_WINDOW = HOUR // BUCKET


def filter_valid_views(feed_df: DataFrame) -> DataFrame:
    """Return view events that have a non-null ``post_id`` and did not arrive late."""
    return feed_df.filter(is_view() & F.col("post_id").isNotNull() & ~is_late()).select(
        utc_date().alias("date"),
        slot_number("time", BUCKET).alias("bucket"),
        "post_id",
        "user_id",
        F.lit(1).alias("views"),
    )


def get_ranking_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table of rankings for closed windows, partitioned by date."""
    columns = (
        "window_end timestamp, rank int, post_id bigint, viewers bigint, views bigint"
    )
    return warehouse.table(name, f"{columns}, date date", ["date"])


def _aggregate_window_counts(partials_df: DataFrame, is_due: Column) -> DataFrame:
    """Count viewers and views per due window and post, deduplicating viewers by first bucket."""
    previous_bucket = F.lag("bucket").over(
        Window.partitionBy("post_id", "user_id").orderBy("bucket")
    )
    is_first_in_window = F.col("previous").isNull() | (
        F.col("previous") < F.col("end") - _BUCKETS_PER_WINDOW
    )
    return (
        partials_df.withColumn("previous", previous_bucket)
        .withColumn("ahead", explode_literals(range(1, _BUCKETS_PER_WINDOW + 1)))
        .withColumn("end", F.col("bucket") + F.col("ahead"))
        .filter(is_due)
        .groupBy(start_of_slot(F.col("end")).alias("window_end"), "post_id")
        .agg(F.count_if(is_first_in_window).alias("viewers"), *totals("views"))
    )


def _rank_top_posts(due_windows: DueWindows, k: int) -> DataFrame:
    """Return the top ``k`` posts in each due window.

    A non-skewed post is aggregated within a single task, which emits only its local top ``k`` per
    window. The viewers of a skewed post are repartitioned across many tasks.
    """
    counts_df = transform_by_group_size(
        due_windows.partials,
        ["post_id"],
        ordinary=lambda df: _aggregate_window_counts(df, due_windows.is_due),
        heavy=lambda df: _aggregate_window_counts(
            repartition_by_size(df, ["post_id", "user_id"]), due_windows.is_due
        ),
    )
    ranked_df = top_k(
        counts_df, ["window_end"], [F.desc("viewers"), F.desc("views"), "post_id"], k
    )
    return ranked_df.withColumn("date", utc_date("window_end"))


def update_rankings(
    warehouse: Warehouse, name: str, k: int, batch: DataFrame, batch_id: int
) -> None:
    """Upsert rankings for the windows that a batch of ``filter_valid_views`` closes or reopens."""
    key_ddl = "bucket bigint, post_id bigint, user_id bigint"
    state = CounterStore(warehouse, f"{name}_views", key_ddl, ["views"], batch_id)
    updates_df = materialize(
        state.summed(repartition_by_size(batch, ["bucket", "post_id", "user_id"]))
    )
    ranked_df = _rank_top_posts(
        find_due_windows(state, updates_df, _BUCKETS_PER_WINDOW), k
    )
    get_ranking_table(warehouse, name).upsert(ranked_df, ["window_end", "rank"])
    state.add(updates_df)
