"""Per-user state, updated incrementally from daily arrivals to avoid rescanning the logs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import totals
from feedlens.functions.periods import DAY, day_number, utc_date
from feedlens.sources.ledger import Arrival, ArrivalLedger, filter_loaded_since
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Warehouse

_COUNTERS = ("views", "likes", "messages")

# ``days`` is a bitmap of active days, 64 per map entry. The ``last_*`` counters are the last batch's deltas.
_SCHEMA = """
    user_id bigint, first_seen timestamp, last_seen timestamp, days map<int, bigint>,
    views bigint, likes bigint, messages bigint,
    last_views bigint, last_likes bigint, last_messages bigint,
    latest_os struct<time timestamp, os string>, copy int
"""


def _aggregate_batch_state(events: DataFrame) -> DataFrame:
    """Aggregate each user's state and row count (``rows``) independently for each ``batch``."""
    per_bitmap_word = (
        events.withColumn("day", day_number())
        .groupBy("batch", "user_id", F.shiftright("day", 6).alias("word"), "os")
        .agg(
            F.min("time").alias("first_seen"),
            F.max("time").alias("time"),
            F.expr("bit_or(shiftleft(1L, day & 63)) AS bits"),
            F.count("*").alias("rows"),
            *totals(*_COUNTERS),
        )
    )
    merge_bitmaps = "(days, more) -> map_zip_with(days, more, (word, a, b) -> nvl(a, 0L) | nvl(b, 0L))"
    empty_bitmap = "cast(map() AS map<int, bigint>)"
    return per_bitmap_word.groupBy("batch", "user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.expr(
            f"aggregate(collect_list(map(word, bits)), {empty_bitmap}, {merge_bitmaps}) AS days"
        ),
        *totals("rows", *_COUNTERS),
        F.expr("max(struct(time, os)) FILTER (WHERE os IS NOT NULL) AS latest_os"),
    )


def merge_batch(state: DataFrame, batch: DataFrame, replaces_last: bool) -> DataFrame:
    """Upsert a batch by user. The merge is order-independent, so rows can arrive arbitrarily late.

    Only the counters are not idempotent. When the batch is a more complete version of the last one
    (``replaces_last``), the last batch's deltas are subtracted first to avoid double counting.
    """
    bitmap_union = (
        "map_zip_with(old.days, new.days, (word, a, b) -> nvl(a, 0L) | nvl(b, 0L))"
    )
    base_counts = (
        f"old.{name} - {int(replaces_last)} * old.last_{name}" for name in _COUNTERS
    )
    return (
        state.alias("old")
        .join(batch.alias("new"), "user_id", "full")
        .selectExpr(
            "user_id",
            "least(old.first_seen, new.first_seen) AS first_seen",
            "greatest(old.last_seen, new.last_seen) AS last_seen",
            f"coalesce({bitmap_union}, old.days, new.days) AS days",
            *(
                f"nvl({base}, 0) + nvl(new.{name}, 0) AS {name}"
                for base, name in zip(base_counts, _COUNTERS)
            ),
            *(f"nvl(new.{name}, 0) AS last_{name}" for name in _COUNTERS),
            "greatest(old.latest_os, new.latest_os) AS latest_os",
        )
    )


def _bucket_count(warehouse: Warehouse, name: str) -> int:
    """Return the bucket count fixed at creation: shuffle partitions if set, else default parallelism."""
    spark = warehouse.spark
    layout = warehouse.table(f"{name}_layout", "buckets int")
    if layout.is_new():
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
        num_buckets = F.lit(
            int(shuffle_partitions or spark.sparkContext.defaultParallelism)
        )
        layout.append(spark.range(1).select(num_buckets.alias("buckets")))
    return layout.read().first().buckets


class UserState:
    """The user table and the ledger of the batches applied to it.

    Counters must not be applied twice, and Parquet has no transactions, so the table is
    double-buffered: a batch is merged with the active copy and written to the inactive one, and its
    ledger entry commits the swap. A run that fails before that entry has no effect on readers.

    The table is bucketed by user, so a merge shuffles only the batch.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._buckets = _bucket_count(warehouse, name)
        self._table = warehouse.table(
            name, _SCHEMA, ["copy"], buckets=("user_id", self._buckets)
        )
        self._ledger = ArrivalLedger(warehouse, name)

    def apply_arrivals(self, events: DataFrame, daily_from: date) -> None:
        """Reapply the last batch if it has new rows, then merge all new batches.

        Rows loaded before ``daily_from`` form one batch; later rows are batched by load date.
        All batches are aggregated in a single scan.
        """
        applied = self._ledger.entries()
        applied_days = sorted({arrival.day for arrival in applied})
        loaded_on = utc_date("loaded_at")
        batch_day = F.greatest(loaded_on, F.lit(daily_from - DAY))
        if applied_days:
            batch_day = F.when(
                loaded_on <= applied_days[-1], applied_days[-1]
            ).otherwise(batch_day)
        if len(applied_days) > 1:
            events = filter_loaded_since(events, applied_days[-2] + DAY)
        batch_states = materialize(
            _aggregate_batch_state(events.withColumn("batch", batch_day))
        )
        for day, row_count in sorted(
            batch_states.groupBy("batch").sum("rows").collect()
        ):
            if (arrival := Arrival(day, day, row_count)) not in applied:
                updates = batch_states.filter(F.col("batch") == day).repartition(
                    self._buckets, "user_id"
                )
                merged = merge_batch(
                    self._copy(len(applied)), updates, replaces_last=day in applied_days
                )
                self._table.replace(
                    merged.withColumn("copy", F.lit((len(applied) + 1) % 2))
                )
                self._ledger.record([arrival])
                applied.add(arrival)

    def read(self) -> DataFrame:
        """Return each user's first and last activity, active days, counters and latest known OS."""
        return self._copy(len(self._ledger.entries())).selectExpr(
            "user_id",
            "first_seen",
            "last_seen",
            "aggregate(map_values(days), 0L, (n, bits) -> n + bit_count(bits)) AS active_days",
            "views",
            "likes",
            "messages AS messages_sent",
            "latest_os.os AS last_os",
        )

    def _copy(self, batches_applied: int) -> DataFrame:
        return self._table.read().filter(F.col("copy") == batches_applied % 2)
