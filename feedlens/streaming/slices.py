"""Incremental updates to the slice table from the feed and message streams.

Each batch updates three state tables and reads only its own keys from them: sender-receiver links,
which identify new contacts; per-user counters, which attribute received messages to the user's
profiles; and per-profile totals, which are aggregated into slices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.labels import PROFILE_COLUMNS
from feedlens.functions.metrics import totals
from feedlens.operators.events import feed_events
from feedlens.operators.series import explode_literals
from feedlens.plans.loading import activity
from feedlens.plans.loading.activity import ACTIVITY_COUNTERS, LINK_KEYS
from feedlens.plans.loading.slices import aggregate_by_slice, get_or_create_slice_table
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Warehouse
from feedlens.streaming.state import CounterStore

_PROFILE_SCHEMA = "gender string, age int, os string"
_SENT_COLUMNS = ["messages_sent", "users_sent"]
_RECEIVED_COLUMNS = ["messages_received", "users_received"]


def select_slice_inputs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the slice columns of both logs. Feed rows use a dummy ID to aggregate to fewer rows."""
    dummy_id = F.lit(0).cast("long")
    actions = activity.with_date_and_gender_label(feed_events(feed)).withColumns(
        {"user_id": dummy_id, "receiver_id": dummy_id}
    )
    links = activity.message_links(messages).withColumns(
        {"views": F.lit(0), "likes": F.lit(0)}
    )
    return links.unionByName(actions.select(*links.columns))


def _compute_user_increments(links: DataFrame, existing_links: DataFrame) -> DataFrame:
    """Compute increments from ``links`` per sender profile and per receiver (with no profile)."""
    flagged_links = links.withColumn("is_new", F.lit(True)).unionByName(
        existing_links.withColumns({"messages": F.lit(0), "is_new": F.lit(False)})
    )
    aggregations = *totals("messages"), F.bool_and("is_new").alias("is_new")
    sent = (
        flagged_links.groupBy(*LINK_KEYS)
        .agg(*aggregations)
        .selectExpr(
            "date",
            "user_id",
            *PROFILE_COLUMNS,
            "messages AS messages_sent",
            "int(is_new AND receiver_id IS NOT NULL) AS users_sent",
        )
    )
    pairs = flagged_links.filter("receiver_id IS NOT NULL").groupBy(
        "date", "user_id", "receiver_id"
    )
    received = pairs.agg(*aggregations).selectExpr(
        "date",
        "receiver_id AS user_id",
        "messages AS messages_received",
        "int(is_new) AS users_received",
    )
    return sent.unionByName(received, allowMissingColumns=True).fillna(
        0, _SENT_COLUMNS + _RECEIVED_COLUMNS
    )


def _compute_received_deltas(
    increments: DataFrame, previous_counts: DataFrame
) -> DataFrame:
    """Join received counts to sender profiles, returning current and negated previous totals."""
    signed_totals = (
        increments.withColumn("sign", F.lit(1))
        .unionByName(previous_counts.withColumn("sign", explode_literals([1, -1])))
        .groupBy("date", "user_id", *PROFILE_COLUMNS, "sign")
        .agg(
            *(
                F.sum(F.col(name) * F.col("sign")).alias(name)
                for name in _SENT_COLUMNS + _RECEIVED_COLUMNS
            )
        )
    )
    join_keys = ["date", "user_id", "sign"]
    received = signed_totals.filter("messages_sent = 0").select(
        *join_keys, *_RECEIVED_COLUMNS
    )
    return (
        signed_totals.filter("messages_sent != 0")
        .drop(*_RECEIVED_COLUMNS)
        .join(received, join_keys, "left")
    )


def _compute_message_deltas(
    warehouse: Warehouse, name: str, links: DataFrame, batch_id: int
) -> DataFrame:
    """Apply ``links`` to the state and return signed deltas for each profile's message counters."""
    user_key_schema = f"user_id bigint, {_PROFILE_SCHEMA}"
    link_key_schema = f"{user_key_schema}, receiver_id bigint"
    link_state = CounterStore(
        warehouse, f"{name}_links", link_key_schema, ["messages"], batch_id
    )
    user_state = CounterStore(
        warehouse,
        f"{name}_users",
        user_key_schema,
        _SENT_COLUMNS + _RECEIVED_COLUMNS,
        batch_id,
    )
    existing_links = link_state.matching(links.select("date", "user_id", "receiver_id"))
    increments = materialize(
        user_state.summed(_compute_user_increments(links, existing_links))
    )
    previous_counts = user_state.matching(increments.select("date", "user_id"))
    link_state.add(links)
    user_state.add(increments)
    return _compute_received_deltas(increments, previous_counts)


def update_slices(
    warehouse: Warehouse, name: str, batch: DataFrame, batch_id: int
) -> None:
    """Recompute and overwrite the slices for dates affected by a ``select_slice_inputs`` batch."""
    batch_totals = materialize(
        batch.groupBy(*LINK_KEYS).agg(*totals("views", "likes", "messages"))
    )
    links = batch_totals.filter("messages > 0").select(*LINK_KEYS, "messages")
    message_deltas = _compute_message_deltas(warehouse, name, links, batch_id)
    deltas = activity.sum_counters(
        batch_totals, message_deltas, ["date", *PROFILE_COLUMNS]
    )
    # Count batches so that a profile is retained even when all its activity counters are zero.
    deltas = materialize(deltas.withColumn("batches", F.lit(1)))
    profile_state = CounterStore(
        warehouse,
        f"{name}_profiles",
        _PROFILE_SCHEMA,
        [*ACTIVITY_COUNTERS, "batches"],
        batch_id,
    )
    daily_counts = deltas.unionByName(profile_state.matching(deltas.select("date")))
    get_or_create_slice_table(warehouse, name).replace(aggregate_by_slice(daily_counts))
    profile_state.add(deltas)
