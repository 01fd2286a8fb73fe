"""Detection of users who use the feed and send a message on the same day."""

from pyspark.sql import DataFrame

from feedlens.functions.periods import utc_date
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Table, Warehouse
from feedlens.streaming.state import CounterStore

_COUNT_COLUMNS = ["feed_rows", "messages"]


def select_service_usage(events: DataFrame) -> DataFrame:
    """Select only the date, user and per-service counts, as a sink cannot prune columns."""
    return events.select(utc_date().alias("date"), "user_id", *_COUNT_COLUMNS)


def get_cross_user_table(warehouse: Warehouse, name: str) -> Table:
    """Return the date-partitioned table of user-days with activity in both services."""
    return warehouse.table(name, "user_id bigint, date date", ["date"], large=True)


def update_cross_users(
    warehouse: Warehouse, name: str, batch: DataFrame, batch_id: int
) -> None:
    """Insert user-days that qualify after a ``select_service_usage`` batch, in any event order."""
    state = CounterStore(
        warehouse, f"{name}_use", "user_id bigint", _COUNT_COLUMNS, batch_id
    )
    increments = materialize(state.summed(batch))
    running_totals = state.summed(
        increments, state.matching(increments.select("date", "user_id"))
    )
    cross_users = materialize(running_totals.filter("feed_rows > 0 AND messages > 0"))
    get_cross_user_table(warehouse, name).insert_missing(cross_users, ["user_id"])
    state.add(increments)
