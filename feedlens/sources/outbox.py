"""Outbox table for reports and alerts awaiting delivery.

Each entry stores its message and chart points in a single row, so it is written atomically and a
sender does not need to read any other table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.periods import utc_date
from feedlens.sources.warehouse import Table, Warehouse

_SCHEMA = """
    recipient string, subject string, ts timestamp, message string,
    chart array<struct<metric string, ts timestamp, value double, low double, up double>>,
    kind string, period date
"""
_KEY_COLUMNS = ["recipient", "subject", "ts"]


def get_outbox_table(warehouse: Warehouse) -> Table:
    """Return the outbox table, partitioned by entry kind and reporting date."""
    return warehouse.table("outbox", _SCHEMA, partition_by=["kind", "period"])


def collect_chart_points(banded: bool = False) -> Column:
    """Collect a chart's ``metric, ts, value`` points (only a few hundred) into a sorted array."""
    bounds = (
        ["low", "up"]
        if banded
        else [F.lit(None).cast("double").alias(name) for name in ("low", "up")]
    )
    point = F.struct(
        "metric", "ts", F.col("value").cast("double").alias("value"), *bounds
    )
    return F.sort_array(F.collect_list(point)).alias("chart")


def _with_outbox_columns(entries: DataFrame, kind: str, recipient: str) -> DataFrame:
    return entries.withColumns(
        {"recipient": F.lit(recipient), "kind": F.lit(kind), "period": utc_date("ts")}
    )


def publish(
    warehouse: Warehouse, kind: str, recipient: str, entries: DataFrame
) -> None:
    """Upsert ``subject, ts, message, chart`` rows into the outbox."""
    get_outbox_table(warehouse).upsert(
        _with_outbox_columns(entries, kind, recipient), _KEY_COLUMNS
    )


def delete_entries(
    warehouse: Warehouse, kind: str, recipient: str, entries: DataFrame
) -> None:
    """Delete the recipient's outbox entries that match on ``subject, ts``."""
    get_outbox_table(warehouse).delete(
        _with_outbox_columns(entries, kind, recipient), _KEY_COLUMNS
    )
