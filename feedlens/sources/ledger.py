"""A persistent ledger that tracks which log rows a resumable job has processed."""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.periods import as_utc, utc_date
from feedlens.sources.warehouse import Warehouse


class Arrival(NamedTuple):
    """The number of ``rows`` with event date ``day`` and load date ``loaded_on``.

    The count can grow until the load date ends, in which case it no longer matches the ledger.
    """

    day: date
    loaded_on: date
    rows: int


def filter_loaded_since(log: DataFrame, start_date: date) -> DataFrame:
    """Filter to rows loaded on or after ``start_date``; Parquet statistics skip older files."""
    return log.filter(F.col("loaded_at") >= as_utc(start_date))


def count_arrivals(events: DataFrame) -> set[Arrival]:
    """Count rows by event and load date. Result size scales with the date range, not volume."""
    counts = events.groupBy(utc_date(), utc_date("loaded_at")).count()
    return set(map(Arrival._make, counts.collect()))


class ArrivalLedger:
    """Append-only ledger of the arrivals processed for ``name``."""

    def __init__(self, warehouse: Warehouse, name: str):
        schema = "day date, loaded_on date, rows bigint, recorded_at timestamp"
        self._table = warehouse.table(f"{name}_arrivals", schema)

    def entries(self) -> set[Arrival]:
        """Return all recorded arrivals."""
        return set(
            map(Arrival._make, self._table.read().select(*Arrival._fields).collect())
        )

    def days(self) -> list[date]:
        """Return the distinct event dates in the ledger, in ascending order."""
        return sorted({entry.day for entry in self.entries()})

    def record(self, arrivals: Iterable[Arrival]) -> None:
        """Append ``arrivals`` to the ledger as a single file."""
        if entries := [arrival._asdict() for arrival in arrivals]:
            df = self._table.spark.createDataFrame(pa.Table.from_pylist(entries))
            self._table.append(df.withColumn("recorded_at", F.current_timestamp()))
