"""Ingestion of raw lines: valid records go to a log table, invalid ones to quarantine."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.periods import HOUR, start_of_bucket, utc_date
from feedlens.operators.ranges import PARTITION_COLUMN
from feedlens.sources.lines import ENVELOPE_COLUMNS, OK
from feedlens.sources.schemas import to_ddl
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Warehouse

_QUARANTINE_SCHEMA = """
    line_id bigint, received_at timestamp, line string, status string, received_date date
"""


class Ingestion:
    """Loader for the log table ``name`` with the given ``fields``, and its quarantine table.

    Both tables are created if missing. The log is partitioned by event date and can be read as an
    input table; its ``loaded_at`` is the time each line was received.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        fields: Mapping[str, str],
        parse: Callable[[DataFrame], DataFrame],
    ):
        columns = {
            **fields,
            "loaded_at": "timestamp",
            "line_id": "bigint",
            PARTITION_COLUMN: "date",
        }
        self.log = warehouse.table(
            name, to_ddl(columns), [PARTITION_COLUMN], large=True
        )
        self.quarantine = warehouse.table(
            f"{name}_quarantine", _QUARANTINE_SCHEMA, ["received_date"], large=True
        )
        self._parse = parse

    def load(self, lines: DataFrame) -> DataFrame:
        """Parse and deduplicate the lines, insert the new ones, and return all parsed records.

        Duplicates of a line always land in the same partition, so checking for its id there makes
        redeliveries and reruns idempotent while preserving that day's earlier deliveries. Only
        invalid lines keep their raw text, so the text of valid lines is never shuffled.
        """
        is_valid = F.col("status") == OK
        invalid_text = F.when(~is_valid, F.col("line"))
        parsed = self._parse(lines.select(*ENVELOPE_COLUMNS)).withColumn(
            "line", invalid_text
        )
        deduplicated = materialize(parsed.dropDuplicates(["line_id"]))
        valid = deduplicated.filter(is_valid).withColumnRenamed(
            "received_at", "loaded_at"
        )
        invalid = deduplicated.filter(~is_valid).withColumn(
            "received_date", utc_date("received_at")
        )
        self.log.insert_missing(
            valid.withColumn(PARTITION_COLUMN, utc_date()), ["line_id"]
        )
        self.quarantine.insert_missing(invalid, ["line_id"])
        return deduplicated

    def hourly_counts(self) -> DataFrame:
        """Count the stored ``lines`` per ``received_hour`` and ``status``."""
        valid = self.log.read().selectExpr(
            "loaded_at AS received_at", f"'{OK}' AS status"
        )
        return (
            valid.unionByName(self.quarantine.read().select("received_at", "status"))
            .groupBy(
                start_of_bucket("received_at", HOUR).alias("received_hour"), "status"
            )
            .agg(F.count("*").alias("lines"))
        )
