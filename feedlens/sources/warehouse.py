"""Parquet catalog tables with write operations that support idempotent jobs."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.operators.joins import join_selective
from feedlens.sources.folders import has_data_files, make_folder
from feedlens.sources.schemas import to_ddl, require_columns
from feedlens.sources.shared import (
    materialize,
    get_checkpoint_dir,
    generate_unique_name,
)

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")

logger = logging.getLogger(__name__)


def validate_identifier(name: str) -> str:
    """Check that a database, table or view name is a plain identifier, and return it."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores"
        )
    return name


@dataclass(frozen=True)
class Table:
    """A table in the session catalog. Concurrent writes to a partition are not supported.

    ``large`` marks tables whose partitions grow with traffic, so each is written by many tasks.
    ``buckets`` holds the bucketing column and bucket count. A bucketed table joins on that column
    without a shuffle, and expects incoming DataFrames to be partitioned the same way.
    """

    spark: SparkSession
    name: str
    location: str
    partition_by: tuple[str, ...] = ()
    large: bool = False
    buckets: tuple[str, int] | None = None

    def is_new(self) -> bool:
        """Return whether the table has no data files yet."""
        return not has_data_files(self.spark, self.location)

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def partition_values(self, column: str) -> DataFrame:
        """Return a partition column's values from the catalog, without scanning files."""
        raw_value = F.regexp_extract("partition", f"(?:^|/){column}=([^/]*)", 1)
        data_type = self.spark.table(self.name).schema[column].dataType
        return self.spark.sql(f"SHOW PARTITIONS {self.name}").select(
            raw_value.cast(data_type).alias(column)
        )

    def read_near(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Read the rows within the partitions of ``df`` and the range of its bigint ``keys``.

        Other partitions are pruned, and most files are skipped when a key increases over time.
        """
        return self.read().filter(self._near(df, keys))

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Not idempotent: repeating the call writes duplicates."""
        self._write(self._arrange(df), overwrite=False)

    def replace(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if unpartitioned.

        New partitions are staged and committed only after every task succeeds. Set ``arranged``
        when ``df`` is already partitioned for writing, to avoid another shuffle.
        """
        self._write(df if arranged else self._arrange(df), overwrite=True)

    def replace_where(self, df: DataFrame, partition_filter: Column) -> None:
        """Like ``replace``, but also clear partitions in ``partition_filter`` that get no rows.

        ``df`` is evaluated twice, so materialize it first.
        """
        columns = list(self.partition_by)
        target_partitions = (
            self.read().filter(partition_filter).select(*columns).distinct()
        )
        stale_partitions = (
            target_partitions.join(df, columns, "left_anti").collect()
            if columns
            else []
        )
        self.replace(df)
        for partition in stale_partitions:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} "
                f"PARTITION ({', '.join(f'{column} = :{column}' for column in columns)}) "
                f"SELECT * EXCEPT ({', '.join(columns)}) FROM {{nothing}}",
                args=partition.asDict(),
                nothing=df.select(*self.spark.table(self.name).columns).limit(0),
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, matching on the partition columns and non-null ``keys``."""
        if not self.is_new():
            df = materialize(df)
            unchanged_df = self.read_near(df).join(
                df, [*self.partition_by, *keys], "left_anti"
            )
            df = materialize(unchanged_df.unionByName(df.select(*unchanged_df.columns)))
        self.replace(df)

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of ``df`` whose non-null ``keys`` are not yet in their partition.

        ``df`` is evaluated more than once, so materialize it first.
        """
        if not self.is_new():
            join_keys = [*self.partition_by, *keys]
            existing_keys = self.read_near(df, keys).select(*join_keys)
            matched_keys = join_selective(
                existing_keys, df.select(*join_keys), join_keys
            )
            df = df.join(matched_keys, join_keys, "left_anti")
        self.append(df)

    def delete(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Delete the rows that match ``df`` on the partition columns and non-null ``keys``."""
        if self.is_new() or (df := materialize(df)).isEmpty():
            return
        partition_filter = self._near(df)
        remaining_df = (
            self.read()
            .filter(partition_filter)
            .join(df, [*self.partition_by, *keys], "left_anti")
        )
        self.replace_where(materialize(remaining_df), partition_filter)

    def _near(self, df: DataFrame, keys: Sequence[str] = ()) -> Column:
        partition_columns = [
            column for column in self.partition_by if column in df.columns
        ]
        if not partition_columns:
            return F.lit(True)
        bigint_keys = [
            column
            for column, data_type in df.dtypes
            if column in keys and data_type == "bigint"
        ]
        stats = df.agg(
            # Collect as strings, because very old dates do not round-trip through Python.
            *(
                F.collect_set(F.col(column).cast("string")).alias(column)
                for column in partition_columns
            ),
            *(
                F.array(F.min(column), F.max(column)).alias(column)
                for column in bigint_keys
            ),
        ).first()
        conditions = [F.col(column).isin(stats[column]) for column in partition_columns]
        conditions += [F.col(column).between(*stats[column]) for column in bigint_keys]
        return reduce(and_, conditions)

    def _arrange(self, df: DataFrame) -> DataFrame:
        if self.partition_by and not (self.large or self.buckets):
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        return df if self.buckets else df.hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, overwrite: bool) -> None:
        df.select(*self.spark.table(self.name).columns).write.insertInto(
            self.name, overwrite
        )
        logger.info("wrote to %s at %s", self.name, self.location)


class Warehouse:
    """A database of result tables in one directory, which also holds streaming checkpoints."""

    def __init__(self, spark: SparkSession, location: str, database: str = "feedlens"):
        self.spark = spark
        self.database = validate_identifier(database)
        self.location = make_folder(spark, location)
        self._recovered: set[str] = set()
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            args={"name": self.database, "location": self.location},
        )
        registered_location = unquote(
            spark.catalog.getDatabase(self.database).locationUri
        )
        if registered_location != self.location:
            raise ValueError(
                f"database {database} is at {registered_location}; choose another name"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the checkpoint directory, for runs that specify none."""
        name = generate_unique_name()
        return cls(spark, f"{get_checkpoint_dir(spark)}/{name}", name)

    def table(
        self,
        name: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        large: bool = False,
        buckets: tuple[str, int] | None = None,
    ) -> Table:
        """Return the table ``name``, creating it if it does not exist.

        Files from earlier sessions are registered with the table, so no metastore is required.
        Table directories are named like input tables, so a warehouse can serve as a data directory.
        Raises ``SchemaMismatch`` if the existing table or files do not match ``schema``.
        """
        layout = tuple(partition_by), large, buckets
        table = Table(
            self.spark, f"{self.database}.{name}", self._folder_of(name), *layout
        )
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        columns = {field.name: field.dataType.simpleString() for field in schema}
        if self.spark.catalog.tableExists(table.name):
            require_columns(self.spark.table(table.name), table.name, columns)
        else:
            self._create(table, columns)
        if partition_by and name not in self._recovered and not table.is_new():
            # Needed even with a metastore: a writer may crash before registering its partitions.
            self.spark.catalog.recoverPartitions(table.name)
        self._recovered.add(name)
        return table

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the stored rows."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def read(self, name: str) -> DataFrame:
        """Read a table, falling back to its Parquet files if it is not in the session catalog."""
        qualified_name = f"{self.database}.{validate_identifier(name)}"
        if self.spark.catalog.tableExists(qualified_name):
            return self.spark.table(qualified_name)
        return self.spark.read.parquet(self._folder_of(name))

    def checkpoint_location(self, stream_name: str) -> str:
        """Return the checkpoint path for the given stream."""
        return f"{self.location}/checkpoints/{validate_identifier(stream_name)}"

    def _folder_of(self, name: str) -> str:
        return f"{self.location}/{validate_identifier(name)}.parquet"

    def _create(self, table: Table, columns: Mapping[str, str]) -> None:
        make_folder(self.spark, table.location)
        if not table.is_new():
            data_columns = {
                name: columns[name]
                for name in columns
                if name not in table.partition_by
            }
            require_columns(
                self.spark.read.parquet(table.location), table.name, data_columns
            )
        partition_columns = ", ".join(table.partition_by)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.name} ({to_ddl(columns)}) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') LOCATION :location"
            + (f" PARTITIONED BY ({partition_columns})" if partition_columns else "")
            + (
                " CLUSTERED BY (%s) INTO %d BUCKETS" % table.buckets
                if table.buckets
                else ""
            ),
            args={"location": table.location},
        )
