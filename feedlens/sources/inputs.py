"""Batch and streaming readers for the input tables.

The data directory stores each table as ``<name>.parquet``: a single file, a directory of files, or
a directory partitioned by ``event_date``. Pass ``catalog:<database>`` instead of a directory to
read the tables, in any format, from a database in the session catalog.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.ranges import PARTITION_COLUMN
from feedlens.sources.schemas import SCHEMAS, to_ddl, require_columns
from feedlens.sources.warehouse import validate_identifier

CATALOG_PREFIX = "catalog:"


def validate_catalog_table(spark: SparkSession, name: str) -> str:
    """Check that a ``database.table`` name is valid and the table exists, then return the name."""
    for part in name.split("."):
        validate_identifier(part)
    if not spark.catalog.tableExists(name):
        raise ValueError(f"unknown source {name!r}: the catalog has no such table")
    return name


def _resolve_input_location(spark: SparkSession, data_dir: str, name: str) -> str:
    if name not in SCHEMAS:
        raise ValueError(
            f"unknown source {name!r}; the sources are {', '.join(SCHEMAS)}"
        )
    if data_dir.startswith(CATALOG_PREFIX):
        return validate_catalog_table(
            spark, f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
        )
    return f"{data_dir}/{name}.parquet"


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    require_columns(df, name, SCHEMAS[name])
    return df.select(*SCHEMAS[name], *{PARTITION_COLUMN}.intersection(df.columns))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, plus its partition column if present."""
    location = _resolve_input_location(spark, data_dir, name)
    if data_dir.startswith(CATALOG_PREFIX):
        return _select_declared_columns(spark.table(location), name)
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(location)


def validate_input_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``SchemaMismatch`` unless the stored table has its declared columns and types."""
    read_table = (
        spark.table if data_dir.startswith(CATALOG_PREFIX) else spark.read.parquet
    )
    require_columns(
        read_table(_resolve_input_location(spark, data_dir, name)), name, SCHEMAS[name]
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log: one row per view or like of a post."""
    return read_input(spark, data_dir, "feed_actions")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log: one row per message sent."""
    return read_input(spark, data_dir, "message_actions")


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs."""
    return read_feed(spark, data_dir), read_messages(spark, data_dir)


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the experiments table: one row per comparison of two arms over a date range."""
    return read_input(spark, data_dir, "experiments")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, processing the oldest files first."""
    location = _resolve_input_location(spark, data_dir, name)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if data_dir.startswith(CATALOG_PREFIX):
        return _select_declared_columns(reader.table(location), name)
    parent_dir, _, basename = location.rpartition("/")
    reader = reader.schema(to_ddl(SCHEMAS[name])).option("recursiveFileLookup", True)
    # A plain path must be a directory, so use a glob pattern to also support a single file.
    return reader.parquet(f"{parent_dir}/{{{basename}}}")
