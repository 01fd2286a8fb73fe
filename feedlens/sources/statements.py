"""Ad hoc SQL statements over the input tables and the session catalog."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.periods import utc_date
from feedlens.operators.ranges import PARTITION_COLUMN
from feedlens.sources.inputs import validate_catalog_table, read_input
from feedlens.sources.schemas import SCHEMAS, to_ddl
from feedlens.sources.shared import generate_unique_name
from feedlens.sources.warehouse import Warehouse


def _with_event_date(df: DataFrame) -> DataFrame:
    is_unpartitioned_log = (
        "time",
        "timestamp",
    ) in df.dtypes and PARTITION_COLUMN not in df.columns
    return df.withColumn(PARTITION_COLUMN, utc_date()) if is_unpartitioned_log else df


def copy_log_to_catalog(warehouse: Warehouse, data_dir: str, name: str) -> str:
    """Copy a log to the warehouse, overwriting its date partitions, and return the table name."""
    schema = to_ddl({**SCHEMAS[name], PARTITION_COLUMN: "date"})
    table = warehouse.table(name, schema, [PARTITION_COLUMN], large=True)
    table.replace(_with_event_date(read_input(warehouse.spark, data_dir, name)))
    return table.name


def run_statement(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    sources: Mapping[str, str],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL that references tables as ``IDENTIFIER(:source)`` and values as ``:parameter``.

    Each source is a declared input table or a ``database.table`` in the catalog, and is validated
    before use. Logs always expose ``event_date``, the UTC date of ``time``; filter on it to enable
    partition pruning on partitioned logs. Values are bound as typed literals rather than
    interpolated, which prevents SQL injection.
    """
    sql_args = dict(parameters or {})
    if conflicting_names := sql_args.keys() & sources.keys():
        raise ValueError(
            f"{', '.join(sorted(conflicting_names))} cannot be both a source and a parameter"
        )
    with ExitStack() as view_cleanup:
        for placeholder, source in sources.items():
            if "." in source:
                source_df = spark.table(validate_catalog_table(spark, source))
            else:
                source_df = read_input(spark, data_dir, source)
            sql_args[placeholder] = generate_unique_name()
            _with_event_date(source_df).createTempView(sql_args[placeholder])
            view_cleanup.callback(spark.catalog.dropTempView, sql_args[placeholder])
        return spark.sql(statement, args=sql_args)
