"""Shuffle partition sizing based on row counts.

Adaptive query execution never adds partitions to an aggregation, and coalesces them by compressed
shuffle size, which is a poor estimate of memory use when a task keeps several entries per row.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

# Sorting or grouping this many narrow rows takes about 100 MB.
ROWS_PER_TASK_CONF = "spark.feedlens.taskRows"
DEFAULT_ROWS_PER_TASK = 500_000


def min_partition_count(df: DataFrame) -> int:
    """Count ``df`` and return the fewest partitions that satisfy the rows-per-task limit."""
    rows_per_task = int(
        df.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(ceil(df.count() / rows_per_task), 1)


def target_partition_count(df: DataFrame) -> int:
    """Return ``min_partition_count``, increased if needed to use every core."""
    return max(min_partition_count(df), df.sparkSession.sparkContext.defaultParallelism)


def repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by high-cardinality ``keys`` into partitions of bounded size.

    Grouping by those keys then needs neither another shuffle nor a hash table per input split.
    ``df`` is scanned twice.
    """
    return df.repartition(target_partition_count(df), *keys)
