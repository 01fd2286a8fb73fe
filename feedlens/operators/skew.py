"""Skew handling for groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.joins import find_skewed_buckets
from feedlens.operators.ordered import accumulate, accumulate_small
from feedlens.operators.sizing import target_partition_count
from feedlens.session import get_shuffle_partitions

Accumulate = Callable[..., DataFrame]
Transform = Callable[[DataFrame], DataFrame]

_NUMBERS_PER_CHUNK = 10_000


def heavy_groups(
    events: DataFrame, keys: Sequence[str], min_tasks: int = 1
) -> Column | None:
    """Return a predicate matching every group with more than half the average rows per task.

    Returns ``None`` if no skew is detected.
    """
    hash_bucket, splits = find_skewed_buckets(events, keys, min_tasks)
    return hash_bucket.isin(list(splits)) if splits else None


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, heavy: Transform
) -> DataFrame:
    """Apply ``heavy`` to skewed groups and ``ordinary`` to the rest, then union the results.

    ``ordinary`` receives whole groups in partitions of bounded size, so grouping by ``keys`` needs
    no further shuffle. ``heavy`` receives its rows unshuffled. ``df`` is scanned several times.
    """
    num_partitions = target_partition_count(df)
    is_skewed = heavy_groups(df, keys, num_partitions)
    if is_skewed is None:
        return ordinary(df.repartition(num_partitions, *keys))
    non_skewed_df = df.filter(~is_skewed).repartition(num_partitions, *keys)
    return ordinary(non_skewed_df).unionByName(heavy(df.filter(is_skewed)))


def apply_ordered_analysis(
    events: DataFrame,
    keys: Sequence[str],
    analyse: Callable[[DataFrame, Accumulate], DataFrame],
) -> DataFrame:
    """Apply ``analyse(events, accumulate)`` to all groups, choosing ``accumulate`` by group size.

    Non-skewed groups are shuffled once by ``keys``, and every step of ``analyse`` that groups by
    those keys runs in that stage. In skewed groups, duplicate events are first collapsed, and the
    result is distributed across tasks. In both cases, ``copies`` is the number of events per row.
    """

    def analyse_non_skewed(df: DataFrame) -> DataFrame:
        return analyse(df.withColumn("copies", F.lit(1).cast("long")), accumulate_small)

    def analyse_skewed(df: DataFrame) -> DataFrame:
        return analyse(
            df.groupBy(*df.columns).agg(F.count("*").alias("copies")), accumulate
        )

    return transform_by_group_size(events, keys, analyse_non_skewed, analyse_skewed)


def explode_range(df: DataFrame, limit_col: str, name: str) -> DataFrame:
    """Explode each row into one row per integer in ``[0, limit_col)``; limits must be positive.

    Ranges are first split into chunks and repartitioned, so a huge limit does not overload a task.
    """
    max_index = F.col(limit_col) - 1
    chunk_starts = F.explode(F.sequence(F.lit(0), max_index, F.lit(_NUMBERS_PER_CHUNK)))
    indices = F.sequence(
        "_first", F.least(F.col("_first") + (_NUMBERS_PER_CHUNK - 1), max_index)
    )
    return (
        df.withColumn("_first", chunk_starts)
        .repartition(get_shuffle_partitions(df.sparkSession))
        .select(*df.columns, F.explode(indices).alias(name))
    )
