"""Running aggregates, ranks and top-k lists that never sort a large group in one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedlens.operators.joins import join_lookup
from feedlens.sources.shared import materialize

Order = Sequence[Column | str]


class AssociativeAggregate(NamedTuple):
    """An associative aggregate of ``value``, with a ``merge`` function for partial results."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column | str, Column | str], Column]
    value: Column | str


AssociativeAggregates = Mapping[str, AssociativeAggregate]


def total(value: Column | str) -> AssociativeAggregate:
    """Build a sum aggregate, which is 0 for empty input."""
    return AssociativeAggregate(
        F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right), value
    )


def max_aggregate(value: Column | str) -> AssociativeAggregate:
    """Build a max aggregate, which is null for empty input."""
    return AssociativeAggregate(F.max, F.greatest, value)


def least(value: Column | str) -> AssociativeAggregate:
    """Build a min aggregate, which is null for empty input."""
    return AssociativeAggregate(F.min, F.least, value)


def _window_specs(keys: Sequence[str], order: Order) -> tuple[WindowSpec, WindowSpec]:
    """Return window specs over the preceding rows of a group and over the entire group."""
    window = Window.partitionBy(*keys).orderBy(*order)
    start = Window.unboundedPreceding
    return window.rowsBetween(start, -1), window.rowsBetween(
        start, Window.unboundedFollowing
    )


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    earlier: AssociativeAggregates,
    overall: AssociativeAggregates | None = None,
) -> DataFrame:
    """Add per-group aggregates over the preceding rows (``earlier``) and all rows (``overall``).

    Rows are range-partitioned into evenly sized partitions, regardless of the value distribution.
    Each partition is aggregated in its own task, and only one summary row per partition is combined
    with the rest of its group. Range boundaries are nondeterministic, so the partitions are
    materialized before use.

    ``keys`` must not be null. Rows that tie on ``order`` share a partition, in arbitrary order.
    """
    overall = overall or {}
    range_keys = [*keys, "_range"]
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged_df = materialize(partitioned)
    preceding_rows, _ = _window_specs(range_keys, order)
    preceding_ranges, all_ranges = _window_specs(keys, ["_range"])
    summaries = ranged_df.groupBy(*range_keys).agg(
        *(
            agg.aggregate(agg.value).alias(name)
            for name, agg in {**earlier, **overall}.items()
        )
    )
    range_aggs = summaries.select(
        *range_keys,
        *(
            agg.aggregate(n).over(preceding_ranges).alias(f"_to_{n}")
            for n, agg in earlier.items()
        ),
        *(agg.aggregate(n).over(all_ranges).alias(n) for n, agg in overall.items()),
    )
    # Hash partitioning would put several ranges in some partitions and leave others empty.
    num_partitions = ranged_df.rdd.getNumPartitions() or 1
    ranged_df, range_aggs = (
        side.repartitionById(num_partitions, "_range")
        for side in (ranged_df, range_aggs)
    )
    with_local_aggs = ranged_df.withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding_rows)
            for name, agg in earlier.items()
        }
    )
    merged = (
        agg.merge(name, f"_to_{name}").alias(name) for name, agg in earlier.items()
    )
    return with_local_aggs.join(range_aggs, range_keys).select(
        *rows.columns, *merged, *overall
    )


def accumulate_small(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    earlier: AssociativeAggregates,
    overall: AssociativeAggregates | None = None,
) -> DataFrame:
    """Like ``accumulate``, using plain window functions for groups known to fit in one task."""
    preceding_rows, all_rows = _window_specs(keys, order)
    running_cols = (
        agg.merge(agg.aggregate(agg.value).over(preceding_rows), F.lit(None)).alias(
            name
        )
        for name, agg in earlier.items()
    )
    overall_cols = (
        agg.aggregate(agg.value).over(all_rows).alias(n)
        for n, agg in (overall or {}).items()
    )
    return rows.select("*", *running_cols, *overall_cols)


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a zero-based row number within each group, for groups of any size."""
    return accumulate(rows, keys, order, {name: total(F.lit(1))})


def value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact frequency distribution of the non-null values in each group.

    Returns one row per distinct value, with its frequency (``ties``), the number of rows with a
    smaller value (``below``), and the group's ``size``.
    """
    non_null_df = rows.filter(F.col(value).isNotNull())
    counts = non_null_df.groupBy(*keys, value).agg(F.count("*").alias("ties"))
    return accumulate(
        counts, keys, [value], {"below": total("ties")}, {"size": total("ties")}
    )


def add_mid_ranks(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``ties`` and ``mid_rank`` (the average rank of tied values), dropping null values."""
    ranks = value_counts(rows, keys, value).select(
        *keys,
        value,
        "ties",
        (F.col("below") + (F.col("ties") + 1) / 2).alias("mid_rank"),
    )
    return join_lookup(rows, ranks, [*keys, value])


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, parts: int
) -> DataFrame:
    """Return the value at rank ceil(part * n / parts) for each ``part`` from 1 to ``parts - 1``."""
    target_rank = F.expr(f"(part * size + {parts - 1}) div {parts}")
    return (
        value_counts(rows, keys, value)
        .withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(parts - 1))))
        .filter(target_rank.between(F.col("below") + 1, F.col("below") + F.col("ties")))
        .select(*keys, "part", value)
    )


def top_k(rows: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle, so a task emits at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)
