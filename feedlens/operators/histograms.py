"""Equal-width histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.joins import join_summary


def histogram(
    df: DataFrame,
    value: str,
    bins: int,
    keys: Sequence[str] = (),
    series: Sequence[str] = (),
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Return ``bin, bin_low, bin_high, count`` for the non-null values, including empty bins.

    Each ``keys`` group is one histogram, and all of its ``series`` use the same bin edges. The bins
    span ``bounds`` if given, otherwise the group's minimum to maximum. The last bin includes its
    upper edge. If the range has zero width, all values fall in the first bin.
    """
    non_null_df = df.filter(F.col(value).isNotNull()).select(*keys, *series, value)
    if bounds:
        with_bounds = non_null_df.withColumns(
            {"_low": F.lit(bounds[0]), "_high": F.lit(bounds[1])}
        )
    else:
        bound_aggs = [F.min(value).alias("_low"), F.max(value).alias("_high")]
        with_bounds = join_summary(
            non_null_df, non_null_df.groupBy(*keys).agg(*bound_aggs), keys
        )

    low = F.col("_low")
    span = F.col("_high") - F.col("_low")
    bin_number = F.col("bin")
    offset = F.zeroifnull(F.floor(F.try_divide(F.col(value) - low, span) * bins))
    group_cols = [*keys, *series, "_low", "_high"]
    return (
        with_bounds.groupBy(
            *group_cols, F.least(offset + 1, F.lit(bins)).cast("int").alias("bin")
        )
        .count()
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .select(
            *keys,
            *series,
            "bin",
            (low + span * (bin_number - 1) / bins).alias("bin_low"),
            (low + span * bin_number / bins).alias("bin_high"),
            F.zeroifnull(F.try_element_at("counts", bin_number)).alias("count"),
        )
    )
