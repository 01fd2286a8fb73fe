"""Deterministic, seeded resampling of units.

Every random number is derived from the seed and the data it applies to, so results do not depend
on input order, partitioning or task retries.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import totals
from feedlens.operators.joins import broadcast_if_small
from feedlens.operators.ordered import add_row_numbers
from feedlens.sources.shared import materialize


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame to use every core."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def build_sampling_pool(
    units: DataFrame, group_col: str, unit_id_col: str
) -> DataFrame:
    """Index the units contiguously by group and materialize for ``sample_with_replacement``."""
    return materialize(add_row_numbers(units, [], [group_col, unit_id_col], "_number"))


def sample_with_replacement(
    pool: DataFrame, group_col: str, sample_size: int, replicates: int, seed: int
) -> DataFrame:
    """Sample exactly ``sample_size`` units uniformly for each group and ``replicate``.

    ``pool`` comes from ``build_sampling_pool``. Each draw, numbered by ``draw``, is hashed to an
    index in its group's range and joined to the unit at that index.
    """
    samples = (
        pool.groupBy(group_col)
        .agg(F.min("_number").alias("_first"), F.count("*").alias("_units"))
        .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
        .withColumn("_seed", F.xxhash64(F.lit(seed), group_col, "replicate"))
    )
    return (
        _repartition_across_cores(samples)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(sample_size))))
        .withColumn(
            "_number", F.col("_first") + F.pmod(F.xxhash64("_seed", "draw"), "_units")
        )
        .join(broadcast_if_small(pool.drop(group_col), pool.count()), "_number")
        .drop("_number", "_first", "_units", "_seed")
    )


def poisson_bootstrap(
    units: DataFrame,
    keys: Sequence[str],
    counters: Sequence[str],
    replicates: int,
    seed: int,
) -> DataFrame:
    """Sum the integer ``counters`` per group and ``replicate``, using Poisson(1) unit weights.

    The weights of ``n`` units sum to a Poisson(n) variable, so units with identical counters share
    one draw without changing the distribution. The cost scales with the number of distinct counter
    values, which grows far more slowly than the number of units. ``keys`` must not be null.
    """
    keys, counters = list(keys), list(counters)
    frequencies = (
        units.groupBy(*keys, *counters)
        .agg(F.count("*").alias("units"))
        .withColumn(
            "seed", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys, *counters), 1)
        )
    )

    def compute_weighted_sums(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group_key, pdf in batch.groupby(keys):
                sums = np.zeros((len(counters), replicates), dtype=np.int64)
                for row_seed, n, values in zip(
                    pdf.seed, pdf.units, pdf[counters].to_numpy()
                ):
                    weights = np.random.default_rng(row_seed).poisson(n, replicates)
                    sums += np.outer(values, weights)
                replicate_ids = {
                    "replicate": np.arange(1, replicates + 1, dtype=np.int32)
                }
                yield pd.DataFrame(
                    dict(zip(keys, group_key))
                    | replicate_ids
                    | dict(zip(counters, sums))
                )

    schema = frequencies.select(*keys, F.lit(1).alias("replicate"), *counters).schema
    partial_sums = _repartition_across_cores(frequencies).mapInPandas(
        compute_weighted_sums, schema
    )
    return partial_sums.groupBy(*keys, "replicate").agg(*totals(*counters))
