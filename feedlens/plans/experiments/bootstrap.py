"""The Poisson bootstrap of pooled CTR (Chamandy et al., 2012)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import ctr, pooled_ctr
from feedlens.operators.resampling import poisson_bootstrap
from feedlens.operators.significance import pivot_by_role
from feedlens.sources.shared import materialize

REPLICATES = 2000

_CTR_DIFFERENCE = "ctr_treatment - ctr_control"


def bootstrap_ctr(
    units: DataFrame, keys: Sequence[str], replicates: int, seed: int
) -> DataFrame:
    """Compute ``weighted_likes``, ``weighted_views`` and their ``ctr`` per group and replicate."""
    weighted_sums = poisson_bootstrap(units, keys, ["likes", "views"], replicates, seed)
    return weighted_sums.withColumn("ctr", ctr()).withColumnsRenamed(
        {"likes": "weighted_likes", "views": "weighted_views"}
    )


def difference_intervals(
    units: DataFrame, confidence: float, replicates: int, seed: int
) -> DataFrame:
    """Compute the pooled CTR difference and its bootstrap confidence interval per experiment.

    Only experiments with views in both arms are returned.
    """
    arm_keys = ["experiment", "role"]
    units = materialize(units.select(*arm_keys, "likes", "views"))
    observed = pivot_by_role(
        units.groupBy(*arm_keys).agg(pooled_ctr().alias("ctr")), ["experiment"]
    )
    resampled = bootstrap_ctr(units, arm_keys, replicates, seed)
    replicate_ctrs = pivot_by_role(resampled, ["experiment", "replicate"])
    tail_prob = (1 - confidence) / 2
    intervals = replicate_ctrs.groupBy("experiment").agg(
        F.percentile(F.expr(_CTR_DIFFERENCE), [tail_prob, 1 - tail_prob]).alias("ends")
    )
    return (
        observed.dropna()
        .join(intervals, "experiment")
        .selectExpr(
            "experiment",
            f"{_CTR_DIFFERENCE} AS ctr_diff",
            "ends[0] AS ci_low",
            "ends[1] AS ci_high",
        )
    )
