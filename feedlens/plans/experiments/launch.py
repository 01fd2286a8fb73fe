"""Experiment setup: sample size estimation and arm assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.series import unpivot_metrics, explode_literals
from feedlens.operators.significance import moments

ARMS = 5
LIFTS = (1, 2, 5, 10)

# Sum of the z-scores for a two-sided 5% significance level (1.959964) and 80% power (0.841621).
_Z_SUM = 2.801585


def required_sample_sizes(
    user_metrics: DataFrame, lifts: Sequence[int] = LIFTS
) -> DataFrame:
    """Estimate users per arm for each metric and percentage lift at 5% significance, 80% power."""
    metrics = ["likes", "views", "ctr"]
    summary = user_metrics.agg(
        *(F.struct(*moments(metric)).alias(metric) for metric in metrics)
    )
    effect = F.col("mean") * F.col("lift_percent") / 100
    users_per_arm = F.try_divide(2 * _Z_SUM**2 * F.col("variance"), effect * effect)
    return (
        unpivot_metrics(summary, [], metrics)
        .select("metric", explode_literals(lifts), "value.*")
        .toDF("metric", "lift_percent", "users", "mean", "variance")
        .withColumn("users_per_arm", users_per_arm)
        .withColumn("feasible", F.expr("coalesce(2 * users_per_arm <= users, false)"))
    )


def assign_arms(
    users: DataFrame, experiments: Sequence[str], num_arms: int = ARMS
) -> DataFrame:
    """Assign each user an ``arm`` in each of the named experiments.

    The arm is a hash of only the experiment name and user ID, so assignments are independent across
    experiments and stay stable when users or experiments are added or removed.
    """
    arm = F.pmod(F.xxhash64("experiment", "user_id"), F.lit(num_arms)).cast("int")
    return users.select(
        explode_literals(experiments).alias("experiment"), "user_id"
    ).withColumn("arm", arm)
