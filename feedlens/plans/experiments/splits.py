"""Checks that the arms of an experiment are comparable before any treatment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.distributions import normal_p_value
from feedlens.operators.resampling import sample_with_replacement, build_sampling_pool
from feedlens.operators.series import explode_literals
from feedlens.operators.significance import (
    CONTROL,
    TREATMENT,
    moments,
    welch_from_moments,
)
from feedlens.plans.experiments.units import join_to_periods
from feedlens.sources.shared import materialize

REPLICATES = 10_000
SAMPLE_SIZE = 500


def filter_non_null_ctr(units: DataFrame) -> DataFrame:
    """Return the units with a non-null CTR (at least one view)."""
    return units.filter("views > 0").select("exp_group", "user_id", "ctr")


def build_ctr_pool(units: DataFrame) -> DataFrame:
    """Index and materialize the units with a non-null CTR for repeated sampling."""
    return build_sampling_pool(filter_non_null_ctr(units), "exp_group", "user_id")


def resample(pool: DataFrame, size: int, replicates: int, seed: int) -> DataFrame:
    """Draw ``size`` units with replacement per arm and replicate from ``build_ctr_pool`` output."""
    return sample_with_replacement(pool, "exp_group", size, replicates, seed)


def aa_p_values(pool: DataFrame, size: int, replicates: int, seed: int) -> DataFrame:
    """Return the Welch's t-test p-value for each replicate and pair of arms ``group_a < group_b``.

    Each arm is resampled once per replicate and aggregated to its moments before the self-join.
    """
    samples = resample(pool, size, replicates, seed)
    sample_stats = materialize(
        samples.groupBy("exp_group", "replicate").agg(*moments("ctr"))
    )
    stats_a, stats_b = (
        sample_stats.toDF(
            group_col, "replicate", f"n_{role}", f"mean_{role}", f"var_{role}"
        )
        for group_col, role in (("group_a", CONTROL), ("group_b", TREATMENT))
    )
    pairs = stats_a.join(stats_b, "replicate").filter("group_a < group_b")
    return welch_from_moments(pairs).select(
        "group_a", "group_b", "replicate", "p_value"
    )


def p_value_distribution(p_values: DataFrame, levels: int = 20) -> DataFrame:
    """Compute the empirical CDF of p-values for each pair of arms.

    ``share`` is the fraction of p-values at or below ``level / levels``. Nulls are treated as 1.
    """
    within_threshold = F.coalesce("p_value", F.lit(1.0)) <= F.col("level") / levels
    return (
        p_values.withColumn("level", explode_literals(range(1, levels + 1)))
        .groupBy("group_a", "group_b", "level")
        .agg(F.avg(within_threshold.cast("int")).alias("share"))
    )


def audit_splits(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Check each experiment for sample ratio mismatch and overlapping arms.

    Returns arm sizes, counts of users in multiple arms, and a chi-square test of equal sizes.
    """
    arm_membership = (
        join_to_periods(feed.filter("exp_group IS NOT NULL"), experiments)
        .groupBy("experiment", "user_id")
        .agg(
            F.expr("bool_or(exp_group = control_group) AS control"),
            F.expr("bool_or(exp_group = treatment_group) AS treatment"),
            F.expr(
                "bool_or(exp_group NOT IN (control_group, treatment_group)) AS other"
            ),
        )
    )
    counts = arm_membership.groupBy("experiment").agg(
        F.expr("count_if(control) AS n_control"),
        F.expr("count_if(treatment) AS n_treatment"),
        F.expr("count_if(control AND treatment) AS in_both"),
        F.expr("count_if((control OR treatment) AND other) AS in_other_arm"),
    )
    chi2 = F.expr(
        "try_divide(pow(n_control - n_treatment, 2), n_control + n_treatment)"
    )
    return (
        experiments.select("experiment")
        .join(counts, "experiment", "left")
        .fillna(0)
        .withColumns({"chi2": chi2, "p_value": normal_p_value(F.sqrt(chi2))})
    )
