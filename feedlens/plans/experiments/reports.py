"""Single-row A/A and A/B test reports; per-arm columns are suffixed with the arm number."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.joins import join_summary
from feedlens.operators.significance import mann_whitney_test, welch_test

ALPHA = 0.05


def _mean_ctr_per_arm(prefix: str, arms: Sequence[int]) -> list[Column]:
    return [
        F.expr(f"avg(if(exp_group = {arm}, ctr, NULL))").alias(f"{prefix}_{arm}")
        for arm in arms
    ]


def _sizes_and_means(units: DataFrame, arms: Sequence[int]) -> DataFrame:
    sizes = (
        F.count_if(F.col("exp_group") == arm).alias(f"users_{arm}") for arm in arms
    )
    return units.agg(*sizes, *_mean_ctr_per_arm("mean_ctr", arms))


def aa_report(
    pool: DataFrame, p_values: DataFrame, arms: Sequence[int], replicates: int
) -> DataFrame:
    """Report arm sizes, mean CTRs and the false positive rate, which is near 5% for a valid split.

    Null p-values count as not significant. The rate is null if either arm is empty.
    """
    significant_share = F.try_divide(
        F.count_if(F.col("p_value") <= ALPHA), F.count("*")
    )
    summary = p_values.agg(
        F.lit(replicates).alias("replicates"),
        significant_share.alias("false_positive_rate"),
    )
    return join_summary(_sizes_and_means(pool, arms), summary)


def ab_report(
    units: DataFrame, bootstrap_ctrs: DataFrame, arms: Sequence[int]
) -> DataFrame:
    """Report arm sizes, mean user and bootstrap CTRs, and Welch and Mann-Whitney test results."""
    report = _sizes_and_means(units, arms)
    for summary in (
        welch_test(units, [], "ctr").selectExpr("t", "df", "p_value AS t_p"),
        mann_whitney_test(units, [], "ctr").selectExpr("u", "p_value AS u_p"),
        bootstrap_ctrs.agg(*_mean_ctr_per_arm("boot_ctr", arms)),
    ):
        report = join_summary(report, summary)
    return report
