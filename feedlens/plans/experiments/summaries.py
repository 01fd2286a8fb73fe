"""Descriptive statistics for experiment arms: sample sizes, averages and distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import pooled_ctr, totals
from feedlens.operators.histograms import histogram
from feedlens.operators.ordered import exact_quantiles
from feedlens.operators.significance import sample_variance, pivot_by_role
from feedlens.plans.experiments.units import experiment_arms
from feedlens.sources.shared import materialize

CTR_BINS = 50


def summarize_arms(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return user counts, action totals and CTR statistics per experiment arm, even if empty."""
    arm_stats = units.groupBy("experiment", "role", "exp_group").agg(
        F.count("*").alias("users"),
        F.count("ctr").alias("users_with_views"),
        *totals("likes", "views"),
        F.avg("ctr").alias("mean_ctr"),
        F.sqrt(sample_variance("ctr")).alias("std_ctr"),
        pooled_ctr().alias("pooled_ctr"),
    )
    arms = experiment_arms(experiments).select("experiment", "role", "exp_group")
    count_cols = ["users", "users_with_views", "likes", "views"]
    return arms.join(arm_stats, arms.columns, "left").fillna(0, count_cols)


def ctr_histograms(units: DataFrame, bins: int = CTR_BINS) -> DataFrame:
    """Build user CTR histograms per experiment, using the same bins for both arms."""
    values = materialize(units.select("experiment", "exp_group", "ctr"))
    counts = histogram(values, "ctr", bins, keys=["experiment"], series=["exp_group"])
    return counts.withColumnRenamed("count", "users")


def arm_histograms(df: DataFrame) -> DataFrame:
    """Build a histogram of ``ctr`` for each ``exp_group``, using shared bins."""
    return histogram(df, "ctr", CTR_BINS, series=["exp_group"])


def decile_effects(units: DataFrame) -> DataFrame:
    """Compare exact user CTR deciles between arms to reveal effects that cancel out in the mean."""
    deciles = exact_quantiles(units, ["experiment", "role"], "ctr", parts=10)
    pivoted = pivot_by_role(deciles, ["experiment", "part"]).dropna()
    return pivoted.selectExpr(
        "experiment",
        "part AS decile",
        "ctr_control AS control_ctr",
        "ctr_treatment AS treatment_ctr",
        "ctr_treatment - ctr_control AS ctr_diff",
    )
