"""CUPED (Deng et al., 2013): variance reduction using a pre-experiment covariate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import is_like
from feedlens.operators.significance import (
    residual_variance,
    sample_variance,
    pivot_by_role,
    welch_from_moments,
)
from feedlens.plans.experiments.units import experiment_units, join_to_periods


def _experiment_total(statistic_sql: str) -> Column:
    """Copy a statistic pooled across both arms to every row of the experiment."""
    return F.expr(
        f"max(if(role IS NULL, {statistic_sql}, NULL)) OVER (PARTITION BY experiment)"
    )


def cuped_test(units: DataFrame) -> DataFrame:
    """Run Welch's t-test on ``y - theta * x`` per experiment, with variance-minimizing ``theta``.

    All statistics derive from the first and second moments of ``x`` and ``y``, computed in one pass.
    """
    arm_keys = ["experiment", "role"]
    moments = units.groupingSets([arm_keys, ["experiment"]], *arm_keys).agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("raw"),
        sample_variance("x").alias("var_x"),
        sample_variance("y").alias("var_y"),
        F.covar_samp("x", "y").alias("cov"),
    )
    adjusted_var = residual_variance(
        F.col("var_y"), F.col("var_x"), F.col("cov"), F.col("theta")
    )
    arm_stats = (
        moments.withColumn(
            "theta", _experiment_total("if(var_x > 0 AND var_y > 0, cov / var_x, 0)")
        )
        .withColumns({"mean": F.expr("raw - theta * mean_x"), "var": adjusted_var})
        .withColumn("ratio", _experiment_total("try_divide(var, var_y)"))
        .select("experiment", "role", "n", "mean", "var", "raw", "theta", "ratio")
    )
    test_results = welch_from_moments(pivot_by_role(arm_stats, ["experiment"]))
    return test_results.filter("n_control > 1 AND n_treatment > 1").selectExpr(
        "experiment",
        "theta_control AS theta",
        "raw_treatment - raw_control AS raw_diff",
        "mean_diff AS adjusted_diff",
        "t",
        "p_value",
        "ratio_control AS variance_ratio",
    )


def cuped_likes_test(
    feed: DataFrame, experiments: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Run CUPED on likes, adjusting for each user's likes in the preceding ``lookback_days``."""
    pre_periods = experiments.select(
        "experiment",
        F.date_sub("start_date", lookback_days).alias("start_date"),
        F.date_sub("start_date", 1).alias("end_date"),
    )
    pre_period_likes = (
        join_to_periods(feed.filter(is_like()), pre_periods)
        .groupBy("experiment", "user_id")
        .agg(F.count("*").alias("x"))
    )
    units = experiment_units(feed, experiments).withColumnRenamed("likes", "y")
    joined = units.join(pre_period_likes, ["experiment", "user_id"], "left")
    return cuped_test(joined.fillna(0, "x"))
