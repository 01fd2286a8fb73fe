"""Significance tests for treatment effects between experiment arms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.distributions import normal_p_value
from feedlens.functions.labels import PROFILE_COLUMNS, gender_label, slice_labels
from feedlens.functions.metrics import ctr, pooled_ctr, totals
from feedlens.functions.periods import date_sequence
from feedlens.operators.series import unpivot_metrics, explode_literals
from feedlens.operators.significance import (
    CONTROL,
    TREATMENT,
    adjust_benjamini_hochberg,
    adjust_holm,
    mann_whitney_test,
    residual_variance,
    sample_variance,
    pivot_by_role,
    welch_test,
)
from feedlens.plans.experiments.units import count_actions, experiment_rows, linearize

_SIZE_COLUMNS = ["n_control", "n_treatment"]
_WELCH_COLUMNS = [*_SIZE_COLUMNS, "mean_diff", "t", "df", "p_value"]


def fill_missing_tests(results: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one test result per row of ``expected``, filling missing sample sizes with 0."""
    return expected.join(results, expected.columns, "left").fillna(0, _SIZE_COLUMNS)


def build_scorecard(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Run Welch's t-test on four metrics per experiment, with Holm-adjusted p-values."""
    metrics = ["likes", "views", "ctr", "linearized_likes"]
    keys = ["experiment", "metric"]
    values = unpivot_metrics(
        linearize(units, ["experiment"]), ["experiment", "role"], metrics
    )
    expected = experiments.select(
        "experiment", explode_literals(metrics).alias("metric")
    )
    results = fill_missing_tests(welch_test(values, keys, "value"), expected)
    return adjust_holm(results.select(*keys, *_WELCH_COLUMNS), ["experiment"])


def rank_tests(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Run Mann-Whitney U tests on likes, views and CTR per experiment."""
    metrics = ["likes", "views", "ctr"]
    values = unpivot_metrics(units, ["experiment", "role"], metrics)
    expected = experiments.select(
        "experiment", explode_literals(metrics).alias("metric")
    )
    return fill_missing_tests(
        mann_whitney_test(values, ["experiment", "metric"], "value"), expected
    )


def linearization_study(
    units: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Welch tests of user CTR and of linearized likes for each (control, treatment) pair of arms.

    Unlike elsewhere, differences here are the control's figure minus the treatment's.
    """
    if any(control == treatment for control, treatment in pairs):
        raise ValueError("the control and the treatment must be different arms")
    pair_keys = [CONTROL, TREATMENT]
    metrics = ["ctr", "linearized_likes"]
    exploded_pairs = F.inline(
        F.array(
            *(
                F.struct(F.lit(a).alias(CONTROL), F.lit(b).alias(TREATMENT))
                for a, b in pairs
            )
        )
    )
    role = F.when(F.col("exp_group") == F.col(CONTROL), CONTROL).otherwise(TREATMENT)
    paired = units.select("*", exploded_pairs).filter(
        "exp_group IN (control, treatment)"
    )
    linearized = linearize(paired.withColumn("role", role), pair_keys)
    values = unpivot_metrics(linearized, [*pair_keys, "control_ctr", "role"], metrics)
    expected = (
        units.sparkSession.range(1)
        .select(exploded_pairs)
        .withColumn("metric", explode_literals(metrics))
    )
    return (
        fill_missing_tests(
            welch_test(values, [*pair_keys, "metric", "control_ctr"], "value"), expected
        )
        .withColumns({name: 0 - F.col(name) for name in ("mean_diff", "t")})
        .select(*pair_keys, "metric", "control_ctr", *_WELCH_COLUMNS)
    )


def pooled_ctr_test(units: DataFrame) -> DataFrame:
    """Run a z-test on pooled CTR per experiment, treating users as the independent units.

    The variance of the ratio of sums is estimated with the delta method (Deng et al., 2018).
    """
    residual_var = residual_variance(
        sample_variance("likes"),
        sample_variance("views"),
        F.covar_samp("likes", "views"),
        slope=pooled_ctr(),
    )
    arm_stats = units.groupBy("experiment", "role").agg(
        pooled_ctr().alias("ctr"),
        F.try_divide(F.count("*") * residual_var, F.pow(F.sum("views"), 2)).alias(
            "var"
        ),
    )
    return (
        pivot_by_role(arm_stats, ["experiment"])
        .dropna()
        .selectExpr(
            "experiment",
            "ctr_control AS control_ctr",
            "ctr_treatment AS treatment_ctr",
            "sqrt(var_control + var_treatment) AS std_error",
            "try_divide(treatment_ctr - control_ctr, std_error) AS z",
        )
        .withColumn("p_value", normal_p_value(F.col("z")))
    )


def daily_trend(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Run Welch's t-test on cumulative user CTR for each day of each experiment.

    A unit's cumulative CTR is forward-filled until its next active day. The filled rows feed
    directly into a map-side aggregation, so they are never shuffled.
    """
    unit_keys = ["experiment", "role", "user_id"]
    window = Window.partitionBy(*unit_keys).orderBy("date")
    valid_until = F.coalesce(F.date_sub(F.lead("date").over(window), 1), "end_date")
    cumulative_ctr = F.try_divide(
        F.sum("likes").over(window), F.sum("views").over(window)
    )
    values = (
        count_actions(
            experiment_rows(feed, experiments), [*unit_keys, "end_date", "date"]
        )
        .withColumns({"ctr": cumulative_ctr, "until": valid_until})
        .withColumn("date", F.explode(date_sequence("date", "until")))
    )
    calendar = experiments.select(
        "experiment", F.explode(date_sequence("start_date", "end_date")).alias("date")
    )
    results = fill_missing_tests(
        welch_test(values, ["experiment", "date"], "ctr"), calendar
    )
    return results.select(
        "experiment", "date", *_SIZE_COLUMNS, "mean_diff", "t", "p_value"
    )


def slice_effects(feed: DataFrame) -> DataFrame:
    """Run Welch's t-test on user CTR per gender, OS and age slice; requires a ``role`` column."""
    labelled = feed.withColumn("gender", gender_label())
    profile_counts = count_actions(labelled, ["role", "user_id", *PROFILE_COLUMNS])
    units = (
        profile_counts.withColumn("slice", F.explode(slice_labels()))
        .groupBy("slice", "role", "user_id")
        .agg(*totals("likes", "views"))
        .filter("views > 0")
        .withColumn("ctr", ctr())
    )
    results = welch_test(units, ["slice"], "ctr")
    return adjust_benjamini_hochberg(
        results.select("slice", *_SIZE_COLUMNS, "mean_diff", "t", "p_value")
    )
