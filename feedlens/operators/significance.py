"""Two-sample tests and multiple testing corrections, implemented as aggregations.

The tests take one row per unit, with a ``role`` of ``control`` or ``treatment``, and return one row
per ``keys`` group. Units with a null value are excluded, and differences are computed as treatment
minus control.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.distributions import normal_tail, student_p_value
from feedlens.operators.ordered import accumulate, least, total, value_counts
from feedlens.sources.shared import materialize

CONTROL, TREATMENT = "control", "treatment"
ROLES = (CONTROL, TREATMENT)

# A variance this small relative to its input terms is treated as floating-point rounding error.
_CANCELLATION_TOLERANCE = 1e-13


def sample_variance(value: str) -> Column:
    """Compute ``var_samp``, returning exactly 0 when all values are equal.

    Merging partial aggregates would otherwise leave floating-point noise.
    """
    return F.expr(f"var_samp(`{value}`) * int(min(`{value}`) < max(`{value}`))")


def residual_variance(
    var_y: Column, var_x: Column, covariance: Column, slope: Column
) -> Column:
    """Compute the variance of ``y - slope * x`` from the moments of ``x`` and ``y``."""
    var_sum = var_y + slope * slope * var_x
    variance = var_sum - 2 * slope * covariance
    return F.when(
        (var_sum == 0) | (variance <= var_sum * _CANCELLATION_TOLERANCE), 0.0
    ).otherwise(variance)


def moments(value: str) -> list[Column]:
    """Return the ``n``, ``mean`` and ``var`` aggregate expressions for a column."""
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        sample_variance(value).alias("var"),
    ]


def pivot_by_role(arm_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot on ``role`` to one row per group: ``x`` becomes ``x_control`` and ``x_treatment``."""
    stat_cols = [
        column for column in arm_stats.columns if column not in (*keys, "role")
    ]
    return arm_stats.groupBy(*keys).agg(
        *(
            F.expr(
                f"max(`{stat_col}`) FILTER (WHERE role = '{role}') AS `{stat_col}_{role}`"
            )
            for stat_col in stat_cols
            for role in ROLES
        )
    )


def welch_from_moments(pivoted_moments: DataFrame) -> DataFrame:
    """Add ``mean_diff, t, df, p_value`` to rows of ``moments`` pivoted by role.

    The t-test (Welch, 1947) is two-sided. Its result is null if either arm has fewer than two
    values or both arms have zero variance.
    """
    with_mean_variances = pivoted_moments.selectExpr(
        "*",
        "mean_treatment - mean_control AS mean_diff",
        "try_divide(var_control, n_control) AS _a",
        "try_divide(var_treatment, n_treatment) AS _b",
    )
    statistics = with_mean_variances.selectExpr(
        "* EXCEPT (_a, _b)",
        "try_divide(mean_diff, sqrt(_a + _b)) AS t",
        """try_divide(
            (_a + _b) * (_a + _b),
            try_divide(_a * _a, n_control - 1) + try_divide(_b * _b, n_treatment - 1)
        ) AS df""",
    )
    results = statistics.withColumn("p_value", student_p_value(F.col("t"), F.col("df")))
    return results.fillna(0, ["n_control", "n_treatment"])


def welch_test(units: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Run Welch's t-test, returning both arms' ``moments`` and ``mean_diff, t, df, p_value``."""
    arm_stats = units.groupBy(*keys, "role").agg(*moments(value))
    return welch_from_moments(pivot_by_role(arm_stats, keys))


def mann_whitney_test(units: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Run the Mann-Whitney U test (1947), returning ``n_control, n_treatment, u, z, p_value``.

    ``u`` counts the pairs in which the treatment value is greater, with ties counting as half. It
    is summed over distinct values, so units are never cross joined or sorted. The two-sided p-value
    uses the normal approximation with tie and continuity corrections.
    """
    counts = (
        units.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(*(F.count_if(F.col("role") == role).alias(role) for role in ROLES))
    )
    ranked = accumulate(counts, keys, [value], {"below": total(CONTROL)})
    sums = ranked.groupBy(*keys).agg(
        F.expr("zeroifnull(sum(control)) AS n_control"),
        F.expr("zeroifnull(sum(treatment)) AS n_treatment"),
        F.expr("sum(treatment * (below + control / 2)) AS wins"),
        F.expr("sum(pow(control + treatment, 3) - (control + treatment)) AS tied"),
        F.expr("count(*) > 1 AS varies"),
    )
    statistics = sums.selectExpr(
        "*",
        "nullif(double(n_control) * n_treatment, 0) AS pairs",
        "double(n_control + n_treatment) AS n",
        "if(pairs > 0, wins, NULL) AS u",
        "if(varies, sqrt(pairs / 12 * (n + 1 - try_divide(tied, n * (n - 1)))), NULL) AS sigma",
        "try_divide(abs(u - pairs / 2) - 0.5D, sigma) AS z",
    )
    two_sided_p = 2 * normal_tail(F.when(F.col("z") < 0, 0.0).otherwise(F.col("z")))
    results = statistics.withColumn("p_value", two_sided_p)
    return results.select(*keys, "n_control", "n_treatment", "u", "z", "p_value")


def adjust_holm(tests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``p_holm``, the Holm (1979) correction of the non-null p-values in each test family.

    Each ``keys`` group is one family and must be small enough to fit in one task.
    """
    family_window = Window.partitionBy(*keys)
    ordered_window = family_window.orderBy(F.asc_nulls_last("p_value"))
    remaining = (
        F.count("p_value").over(family_window) - F.rank().over(ordered_window) + 1
    )
    adjusted = F.least(F.max("_scaled").over(ordered_window), F.lit(1.0))
    return tests.withColumn("_scaled", F.col("p_value") * remaining).select(
        *tests.columns, F.when(F.col("p_value").isNotNull(), adjusted).alias("p_holm")
    )


def adjust_benjamini_hochberg(tests: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg (1995) ``q_value`` for any number of non-null p-values."""
    tests = materialize(tests)
    scaled = value_counts(tests, [], "p_value").selectExpr(
        "p_value", "p_value * size / (below + ties) AS scaled"
    )
    adjusted = accumulate(
        scaled, [], [F.desc("p_value")], {"above": least("scaled")}
    ).select("p_value", F.least("scaled", "above").alias("q_value"))
    return tests.join(adjusted, "p_value", "left").select(*tests.columns, "q_value")
