"""Tail probabilities for hypothesis tests.

Spark SQL has no built-in special functions, so these call Apache Commons Math, which ships with
Spark. They run once per test, on pre-aggregated rows. Spark treats reflection calls as
non-deterministic, so use them in a projection, not inside an aggregate or a join condition.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _special_function(java_class: str, method: str, *args: Column) -> Column:
    return F.try_reflect(
        F.lit(f"org.apache.commons.math3.special.{java_class}"),
        F.lit(method),
        *(arg.cast("double") for arg in args),
    ).cast("double")


def normal_tail(z: Column) -> Column:
    """Return the standard normal upper-tail probability of ``z``, or null if ``z`` is null."""
    return F.when(z.isNotNull(), _special_function("Erf", "erfc", z / math.sqrt(2)) / 2)


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a z statistic."""
    return 2 * normal_tail(F.abs(z))


def student_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic with ``dof`` degrees of freedom."""
    p_value = _special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )
    return F.when(t.isNotNull(), p_value)
