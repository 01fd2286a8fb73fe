"""Per-user metric tables used as input to experiment analysis.

A unit is a (user, arm) pair, so a user who appears in two arms counts as two units. Each unit has
``likes``, ``views`` and their ratio ``ctr``, which is null without views and can exceed 1.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import action_counts, ctr, pooled_ctr
from feedlens.functions.periods import day_number, date_sequence
from feedlens.operators.joins import join_summary, broadcast_if_small
from feedlens.operators.ranges import filter_date_range
from feedlens.operators.significance import CONTROL, TREATMENT
from feedlens.sources.shared import materialize


def count_actions(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``likes``, ``views`` and ``ctr`` by ``keys``."""
    counts = feed.groupBy(*keys).agg(*action_counts())
    return counts.select(*keys, "likes", "views", ctr().alias("ctr"))


def arm_units(
    feed: DataFrame, start: date, end: date, arms: Sequence[int] | None = None
) -> DataFrame:
    """Return per-unit metrics from ``start`` to ``end`` for the given arms (all by default)."""
    in_arms = (
        F.col("exp_group").isNotNull()
        if arms is None
        else F.col("exp_group").isin(*arms)
    )
    return count_actions(
        filter_date_range(feed, start, end).filter(in_arms), ["exp_group", "user_id"]
    )


def arm_role(control: int, treatment: int) -> Column:
    """Return a ``role`` column that labels each row's arm as control or treatment."""
    if control == treatment:
        raise ValueError("the control and the treatment must be different arms")
    arm = F.col("exp_group")
    return (
        F.when(arm == control, CONTROL).when(arm == treatment, TREATMENT).alias("role")
    )


def compared_units(
    feed: DataFrame, start: date, end: date, control: int, treatment: int
) -> DataFrame:
    """Return per-unit metrics for the control and treatment arms, with a ``role`` column."""
    role = arm_role(control, treatment)
    return arm_units(feed, start, end, [control, treatment]).select("*", role)


def experiment_arms(experiments: DataFrame) -> DataFrame:
    """Unpivot each experiment into two rows, each with a ``role`` and its ``exp_group``."""
    stack_expr = f"stack(2, '{CONTROL}', control_group, '{TREATMENT}', treatment_group)"
    return experiments.selectExpr(
        "experiment", "start_date", "end_date", f"{stack_expr} AS (role, exp_group)"
    )


def join_to_periods(
    log: DataFrame, periods: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join log rows to periods by date range and the join keys in ``on``, adding a ``date`` column.

    A period runs from ``start_date`` to ``end_date``. Exploding it into days turns the range join
    into an equi-join. A single aggregation over the periods provides both the row count for the
    broadcast decision and the date bounds for pruning the log scan.
    """
    min_date, max_date, total_days = periods.agg(
        F.min("start_date"),
        F.max("end_date"),
        F.sum(F.datediff("end_date", "start_date") + 1),
    ).first()
    calendar = periods.withColumn(
        "date", F.explode(date_sequence("start_date", "end_date"))
    )
    calendar = broadcast_if_small(
        calendar.withColumn("_day", F.unix_date("date")), total_days or 0
    )
    events = filter_date_range(log, min_date, max_date).withColumn("_day", day_number())
    return events.join(calendar, ["_day", *on]).drop("_day")


def experiment_rows(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return one row per feed event and matching experiment, with the arm's ``role``."""
    return join_to_periods(feed, experiment_arms(experiments), on=["exp_group"])


def experiment_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return per-unit metrics for every experiment; ``feed`` may be a streaming DataFrame."""
    keys = ["experiment", "role", "exp_group", "user_id"]
    return count_actions(experiment_rows(feed, experiments), keys)


def linearize(units: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``linearized_likes`` and the pooled ``control_ctr`` of each comparison.

    ``likes - views * control_ctr`` tracks the pooled CTR but is a per-user metric, so a t-test
    applies to it (Budylin et al., 2018).
    """
    units = materialize(units)
    control_units = units.filter(F.col("role") == CONTROL)
    baselines = control_units.groupBy(*keys).agg(pooled_ctr().alias("control_ctr"))
    linearized = F.col("likes") - F.col("views") * F.col("control_ctr")
    return join_summary(units, baselines, keys).withColumn(
        "linearized_likes", linearized
    )
