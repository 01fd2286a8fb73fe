"""Incremental significance tests for running experiments.

One state table holds each unit's likes and views. Another holds a histogram of units per arm and
(likes, views) pair. A batch moves only its own units between pairs, and tests are computed from the
histogram alone. Both are partitioned by experiment end date, so finished ones are not reread.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import ctr, is_like, is_view
from feedlens.operators.significance import pivot_by_role, welch_from_moments
from feedlens.plans.experiments.effects import fill_missing_tests
from feedlens.plans.experiments.units import experiment_rows
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Table, Warehouse
from feedlens.streaming.state import CounterStore

_ARM_SCHEMA = "experiment string, role string"
_SCHEMA = """
    experiment string, n_control bigint, n_treatment bigint,
    mean_control double, mean_treatment double, t double, p_value double
"""


def join_actions_to_experiments(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return one row per view or like for each experiment it belongs to."""
    return experiment_rows(feed.filter(is_view() | is_like()), experiments).select(
        F.col("end_date").alias("date"),
        "experiment",
        "role",
        "user_id",
        is_like().cast("long").alias("likes"),
        is_view().cast("long").alias("views"),
    )


def get_monitor_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table holding the latest test result for each experiment."""
    return warehouse.table(name, _SCHEMA)


def _compute_welch_tests(pair_counts: DataFrame) -> DataFrame:
    """Run Welch's t-test on user CTR from the count of ``units`` per (likes, views) pair."""
    sum_of_squares = (
        "greatest(sum(units * ctr * ctr) - pow(sum(units * ctr), 2) / sum(units), 0)"
    )
    arm_moments = (
        pair_counts.filter("views > 0")
        .withColumn("ctr", ctr())
        .groupBy("experiment", "role")
        .agg(
            F.expr("sum(units) AS n"),
            F.expr("sum(units * ctr) / sum(units) AS mean"),
            F.expr(
                f"try_divide({sum_of_squares}, sum(units) - 1) * int(min(ctr) < max(ctr)) AS var"
            ),
        )
    )
    return welch_from_moments(pivot_by_role(arm_moments, ["experiment"]))


def update_monitor(
    warehouse: Warehouse,
    name: str,
    experiments: DataFrame,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Upsert results for new experiments and those a ``join_actions_to_experiments`` batch affects."""
    unit_key_schema = f"{_ARM_SCHEMA}, user_id bigint"
    pair_key_schema = f"{_ARM_SCHEMA}, likes bigint, views bigint"
    unit_state = CounterStore(
        warehouse, f"{name}_units", unit_key_schema, ["likes", "views"], batch_id
    )
    pair_state = CounterStore(
        warehouse, f"{name}_pairs", pair_key_schema, ["units"], batch_id
    )
    increments = materialize(unit_state.summed(batch))
    previous_totals = materialize(
        unit_state.summed(unit_state.matching(increments.drop("likes", "views")))
    )
    updated_totals = unit_state.summed(increments, previous_totals).withColumn(
        "units", F.lit(1)
    )
    pair_deltas = materialize(
        pair_state.summed(
            updated_totals, previous_totals.withColumn("units", F.lit(-1))
        )
    )

    table = get_monitor_table(warehouse, name)
    end_dates = pair_deltas.select("date")
    affected = experiments.join(
        end_dates.toDF("end_date"), "end_date", "left_semi"
    ).select("experiment")
    untested = experiments.select("experiment").subtract(
        table.read().select("experiment")
    )
    test_results = _compute_welch_tests(
        pair_state.summed(pair_deltas, pair_state.matching(end_dates))
    )
    experiments_to_refresh = affected.union(untested).distinct()
    table.upsert(
        materialize(fill_missing_tests(test_results, experiments_to_refresh)),
        ["experiment"],
    )
    unit_state.add(increments)
    pair_state.add(pair_deltas)
