"""Tests that results are unchanged when a task fails partway through and is retried."""

import pytest
from pyspark import TaskContext

from feedlens.operators.ordered import add_mid_ranks
from feedlens.plans.experiments import bootstrap, splits
from feedlens.plans.experiments.units import arm_units
from feedlens.plans.loading import slices
from feedlens.plans.loading.duckdb_sql import ALL_SLICES
from feedlens.sources.inputs import read_feed, read_logs
from tests.building import utc_time
from tests.comparing import assert_matches_sql, assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def flaky(frame):
    """Return the same rows, but fail each task's first attempt after it emits one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")

    return frame.mapInArrow(fail_first_attempt, frame.schema)


def test_load_writes_each_row_exactly_once(spark, warehouse, rough_dir):
    table = slices.get_or_create_slice_table(warehouse, "slices")
    table.replace(flaky(slices.daily_slices(*map(flaky, read_logs(spark, rough_dir)))))
    assert_matches_sql(slices.read_slices(table), ALL_SLICES, rough_dir)


@pytest.mark.parametrize(
    "analyse",
    [
        pytest.param(
            lambda df: splits.resample(splits.build_ctr_pool(df), 20, 5, 1), id="draws"
        ),
        pytest.param(
            lambda df: bootstrap.bootstrap_ctr(df, ["exp_group"], 9, 1), id="sums"
        ),
        pytest.param(lambda df: add_mid_ranks(df, [], "ctr"), id="ranks"),
    ],
)
def test_sampling_and_ranking_are_deterministic_across_retries(
    spark, rough_dir, analyse
):
    units_df = arm_units(
        read_feed(spark, rough_dir), utc_time("04-04").date(), utc_time("04-10").date()
    )
    assert_same_rows(analyse(flaky(units_df)), analyse(units_df))
