import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from feedlens.operators.resampling import poisson_bootstrap
from feedlens.plans.duckdb_sql import LOGS
from feedlens.plans.experiments import duckdb_sql, effects, jobs
from feedlens.plans.experiments.units import linearize
from tests.building import (
    append_input_files,
    make_like,
    generate_edge_case_tables,
    view,
)
from tests.comparing import assert_same_rows, collect_rows, query_duckdb
from tests.conftest import parametrize_datasets

NORMAL = NormalDist()
UNITS_SCHEMA = "exp_group int, role string, likes long, views long"


@pytest.fixture(scope="module")
def quiet_units(sample):
    return query_duckdb(duckdb_sql.SAMPLING_POOL, sample("sf0.01"))


@pytest.fixture(scope="module")
def rearranged_dir(tmp_path_factory):
    """Write the edge-case tables with the feed rows reversed and split across three files."""
    tables = generate_edge_case_tables()
    data_dir = tmp_path_factory.mktemp("rearranged")
    feed = tables.pop("feed_actions")[::-1]
    for part in range(3):
        append_input_files(data_dir, feed_actions=feed[part::3])
    return append_input_files(data_dir, **tables)


def compute_power(units, arm_a, arm_b, alpha):
    ctr_a, ctr_b = (units.ctr[units.exp_group == arm] for arm in (arm_a, arm_b))
    std_error = math.sqrt((ctr_a.var(ddof=0) + ctr_b.var(ddof=0)) / 500)
    noncentrality = (ctr_a.mean() - ctr_b.mean()) / std_error
    z = NORMAL.inv_cdf(1 - alpha / 2)
    return NORMAL.cdf(noncentrality - z) + NORMAL.cdf(-noncentrality - z)


def pooled_ctr_and_error(units):
    ctr = units.likes.sum() / units.views.sum()
    return ctr, np.linalg.norm(units.likes - ctr * units.views) / units.views.sum()


def test_linearization_uses_pooled_control_ctr(spark):
    units = [(0, "control", 1, 2), (0, "control", 1, 8)]
    units += [(1, "treatment", 3, 10), (1, "treatment", 1, 0)]
    linearized = collect_rows(
        linearize(spark.createDataFrame(units, UNITS_SCHEMA), []), "linearized_likes"
    )
    assert [value for (value,) in linearized] == pytest.approx([-0.6, 0.6, 1, 1])


def test_linearization_detects_effect_on_heavy_users(spark):
    light_users = [(arm, None, user % 2, 2) for arm in (0, 1) for user in range(200)]
    heavy_users = [
        (arm, None, 20 + 5 * arm + user % 3, 100)
        for arm in (0, 1)
        for user in range(100)
    ]
    units = spark.createDataFrame(light_users + heavy_users, UNITS_SCHEMA).selectExpr(
        "*", "likes / views AS ctr"
    )
    p_values = dict(
        collect_rows(effects.linearization_study(units, [(0, 1)]), "metric", "p_value")
    )
    assert p_values["linearized_likes"] < 1e-9 and p_values["ctr"] > 0.05


def test_aa_check_matches_theory_and_writes_output_tables(
    spark, warehouse, sample, quiet_units
):
    report = jobs.aa_split_check(spark, sample("sf0.01"), warehouse=warehouse).first()
    ctr_by_arm = quiet_units.groupby("exp_group").ctr
    assert report[:5] == pytest.approx(
        (*ctr_by_arm.size()[[2, 3]], *ctr_by_arm.mean()[[2, 3]], 10_000)
    )
    expected_rate = compute_power(quiet_units, 2, 3, 0.05)
    assert report.false_positive_rate == pytest.approx(expected_rate, abs=0.025)

    p_values = warehouse.read("aa_p_values").toPandas().p_value
    assert (len(p_values), (p_values <= 0.05).mean()) == (
        10_000,
        report.false_positive_rate,
    )
    counts, _ = np.histogram(p_values, bins=10, range=(0, 1))
    histogram = collect_rows(warehouse.read("aa_p_value_histogram"), "bin", "count")
    assert histogram == list(enumerate(counts, 1))
    user_counts_df = (
        warehouse.read("aa_ctr_histogram").groupBy("exp_group").sum("count")
    )
    assert collect_rows(user_counts_df) == [(2, report.users_2), (3, report.users_3)]


def test_identical_arms_have_five_percent_false_positive_rate(spark, tmp_path):
    feed = [
        view(user, "04-01", exp_group=arm, action="like" if n < user % 5 else "view")
        for arm in (2, 3)
        for user in range(100)
        for n in range(12)
    ]
    report = jobs.aa_split_check(
        spark, append_input_files(tmp_path, feed_actions=feed)
    ).first()
    assert 0.04 <= report.false_positive_rate <= 0.06


def test_undefined_p_values_are_not_significant_and_empty_arm_has_null_rate(
    spark, tmp_path
):
    feed = [view(1, "04-01", exp_group=arm) for arm in (2, 3, None)] + [
        make_like(2, "04-01")
    ]
    data_dir = append_input_files(tmp_path, feed_actions=feed)
    assert collect_rows(jobs.aa_split_check(spark, data_dir, replicates=9)) == [
        (1, 1, 0, 0, 9, 0)
    ]
    empty_arm_df = jobs.aa_split_check(spark, data_dir, arms=(1, 2), replicates=9)
    assert collect_rows(empty_arm_df) == [(0, 1, None, 0, 9, None)]
    cdf_rows = collect_rows(jobs.aa_pvalue_distribution(spark, data_dir))
    assert cdf_rows == [(2, 3, level, level == 20) for level in range(1, 21)]


def test_p_value_distribution_matches_theory_for_every_arm_pair(
    spark, sample, quiet_units
):
    cdf_rows = collect_rows(jobs.aa_pvalue_distribution(spark, sample("sf0.01")))
    assert len(cdf_rows) == 10 * 20
    for arm_a, arm_b, level, share in cdf_rows:
        expected = compute_power(quiet_units, arm_a, arm_b, level / 20)
        assert share == (1 if level == 20 else pytest.approx(expected, abs=0.03))


def test_draws_are_complete_uniform_and_from_sampling_pool(spark, sample, quiet_units):
    draws = jobs.resample_users(spark, sample("sf0.01")).toArrow().to_pandas()
    assert (
        len(draws.drop_duplicates(["exp_group", "replicate", "draw"])) == 2 * 100 * 500
    )
    assert len(draws.merge(quiet_units)) == len(draws) == 2 * 100 * 500
    for arm, arm_draws in draws.groupby("exp_group"):
        user_ids = quiet_units.user_id[quiet_units.exp_group == arm]
        counts = arm_draws.user_id.value_counts().reindex(user_ids, fill_value=0)
        n = len(user_ids)
        chi_square = ((counts - 50_000 / n) ** 2).sum() / (50_000 / n)
        assert chi_square == pytest.approx(n - 1, abs=5 * math.sqrt(2 * n))


def test_units_sharing_a_poisson_draw_behave_as_independent(spark):
    units = spark.range(400).selectExpr("id % 2 AS arm", "1L AS one")
    weights = poisson_bootstrap(
        units, ["arm"], ["one"], replicates=4000, seed=1
    ).toPandas()
    by_arm = weights.pivot(index="replicate", columns="arm", values="one")
    assert list(by_arm.mean()) == pytest.approx([200, 200], rel=0.01)
    assert list(by_arm.var()) == pytest.approx([200, 200], rel=0.1)
    assert abs(by_arm.corr().iloc[0, 1]) < 0.06


def test_bootstrap_standard_error_matches_delta_method(spark, sample):
    units = query_duckdb(duckdb_sql.USER_CTR, sample("sf0.1"))
    replicates = jobs.poisson_bootstrap(spark, sample("sf0.1")).toPandas()
    for arm in (1, 2):
        ctr, std_error = pooled_ctr_and_error(units[units.exp_group == arm])
        arm_replicates = replicates[replicates.exp_group == arm]
        assert sorted(arm_replicates.replicate) == list(range(1, 2001))
        assert arm_replicates.ctr.mean() == pytest.approx(ctr, abs=0.25 * std_error)
        assert arm_replicates.ctr.std() == pytest.approx(std_error, rel=0.15)


def test_bootstrap_intervals_match_reference_with_per_unit_weights(spark, sample):
    def bootstrap_ctr(arm_units):
        weights = rng.poisson(1, (4000, len(arm_units)))
        return (weights @ arm_units.likes.to_numpy()) / (
            weights @ arm_units.views.to_numpy()
        )

    rng = np.random.default_rng(0)
    units = query_duckdb(f"WITH {duckdb_sql.UNITS} FROM units", sample("sf0.1"))
    intervals = jobs.bootstrap_ctr_interval(spark, sample("sf0.1")).collect()
    assert len(intervals) == (units.groupby("experiment").role.nunique() == 2).sum()
    for row in intervals:
        (_, control), (_, treatment) = units[
            units.experiment == row.experiment
        ].groupby("role")
        ctrs, std_errors = zip(*map(pooled_ctr_and_error, (control, treatment)))
        assert row.ctr_diff == pytest.approx(ctrs[1] - ctrs[0])
        expected_ci = np.percentile(
            bootstrap_ctr(treatment) - bootstrap_ctr(control), [2.5, 97.5]
        )
        assert [row.ci_low, row.ci_high] == pytest.approx(
            expected_ci, abs=0.3 * math.hypot(*std_errors)
        )


@parametrize_datasets("odd", "sf0.1")
def test_ab_report_combines_welch_mann_whitney_and_bootstrap(
    spark, warehouse, data_dir
):
    report = jobs.ab_test_report(spark, data_dir, warehouse=warehouse).first()
    by_arm = query_duckdb(duckdb_sql.USER_CTR, data_dir).groupby("exp_group")
    welch = query_duckdb(duckdb_sql.WELCH_TEST, data_dir).loc[0, ["t", "df", "p_value"]]
    mann_whitney = query_duckdb(duckdb_sql.MANN_WHITNEY_TEST, data_dir).loc[
        0, ["u", "p_value"]
    ]
    assert report[:9] == pytest.approx(
        (*by_arm.size(), *by_arm.ctr.mean(), *welch, *mann_whitney)
    )
    assert report[9:] == pytest.approx(
        tuple(by_arm.likes.sum() / by_arm.views.sum()), rel=0.02
    )
    for name, counts in (("ctr", by_arm.ctr.count()), ("bootstrap", [2000, 2000])):
        totals_df = (
            warehouse.read(f"ab_{name}_histogram").groupBy("exp_group").sum("count")
        )
        assert collect_rows(totals_df) == list(zip((1, 2), counts))


@pytest.mark.parametrize(
    "job", [jobs.resample_users, jobs.aa_pvalues, jobs.bootstrap_ctr_interval]
)
def test_results_depend_on_seed_but_not_data_layout(
    spark, rough_dir, rearranged_dir, request, job
):
    baseline_df = job(spark, rough_dir, seed=5, replicates=30).checkpoint()
    assert collect_rows(job(spark, rough_dir, seed=6, replicates=30)) != collect_rows(
        baseline_df
    )
    request.getfixturevalue("as_if_large")
    assert_same_rows(job(spark, rearranged_dir, seed=5, replicates=30), baseline_df)


def test_assignments_are_balanced_and_independent_across_experiments(spark, sample):
    assignments = (
        jobs.experiment_assignment(spark, sample("sf0.1")).toArrow().to_pandas()
    )
    arms = assignments.pivot(index="user_id", columns="experiment", values="arm")
    n = len(
        query_duckdb(f"WITH {LOGS} SELECT DISTINCT user_id FROM acts", sample("sf0.1"))
    )
    assert (arms.shape, len(assignments)) == ((n, 10), 10 * n)
    for experiment_a, experiment_b in zip(arms, arms.columns[1:]):
        counts = pd.crosstab(arms[experiment_a], arms[experiment_b]).to_numpy()
        assert counts.sum(axis=1) == pytest.approx([n / 5] * 5, abs=2 * math.sqrt(n))
        assert counts.ravel() == pytest.approx([n / 25] * 25, abs=1.2 * math.sqrt(n))


def test_assignments_are_stable_when_users_and_experiments_change(
    spark, warehouse, tmp_path
):
    def write_inputs(subdir, user_ids, experiment_names):
        date_range = {"start_date": date(2022, 5, 1), "end_date": date(2022, 5, 2)}
        experiments = [{"experiment": name, **date_range} for name in experiment_names]
        feed = [view(user, "04-01") for user in user_ids]
        return append_input_files(
            tmp_path / subdir, feed_actions=feed, experiments=experiments
        )

    def run_assignment(data_dir, target_warehouse=None):
        return collect_rows(
            jobs.experiment_assignment(spark, data_dir, warehouse=target_warehouse)
        )

    earlier_dir = write_inputs("a", range(30), "xy")
    later_dir = write_inputs("b", range(10, 40), "yz")
    initial = set(run_assignment(earlier_dir, warehouse))
    recomputed = set(run_assignment(later_dir))
    assert len(initial & recomputed) == 20
    assert run_assignment(later_dir, warehouse) == sorted(initial | recomputed)


def test_rejects_same_arm_as_control_and_treatment(spark, empty_dir):
    with pytest.raises(ValueError, match="different arms"):
        jobs.welch_ttest(spark, empty_dir, control=1, treatment=1)
