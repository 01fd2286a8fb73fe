import random

import pytest

from feedlens.operators.significance import (
    adjust_benjamini_hochberg,
    adjust_holm,
    mann_whitney_test,
    welch_test,
)
from tests.comparing import collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def run(spark):
    def run_test(test_fn, control, treatment):
        units = [("control", x) for x in control] + [
            ("treatment", x) for x in treatment
        ]
        rows = [(role, x if x is None else float(x)) for role, x in units]
        return test_fn(
            spark.createDataFrame(rows, "role string, x double"), [], "x"
        ).first()

    return run_test


def test_welch_matches_reference_values(run):
    result = run(welch_test, [2, 4, 6, 8, 10], [1, 2, 3, 4, 5, None])
    assert (result.n_control, result.n_treatment, result.mean_diff) == (5, 5, -3)
    assert (result.t, result.df) == pytest.approx((-1.8973666, 5.8823529))
    assert result.p_value == pytest.approx(0.1075312)


def test_mann_whitney_matches_reference_values(run):
    result = run(mann_whitney_test, [2, 4, 6, 8, 10], [1, 2, 3, 4, 5, None])
    assert (result.u, result.z, result.p_value) == pytest.approx(
        (5, 1.471195833, 0.141238164)
    )


@pytest.mark.parametrize(
    "control, treatment", [([1], [1, 2, 3]), ([], [1, 2]), ([0.1] * 49, [1 / 3] * 77)]
)
def test_welch_returns_null_for_zero_or_undefined_variance(run, control, treatment):
    result = run(welch_test, control, treatment)
    assert (result.t, result.df, result.p_value) == (None, None, None)


def test_mann_whitney_handles_tied_values_and_empty_samples(run):
    assert run(mann_whitney_test, [4, 4], [4, 4, 4])[2:] == (3, None, None)
    assert run(mann_whitney_test, [], [1, 2])[2:] == (None, None, None)
    assert run(mann_whitney_test, [1, 2], [1, 2]).p_value == 1


def test_u_statistic_counts_pairwise_treatment_wins(run):
    rng = random.Random(5)
    control = rng.choices(range(-9, 20), k=150)
    treatment = rng.choices(range(25), k=90)
    expected_u = sum((b > a) + (b == a) / 2 for a in control for b in treatment)
    assert run(mann_whitney_test, control, treatment).u == expected_u
    assert run(mann_whitney_test, treatment, control).u == 150 * 90 - expected_u


def test_mann_whitney_detects_bimodal_treatment_with_unchanged_mean(run):
    control = [0.19, 0.20, 0.21] * 200
    treatment = [0.1] * 400 + [0.4] * 200
    assert run(welch_test, control, treatment).p_value > 0.9
    assert run(mann_whitney_test, control, treatment).p_value < 1e-9


def test_corrections_handle_ties_and_missing_p_values(spark):
    p_values = [0.01, 0.01, 0.04, 0.045, 0.9, None]
    p_values_df = spark.createDataFrame(
        [("f", p) for p in p_values], "family string, p_value double"
    )
    adjusted = collect_rows(
        adjust_benjamini_hochberg(adjust_holm(p_values_df, ["family"])),
        "p_value",
        "p_holm",
        "q_value",
    )
    _, p_holm, q_values = zip(*adjusted)
    assert p_holm == pytest.approx((0.05, 0.05, 0.12, 0.12, 0.9, None))
    assert q_values == pytest.approx((0.025, 0.025, 0.05625, 0.05625, 0.9, None))
