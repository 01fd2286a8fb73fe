"""Test experiment jobs against hand-computed results for one experiment with two users per arm."""

from math import erfc, sqrt

import pytest

from feedlens.plans.experiments import jobs
from tests.building import utc_time, append_input_files, make_like, make_message, view
from tests.comparing import approx_rows, collect_rows

EXPERIMENT = {
    "experiment": "ranker",
    "start_date": utc_time("04-04").date(),
    "end_date": utc_time("04-05").date(),
    "control_group": 1,
    "treatment_group": 2,
}


def make_actions(user, arm, day, num_likes, num_views):
    return [make_like(user, day, exp_group=arm)] * num_likes + [
        view(user, day, exp_group=arm)
    ] * num_views


def normal_p_value(z):
    return erfc(abs(z) / sqrt(2))


def student_p_value_df2(t):
    return 1 - abs(t) / sqrt(t * t + 2)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write an experiment with 10 views per user: 1 and 3 likes in control, 4 and 6 in treatment."""
    feed = [
        *make_actions(1, 1, "04-04", 1, 10),
        *make_actions(2, 1, "04-04", 3, 5),
        *make_actions(2, 1, "04-05", 0, 5),
    ]
    feed += [
        *make_actions(3, 2, "04-04", 4, 10),
        *make_actions(4, 2, "04-05 23:59:59", 6, 10),
    ]
    feed += [
        *make_actions(2, None, "03-28", 2, 4),
        *make_actions(4, 0, "04-03", 2, 8),
        *make_actions(1, 1, "03-27", 9, 0),
    ]
    feed += [
        *make_actions(1, 3, "04-12", 0, 1),
        *make_actions(3, 2, "04-13", 0, 1),
        *make_actions(4, 2, "04-06", 5, 0),
    ]
    tables = {"feed_actions": feed, "message_actions": [make_message(2, 3, "04-06")]}
    return append_input_files(
        tmp_path_factory.mktemp("ranker"), experiments=[EXPERIMENT], **tables
    )


def test_unit_without_views_counts_in_pooled_ctr_but_not_mean_ctr(spark, tmp_path):
    feed = [
        *make_actions(1, 1, "04-04", 1, 2),
        *make_actions(2, 1, "04-04", 1, 10),
        *make_actions(3, 1, "04-04", 1, 0),
    ]
    data_dir = append_input_files(tmp_path, feed_actions=feed, experiments=[EXPERIMENT])
    summary = jobs.arm_summary(spark, data_dir)
    assert collect_rows(summary.drop("experiment")) == approx_rows(
        ("control", 1, 3, 2, 3, 12, 0.3, sqrt(0.08), 0.25),
        ("treatment", 2, 0, 0, 0, 0, None, None, None),
    )


def test_required_sample_size_scales_with_inverse_square_of_lift(spark, data_dir):
    plan = jobs.experiment_power_plan(spark, data_dir).filter("lift_percent IN (1, 10)")
    sample_size_factor = 2 * 2.801585**2 * 2 / 9
    assert collect_rows(plan) == approx_rows(
        *(
            (
                "ctr",
                lift,
                2,
                0.375,
                1 / 32,
                sample_size_factor / (lift / 100) ** 2,
                False,
            )
            for lift in (1, 10)
        ),
        *(("likes", lift, 2, 2, 0, 0, True) for lift in (1, 10)),
        *(
            ("views", lift, 2, 6, 8, sample_size_factor / (lift / 100) ** 2, False)
            for lift in (1, 10)
        ),
    )


def test_split_audit_detects_users_in_multiple_arms(spark, tmp_path):
    assignments = [(1, 1), (1, 1), (1, 2), (2, 1), (2, 0), (3, 1), (3, None), (4, 0)]
    feed = [
        view(user, "04-05", exp_group=arm) for user, arm in assignments
    ] + make_actions(3, 2, "04-06", 0, 1)
    data_dir = append_input_files(tmp_path, feed_actions=feed, experiments=[EXPERIMENT])
    audit = jobs.experiment_split_audit(spark, data_dir)
    assert collect_rows(audit) == approx_rows(
        ("ranker", 3, 1, 1, 1, 1.0, normal_p_value(1))
    )


def test_pooled_ctr_uses_delta_method_standard_error(spark, data_dir):
    std_error = sqrt(2 * (2 / 1 * (1 + 1) / 20**2))
    assert collect_rows(
        jobs.experiment_pooled_ctr_test(spark, data_dir)
    ) == approx_rows(
        (
            "ranker",
            0.2,
            0.5,
            std_error,
            0.3 / std_error,
            normal_p_value(0.3 / std_error),
        )
    )


def test_daily_trend_is_cumulative_and_includes_inactive_units(spark, data_dir):
    t = 0.3 / sqrt(0.02 / 2 + 0.02 / 2)
    assert collect_rows(
        jobs.experiment_daily_trend(spark, data_dir).drop("experiment")
    ) == approx_rows(
        (utc_time("04-04").date(), 2, 1, 0.4 - 0.35, None, None),
        (utc_time("04-05").date(), 2, 2, 0.3, t, student_p_value_df2(t)),
    )


def test_cuped_adjusts_for_pre_experiment_likes(spark, tmp_path):
    units = [(1, 1, 0, 1), (2, 1, 2, 1), (3, 2, 0, 2), (4, 2, 2, 6)]
    feed = [
        row
        for user, arm, _, likes in units
        for row in make_actions(user, arm, "04-04", likes, 1)
    ]
    feed += [
        row
        for user, _, pre_period_likes, _ in units
        for row in make_actions(user, None, "03-28", pre_period_likes, 0)
    ]
    feed += make_actions(1, 1, "03-27 23:59:59", 9, 0)
    data_dir = append_input_files(tmp_path, feed_actions=feed, experiments=[EXPERIMENT])
    # The slope is 1, so the adjusted likes are 1 and -1 in control, 2 and 4 in treatment.
    t = 3 / sqrt(2 / 2 + 2 / 2)
    assert collect_rows(jobs.experiment_cuped(spark, data_dir)) == approx_rows(
        ("ranker", 1.0, 3.0, 3.0, t, student_p_value_df2(t), 13 / 17)
    )


def test_churn_requires_full_week_of_inactivity_after_experiment(spark, data_dir):
    z = 0.5 / sqrt(0.25 * 0.75 * (1 / 2 + 1 / 2))
    assert collect_rows(
        jobs.experiment_churn_guardrail(spark, data_dir)
    ) == approx_rows(("ranker", 2, 2, 0.0, 0.5, z, normal_p_value(z)))
