"""Test reports, audits and cohorts against hand-computed results for small tables."""

from datetime import date

import pytest

from feedlens.plans.audience import jobs as audience
from feedlens.plans.engagement import jobs as engagement
from feedlens.plans.loading import jobs as loading
from feedlens.plans.reporting import jobs as reporting
from tests.building import (
    utc_time,
    make_job_run,
    append_input_files,
    make_like,
    make_message,
    view,
)
from tests.comparing import approx_rows, collect_rows


def parse_date(day: str) -> date:
    return utc_time(day).date()


@pytest.fixture(scope="module")
def turn_of_the_month(tmp_path_factory):
    """Write events across month and week boundaries: Thu 31 March, Sun 3 April and Mon 4 April."""
    female_user_attrs = {"gender": 0, "os": "Android"}
    feed = [
        view(1, "03-31 23:59:59"),
        view(1, "03-31", post_id=2, os="Android"),
        make_like(1, "03-31"),
    ]
    feed += [view(1, "04-03"), view(2, "04-03", post_id=None, **female_user_attrs)]
    feed += [
        make_like(2, "04-04", **female_user_attrs),
        view(3, "04-04", action="View", os="ios", post_id=3),
    ]
    messages = [
        make_message(1, 2, "04-03"),
        make_message(4, 2, "04-03"),
        make_message(4, None, "04-03"),
    ]
    return append_input_files(
        tmp_path_factory.mktemp("month"), feed_actions=feed, message_actions=messages
    )


def test_feed_dashboard_counts_distinct_users_and_posts_per_period(
    spark, turn_of_the_month
):
    assert collect_rows(reporting.dashboard_feed(spark, turn_of_the_month)) == [
        ("day", parse_date("03-31"), 1, 2, 1, 0.5, 1, 1, 2),
        ("day", parse_date("04-03"), 2, 2, 0, 0.0, 1, 1, 1),
        ("day", parse_date("04-04"), 2, 0, 1, None, 0, 1, 2),
        ("month", parse_date("03-01"), 1, 2, 1, 0.5, 1, 1, 2),
        ("month", parse_date("04-01"), 3, 2, 1, 0.5, 1, 1, 2),
        ("week", parse_date("03-28"), 2, 4, 1, 0.25, 1, 2, 2),
        ("week", parse_date("04-04"), 2, 0, 1, None, 0, 1, 2),
    ]


def test_audience_by_service_ignores_received_messages(spark, turn_of_the_month):
    assert collect_rows(
        reporting.dashboard_feed_messages(spark, turn_of_the_month)
    ) == [
        (parse_date("03-31"), "feed_only", 1, 2, 1, 0, 1.0),
        (parse_date("04-03"), "both", 1, 1, 0, 1, 1 / 3),
        (parse_date("04-03"), "feed_only", 1, 1, 0, 0, 1 / 3),
        (parse_date("04-03"), "messages_only", 1, 0, 0, 2, 1 / 3),
        (parse_date("04-04"), "feed_only", 2, 0, 1, 0, 1.0),
    ]


def test_cube_counts_multi_os_user_once_when_os_is_rolled_up(spark, turn_of_the_month):
    cube = reporting.audience_cube(spark, turn_of_the_month).filter(
        "date = '2022-03-31'"
    )
    assert collect_rows(cube.filter("level IN (0, 2, 5, 7)").drop("date")) == [
        (0, "male", "Android", 20, 1, 1, 0, 0.0),
        (0, "male", "iOS", 20, 1, 1, 1, 1.0),
        (2, "male", None, 20, 1, 2, 1, 0.5),
        (5, None, "Android", None, 1, 1, 0, 0.0),
        (5, None, "iOS", None, 1, 1, 1, 1.0),
        (7, None, None, None, 1, 2, 1, 0.5),
    ]


def test_kpis_are_compared_by_calendar_days(spark, tmp_path):
    views_by_day = {"04-01": 8, "04-02": 2, "04-07": 5, "04-08": 4}
    feed = [view(1, day) for day, views in views_by_day.items() for _ in range(views)]
    changes = reporting.kpi_changes(
        spark, append_input_files(tmp_path, feed_actions=feed)
    )
    assert collect_rows(changes.filter("metric = 'views'").drop("metric")) == [
        (parse_date("04-01"), 8, None, None, 8, 8),
        (parse_date("04-02"), 2, -0.75, None, 2, 8),
        (parse_date("04-03"), 0, -1.0, None, 0, 8),
        *((parse_date(f"04-0{day}"), 0, None, None, 0, 8) for day in (4, 5, 6)),
        (parse_date("04-07"), 5, None, None, 0, 8),
        (parse_date("04-08"), 4, -0.2, -0.5, 0, 5),
    ]


def test_top_posts_rank_by_views_then_likes_then_id(spark, tmp_path):
    feed = [
        view(1, "04-01", post_id=post) for post in [*range(1, 13), 12, None, None, None]
    ]
    feed += [
        make_like(user, "04-01", post_id=post) for user in (2, 3) for post in (11, 50)
    ]
    top_posts = engagement.top_posts_daily(
        spark, append_input_files(tmp_path, feed_actions=feed)
    )
    assert collect_rows(top_posts.drop("date")) == [
        (1, 12, 2, 0, 1, 0.0),
        (2, 11, 1, 2, 1, 2.0),
        *((post + 2, post, 1, 0, 1, 0.0) for post in range(1, 9)),
    ]


def test_day_is_stale_if_rows_arrive_after_last_load_starts(spark, tmp_path):
    feed = [view(1, "04-01", "04-02 23:05"), view(1, "04-02"), view(1, "04-03")]
    messages = [make_message(1, 2, "04-02", "04-03 23:00:01")]
    runs = [
        make_job_run(1, "slices_load", "04-02 23:00", "04-02 23:05"),
        make_job_run(2, "slices_load", "04-02 23:00", "04-02 23:00"),
        make_job_run(3, "slices_load", "04-03 23:00", "04-03 23:00"),
        make_job_run(4, "slices_load", "04-04 23:00", None),
        make_job_run(5, "feed_report", "04-04 08:00", "04-04 08:00"),
    ]
    data_dir = append_input_files(
        tmp_path, feed_actions=feed, message_actions=messages, job_runs=runs
    )
    assert collect_rows(loading.stale_load_days(spark, data_dir)) == [
        (parse_date("04-01"), 2, 1, 1, 0, "complete"),
        (parse_date("04-02"), 1, 3, 2, 1, "stale"),
        (parse_date("04-03"), 0, None, 1, 1, "missing"),
    ]


def test_log_quality_audit_counts_each_issue_type(spark, tmp_path):
    feed = [
        view(1, "04-01 10:00", f"04-01 {load_time}")
        for load_time in ("11:00", "11:00:01", "09:59")
    ]
    feed += [
        view(2, "04-01", action="View", os="iOS "),
        *[view(3, "04-01", action=None)] * 2,
    ]
    messages = [make_message(1, None, "04-01", os="")]
    data_dir = append_input_files(tmp_path, feed_actions=feed, message_actions=messages)
    assert collect_rows(loading.log_quality_audit(spark, data_dir).drop("date")) == [
        ("feed", 6, 3, 2, 1, 1, 1, 1),
        ("messages", 1, 0, 1, 0, 1, 0, 0),
    ]


def test_cohort_metrics_by_week_and_month(spark, turn_of_the_month):
    assert collect_rows(audience.cohort_metrics(spark, turn_of_the_month)) == [
        (parse_date("03-28"), 0, 2, 2, 4, 1, 0.25),
        (parse_date("03-28"), 1, 2, 1, 0, 1, None),
        (parse_date("04-04"), 0, 1, 1, 0, 0, None),
    ]
    monthly = audience.cohort_metrics(spark, turn_of_the_month, "month")
    assert collect_rows(monthly, "cohort", "month_offset", "users", "views") == [
        *[(parse_date("03-01"), 0, 1, 2), (parse_date("03-01"), 1, 1, 1)],
        (parse_date("04-01"), 0, 2, 1),
    ]


def test_retention_by_week(spark, turn_of_the_month):
    weekly = audience.dashboard_retention(spark, turn_of_the_month, period="week")
    assert collect_rows(
        weekly, "cohort", "week_offset", "cohort_size", "retention"
    ) == [
        *[(parse_date("03-28"), 0, 2, 1.0), (parse_date("03-28"), 1, 2, 0.5)],
        (parse_date("04-04"), 0, 1, 1.0),
    ]


def test_retention_excludes_users_with_tenure_shorter_than_offset(
    spark, turn_of_the_month
):
    assert collect_rows(
        audience.retention_by_first_service(spark, turn_of_the_month)
    ) == [
        ("feed_only", 0, 3, 3, 1.0),
        ("feed_only", 1, 2, 1, 0.5),
        ("feed_only", 2, 1, 0, 0.0),
        ("feed_only", 3, 1, 1, 1.0),
        ("feed_only", 4, 1, 0, 0.0),
        ("messages_only", 0, 1, 1, 1.0),
        ("messages_only", 1, 1, 0, 0.0),
    ]


def test_users_inactive_for_under_a_week_are_censored(spark, tmp_path):
    activity_spans = [
        ("04", "04"),
        ("05", "07"),
        ("10", "14"),
        ("04", "13"),
        ("04", "20"),
    ]
    feed = [
        view(user, f"04-{day}")
        for user, span in enumerate(activity_spans)
        for day in span
    ]
    curve = audience.user_survival(
        spark, append_input_files(tmp_path, feed_actions=feed)
    )
    assert collect_rows(curve.drop("cohort")) == approx_rows(
        *[(0, 5, 1, 0, 0.8), (2, 4, 1, 0, 0.6), (4, 3, 0, 1, 0.6)],
        *[(9, 2, 1, 0, 0.3), (16, 1, 0, 1, 0.3)],
    )


def test_funnel_stages_must_occur_in_order_within_first_period(spark, tmp_path):
    feed = [view(1, "04-04 10:00"), make_like(1, "04-04 10:00"), view(1, "04-05")]
    feed += [
        make_like(2, "04-04 09:00"),
        view(2, "04-04 10:00"),
        make_like(2, "04-04 12:00"),
    ]
    feed += [view(3, "04-04 10:00"), make_like(3, "04-05")]
    messages = [
        make_message(1, None, "04-04 10:00"),
        make_message(2, 1, "04-04 11:00"),
        make_message(4, 1, "04-04"),
    ]
    data_dir = append_input_files(tmp_path, feed_actions=feed, message_actions=messages)
    assert collect_rows(
        audience.activation_funnel(spark, data_dir, ["day", "week"]).drop("cohort")
    ) == [
        ("day", 1, 4, None, 2, 0.5),
        ("day", 2, 3, 0.75, 2, 2 / 3),
        ("day", 3, 2, 2 / 3, 1, 0.5),
        ("day", 4, 1, 0.5, 1, 1.0),
        ("week", 1, 4, None, None, None),
        ("week", 2, 3, 0.75, None, None),
        ("week", 3, 3, 1.0, None, None),
        ("week", 4, 1, 1 / 3, None, None),
    ]
