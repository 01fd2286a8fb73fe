from datetime import date

from feedlens.plans.reporting import jobs
from tests.building import utc_time, append_input_files, make_like, make_message, view
from tests.comparing import collect_rows

YESTERDAY = date(2022, 4, 20)


def test_feed_report_covers_exactly_seven_days(spark, tmp_path):
    out_of_range = [view(9, "04-13 23:59:59.999999"), view(9, "04-21")]
    in_range = [
        make_like(1, "04-14"),
        make_like(1, "04-20"),
        view(2, "04-20", action="View"),
    ]
    data_dir = append_input_files(
        tmp_path, feed_actions=out_of_range + in_range + [view(1, "04-20")] * 3
    )
    report = collect_rows(jobs.feed_report(spark, data_dir))
    inactive_days = [(0, 0, 0, None)] * 5
    assert [row[1:5] for row in report] == [
        (1, 0, 1, None),
        *inactive_days,
        (2, 3, 1, 0.3333),
    ]
    assert (
        report[-1][5]
        == "Feed for 2022-04-20\nActive users: 2\nViews: 3\nLikes: 1\nCTR: 0.3333"
    )


def test_rerun_replaces_only_the_matching_report(spark, warehouse, tmp_path):
    data_dir = append_input_files(tmp_path, feed_actions=[view(1, "04-20")])
    jobs.app_report(spark, data_dir, recipient="team", warehouse=warehouse)
    for recipient in ("team", "board"):
        jobs.feed_report(spark, data_dir, recipient=recipient, warehouse=warehouse)
    append_input_files(tmp_path, feed_actions=[view(2, "04-20")])
    jobs.feed_report(spark, data_dir, recipient="team", warehouse=warehouse)

    outbox_df = warehouse.read("outbox").selectExpr(
        "*", "message LIKE '%Views: 2%' AS is_new"
    )
    assert collect_rows(outbox_df, "kind", "period", "recipient", "is_new") == [
        ("app_report", YESTERDAY, "team", False),
        ("feed_report", YESTERDAY, "board", False),
        ("feed_report", YESTERDAY, "team", True),
    ]
    dau_df = (
        outbox_df.filter("is_new").selectExpr("inline(chart)").filter("metric = 'dau'")
    )
    assert collect_rows(dau_df, "ts", "value") == [
        (utc_time(f"04-{d}"), 2 * (d == 20)) for d in range(14, 21)
    ]


def test_cross_service_users_require_same_day_activity(spark, tmp_path):
    feed = [view(1, "04-20"), view(1, "04-20", os="Android")]
    feed += [view(2, "04-19 23:59"), view(3, "04-20")]
    messages = [make_message(1, None, "04-20"), make_message(2, 3, "04-20")]
    report_df = jobs.app_report(
        spark, append_input_files(tmp_path, feed_actions=feed, message_actions=messages)
    )
    columns = ("date", "dau_feed", "ios", "android", "dau_msg", "user_cnt")
    assert collect_rows(report_df, *columns)[-1] == (YESTERDAY, 2, 2, 1, 2, 1)


def test_outbox_replay_replaces_entry_with_latest_attempt(spark, warehouse, tmp_path):
    def make_job_run(attempt, started_at):
        scheduled_run = {"job": "feed_report", "scheduled_at": utc_time("04-21 08:00")}
        return {
            **scheduled_run,
            "run_id": attempt,
            "attempt": attempt,
            "started_at": utc_time(started_at),
        }

    feed = [
        view(1, "04-20", loaded="04-21 08:00"),
        view(2, "04-20", loaded="04-21 08:01"),
    ]
    data_dir = append_input_files(tmp_path, feed_actions=feed)
    for attempt, started_at in enumerate(["04-21 08:00", "04-21 08:05"], 1):
        append_input_files(tmp_path, job_runs=[make_job_run(attempt, started_at)])
        outbox_df = jobs.report_outbox_replay(spark, data_dir, warehouse)
        assert collect_rows(outbox_df, "attempts", "run_id", "dau", "msg_cnt") == [
            (attempt,) * 3 + (None,)
        ]


def test_dashboard_refresh_overwrites_existing_rows(spark, warehouse, tmp_path):
    data_dir = append_input_files(
        tmp_path, feed_actions=[view(1, "04-14 00:20"), make_like(1, "04-20 00:29:59")]
    )
    assert jobs.dashboard_live_feed(spark, data_dir, warehouse=warehouse).count() == 75
    jobs.dashboard_live_feed(spark, data_dir, utc_time("04-21 00:30"), warehouse)
    stored_df = warehouse.read("dashboard_live_feed")
    assert collect_rows(
        stored_df, "ts", "users", "likes_day_ago", "views_week_ago"
    ) == [
        (utc_time("04-21 00:00"), 0, 0, 0),
        (utc_time("04-21 00:15"), 0, 1, 1),
    ]
    assert jobs.dashboard_live_feed(
        spark, data_dir, utc_time("04-22 00:14"), warehouse
    ).isEmpty()
