from datetime import timedelta

from feedlens.plans.monitoring import jobs
from feedlens.plans.monitoring.buckets import get_or_create_bucket_table
from tests.building import utc_time, append_input_files, make_message, view
from tests.comparing import collect_rows, list_data_files


def test_polling_publishes_each_alert_once_with_chart(spark, warehouse, tmp_path):
    baseline_events = [
        view(1, utc_time("04-21 18:15") - timedelta(minutes=15 * n)) for n in range(20)
    ]
    spike_events = [view(1, "04-21 18:44:59")] * 3 + [view(1, "04-21 18:45")] * 8
    data_dir = append_input_files(tmp_path, feed_actions=baseline_events + spike_events)
    for now in ("04-21 18:35", "04-21 18:50", "04-21 18:59", "04-21 19:00"):
        jobs.anomaly_alert_run(spark, data_dir, utc_time(now), warehouse=warehouse)

    outbox_df = warehouse.read("outbox")
    assert collect_rows(outbox_df, "ts", "message") == [
        (
            utc_time("04-21 18:30"),
            "Metric views is at 3, a change of 200.00% from the previous bucket.",
        ),
        (
            utc_time("04-21 18:45"),
            "Metric views is at 8, a change of 166.67% from the previous bucket.",
        ),
    ]
    chart = collect_rows(outbox_df.orderBy("ts").limit(1).selectExpr("inline(chart)"))
    assert len(chart) == 21
    assert chart[-1] == ("views", utc_time("04-21 18:30"), 3, 1, 1)


def test_outage_buckets_appear_only_in_gap_filled_metrics(spark, tmp_path):
    feed = [view(1, "04-21 10:15"), view(1, "04-21 11:00")]
    data_dir = append_input_files(
        tmp_path, feed_actions=feed, message_actions=[make_message(1, 2, "04-21 10:00")]
    )
    assert collect_rows(jobs.bucket_metrics(spark, data_dir), "views", "messages") == [
        (1, 0),
        (1, 0),
    ]
    gap_filled_df = jobs.bucket_metrics_gap_filled(spark, data_dir)
    gap_lengths = [
        row[1:]
        for row in collect_rows(gap_filled_df, "ts", "feed_silent", "messages_silent")
    ]
    assert gap_lengths == [(1, 0), (0, 1), (1, 2), (2, 3), (0, 4)]


def test_full_outage_alerts_only_if_empty_buckets_are_kept(spark, tmp_path):
    baseline_events = [
        view(1, utc_time("04-21 18:15") - timedelta(minutes=15 * n)) for n in range(20)
    ]
    data_dir = append_input_files(tmp_path, feed_actions=baseline_events)
    assert jobs.anomaly_alert_run(spark, data_dir).filter("alert").isEmpty()
    alerts_df = jobs.anomaly_alert_run(spark, data_dir, keep_empty=True).filter("alert")
    assert collect_rows(alerts_df, "metric", "value") == [("dau_feed", 0), ("views", 0)]


def test_refresh_overwrites_only_yesterday_and_today(spark, warehouse, tmp_path):
    def run_refresh(now):
        stored_df = jobs.bucket_refresh(spark, data_dir, [utc_time(now)], warehouse)
        return collect_rows(stored_df, "ts", "views")

    feed = [view(1, day) for day in ("04-19", "04-20", "04-21 06:00")]
    late_events = [view(1, day, loaded="04-21 07:00") for day in ("04-19", "04-20")]
    data_dir = append_input_files(tmp_path, feed_actions=feed + late_events)
    assert run_refresh("04-20 12:00") == [
        (utc_time("04-19"), 1),
        (utc_time("04-20"), 1),
    ]
    initial_files = list_data_files(get_or_create_bucket_table(warehouse, "buckets"))

    for _ in range(2):
        assert run_refresh("04-21 07:00") == [
            (utc_time("04-19"), 1),
            (utc_time("04-20"), 2),
            (utc_time("04-21 06:00"), 1),
        ]
    (unchanged_file,) = initial_files & list_data_files(
        get_or_create_bucket_table(warehouse, "buckets")
    )
    assert unchanged_file.startswith("date=2022-04-19/")
    assert run_refresh("04-21 06:10") == [
        (utc_time("04-19"), 1),
        (utc_time("04-20"), 1),
    ]
