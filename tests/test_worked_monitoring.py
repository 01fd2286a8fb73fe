"""Test monitoring jobs against hand-computed results for small time series."""

from feedlens.functions.periods import BUCKET, DAY
from feedlens.plans.monitoring import jobs
from tests.building import (
    utc_time,
    make_job_run,
    append_input_files,
    make_incident,
    make_message,
    view,
)
from tests.comparing import approx_rows, collect_rows

START = utc_time("04-01 08:00")
# Any nine consecutive values have a mean of 10 and a sample standard deviation of 1.
BASELINE_COUNTS = ([12, 10, 10, 10, 8, 10, 10, 10, 10] * 2)[:13]
BASELINE_END = START + 13 * BUCKET


def make_view_series(counts, start=START, step=BUCKET, **overrides):
    timestamps = (
        start + i * step for i, count in enumerate(counts) for _ in range(count)
    )
    return [view(1, ts, **overrides) for ts in timestamps]


def test_slice_anomaly_is_detected_when_total_is_constant(spark, tmp_path):
    ios_counts = [*BASELINE_COUNTS, 14]
    feed = make_view_series(ios_counts) + make_view_series(
        [30 - views for views in ios_counts], os="Android"
    )
    data_dir = append_input_files(tmp_path, feed_actions=feed)
    assert collect_rows(jobs.slice_anomaly_history(spark, data_dir)) == approx_rows(
        ("os - iOS", "views", BASELINE_END, 14, 6.5, 13.5, 0.4)
    )
    assert (
        collect_rows(
            jobs.slice_anomaly_history(spark, data_dir, dims=["age", "gender"])
        )
        == []
    )


def test_alert_run_evaluates_only_selected_metrics(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path, feed_actions=make_view_series([*BASELINE_COUNTS, 14])
    )
    now = BASELINE_END + BUCKET
    evaluations = jobs.anomaly_alert_run(
        spark, data_dir, now, metrics=["views", "likes"]
    )
    assert collect_rows(evaluations, "metric", "value", "alert") == [
        ("likes", 0, False),
        ("views", 14, True),
    ]


def test_poll_alert_clears_after_late_rows_arrive(spark, tmp_path):
    feed = make_view_series([*BASELINE_COUNTS, 3]) + make_view_series(
        [7], BASELINE_END, loaded="04-01 11:40"
    )
    start_times = {1: "08:14", 2: "11:29", 3: "11:30", 4: "11:40"}
    polls = [
        make_job_run(run_id, "alerts", f"04-01 {time}", f"04-01 {time}")
        for run_id, time in start_times.items()
    ]
    replayed = jobs.alert_polls_replay(
        spark, append_input_files(tmp_path, feed_actions=feed, job_runs=polls)
    )
    assert collect_rows(
        replayed.filter("metric = 'views'").drop("metric")
    ) == approx_rows(
        (2, BASELINE_END - BUCKET, 10, None, None, False),
        (3, BASELINE_END, 3, 6.5, 13.5, True),
        (4, BASELINE_END, 10, 6.5, 13.5, False),
    )


def test_top_movers_are_reported_for_changes_over_thirty_percent(spark, tmp_path):
    female_user_attrs = {"gender": 0, "age": None, "post_id": 10}
    feed = (
        make_view_series([10, 10, 7], post_id=9)
        + [view(2, START + BUCKET, **female_user_attrs)] * 3
    )
    movers = jobs.metric_change_drivers(
        spark, append_input_files(tmp_path, feed_actions=feed)
    )
    assert set(collect_rows(movers, "ts", "total_change")) == {(START + 2 * BUCKET, -6)}
    assert collect_rows(movers.drop("ts", "total_change")) == [
        *[("age", "20", -3), ("gender", "female", -3), ("os", "iOS", -6)],
        *[("post_id", "10", -3), ("user_id", "1", -3)],
    ]


def test_seasonal_anomalies_use_nine_day_median_baseline(spark, tmp_path):
    feed = make_view_series([10, 10, 8, 12, 8, 12, 7, 13, 50, 20, 1], step=DAY)
    evaluations = jobs.seasonal_anomalies(
        spark, append_input_files(tmp_path, feed_actions=feed)
    )
    assert collect_rows(
        evaluations.filter("metric = 'views' AND value IN (50, 20, 1)").drop("metric")
    ) == [
        (START + 8 * DAY, 50, None, None, False),
        (START + 9 * DAY, 20, 10, 2, False),
        (START + 10 * DAY, 1, 12, 4, False),
    ]
    append_input_files(tmp_path, feed_actions=make_view_series([1], START + 9 * DAY))
    alerts = jobs.seasonal_anomalies(spark, str(tmp_path)).filter("alert")
    assert collect_rows(alerts, "value", "expected", "mad") == [(21, 10, 2)]


def test_threshold_tuning_selects_widest_band_that_detects_incident(spark, tmp_path):
    incidents = [
        make_incident(1, "04-01 11:29"),
        make_incident(2, "04-01 10:00", "04-01 11:15"),
    ]
    data_dir = append_input_files(
        tmp_path,
        feed_actions=make_view_series([*BASELINE_COUNTS, 14]),
        incidents=incidents,
    )
    scores = jobs.alert_threshold_tuning(spark, data_dir).filter("service = 'feed'")
    assert collect_rows(scores.drop("service")) == approx_rows(
        *((width, 1, 1, 1, 2 / 3, width == 3.5) for width in (2, 2.5, 3, 3.5)),
        *((width, 0, 0, 0, 0, False) for width in (4, 5)),
    )


def test_incident_impact_uses_median_of_prior_days_as_baseline(spark, tmp_path):
    incidents = [
        make_incident(1, "04-05 08:00"),
        make_incident(2, "04-01 08:00", "04-02 08:00"),
    ]
    feed = make_view_series([4, 0, 6, 9, 1], step=DAY)
    messages = [make_message(1, 2, "04-04 08:59")]
    data_dir = append_input_files(
        tmp_path, feed_actions=feed, message_actions=messages, incidents=incidents
    )
    assert collect_rows(
        jobs.incident_impact(spark, data_dir, ["views", "messages"], dims=[])
    ) == [
        (1, "all", "messages", 0, 0.0, None),
        (1, "all", "views", 1, 5.0, -0.8),
        (2, "all", "views", 4, None, None),
    ]
