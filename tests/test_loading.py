from datetime import date

import pytest

from feedlens.plans.loading import duckdb_sql, jobs, user_state
from feedlens.plans.loading.slices import get_or_create_slice_table
from feedlens.sources.ledger import ArrivalLedger
from tests.building import append_input_files, make_like, make_message, view
from tests.comparing import assert_matches_sql, collect_rows, list_data_files

PROFILE_A = {"gender": 1, "age": 20, "os": "iOS"}
PROFILE_B = {"gender": 0, "age": 30, "os": "Android"}
PROFILE_C = {"gender": 0, "age": 20, "os": "iOS"}


@pytest.fixture
def one_day(tmp_path):
    """Write one day of events where users 2 and 4 receive three of five messages but send none."""
    feed = [view(1, "04-20", **PROFILE_A)] * 2 + [
        make_like(1, "04-20", **PROFILE_A),
        view(2, "04-20", **PROFILE_B),
    ]
    message_specs = [
        (1, 2, PROFILE_A),
        (1, 2, PROFILE_A),
        (1, 3, PROFILE_A),
        (3, 1, PROFILE_C),
        (3, 4, PROFILE_C),
    ]
    messages = [
        make_message(sender, receiver, "04-20", **profile)
        for sender, receiver, profile in message_specs
    ]
    return append_input_files(tmp_path, feed_actions=feed, message_actions=messages)


@pytest.fixture
def four_days(tmp_path):
    feed = [view(1, "04-17"), view(1, "04-18"), view(2, "04-20 23:59:59", os="Android")]
    return append_input_files(
        tmp_path, feed_actions=feed, message_actions=[make_message(1, 1, "04-19")]
    )


@pytest.fixture
def crash_before_recording(monkeypatch):
    """Return a function that makes ``ArrivalLedger.record`` fail once for the given day."""

    def inject_failure(day):
        def failing_record(ledger, arrivals):
            if any(arrival.day == day for arrival in arrivals):
                monkeypatch.undo()
                raise ConnectionError
            original_record(ledger, arrivals)

        original_record = ArrivalLedger.record
        monkeypatch.setattr(ArrivalLedger, "record", failing_record)

    return inject_failure


def test_daily_load_computes_expected_slice_metrics(spark, one_day):
    assert collect_rows(jobs.daily_slices_load(spark, one_day).drop("event_date")) == [
        ("age - 20", 1, 2, 2, 5, 2, 4),
        ("age - 30", 0, 1, 0, 0, 0, 0),
        ("gender - female", 0, 1, 1, 2, 1, 2),
        ("gender - male", 1, 2, 1, 3, 1, 2),
        ("os - Android", 0, 1, 0, 0, 0, 0),
        ("os - iOS", 1, 2, 2, 5, 2, 4),
    ]


def test_reconciles_received_messages_dropped_by_daily_load(spark, one_day):
    reconciled_df = jobs.slices_reconcile(spark, one_day)
    assert collect_rows(reconciled_df, "messages", "lost", "credited") == [(5, 3, 2)]
    activity_df = jobs.user_activity_with_receivers(spark, one_day)
    assert collect_rows(activity_df, "user_id", "gender", "messages_received") == [
        *[(1, "male", 1), (2, "female", 2), (3, "female", 1)],
        (4, "unknown", 1),
    ]
    slices_df = jobs.daily_slices_load(spark, one_day, include_receivers=True)
    assert collect_rows(
        slices_df.filter("metrics LIKE 'os%'"), "metrics", "messages_received"
    ) == [
        ("os - Android", 2),
        ("os - iOS", 2),
        ("os - unknown", 1),
    ]


def test_daily_load_rerun_overwrites_only_its_partition(spark, warehouse, four_days):
    jobs.daily_slices_load(spark, four_days, date(2022, 4, 18), warehouse, "target")
    files_before = list_data_files(get_or_create_slice_table(warehouse, "target"))
    for _ in range(2):
        stored_df = jobs.daily_slices_load(
            spark, four_days, date(2022, 4, 21), warehouse, "target"
        )
    assert collect_rows(stored_df.groupBy("event_date").count()) == [
        (date(2022, 4, d), 3) for d in (17, 20)
    ]
    assert files_before < list_data_files(
        get_or_create_slice_table(warehouse, "target")
    )


def test_backfill_resumes_after_crash(
    spark, warehouse, four_days, crash_before_recording
):
    crash_before_recording(date(2022, 4, 19))
    with pytest.raises(ConnectionError):
        jobs.slices_backfill(spark, four_days, days_per_step=2, warehouse=warehouse)
    assert ArrivalLedger(warehouse, "slices").days() == [
        date(2022, 4, 17),
        date(2022, 4, 18),
    ]
    files_at_crash = list_data_files(get_or_create_slice_table(warehouse, "slices"))

    resumed_df = jobs.slices_backfill(spark, four_days, warehouse=warehouse)
    assert_matches_sql(resumed_df, duckdb_sql.ALL_SLICES, four_days)
    unchanged_files = files_at_crash & list_data_files(
        get_or_create_slice_table(warehouse, "slices")
    )
    assert {file.split("/")[0] for file in unchanged_files} == {
        f"event_date=2022-04-{d}" for d in (17, 18)
    }


def test_backfill_loads_only_requested_date_range(spark, four_days):
    loaded_df = jobs.slices_backfill(
        spark, four_days, date(2022, 4, 18), date(2022, 4, 19)
    )
    assert {
        event_date.day for (event_date,) in collect_rows(loaded_df, "event_date")
    } == {18, 19}


def test_late_arriving_rows_rewrite_only_affected_partitions(
    spark, warehouse, four_days, tmp_path
):
    jobs.slices_late_merge(spark, four_days, warehouse=warehouse)
    files_before = list_data_files(get_or_create_slice_table(warehouse, "slices"))
    late_rows = [
        make_like(1, "04-18", loaded="04-21", age=21),
        view(1, "04-18", loaded="04-22", action="x"),
    ]
    append_input_files(tmp_path, feed_actions=late_rows)

    merged_df = jobs.slices_late_merge(spark, four_days, warehouse=warehouse)
    assert collect_rows(
        merged_df.filter("status != 'unchanged'"), "metrics", "status"
    ) == [
        ("age - 21", "inserted"),
        ("gender - male", "updated"),
        ("os - iOS", "updated"),
    ]
    rewritten_files = files_before - list_data_files(
        get_or_create_slice_table(warehouse, "slices")
    )
    assert [file.split("/")[0] for file in rewritten_files] == ["event_date=2022-04-18"]

    files_before = list_data_files(get_or_create_slice_table(warehouse, "slices"))
    rerun_df = jobs.slices_late_merge(spark, four_days, warehouse=warehouse)
    assert (
        list_data_files(get_or_create_slice_table(warehouse, "slices")) == files_before
    )
    assert set(collect_rows(rerun_df, "status")) == {("unchanged",)}
    assert_matches_sql(rerun_df.drop("status"), duckdb_sql.ALL_SLICES, four_days)


def test_user_state_upsert_is_idempotent_after_crash_and_replay(
    spark, warehouse, four_days, tmp_path, crash_before_recording
):
    late_rows = [
        view(1, "04-17 12:00", loaded="04-22", os="Android"),
        view(3, "04-23", os=None),
    ]
    append_input_files(tmp_path, feed_actions=late_rows)
    crash_before_recording(date(2022, 4, 22))
    with pytest.raises(ConnectionError):
        jobs.user_state_upsert(spark, four_days, warehouse=warehouse)
    run_day = date(2022, 4, 22)
    partial_state_df = jobs.user_state_upsert(
        spark, four_days, run_day=run_day, warehouse=warehouse
    )
    assert collect_rows(partial_state_df, "user_id", "views") == [(1, 2), (2, 1)]

    for _ in range(2):
        state_df = jobs.user_state_upsert(spark, four_days, warehouse=warehouse)
        assert_matches_sql(state_df, duckdb_sql.USER_STATE, four_days)
    assert [day.day for day in ArrivalLedger(warehouse, "users").days()] == [21, 22, 23]


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.user_state_upsert, duckdb_sql.USER_STATE),
        (jobs.slices_backfill, duckdb_sql.ALL_SLICES),
        (jobs.slices_late_merge, duckdb_sql.ALL_SLICES),
    ],
    ids=["users", "backfill", "merge"],
)
def test_rerun_processes_new_rows_for_partially_loaded_day(
    spark, warehouse, tmp_path, job, statement
):
    batches = [
        [view(1, "01-05"), view(2, "04-22 09:00"), view(1, "04-22 10:00")],
        [
            view(1, "04-22 10:00"),
            make_like(3, "04-18", loaded="04-22 23:00"),
            view(1, "04-23"),
        ],
    ]
    for batch in batches:
        result_df = job(
            spark, append_input_files(tmp_path, feed_actions=batch), warehouse=warehouse
        )
    assert_matches_sql(result_df.drop("status"), statement, str(tmp_path))


@pytest.mark.usefixtures("as_if_large")
def test_user_state_upsert_shuffles_batch_but_not_bucketed_table(
    spark, four_days, monkeypatch, capsys
):
    def merge_and_explain(*args, **kwargs):
        merged_df = original_merge_batch(*args, **kwargs)
        merged_df.explain()
        return merged_df

    original_merge_batch = user_state.merge_batch
    monkeypatch.setattr(user_state, "merge_batch", merge_and_explain)
    jobs.user_state_upsert(spark, four_days, daily_from=date(2022, 4, 20))
    plans = capsys.readouterr().out
    assert plans.count("Exchange") == plans.count("Bucketed: true") == 2


def test_slice_dimensions_are_configurable_and_validated(spark, one_day):
    by_age_df = jobs.daily_slices_load(spark, one_day, dims=["age"])
    assert collect_rows(by_age_df, "metrics", "views") == [
        ("age - 20", 2),
        ("age - 30", 1),
    ]
    with pytest.raises(ValueError, match="dims must be among"):
        jobs.daily_slices_load(spark, one_day, dims=["country"])
