from itertools import combinations

import pytest
from pyspark.sql import functions as F

from feedlens.plans.audience import duckdb_sql, jobs, sketches
from tests.building import utc_time, append_input_files, view
from tests.comparing import collect_rows, query_duckdb
from tests.conftest import parametrize_datasets


def to_pandas(df):
    return df.toArrow().to_pandas(date_as_object=False)


def test_user_is_new_then_retained_then_churned_then_returned(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path, feed_actions=[view(1, f"04-0{day}") for day in (4, 5, 7)]
    )
    churn_rows = collect_rows(jobs.user_churn(spark, data_dir).where("period = 'day'"))
    assert [row[3:] for row in churn_rows] == [
        (1, 0, 0, 0),
        (0, 1, 0, 0),
        (0, 0, 0, 1),
        (0, 0, 1, 0),
    ]
    retention_rows = collect_rows(
        jobs.dashboard_retention(spark, data_dir), "day_offset", "retention"
    )
    assert retention_rows == [(0, 1), (1, 1), (2, 0), (3, 1)]


@pytest.mark.parametrize("job", [jobs.rolling_active_users, jobs.approx_active_users])
def test_rolling_active_users_include_dates_without_activity(spark, tmp_path, job):
    data_dir = append_input_files(
        tmp_path, feed_actions=[view(1, "03-01"), view(1, "04-10")]
    )
    active_users_df = job(spark, data_dir)
    feed_counts = [
        row[2:5] for row in collect_rows(active_users_df.where("service = 'feed'"))
    ]
    assert feed_counts == [
        (1, 1, 1),
        *[(0, 1, 1)] * 6,
        *[(0, 0, 1)] * 23,
        *[(0, 0, 0)] * 10,
        (1, 1, 1),
    ]
    assert (
        collect_rows(active_users_df.where("service = 'messages'"), "mau")
        == [(0,)] * 41
    )


@parametrize_datasets("odd", "sf0.1")
def test_approx_active_users_are_within_five_percent(spark, data_dir):
    exact = query_duckdb(duckdb_sql.ROLLING_AUDIENCES, data_dir)
    estimated = to_pandas(jobs.approx_active_users(spark, data_dir))
    exact, estimated = (
        df.sort_values(["service", "date"]) for df in (exact, estimated)
    )
    for metric in ("dau", "wau", "mau"):
        assert list(estimated[metric]) == pytest.approx(list(exact[metric]), rel=0.05)


def test_uses_persisted_sketches_when_old_logs_are_missing(spark, warehouse, tmp_path):
    old_dir = append_input_files(
        tmp_path / "old", feed_actions=[view(1, "04-01"), view(2, "04-02")]
    )
    new_dir = append_input_files(
        tmp_path / "new", feed_actions=[view(2, "04-02"), view(3, "04-02")]
    )
    jobs.approx_active_users(spark, old_dir, warehouse=warehouse)
    estimates_df = jobs.approx_active_users(
        spark, new_dir, utc_time("04-02").date(), warehouse
    )
    assert collect_rows(estimates_df.where("service = 'app'"), "dau", "wau") == [
        (1, 1),
        (2, 3),
    ]


def test_overlaps_cover_every_pair_of_audiences(spark, rough_dir):
    audiences = query_duckdb(duckdb_sql.WEEKLY_AUDIENCES, rough_dir)
    expected = [
        (a.service, a.week.date(), b.service, b.week.date())
        + (len({*a.users} | {*b.users}), len({*a.users} & {*b.users}))
        for a, b in combinations(audiences.itertuples(), 2)
    ]
    assert collect_rows(jobs.approx_audience_overlap(spark, rough_dir)) == sorted(
        expected
    )


def test_estimates_overlap_when_audiences_exceed_sketch_capacity(spark):
    def make_weekly_activity(day, first_user_id):
        users_df = spark.range(first_user_id, first_user_id + 600_000).toDF("user_id")
        return users_df.withColumns(
            {"time": F.lit(utc_time(day)), "feed_rows": F.lit(1)}
        )

    overlap = sketches.estimate_overlaps(
        make_weekly_activity("04-04", 0).union(make_weekly_activity("04-11", 400_000))
    ).first()
    assert overlap[4:] == pytest.approx((1_000_000, 200_000), abs=30_000)


@parametrize_datasets("odd", "sf0.1")
def test_activity_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    counts = query_duckdb(duckdb_sql.DAILY_USER_COUNTS, data_dir).groupby(
        ["date", "metric"]
    )["n"]
    quantiles = to_pandas(jobs.approx_activity_quantiles(spark, data_dir))
    assert len(quantiles) == 3 * counts.ngroups
    for row in quantiles.itertuples():
        population = counts.get_group((row.date, row.metric))
        assert row.users == len(population)
        assert 100 * (population < row.value).mean() <= row.percentile + 0.5
        assert 100 * (population <= row.value).mean() >= row.percentile - 0.5


@parametrize_datasets("odd", "sf0.1")
def test_finds_heavy_hitters_with_bounded_count_error(spark, data_dir):
    exact = query_duckdb(duckdb_sql.DAILY_ID_COUNTS, data_dir)
    joined = exact.merge(
        to_pandas(jobs.approx_heavy_hitters(spark, data_dir)), how="outer"
    )
    reported = joined[joined.est_rows.notna()]
    assert joined[joined.n >= 0.02 * joined.total].est_rows.notna().all()
    assert (reported.n >= 0.01 * reported.total).all()
    assert (reported.total_rows == reported.total).all()
    assert ((reported.est_rows - reported.n).abs() <= 0.005 * reported.total).all()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 1000 < 333 THEN -1 WHEN id % 1000 < 353 THEN -2 "
    user_id_expr += "WHEN id % 1000 < 362 THEN -3 ELSE id END AS user_id"
    events_df = spark.range(1_000_000).select(
        F.expr(user_id_expr), F.lit(utc_time("04-01")).alias("time")
    )
    estimated_counts = dict(
        collect_rows(
            sketches.find_heavy_hitters(events_df, user="user_id"), "id", "est_rows"
        )
    )
    assert estimated_counts == pytest.approx({-1: 333_000, -2: 20_000}, abs=5_000)
