"""Tests for physical plan properties that affect performance at scale."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedlens.functions.periods import utc_date
from feedlens.operators.joins import (
    BROADCAST_SETTING,
    join_summary,
    join_lookup,
    join_selective,
    join_sparse,
    prepare_lookup,
    prefilter_by_keys,
)
from feedlens.operators.ranges import filter_previous_days, on_days
from feedlens.operators.resampling import sample_with_replacement, build_sampling_pool
from feedlens.plans.audience import jobs as audience
from feedlens.plans.engagement import jobs as engagement
from feedlens.plans.experiments import jobs as experiments
from feedlens.plans.loading import slices
from feedlens.plans.monitoring import jobs as monitoring
from feedlens.plans.reporting import dashboards, reports
from feedlens.plans.reporting.jobs import source_query
from feedlens.sources.inputs import read_feed, read_logs
from tests.building import utc_time
from tests.comparing import assert_same_rows

RUN_DAY = date(2022, 4, 21)


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_date_range_jobs_push_down_time_filters_to_every_scan(
    spark, rough_dir, plan_of
):
    feed_df, messages_df = read_logs(spark, rough_dir)
    for df in (
        reports.app_report(feed_df, messages_df, RUN_DAY),
        slices.slices_for_days(
            feed_df, messages_df, [date(2022, 4, 4), date(2022, 4, 20)]
        ),
        dashboards.compute_live_feed_metrics(feed_df, utc_time("04-21 12:00")),
        monitoring.bucket_metrics(spark, rough_dir),
        experiments.arm_summary(spark, rough_dir),
    ):
        plan = plan_of(df)
        pushed_filters = re.findall(
            r"_actions\.parquet.*PushedFilters: \[(.*?)\], ReadSchema", plan
        )
        assert pushed_filters
        assert all(
            "GreaterThanOrEqual(time" in filters and "LessThan(time" in filters
            for filters in pushed_filters
        )
        assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_feed_report_reads_three_columns_in_one_scan(spark, rough_dir, plan_of):
    plan = plan_of(reports.feed_report(read_feed(spark, rough_dir), RUN_DAY))
    read_schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    assert read_schemas == ["user_id:bigint,action:string,time:timestamp"]


def test_day_partitions_are_pruned(spark, rough_dir, tmp_path, plan_of):
    feed_df = read_feed(spark, rough_dir)
    with_date_df = feed_df.withColumn("event_date", utc_date())
    with_date_df.write.partitionBy("event_date").parquet(
        str(tmp_path / "feed_actions.parquet")
    )
    partitioned_df = read_feed(spark, str(tmp_path))
    for filtered_df in (
        filter_previous_days(partitioned_df, RUN_DAY),
        on_days(partitioned_df, [date(2022, 4, 20)]),
    ):
        assert re.search(r"PartitionFilters: \[[^\]]*2022-04-20", plan_of(filtered_df))
        assert_same_rows(
            filtered_df.drop("event_date"), filter_previous_days(feed_df, RUN_DAY)
        )
    query_df = source_query(spark, str(tmp_path), number_by=[])
    assert re.search(
        r"PartitionFilters: \[[^\]]*2022-04-14[^\]]*2022-04-20", plan_of(query_df)
    )


def test_app_report_scans_each_log_once(spark, rough_dir, plan_of):
    assert (
        plan_of(reports.app_report(*read_logs(spark, rough_dir), RUN_DAY)).count(
            "FileScan"
        )
        == 2
    )


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (engagement.like_attribution, 1),
        (engagement.post_performance, 1),
        (engagement.user_sessions, 2),
        (audience.approx_activity_quantiles, 2),
        (monitoring.anomaly_history, 3),
    ],
)
def test_number_of_shuffles(spark, sample, plan_of, job, shuffles):
    assert plan_of(job(spark, sample("sf0.01"))).count("Exchange") == shuffles


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("limit, is_broadcast", [(100, True), (99, False)])
def test_lookup_is_broadcast_only_within_threshold(
    spark, configure, plan_of, limit, is_broadcast
):
    configure({BROADCAST_SETTING: limit})
    joined_df = spark.range(1000).join(prepare_lookup(spark.range(100)), "id")
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


@pytest.mark.parametrize("limit", [1000, 10])
def test_resampling_join_never_broadcasts_draws(spark, configure, plan_of, limit):
    configure({BROADCAST_SETTING: limit})
    units_df = spark.range(100).selectExpr("id", "id % 2 AS arm")
    draws_df = sample_with_replacement(
        build_sampling_pool(units_df, "arm", "id"), "arm", 50, 20, seed=0
    )
    assert len(draws_df.toArrow()) == 2000
    assert not re.search(r"BroadcastHashJoin \[_number.*BuildLeft", plan_of(draws_df))


@pytest.mark.usefixtures("as_if_large")
def test_aqe_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    events_df = spark.range(100_000).selectExpr(
        "xxhash64(id) AS x", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_summary(events_df, events_df.groupBy("key").count(), ["key"])
    assert len(joined_df.toArrow()) == 100_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_salted_when_aqe_is_disabled(spark, configure):
    configure({"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False})
    events_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 30_000, 2).selectExpr(
        "int(id) AS key", "id + 1 AS value"
    )
    joined_df = join_lookup(events_df, lookup_df, ["key"], "left")
    assert_same_rows(
        joined_df,
        events_df.selectExpr("key", "id", "if(key % 2 = 0, key + 1, NULL) value"),
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3000
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 1_000_000, 50).selectExpr("int(id) AS id")
    filtered_df = prefilter_by_keys(spark.range(1_000_000), keys_df, ["id"])
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 50 = 0)", "count_if(id % 50 > 0)"
    ).first()
    assert matches == 20_000 and false_positives < 200


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(
    "size", [10**3, 10**6, 10**9], ids=["broadcast", "sieved", "plain"]
)
def test_sparse_join_matches_regular_join(spark, monkeypatch, how, size):
    # A prefilter this small produces many false positives.
    monkeypatch.setattr("feedlens.operators.joins._SIEVE_ROWS", 1)
    left_df = spark.range(3000).selectExpr(
        "id AS payload", "nullif(id % 1500, 7) AS id"
    )
    lookup_df = spark.range(0, 2000, 7).selectExpr(
        "nullif(id % 1750, 14) AS id", "id AS value"
    )
    joined_df = join_sparse(left_df, lookup_df, size, ["id"], how)
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(lookup_df, "id", how).collect()
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_rows_are_prefiltered_before_shuffle(spark, capsys, how):
    left_df = spark.range(100).selectExpr("id", "-id AS payload")
    lookup_df = spark.range(6).selectExpr("id % 3 AS id", "id AS value")
    if how in ("inner", "left_semi"):
        joined_df = join_selective(left_df, lookup_df, ["id"], how)
    else:
        joined_df = join_sparse(left_df, lookup_df, 6, ["id"], how)
    joined_df.explain()
    joins_top_down = re.findall(
        "SortMergeJoin|BroadcastHashJoin", capsys.readouterr().out
    )
    assert joins_top_down[:2] == ["SortMergeJoin", "BroadcastHashJoin"]
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(lookup_df, "id", how).collect()
    )
