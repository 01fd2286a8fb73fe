from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedlens import Warehouse
from feedlens.plans.reporting.jobs import catalog_statement, daily_dau
from feedlens.sources import shared
from feedlens.sources.inputs import validate_input_schema, read_feed
from feedlens.sources.schemas import SchemaMismatch
from feedlens.sources.statements import run_statement
from feedlens.streaming.jobs import stream_cross_users
from tests.building import append_input_files, make_like, make_message, view
from tests.comparing import collect_rows, list_data_files

SCHEMA = "id long, text string, day date"
MONDAY = date(2022, 4, 18)
TUESDAY = date(2022, 4, 19)


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(records, SCHEMA)


@pytest.fixture(params=[["day"], []], ids=["partitioned", "unpartitioned"])
def table(request, warehouse, frame):
    notes_table = warehouse.table("notes", SCHEMA, request.param)
    notes_table.append(frame((1, "a", MONDAY), (2, "b", TUESDAY), (3, "c", TUESDAY)))
    return notes_table


def test_upsert_replaces_rows_by_key(table, frame):
    for _ in range(2):
        table.upsert(frame((2, "new", TUESDAY), (4, "d", TUESDAY)), ["id"])
    assert collect_rows(table.read(), "id", "text") == [
        (1, "a"),
        (2, "new"),
        (3, "c"),
        (4, "d"),
    ]


def test_insert_missing_preserves_existing_rows(table, frame):
    for _ in range(2):
        table.insert_missing(frame((2, "new", TUESDAY), (4, "d", TUESDAY)), ["id"])
    assert collect_rows(table.read(), "id", "text") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]


def test_delete_removes_rows_including_last_in_partition(table, frame):
    table.delete(
        frame((1, "any", MONDAY), (2, "any", TUESDAY), (9, "any", TUESDAY)), ["id"]
    )
    assert collect_rows(table.read(), "id") == [(3,)]


def test_failed_replace_preserves_existing_rows(table, frame):
    failing_df = frame((9, "x", TUESDAY)).selectExpr(
        "id", "string(raise_error(text)) AS text", "day"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_rows(table.read(), "id") == [(1,), (2,), (3,)]


def test_new_database_registers_existing_files(spark, warehouse, table):
    reopened = Warehouse(spark, warehouse.location, shared.generate_unique_name())
    assert collect_rows(reopened.read("notes")) == collect_rows(table.read())
    assert collect_rows(
        reopened.table("notes", SCHEMA, table.partition_by).read()
    ) == collect_rows(table.read())


def test_retry_after_crash_does_not_duplicate_unregistered_partition_rows(
    spark, warehouse, frame
):
    table = warehouse.table("notes", SCHEMA, ["day"])
    table.append(frame((1, "a", MONDAY)))
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (day = '{MONDAY}')")
    reopened = Warehouse(spark, warehouse.location, warehouse.database)
    reopened.table("notes", SCHEMA, ["day"]).insert_missing(
        frame((1, "a", MONDAY)), ["id"]
    )
    assert collect_rows(table.read(), "id") == [(1,)]


def test_database_cannot_be_opened_at_another_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="choose another name"):
        Warehouse(spark, str(tmp_path), warehouse.database)


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(
        spark, f"{tmp_path}/it's 100% mine/", shared.generate_unique_name()
    )
    assert warehouse.store("numbers", spark.range(3)).count() == 3


def test_table_is_not_overwritten_on_schema_mismatch(spark, warehouse, table):
    for target_warehouse in (
        warehouse,
        Warehouse(spark, warehouse.location, shared.generate_unique_name()),
    ):
        with pytest.raises(SchemaMismatch, match="other is missing"):
            target_warehouse.store("notes", spark.range(1).toDF("other"))
    assert table.read().count() == 3


def test_replace_overwrites_only_target_partitions(warehouse, frame):
    table = warehouse.table("notes", SCHEMA, ["day"])
    table.replace(frame((1, "a", MONDAY)))
    monday_files = list_data_files(table)
    table.replace(frame((2, "b", TUESDAY)))
    assert monday_files < list_data_files(table)
    table.replace_where(frame(), F.col("day") > MONDAY)
    assert collect_rows(table.read(), "id") == [(1,)]


@pytest.mark.parametrize("name", ["a.b", "../x", "x; DROP TABLE y", ""])
def test_unsafe_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name, SCHEMA)


def test_schema_validation_reports_every_mismatch(spark, rough_dir, tmp_path):
    validate_input_schema(spark, rough_dir, "feed_actions")
    invalid_df = read_feed(spark, rough_dir).selectExpr(
        "* EXCEPT (os, age)", "string(age) AS age"
    )
    invalid_df.write.parquet(str(tmp_path / "feed_actions.parquet"))
    with pytest.raises(
        SchemaMismatch, match="feed_actions: age is string, not int; os is missing"
    ):
        validate_input_schema(spark, str(tmp_path), "feed_actions")


def test_statement_parameters_prevent_sql_injection(spark, rough_dir):
    def count_rows(source, os):
        statement = "SELECT count(*) FROM IDENTIFIER(:source) WHERE os = :os"
        return run_statement(
            spark, rough_dir, statement, {"source": source}, {"os": os}
        ).first()[0]

    assert count_rows("message_actions", "iOS") > 0
    # Simulated SQL injection attempts.
    assert count_rows("feed_actions", "' OR ''='") == 0
    for source in ("feed_actions; SELECT 1", "default.absent", "parquet.`/etc`"):
        with pytest.raises(ValueError, match="unknown source|not a valid name"):
            count_rows(source, "iOS")


def test_statements_jobs_and_streams_read_logs_from_catalog(spark, warehouse, tmp_path):
    feed = [
        view(2, "04-18 09:00"),
        make_like(2, "04-18 10:00"),
        view(3, "04-18"),
        view(1, "04-18"),
    ]
    messages = [
        make_message(1, receiver_id, "04-18 10:00")
        for receiver_id in (2, 2, 3, 4, 1, None)
    ]
    data_dir = append_input_files(tmp_path, feed_actions=feed, message_actions=messages)
    for _ in range(2):
        result_df = catalog_statement(spark, data_dir, warehouse=warehouse)
        assert collect_rows(result_df) == [(MONDAY, 4, 3, 2, 1, 0, 1)]
    catalog_source = f"catalog:{warehouse.database}"
    assert collect_rows(daily_dau(spark, catalog_source)) == [(MONDAY, 3)]
    assert collect_rows(stream_cross_users(spark, catalog_source)) == [(MONDAY, 1)]


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={shared.CHECKPOINT_DIR_KEY: "hdfs:///scratch"}
    )
    assert shared.get_checkpoint_dir(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match=shared.CHECKPOINT_DIR_KEY):
        shared.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
