"""Fixtures for a shared Spark session, the sample data, and a fresh warehouse per test."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, SparkSession

from feedlens import Warehouse, build_session
from feedlens.session import session_settings
from tests.building import (
    make_arrow_table,
    append_input_files,
    generate_edge_case_tables,
)

# Disable broadcast joins and partition coalescing so small inputs exercise large-data code paths.
LARGE_DATA_SETTINGS = {
    "spark.feedlens.broadcastRows": -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        # Use four cores and retry a failed task once.
        "spark.master": "local[4, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # A half-hour offset with daylight saving time exposes results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    with build_session("feedlens tests", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def sample() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as ``sf0.01`` to its sample directory."""
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale: os.path.join(root_dir, scale)


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("rough"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return append_input_files(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request, rough_dir, sample) -> str:
    """Return the directory of the dataset selected by ``parametrize_datasets``."""
    return rough_dir if request.param == "odd" else sample(request.param)


def parametrize_datasets(*datasets: str) -> pytest.MarkDecorator:
    """Parametrize ``data_dir`` by dataset: ``odd`` for edge cases, or a sample scale factor."""
    return pytest.mark.parametrize("data_dir", datasets, indirect=True)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def table_of(spark) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that builds a DataFrame from rows using the named input table's schema."""
    return lambda name, rows: spark.createDataFrame(make_arrow_table(name, rows))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_SETTINGS)
