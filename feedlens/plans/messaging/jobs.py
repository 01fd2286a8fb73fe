"""Entry points for messaging network analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens.defaults import TEST_END, TEST_START
from feedlens.operators.graph import CONVERGENCE_FRACTION
from feedlens.operators.ranges import filter_date_range
from feedlens.plans.messaging import network, pairs
from feedlens.sources.inputs import read_logs, read_messages
from feedlens.sources.warehouse import Warehouse


def message_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message volume, reciprocity and reply time for each sender-receiver pair."""
    return pairs.summarize_message_pairs(read_messages(spark, data_dir))


def message_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messenger users into connected components, within which experiments can spill over."""
    return network.find_connected_components(read_messages(spark, data_dir))


def message_communities(
    spark: SparkSession,
    data_dir: str,
    hub_degree: int = network.HUB_DEGREE,
    tolerance: float = CONVERGENCE_FRACTION,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Detect communities of messenger users for cluster-randomized experiments.

    Stores their modularity in the table ``message_communities_quality``.
    """
    members = network.detect_communities(
        read_messages(spark, data_dir), hub_degree, tolerance
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.store(
        "message_communities_quality", network.evaluate_communities(members)
    )
    return members


def message_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score messenger users by PageRank on the message graph."""
    return network.compute_influence(read_messages(spark, data_dir))


def experiment_spillover_hops(
    spark: SparkSession,
    data_dir: str,
    start: date = TEST_START,
    end: date = TEST_END,
    control: int = 1,
    treatment: int = 2,
) -> DataFrame:
    """Compute each control user's distance to the nearest treated user, to assess spillover."""
    feed, messages = (
        filter_date_range(log, start, end) for log in read_logs(spark, data_dir)
    )
    return network.hops_to_treated(feed, messages, control, treatment)
