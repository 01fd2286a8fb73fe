"""Connected components, communities, influence and shortest paths in the message graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import graph
from feedlens.operators.joins import join_summary, join_lookup
from feedlens.sources.shared import materialize

# A person maintains about this many contacts; accounts with far more are service or shared accounts.
HUB_DEGREE = 25


def _edges(messages: DataFrame) -> DataFrame:
    return messages.selectExpr("user_id AS src", "receiver_id AS dst")


def _participants(messages: DataFrame) -> DataFrame:
    return (
        messages.selectExpr("explode(array(user_id, receiver_id)) AS node")
        .dropna()
        .distinct()
    )


def find_connected_components(messages: DataFrame) -> DataFrame:
    """Return each sender's and receiver's component, labeled by its minimum user id, and its size."""
    components = graph.connected_components(_participants(messages), _edges(messages))
    return components.withColumnRenamed("node", "user_id")


def compute_influence(messages: DataFrame) -> DataFrame:
    """Compute each user's out-degree, in-degree and message-weighted PageRank."""
    pairs = _edges(messages).filter("src != dst").groupBy("src", "dst")
    edges = materialize(pairs.agg(F.count("*").alias("weight")))
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, outward)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("count_if(outward) AS users_sent"),
        F.expr("count_if(NOT outward) AS users_received"),
    )
    return degrees.join(graph.pagerank(edges), "node").withColumnRenamed(
        "node", "user_id"
    )


def detect_communities(
    messages: DataFrame,
    hub_degree: int = HUB_DEGREE,
    tolerance: float = graph.CONVERGENCE_FRACTION,
) -> DataFrame:
    """Assign users to communities by label propagation, identifying each by its minimum user id.

    ``internal_share`` is the fraction of the members' sent and received messages that stay within
    the community, which indicates how well an arm made of whole communities is isolated. It is null
    for users with no contacts. ``messages`` is its denominator.
    """
    pairs = graph.symmetrize_edges(_edges(messages)).groupBy("src", "dst")
    edges = materialize(pairs.agg(F.count("*").alias("messages")))
    weighted_edges = edges.withColumn("weight", F.log1p("messages"))
    labels = graph.label_propagation(weighted_edges, hub_degree, tolerance)
    members = materialize(
        _participants(messages)
        .join(labels, "node", "left")
        .selectExpr("node AS user_id", "coalesce(label, node) AS label")
    )
    src_labeled_edges = materialize(
        join_lookup(edges, labels.toDF("src", "label"), ["src"])
    )
    message_stats = (
        join_lookup(src_labeled_edges, labels.toDF("dst", "other_label"), ["dst"])
        .groupBy("label")
        .agg(
            F.expr(
                "sum(if(label = other_label, messages, 0)) / sum(messages) AS internal_share"
            ),
            F.sum("messages").alias("messages"),
        )
    )
    communities = members.groupBy("label").agg(
        F.min("user_id").alias("community"), F.count("*").alias("community_size")
    )
    community_stats = communities.join(message_stats, "label", "left").fillna(
        {"messages": 0}
    )
    return join_lookup(members, community_stats, ["label"]).drop("label")


def evaluate_communities(members: DataFrame) -> DataFrame:
    """Return one row with the community count (``circles``), ``largest`` size and ``modularity``.

    Modularity is the fraction of messages within communities minus the fraction expected by chance
    (Newman and Girvan, 2004). A single community of all users scores 0, and well-separated
    communities score above 0.3.
    """
    communities = materialize(members.filter("user_id = community"))
    return join_summary(
        communities, communities.selectExpr("nullif(sum(messages), 0) AS total")
    ).selectExpr(
        "count(*) AS circles",
        "max(community_size) AS largest",
        "sum(messages / total * (internal_share - messages / total)) AS modularity",
    )


def hops_to_treated(
    feed: DataFrame, messages: DataFrame, control: int, treatment: int
) -> DataFrame:
    """Return the nearest treated user and the hop count to them for each control user."""
    control_users, treated_users = (
        feed.filter(F.col("exp_group") == arm).selectExpr("user_id AS node").distinct()
        for arm in (control, treatment)
    )
    nearest_treated = graph.nearest_sources(treated_users, _edges(messages))
    return control_users.join(nearest_treated, "node", "left").toDF(
        "user_id", "hops", "nearest_treated"
    )
