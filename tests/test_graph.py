import random
from itertools import combinations

import numpy as np
import pytest

from feedlens.errors import ConvergenceError
from feedlens.operators import graph
from feedlens.plans.messaging import duckdb_sql, jobs, network
from tests.building import make_message
from tests.comparing import assert_same_rows, collect_rows, query_duckdb
from tests.conftest import parametrize_datasets


def exact_pagerank(edges):
    """Solve the PageRank linear system for ``(src, dst, weight)`` edges."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for src, dst, weight in edges:
        weights[index[dst], index[src]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * weights / weights.sum(axis=0), np.full(n, 0.15 / n)
    )
    return dict(zip(nodes, scores))


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(0).sample(range(1000, 3000), 2000)
    edges = [*zip(chain, chain[1:]), *((leaf, 500) for leaf in range(100, 400)), (7, 7)]
    nodes_df = spark.createDataFrame(
        {(node,) for edge in edges for node in edge}, "node long"
    )
    components_df = graph.connected_components(
        nodes_df, spark.createDataFrame(edges, "src long, dst long")
    )
    sizes_df = components_df.groupBy("component", "component_size").count()
    assert collect_rows(sizes_df) == [(7, 1, 1), (100, 301, 301), (1000, 2000, 2000)]


def test_nearest_sources_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(graph, "LEVELS_PER_PLAN", 2)
    path = [9, 20, 21, 22, 3, 30, 31, 32]
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:]), (50, 51)], "src long, dst long"
    )
    sources_df = spark.createDataFrame([(9,), (3,)], "node long")
    assert collect_rows(graph.nearest_sources(sources_df, edges_df)) == [
        *[(3, 0, 3), (9, 0, 9), (20, 1, 9), (21, 2, 3), (22, 1, 3)],
        *[(30, 1, 3), (31, 2, 3), (32, 3, 3)],
    ]


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_with_sharded_hub_dangling_nodes_and_rank_sink(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_SHARD", 10)
    edges = [(0, leaf, leaf) for leaf in range(1, 40)] + [
        (leaf, 0, 1) for leaf in range(1, 20)
    ]
    edges += [(39, 50, 1), (50, 51, 2), (51, 50, 1)]
    scores_df = graph.pagerank(
        spark.createDataFrame(edges, "src long, dst long, weight long")
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        exact_pagerank(edges), rel=0.01
    )


@parametrize_datasets("odd", "sf0.01")
def test_message_influence_matches_exact_pagerank(spark, data_dir):
    edges = query_duckdb(duckdb_sql.WEIGHTED_EDGES, data_dir)
    result = jobs.message_influence(spark, data_dir).toPandas().set_index("user_id")
    assert dict(result.score) == pytest.approx(
        exact_pagerank(edges.to_numpy()), rel=0.01
    )
    assert result.score.sum() == pytest.approx(1)
    for column, endpoints in (
        ("users_sent", edges.user_id),
        ("users_received", edges.receiver_id),
    ):
        assert dict(result[column][result[column] > 0]) == dict(
            endpoints.value_counts()
        )


def test_communities_stay_separate_despite_shared_hub(table_of):
    cliques = [range(start, start + 6) for start in range(100, 2100, 100)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] * 3
    edges += [(user, 9999) for clique in cliques for user in clique]
    edges += [(clique[0], clique[0] + 101) for clique in cliques[:-1]] + [
        (5, 5),
        (6, None),
    ]
    messages_df = table_of(
        "message_actions", [make_message(src, dst, "04-01") for src, dst in edges]
    )

    communities_df = network.detect_communities(messages_df)
    members_df = communities_df.where("user_id BETWEEN 100 AND 2100")
    assert collect_rows(members_df, "user_id", "community") == [
        (u, c[0]) for c in cliques for u in c
    ]
    assert min(collect_rows(members_df, "internal_share"))[0] > 0.4
    assert collect_rows(communities_df.where("user_id < 100")) == [
        (5, 5, 1, None, 0),
        (6, 6, 1, None, 0),
    ]
    assert_same_rows(
        network.detect_communities(messages_df.repartition(3)), communities_df
    )


def test_sample_communities_have_high_modularity(spark, warehouse, sample):
    communities_df = jobs.message_communities(
        spark, sample("sf0.01"), warehouse=warehouse
    )
    community_by_user = dict(collect_rows(communities_df, "user_id", "community"))
    edges = query_duckdb(duckdb_sql.WEIGHTED_EDGES, sample("sf0.01"))
    src_labels = edges.user_id.map(community_by_user)
    dst_labels = edges.receiver_id.map(community_by_user)
    weights = edges.iloc[:, 2] / edges.iloc[:, 2].sum()
    degree_shares = (
        weights.groupby(src_labels)
        .sum()
        .add(weights.groupby(dst_labels).sum(), fill_value=0)
        / 2
    )
    modularity = weights[src_labels == dst_labels].sum() - (degree_shares**2).sum()
    assert modularity > 0.6
    report = warehouse.read("message_communities_quality").first()
    assert report.modularity == pytest.approx(modularity)


def test_label_propagation_raises_if_not_converged(table_of, monkeypatch):
    monkeypatch.setattr(graph, "MAX_VOTING_STEPS", 1)
    chain_df = table_of(
        "message_actions", [make_message(n, n + 1, "04-01") for n in range(20)]
    )
    with pytest.raises(ConvergenceError):
        network.detect_communities(chain_df)
