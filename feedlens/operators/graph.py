"""Graph algorithms implemented as joins and aggregations over a ``src, dst`` edge table.

Adjacency lists are never collected: messages to a hub are combined map-side, and its outgoing edges
are distributed across tasks. Results are checkpointed to the shared folder every few iterations to
truncate lineage, so losing an executor only recomputes those iterations.
"""

from functools import reduce
from itertools import batched, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.errors import ConvergenceError
from feedlens.operators.joins import (
    fits_broadcast,
    join_materialized_lookup,
    join_lookup,
)
from feedlens.session import get_shuffle_partitions
from feedlens.sources.shared import materialize, materialize_and_count

# Approximate limit on the number of a single node's edges joined in one task.
EDGES_PER_SHARD = 1_000_000
# Breadth-first search unions and materializes its levels whenever it has this many.
LEVELS_PER_PLAN = 32
# Label propagation has converged once at most this fraction of nodes changes in an iteration.
CONVERGENCE_FRACTION = 0.01
MAX_VOTING_STEPS = 200

_STEPS_PER_CHECKPOINT = 4
_EXTRAPOLATE_AFTER = (2, 4, 6, 8)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and emit each remaining edge in both directions."""
    other_cols = [column for column in edges.columns if column not in ("src", "dst")]
    directions = "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    return edges.filter("src != dst").selectExpr(directions, *other_cols)


def _follow_pointers(
    df: DataFrame, column: str, pointers: DataFrame, size: int
) -> DataFrame:
    """Map each node in ``column`` to its target, if any, in ``pointers`` (up to ``size`` rows)."""
    joined = join_materialized_lookup(
        df, pointers.toDF(column, "_target"), size, [column], "left"
    )
    remapped = joined.withColumn(column, F.coalesce("_target", column)).select(
        *df.columns
    )
    # A non-broadcast join scans its input twice to detect skew, so materialize for the next join.
    return (
        remapped
        if fits_broadcast(pointers, size)
        else materialize_and_count(remapped)[0]
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node ID) and ``component_size``.

    Uses randomized contraction (Bögeholz et al., 2020): each node merges into the node with the
    lowest hash in its neighbourhood, and this repeats on the contracted graph until no edges
    remain. The number of iterations is logarithmic regardless of the graph's diameter.
    """
    active_edges = symmetrize_edges(edges).select("src", "dst")
    labels = nodes.withColumn("label", F.col("node"))
    for step in count():
        active_edges, edge_count = materialize_and_count(
            active_edges.filter("src != dst").distinct()
        )
        if edge_count == 0:
            break
        candidate = f"if(xxhash64({step}, dst) < xxhash64({step}, src), dst, src)"
        target = F.expr(f"min_by({candidate}, xxhash64({step}, {candidate})) AS target")
        pointers = materialize(active_edges.groupBy("src").agg(target))
        merges = materialize(_follow_pointers(pointers, "target", pointers, edge_count))
        labels = _follow_pointers(labels, "label", merges, edge_count)
        active_edges = _follow_pointers(
            _follow_pointers(active_edges, "src", merges, edge_count),
            "dst",
            merges,
            edge_count,
        )

    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return join_lookup(labels, components, ["label"]).drop("label")


def nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Runs a multi-source breadth-first search, breaking ties by the smallest source. Edges are
    undirected, so only the current and previous frontiers need to be checked for visited nodes.
    """
    undirected_edges = materialize(
        symmetrize_edges(edges).select(F.col("src").alias("node"), "dst").distinct()
    )
    frontier = materialize(sources.selectExpr("node", "0 AS hops", "node AS source"))
    prev_frontier, levels = frontier, [frontier]
    while frontier_size := frontier.count():
        candidates = join_materialized_lookup(
            undirected_edges, frontier, frontier_size, ["node"]
        ).selectExpr("dst AS node", "hops + 1 AS hops", "source")
        visited = frontier.union(prev_frontier).select(
            "node", F.lit(True).alias("known")
        )
        reached = (
            candidates.unionByName(visited, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *(F.min(column).alias(column) for column in ("hops", "source", "known"))
            )
        )
        prev_frontier = frontier
        frontier = materialize(reached.filter("known IS NULL").drop("known"))
        levels.append(frontier)
        if len(levels) == LEVELS_PER_PLAN:
            levels = [materialize(reduce(DataFrame.union, levels))]
    return reduce(DataFrame.union, levels)


class _Adjacency:
    """Weighted edges, materialized for repeated joins with a table of their ``src`` nodes.

    A hub's edges are salted into shards, and its node row is replicated once per shard.
    """

    def __init__(self, edges: DataFrame):
        endpoints = edges.selectExpr(
            "stack(2, src, weight, dst, NULL) AS (node, weight)"
        )
        degrees = materialize(
            endpoints.groupBy("node")
            .agg(
                F.count("weight").alias("out_degree"),
                F.sum("weight").alias("out_weight"),
            )
            .withColumn("shards", F.expr(f"int(out_degree div {EDGES_PER_SHARD}) + 1"))
        )
        node_count, self._most_shards = degrees.agg(
            F.count("*"), F.max("shards")
        ).first()
        # A shuffle hash join holds one partition of nodes in memory; a sort-merge join can spill.
        fits_in_memory = fits_broadcast(
            degrees, node_count // get_shuffle_partitions(edges.sparkSession)
        )
        self._strategy = "shuffle_hash" if fits_in_memory else "merge"
        self.nodes = degrees.select("node", "shards")
        self._outgoing = materialize(
            join_materialized_lookup(
                edges.withColumnRenamed("src", "node"), degrees, node_count, ["node"]
            )
            .withColumn("shard", F.pmod(F.hash("dst"), "shards"))
            .drop("shards")
        )

    def along_edges(self, node_df: DataFrame) -> DataFrame:
        """Join rows of ``nodes`` to their outgoing edges, ``out_degree`` and ``out_weight``."""
        if self._most_shards == 1:
            # Rows that were just aggregated by node are already co-partitioned with their edges.
            return self._outgoing.join(node_df.hint(self._strategy), "node")
        replicated = node_df.withColumn(
            "shard", F.expr("explode(sequence(0, shards - 1))")
        )
        return self._outgoing.join(replicated.hint(self._strategy), ["node", "shard"])


def _run_power_iterations(
    adjacency: _Adjacency, state: DataFrame, damping: float
) -> DataFrame:
    """Run a batch of iterations, tracking the current, previous and first batch's visit gains."""
    base_state = state.selectExpr(
        "node",
        "shards",
        "first_gain",
        "gain AS last_gain",
        "visits AS before",
        "1D AS visits",
    )
    passthrough_aggs = [
        F.max(name).alias(name)
        for name in ("shards", "first_gain", "last_gain", "before")
    ]
    contribution_expr = f"{damping}D * visits * weight / out_weight AS visits"
    for _ in range(_STEPS_PER_CHECKPOINT):
        contributions = adjacency.along_edges(state).selectExpr(
            "dst AS node", contribution_expr
        )
        combined = base_state.unionByName(contributions, allowMissingColumns=True)
        state = combined.groupBy("node").agg(
            *passthrough_aggs, F.sum("visits").alias("visits")
        )
    gain_cols = {
        "gain": F.expr("visits - before"),
        "first_gain": F.coalesce("first_gain", "visits"),
    }
    return materialize(state.withColumns(gain_cols))


def _extrapolate_gains(state: DataFrame, damping: float) -> DataFrame:
    """Add each node's remaining gain to ``visits``, assuming gains decay at their current rate."""
    max_rate = damping**_STEPS_PER_CHECKPOINT
    rate = F.expr(f"least(greatest(try_divide(gain, last_gain), 0), {max_rate}D)")
    return state.withColumn(
        "visits", F.col("visits") + F.col("gain") * rate / (1 - rate)
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    ``edges`` has one row per node pair, with a ``weight``. Scores are proportional to the expected
    visits of random walks that start once at each node and continue with probability ``damping``.
    This is equivalent to redistributing the score of dangling nodes uniformly.

    Iterations run in batches, with a few extrapolations to speed up convergence. If no node's gain
    in a batch exceeds a fraction ``e`` of its gain in the first batch, the relative error of every
    node's visits is at most ``e``, regardless of the state the batch started from.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    adjacency = _Adjacency(edges)
    state = adjacency.nodes.selectExpr(
        "*", "double(NULL) AS first_gain", "0D gain", "0D visits"
    )
    error_expr = (
        "greatest(max(gain / first_gain), 0) - least(min(gain / first_gain), 0)"
    )
    for batch_number in count(1):
        state = _run_power_iterations(adjacency, state, damping)
        error, total_visits = state.selectExpr(error_expr, "sum(visits)").first()
        if error <= tolerance / (1 + tolerance):
            break
        if batch_number in _EXTRAPOLATE_AFTER:
            state = _extrapolate_gains(state, damping)
    return state.select("node", (F.col("visits") / total_visits).alias("score"))


def _update_labels(
    adjacency: _Adjacency, state: DataFrame, hub_degree: int, step: int
) -> DataFrame:
    """Compute each node's next ``label``; ``own`` is true if the label is unchanged."""
    # Use integer votes so that sums and ties do not depend on row order.
    votes = f"bigint(1e6 * weight / (1 + out_degree / {hub_degree}))"
    neighbour_vote = (
        f"struct(dst AS node, label, {votes} AS votes, int(NULL) AS shards)"
    )
    self_vote = "struct(node, label, 0L AS votes, shards)"
    skip_update = f"pmod(xxhash64({step}, node), 4) = 0"
    winner = F.expr(f"max(struct(own AND {skip_update}, votes, own, label)) AS winner")
    return (
        adjacency.along_edges(state)
        .selectExpr(f"inline(array({neighbour_vote}, {self_vote}))")
        .groupBy("node", "label")
        .agg(F.sum("votes").alias("votes"), F.max("shards").alias("shards"))
        .withColumn("own", F.col("shards").isNotNull())
        .groupBy("node")
        .agg(winner, F.max("shards").alias("shards"))
        .select("node", "shards", "winner.label", "winner.own")
    )


def label_propagation(
    edges: DataFrame, hub_degree: int, tolerance: float = CONVERGENCE_FRACTION
) -> DataFrame:
    """Assign a community ``label`` to each ``node`` by label propagation (Raghavan et al., 2007).

    ``edges`` must contain each pair in both directions, with a ``weight``. Nodes repeatedly adopt
    the label with the highest weighted vote among their neighbours until at most a ``tolerance``
    fraction of them changes. Raises ``ConvergenceError`` if the iteration limit is reached first.

    A node with ``hub_degree`` neighbours gets half a vote, and larger hubs get less, so that no hub
    collapses the graph into one community. A quarter of the nodes skip each update to prevent
    labels from oscillating between neighbours.
    """
    adjacency = _Adjacency(edges)
    state = adjacency.nodes.withColumn("label", F.col("node"))
    for steps in batched(range(MAX_VOTING_STEPS), _STEPS_PER_CHECKPOINT):
        for step in steps:
            state = _update_labels(adjacency, state, hub_degree, step)
        state = materialize(state)
        changed_fraction = state.agg(F.expr("avg(int(NOT own))")).first()[0]
        if changed_fraction is None or changed_fraction <= tolerance:
            return state.select("node", "label")
    raise ConvergenceError("label propagation", MAX_VOTING_STEPS)
