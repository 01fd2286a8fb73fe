"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

Trie nodes are traversed in pairs. Following different branches adds one bit error, and a node pair
is pruned once it exceeds the error budget.

For a budget of k, the bits are split into k + 1 blocks. By the cycle lemma, any two fingerprints
within distance k have a block rotation whose first j blocks contain fewer than j errors, for every
j. One trie is therefore traversed for each of the k + 1 rotations, with the budget increasing by one
per block. This misses no matches and avoids errors near the root, where they are most expensive.

Spark expands the top levels of the tries until every node pair fits in one task, regardless of data
skew. Each task then traverses the remaining levels locally.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.dedup.trie_walk import FINGERPRINT_BITS, build_spanning_forest
from feedlens.operators.joins import join_lookup
from feedlens.session import get_shuffle_partitions
from feedlens.sources.shared import materialize

# Maximum number of fingerprints under a node pair that a single task will traverse.
ROWS_PER_TASK = 20_000

_BITS_PER_STEP = 4
_PAIR_KEYS = ["rotation", "low", "high"]


def _rotate_left(bits: Column, shift: int) -> Column:
    if shift == 0:
        return bits
    return F.shiftleft(bits, shift).bitwiseOR(
        F.shiftrightunsigned(bits, FINGERPRINT_BITS - shift)
    )


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("path", FINGERPRINT_BITS - depth)


def _assign_node_pairs(members: DataFrame, depth: int, partner: Column) -> DataFrame:
    """Key each fingerprint by the node pair formed by its prefix at ``depth`` and ``partner``."""
    prefix = _prefix(depth)
    low = F.least(prefix, partner).alias("low")
    high = F.greatest(prefix, partner).alias("high")
    return members.select("rotation", low, high, "path", "node")


def _descend(
    members: DataFrame, depth: int, next_depth: int, max_errors: int
) -> DataFrame:
    """Expand node pairs into their descendant pairs with at most ``max_errors`` bit errors."""
    partner = F.col("low").bitwiseXOR(F.col("high")).bitwiseXOR(_prefix(depth))
    start = F.shiftleft(partner, next_depth - depth)
    descendants = F.sequence(start, start.bitwiseOR((1 << (next_depth - depth)) - 1))
    candidates = members.withColumn("partner", F.explode(descendants)).filter(
        F.bit_count(F.col("partner").bitwiseXOR(_prefix(next_depth))) <= max_errors
    )
    return _assign_node_pairs(candidates, next_depth, F.col("partner"))


def _traverse_partitions(
    members: DataFrame, depth: int, budgets: list[int], num_groups: int
) -> DataFrame:
    def traverse_group(table: pa.Table) -> pa.Table:
        return build_spanning_forest(table, depth, budgets)

    bucketed = members.withColumn(
        "group", F.pmod(F.xxhash64(*_PAIR_KEYS), F.lit(num_groups))
    )
    return bucketed.groupBy("group").applyInArrow(traverse_group, "src long, dst long")


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``src, dst`` edges whose connected components are exactly the near-duplicate groups.

    ``nodes`` holds distinct fingerprints in ``node``. Two match if their Hamming distance is at most
    ``max_distance``. Each task reduces its matches to a spanning forest, so the edge count of a
    dense cluster is linear in its size rather than quadratic.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or task_rows < 2:
        raise ValueError(
            f"max_distance must lie from 0 to {FINGERPRINT_BITS - 1}, and task_rows be at least 2"
        )
    starts = [
        FINGERPRINT_BITS * block // (max_distance + 1)
        for block in range(max_distance + 1)
    ]
    budgets = [
        sum(start < depth for start in starts[1:])
        for depth in range(FINGERPRINT_BITS + 1)
    ]
    paths = F.array(*(_rotate_left(F.col("node"), start) for start in starts))
    rotations = nodes.select("node", F.posexplode(paths).alias("rotation", "path"))

    depth = FINGERPRINT_BITS // (max_distance + 1)
    members = _assign_node_pairs(rotations, depth, _prefix(depth))
    edge_dfs = []
    while True:
        prefix = _prefix(depth)
        has_both_nodes = (F.min(prefix) == F.col("low")) & (
            F.max(prefix) == F.col("high")
        )
        pairs = members.groupBy(*_PAIR_KEYS).agg(
            F.count("*").alias("size"), has_both_nodes.alias("alive")
        )
        num_rows, max_size = pairs.agg(
            F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
        ).first()
        num_groups = max(
            get_shuffle_partitions(nodes.sparkSession), num_rows // task_rows
        )
        if max_size <= task_rows:
            return reduce(
                DataFrame.union,
                edge_dfs,
                _traverse_partitions(members, depth, budgets, num_groups),
            )
        flagged = join_lookup(
            members, pairs.filter(F.col("size") > task_rows), _PAIR_KEYS, "left"
        )
        small_pair_members = flagged.filter("size IS NULL").select(*members.columns)
        edge_dfs.append(
            _traverse_partitions(small_pair_members, depth, budgets, num_groups)
        )
        next_depth = min(depth + _BITS_PER_STEP, FINGERPRINT_BITS)
        members = materialize(
            _descend(flagged.filter("alive"), depth, next_depth, budgets[next_depth])
        )
        depth = next_depth
