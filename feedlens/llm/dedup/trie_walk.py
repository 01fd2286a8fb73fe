"""Task-local part of the trie self-join, which traverses small node pairs down to their leaves.

The trie is stored as a sorted array of paths, and each node is a range in that array. A node pair is
a column of five values: the start and stop of each range, and the accumulated bit errors.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

FINGERPRINT_BITS = 64

_PAIR_BATCH_SIZE = 1 << 15


def _root_pairs(table: pa.Table, paths: np.ndarray, depth: int) -> np.ndarray:
    """Build the initial node pairs from a table sorted by pair key and path."""
    keys = np.stack([table[name].to_numpy() for name in ("rotation", "low", "high")])
    starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    stops = np.append(starts[1:], len(paths))
    prefixes = paths >> np.uint64(FINGERPRINT_BITS - depth)
    splits = starts + np.add.reduceat(
        prefixes == np.repeat(prefixes[starts], stops - starts), starts
    )
    errors = np.bitwise_count((keys[1, starts] ^ keys[2, starts]).view(np.uint64))
    return np.stack([starts, splits, np.where(errors, splits, starts), stops, errors])


def _children(pairs: np.ndarray, zeros_before: np.ndarray) -> np.ndarray:
    """Expand each node pair into four child pairs, or three if a node is paired with itself."""
    left, left_stop, right, right_stop, errors = pairs
    left_split = left + zeros_before[left_stop] - zeros_before[left]
    right_split = right + zeros_before[right_stop] - zeros_before[right]
    return np.hstack(
        [
            np.stack([left, left_split, right, right_split, errors]),
            np.stack([left_split, left_stop, right_split, right_stop, errors]),
            np.stack([left, left_split, right_split, right_stop, errors + 1]),
            np.stack([left_split, left_stop, right, right_split, errors + 1])[
                :, left != right
            ],
        ]
    )


def _iter_near_leaf_pairs(
    paths: np.ndarray, roots: np.ndarray, root_depth: int, budgets: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for matching paths, traversing depth-first to limit memory."""
    bits = (
        np.unpackbits(paths.astype(">u8").view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .T
    )
    zeros_before = np.pad((1 - bits).cumsum(axis=1, dtype=np.int32), [(0, 0), (1, 0)])
    stack = [(root_depth, roots.astype(np.int32))]
    while stack:
        depth, pairs = stack.pop()
        left_sizes = pairs[1] - pairs[0]
        right_sizes = pairs[3] - pairs[2]
        is_candidate = (
            (left_sizes > 0) & (right_sizes > 0) & (pairs[4] <= budgets[depth])
        )
        # When both nodes hold a single path, compare the remaining bits directly.
        is_leaf_pair = (left_sizes == 1) & (right_sizes == 1)
        left, _, right, _, _ = pairs[:, is_candidate & is_leaf_pair]
        is_match = (
            np.bitwise_count(paths[left] ^ paths[right]) <= budgets[FINGERPRINT_BITS]
        )
        yield left[is_match], right[is_match]
        branching_pairs = pairs[:, is_candidate & ~is_leaf_pair]
        for start in range(0, branching_pairs.shape[1], _PAIR_BATCH_SIZE):
            batch = branching_pairs[:, start : start + _PAIR_BATCH_SIZE]
            stack.append((depth + 1, _children(batch, zeros_before[depth])))


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair in place, with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_spanning_forest(
    table: pa.Table, depth: int, budgets: Sequence[int]
) -> pa.Table:
    """Return a ``src, dst`` spanning forest of the near duplicates under the given node pairs.

    Each row holds a fingerprint (``node``), its ``path`` in the trie for one ``rotation``, and the
    trie nodes ``low`` and ``high`` at ``depth``, one of which contains it. ``budgets`` gives the
    maximum cumulative bit errors at each depth.
    """
    sort_keys = [table[name].to_numpy() for name in ("high", "low", "rotation")]
    table = table.take(
        np.lexsort([table["path"].to_numpy().view(np.uint64), *sort_keys])
    )
    paths = table["path"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(table["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _iter_near_leaf_pairs(
        paths, _root_pairs(table, paths, depth), depth, budgets
    ):
        _union_trees(roots, node_indices[left], node_indices[right])
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"src": nodes[has_parent], "dst": nodes[roots[has_parent]]})
