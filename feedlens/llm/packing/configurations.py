"""Solve the cutting-stock LP for a few sizes by column generation (Gilmore and Gomory, 1961)."""

from collections.abc import Iterator

import numpy as np

# Maximum relative gap between the solution's bin count and the LP optimum (Farley, 1990).
_TOLERANCE = 1e-4
_EPSILON = 1e-9


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the item counts per size that maximize one bin's total price (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size_index in np.argsort(sizes).tolist():
        size = int(sizes[size_index])
        price = prices[size_index]
        if price <= best_value[size] + _EPSILON:
            continue
        for start in range(size, capacity + 1, size):
            stop = min(start + size, capacity + 1)
            candidate = best_value[start - size : stop - size] + price
            last_item[start:stop][candidate > best_value[start:stop]] = size_index
            np.maximum(best_value[start:stop], candidate, out=best_value[start:stop])
    counts, remaining = np.zeros(len(sizes)), capacity
    while (size_index := last_item[remaining]) >= 0:
        counts[size_index] += 1
        remaining -= sizes[size_index]
    return counts


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each bin configuration, as indices into ``sizes``, with the number of bins using it.

    Bin counts are rounded down from the fractional optimum, which leaves at most one bin's worth
    of items unpacked per size.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / basis.diagonal())
    # Equal demands tie at every pivot; perturb them to keep the simplex method from cycling.
    bins = inverse @ (
        demands + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    )
    while True:
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        nonzero = np.flatnonzero(entering)
        direction = inverse[:, nonzero] @ entering[nonzero]
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[np.argmin(bins[candidates] / direction[candidates])]
        pivot_row = inverse[leaving] / direction[leaving]
        step = bins[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        bins -= direction * step
        basis[leaving], inverse[leaving], bins[leaving] = entering, pivot_row, step
    for counts, num_bins in zip(basis.astype(int), bins.tolist()):
        if num_bins >= 1:
            yield np.repeat(np.arange(len(sizes)), counts).tolist(), int(num_bins)
