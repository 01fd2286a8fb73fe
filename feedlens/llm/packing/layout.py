"""Build sequence layouts by linear grouping (Fernandez de la Vega and Lueker, 1981) and best fit.

A layout is computed from the length histogram alone and stores identical sequences as one run, so
its size and cost scale with sequence capacity rather than with the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from feedlens.llm.packing.configurations import solve_configuration_lp

# (length, piece count) pairs, longest first.
Queue = deque[tuple[int, int]]

_WASTE_TOLERANCE = 5e-4

_get_free_space = attrgetter("free")


class Run(NamedTuple):
    """Identical ``sequences``, each holding (length, copies) pairs with ``free`` tokens unused."""

    sequences: int
    free: int
    content: tuple[tuple[int, int], ...] = ()

    def extended(self, num_sequences: int, length: int, copies: int) -> "Run":
        """Return a run of ``num_sequences`` with ``copies`` pieces of ``length`` added to each."""
        return Run(
            num_sequences,
            self.free - length * copies,
            (*self.content, (length, copies)),
        )


def _pop_pieces(queue: Queue, limit: int) -> Iterator[tuple[int, int]]:
    """Pop up to ``limit`` pieces from the front of the queue, as (length, count) pairs."""
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
            count = limit
        limit -= count
        yield length, count


def round_up_in_groups(histogram: Mapping[int, int], groups: int) -> dict[int, Queue]:
    """Split pieces by length into equal-count groups, keyed by each group's maximum length.

    No rounding is needed if there are at most ``groups`` distinct lengths.
    """
    queue = deque(sorted(histogram.items(), reverse=True))
    if len(queue) <= groups:
        return {length: deque([(length, count)]) for length, count in queue}
    group_size = -(-sum(histogram.values()) // groups)
    rounded: dict[int, Queue] = {}
    while queue:
        rounded.setdefault(queue[0][0], deque()).extend(_pop_pieces(queue, group_size))
    return rounded


def _fill_slots(slots: Iterable[Queue], num_sequences: int, capacity: int) -> list[Run]:
    """Fill each slot in ``num_sequences`` sequences from its group, until the group is empty."""
    runs = [Run(num_sequences, capacity)]
    for group in slots:
        next_runs = []
        for run in runs:
            parts = [
                run.extended(n, length, 1)
                for length, n in _pop_pieces(group, run.sequences)
            ]
            if unfilled := run.sequences - sum(part.sequences for part in parts):
                parts.append(run._replace(sequences=unfilled))
            next_runs += parts
        runs = next_runs
    return [run for run in runs if run.content]


def best_fit(
    runs: Iterable[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Apply best-fit decreasing: add each piece to the fullest sequence it fits, or a new one."""
    runs = sorted(runs, key=_get_free_space)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_index = bisect_left(runs, length, key=_get_free_space)
            run = (
                runs.pop(best_index) if best_index < len(runs) else Run(count, capacity)
            )
            # The chosen sequence remains the best fit until no more pieces of this length fit.
            copies = min(run.free // length, count)
            num_sequences = min(run.sequences, count // copies)
            insort(
                runs, run.extended(num_sequences, length, copies), key=_get_free_space
            )
            if run.content and num_sequences < run.sequences:
                insort(
                    runs,
                    run._replace(sequences=run.sequences - num_sequences),
                    key=_get_free_space,
                )
            count -= num_sequences * copies
    return runs


def build_layout(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Run]:
    """Build a sequence layout that holds exactly the pieces in a length histogram.

    Pieces longer than ``small_share`` of the capacity are rounded up into ``groups`` groups, and
    the optimal configurations for the rounded sizes are filled with actual pieces. Best fit then
    adds the small pieces and the few large ones left over from rounding the LP solution.
    """
    remaining = Counter(
        {size: n for size, n in histogram.items() if size <= small_share * capacity}
    )
    rounded = round_up_in_groups(Counter(histogram) - remaining, groups)
    queues = list(rounded.values())
    sizes = np.array(list(rounded), int)
    demands = np.array([sum(count for _, count in queue) for queue in queues])
    runs = []
    for size_indices, num_sequences in solve_configuration_lp(sizes, demands, capacity):
        runs += _fill_slots(
            (queues[index] for index in size_indices), num_sequences, capacity
        )
    for queue in queues:
        for length, count in queue:
            remaining[length] += count
    return best_fit(runs, remaining, capacity)


def find_best_layout(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int,
    small_shares: Iterable[float],
) -> list[Run]:
    """Return the ``build_layout`` result with the fewest sequences across ``small_shares``.

    A lower threshold lets the LP combine more pieces, but rounds more of them up. The search stops
    early once a layout wastes less than one sequence plus a small tolerance.
    """
    lower_bound = sum(length * count for length, count in histogram.items()) / capacity
    layouts = {}
    for small_share in small_shares:
        runs = build_layout(histogram, capacity, groups, small_share)
        layouts.setdefault(sum(run.sequences for run in runs), runs)
        if min(layouts) < lower_bound * (1 + _WASTE_TOLERANCE) + 1:
            break
    return layouts[min(layouts)]
