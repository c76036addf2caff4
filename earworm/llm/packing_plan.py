"""Compute a bin-packing plan from a histogram of item lengths.

Plan size and running time depend on the capacity, not on the number of items.
The algorithm is linear grouping (Fernandez de la Vega and Lueker, 1981).
"""

import math
from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7


class Bins(NamedTuple):
    """`count` identical bins, each with remaining capacity `room` and `contents` as (length, item count) pairs."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def holding(self, length: int, items_per_bin: int, count: int) -> "Bins":
        """Return `count` of these bins, each with `items_per_bin` additional items of the given `length`."""
        return Bins(
            self.room - length * items_per_bin,
            count,
            (*self.contents, (length, items_per_bin)),
        )


def plan_bins(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_item_ratio: float
) -> list[Bins]:
    """Return bins that hold exactly the items in `histogram`, a mapping from length to item count.

    Items longer than `small_item_ratio * capacity` are sorted and split into at most `n_groups` groups of
    equal cardinality, and rounded up to the longest length in their group. A linear programme then finds
    the best configurations for these few sizes. The actual items replace the rounded ones, and the small
    items and those left over from fractional bins are added by best-fit decreasing.
    Items that fill a whole bin are excluded from grouping, since they would only waste groups.

    Rounding leaves gaps too narrow for most small items, so partially filled bins are repacked
    by best fit if that reduces the bin count.
    """
    large_items = {
        length: n
        for length, n in histogram.items()
        if small_item_ratio * capacity < length < capacity
    }
    groups = _group_lengths(large_items, n_groups)
    sizes = np.array(list(groups), int)
    demands = np.array([sum(n for _, n in members) for members in groups.values()])
    plan = []
    for configuration, count in _solve_configuration_lp(sizes, demands, capacity):
        config_bins = [Bins(capacity, count)]
        for size in np.repeat(sizes, configuration).tolist():
            config_bins = [
                subset
                for bins in config_bins
                for subset in _assign_group_members(bins, groups[size])
            ]
        plan += [bins for bins in config_bins if bins.contents]
    plan = _pack_remaining_items(plan, histogram, capacity)
    repacked_plan = _pack_remaining_items(
        (bins for bins in plan if not bins.room), histogram, capacity
    )
    return min(
        plan, repacked_plan, key=lambda candidate: sum(bins.count for bins in candidate)
    )


def _group_lengths(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size, in descending order, to the (actual length, item count) pairs in its group."""
    cardinality = math.ceil(sum(histogram.values()) / n_groups)
    groups, size, free_slots = {}, 0, 0
    for length, n in sorted(histogram.items(), reverse=True):
        if n_assigned := min(n, free_slots):
            groups[size].append((length, n_assigned))
        if n > n_assigned:
            size = length
            groups[size] = deque([(length, n - n_assigned)])
        free_slots = (free_slots - n) % cardinality
    return groups


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each bin configuration (item counts by size) with its number of bins, rounded down.

    Uses the revised simplex method with column generation (Gilmore and Gomory, 1961): the configuration that
    enters the basis is the most valuable one at the current dual prices.
    """
    if not len(sizes):
        return
    # Update the inverse incrementally: OpenBLAS's threaded LU can hang in a process that has forked to start Spark.
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Equal demands make the LP degenerate, so perturb them to keep the simplex method from cycling.
    counts = inverse @ (demands + np.random.default_rng(0).uniform(0, 1e-3, len(sizes)))
    for _ in range(50 * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + 1e-4:
            break
        direction = inverse @ entering
        leaving = np.argmin(
            np.where(
                direction > _TOLERANCE,
                counts / np.maximum(direction, _TOLERANCE),
                np.inf,
            )
        )
        multipliers = direction / direction[leaving]
        multipliers[leaving] -= 1 / direction[leaving]
        counts = np.maximum(counts - multipliers * counts[leaving], 0)
        inverse -= np.outer(multipliers, inverse[leaving])
        basis[leaving] = entering
    counts = np.floor(
        counts + inverse @ (demands - counts @ basis) + _TOLERANCE
    ).astype(np.int64)
    yield from (
        (configuration, count)
        for configuration, count in zip(basis, counts.tolist())
        if count > 0
    )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack. Loads less than the smallest size apart are independent, so they are batched."""
    values = np.zeros(capacity + 1)
    best_item = np.zeros(capacity + 1, int)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        loads = np.arange(start, min(start + min_size, capacity + 1))
        remaining = loads[:, None] - sizes
        candidates = np.where(
            remaining >= 0, values[remaining] + np.maximum(prices, 0), -1
        )
        values[loads], best_item[loads] = candidates.max(axis=1), candidates.argmax(
            axis=1
        )
    configuration = np.zeros(len(sizes), int)
    while capacity >= min_size:
        configuration[best_item[capacity]] += 1
        capacity -= sizes[best_item[capacity]]
    return configuration * (prices > 0)


def _assign_group_members(
    bins: Bins, members: deque[tuple[int, int]]
) -> Iterator[Bins]:
    """Assign one item from the `members` queue to each bin. Bins left when the queue runs out are yielded unchanged."""
    remaining_bins = bins.count
    while remaining_bins and members:
        length, n = members.popleft()
        if n > remaining_bins:
            members.appendleft((length, n - remaining_bins))
        yield bins.holding(length, 1, min(n, remaining_bins))
        remaining_bins -= min(n, remaining_bins)
    if remaining_bins:
        yield bins._replace(count=remaining_bins)


def _pack_remaining_items(
    initial_plan: Iterable[Bins], histogram: Mapping[int, int], capacity: int
) -> list[Bins]:
    """Pack the `histogram` items missing from `initial_plan` by best-fit decreasing, opening new bins as needed."""
    plan = sorted(initial_plan)
    remaining = Counter(histogram)
    for bins in plan:
        for length, items_per_bin in bins.contents:
            remaining[length] -= items_per_bin * bins.count
    for length in sorted(remaining, reverse=True):
        _insert_best_fit(plan, length, remaining[length], capacity)
    return plan


def _insert_best_fit(plan: list[Bins], length: int, n: int, capacity: int) -> None:
    """Add `n` items to the sorted `plan` in bulk, since the best-fit bin remains the best fit while it has room."""
    while n:
        idx = bisect_left(plan, (length,))
        bins = plan.pop(idx) if idx < len(plan) else Bins(capacity, n)
        items_per_bin = min(n, bins.room // length)
        count = min(bins.count, n // items_per_bin)
        insort(plan, bins.holding(length, items_per_bin, count))
        if bins.contents and count < bins.count:
            insort(plan, bins._replace(count=bins.count - count))
        n -= items_per_bin * count
