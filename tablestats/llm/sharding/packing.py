"""Best-fit-decreasing bin packing over a histogram that maps positive item sizes to counts.

The best-fit bin for an item remains the best fit for items of the same size until it runs out of space. Equal-sized
items are therefore placed in batches, so runtime depends on the number of distinct sizes and bins, not on item count.
"""

from collections import Counter
from collections.abc import Mapping

from tablestats.llm.sharding.tree import SearchTree

# Capacities and loads are compared with a relative tolerance of 1 / PRECISION.
PRECISION = 10_000


def load(items: Mapping[int, int]) -> int:
    return sum(size * count for size, count in items.items())


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Counter]:
    """Pack items and return a size histogram per bin. Ties go to the earliest bin; oversized items get their own."""
    bins, open_bins = [], SearchTree()
    for size, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, bin_index = open_bins.pop_at_least((size, 0)) or (
                capacity,
                len(bins),
            )
            if bin_index == len(bins):
                bins.append(Counter())
            num_placed = min(count, max(1, free_space // size))
            bins[bin_index][size] += num_placed
            count -= num_placed
            if free_space > num_placed * size:
                open_bins.insert((free_space - num_placed * size, bin_index))
    return bins


def _balanced_load(histogram: Mapping[int, int], num_bins: int) -> int:
    """Return the mean load of the remaining bins after giving each item larger than that mean its own bin."""
    remaining_load = load(histogram)
    for size, count in sorted(histogram.items(), reverse=True):
        if size * num_bins <= remaining_load:
            break
        remaining_load = remaining_load - size * count
        num_bins = num_bins - count
    return max(1, -(-remaining_load // num_bins))


def _level(bins: list[Counter], tolerance: int) -> None:
    """Rebalance bins in place by moving items to the least-loaded bin while doing so reduces a load gap.

    This is needed because best fit leaves all unused capacity in the last bins.
    """
    loads = [load(items) for items in bins]
    while True:
        target, *sources = sorted(range(len(bins)), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            if gap > tolerance and min(bins[source]) < gap:
                break
        else:
            return
        size = min(bins[source], key=lambda size: (abs(gap - 2 * size), size))
        moved_items = Counter(
            {size: min(bins[source][size], max(1, gap // (2 * size)))}
        )
        bins[source] -= moved_items
        bins[target] += moved_items
        loads[source] -= load(moved_items)
        loads[target] += load(moved_items)


def pack_into_bins(histogram: Mapping[int, int], num_bins: int) -> list[Counter]:
    """Pack items into exactly `num_bins` bins of nearly equal load.

    Binary search for the smallest capacity at which best fit needs at most `num_bins` bins, then rebalance.
    """
    lower_bound = _balanced_load(histogram, num_bins) - 1
    tolerance = step = max(1, lower_bound // PRECISION)
    while len(bins := best_fit_decreasing(histogram, lower_bound + step)) > num_bins:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if (
            len(candidate_bins := best_fit_decreasing(histogram, lower_bound + step))
            > num_bins
        ):
            lower_bound += step
        else:
            bins = candidate_bins
    bins += [Counter() for _ in range(num_bins - len(bins))]
    _level(bins, tolerance)
    return bins
