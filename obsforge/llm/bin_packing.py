"""Best-fit decreasing bin packing over a size histogram, so cost does not scale with item count.

Each bin is a `Counter` mapping item size to the number of items of that size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from obsforge.llm.balanced_tree import BalancedTree

# Relative tolerance at which the binary search for the minimum capacity stops.
_CAPACITY_TOLERANCE = 2**-14


def load_of(items: Mapping[int, int]) -> int:
    return sum(size * count for size, count in items.items())


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Counter]:
    """Place each item, largest first, in the bin with the least free space that can hold it.

    That bin remains the best fit for items of the same size, so as many as fit are added at once.
    An item larger than `capacity` gets its own bin.
    """
    bins: list[Counter] = []
    bins_by_free_space = BalancedTree()
    for size, count in sorted(histogram.items(), reverse=True):
        while count:
            if best_fit := bins_by_free_space.at_least((size, 0)):
                bins_by_free_space.remove(best_fit)
            else:
                best_fit = (max(capacity, size), len(bins))
                bins.append(Counter())
            free_space, bin_idx = best_fit
            num_placed = min(count, free_space // size)
            bins[bin_idx][size] += num_placed
            bins_by_free_space.add((free_space - num_placed * size, bin_idx))
            count -= num_placed
    return bins


def pack_balanced_bins(histogram: Mapping[int, int], num_bins: int) -> list[Counter]:
    """Pack items into exactly `num_bins` bins, balancing the loads with best-fit decreasing.

    Items at least as large as the average load get their own bins. The rest are packed at the
    minimum capacity that fits the remaining bins, found by binary search. The bins are then
    rebalanced to spread the last bin's slack.
    """
    items, singleton_bins = +Counter(histogram), []
    total = load_of(items)
    for size in sorted(items, reverse=True):
        while items[size] and num_bins > 1 and size * num_bins >= total:
            singleton_bins.append(Counter({size: 1}))
            items[size], total, num_bins = items[size] - 1, total - size, num_bins - 1
    items = +items
    lower_bound = -(-total // num_bins) - 1
    upper_bound = lower_bound + 1 + max(items, default=0)
    bins = best_fit_decreasing(items, upper_bound)
    while upper_bound - lower_bound > max(1, upper_bound * _CAPACITY_TOLERANCE):
        capacity = (lower_bound + upper_bound) // 2
        if len(candidate_bins := best_fit_decreasing(items, capacity)) <= num_bins:
            upper_bound, bins = capacity, candidate_bins
        else:
            lower_bound = capacity
    return singleton_bins + _rebalance_bins(
        bins + [Counter() for _ in range(num_bins - len(bins))]
    )


def _rebalance_bins(bins: list[Counter]) -> list[Counter]:
    """Move the fullest bin's smallest items to the emptiest bin while that narrows the load gap."""
    bins_by_load = BalancedTree()
    for bin_idx, items in enumerate(bins):
        bins_by_load.add((load_of(items), bin_idx))
    while True:
        (min_load, min_idx), (max_load, max_idx) = (
            bins_by_load.at_least((0, 0)),
            bins_by_load.greatest(),
        )
        size = min(bins[max_idx], default=0)
        if size >= max_load - min_load:
            return bins
        moved = Counter(
            {
                size: min(
                    bins[max_idx][size], max(1, (max_load - min_load) // (2 * size))
                )
            }
        )
        bins[max_idx] -= moved
        bins[min_idx] += moved
        bins_by_load.remove((min_load, min_idx))
        bins_by_load.remove((max_load, max_idx))
        bins_by_load.add((min_load + load_of(moved), min_idx))
        bins_by_load.add((max_load - load_of(moved), max_idx))
