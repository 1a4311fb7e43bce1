"""Bin packing on a histogram of item sizes.

Items of equal size are interchangeable, so a packing is a list of bin patterns with a bin count for each. The size of
the plan and the cost of computing it depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A set of identical bins: `items` lists the (size, count) pairs in each bin, and `bins` is the number of bins."""

    items: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Fix the bins guaranteed to appear in some optimal packing, then pack the rest with best-fit decreasing."""
    if not all(size is not None and 1 <= size <= capacity for size in histogram):
        raise ValueError(f"Every size must be between 1 and {capacity}.")
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Apply the Martello-Toth (1990) reduction. Return the fixed bins of up to three items, and the remaining items.

    A set that dominates all other sets containing the same item stays dominant as items are removed, so it is fixed as
    many times as the remaining counts allow. Fixing can make other sets dominant, so this iterates until convergence.
    """
    remaining, fixed_patterns, prev_num_fixed = +Counter(histogram), [], None
    while prev_num_fixed != len(fixed_patterns):
        prev_num_fixed = len(fixed_patterns)
        for size in sorted(remaining, reverse=True):
            while (
                remaining[size]
                and (
                    dominant_items := _find_dominant_items(
                        remaining, size, capacity - size
                    )
                )
                is not None
            ):
                items = Counter((size, *dominant_items))
                num_bins = min(
                    remaining[item_size] // per_bin
                    for item_size, per_bin in items.items()
                )
                remaining.subtract(
                    {
                        item_size: per_bin * num_bins
                        for item_size, per_bin in items.items()
                    }
                )
                fixed_patterns.append(BinPattern(tuple(items.items()), num_bins))
        remaining = +remaining
    return fixed_patterns, remaining


def _find_dominant_items(
    remaining: Counter, size: int, free_space: int
) -> tuple[int, ...] | None:
    """Return the dominant set of up to two items to pack with an item of `size`, or None if dominance is unproven."""
    if remaining[free_space] > (free_space == size):
        return (free_space,)
    candidates = [
        other
        for other in sorted(remaining)
        if other <= free_space
        for _ in range(min(remaining[other] - (other == size), 3))
    ]
    max_items = sum(total <= free_space for total in accumulate(candidates[:3]))
    if max_items <= 1:
        return tuple(candidates[-1:])
    if max_items > 2:
        return None
    # Pair each item with the largest item of equal or smaller size that still fits. These pairs dominate all others.
    pair_bounds = (
        (larger, min(i, bisect_right(candidates, free_space - larger)))
        for i, larger in enumerate(candidates)
    )
    pairs = [(larger, candidates[end - 1]) for larger, end in pair_bounds if end]
    largest = candidates[-1]
    better_pairs = [pair for pair in pairs if sum(pair) > largest]
    if not better_pairs:
        return (largest,)
    best_pair = (largest, max(smaller for _, smaller in better_pairs))
    return best_pair if best_pair in better_pairs else None


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, largest first, in the fullest bin that can hold it. Identical bins are processed in bulk."""
    by_free_space = itemgetter(0)
    open_bins: list[tuple[int, BinPattern]] = []
    for size, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(open_bins, size, key=by_free_space)
            free_space, (items, num_bins) = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (capacity, BinPattern((), count))
            )
            # A bin that receives an item remains the best fit until no more items of this size fit in it.
            per_bin = min(free_space // size, count)
            bins_used = min(num_bins, count // per_bin)
            count -= bins_used * per_bin
            insort(
                open_bins,
                (
                    free_space - per_bin * size,
                    BinPattern((*items, (size, per_bin)), bins_used),
                ),
                key=by_free_space,
            )
            if items and bins_used < num_bins:
                insort(
                    open_bins,
                    (free_space, BinPattern(items, num_bins - bins_used)),
                    key=by_free_space,
                )
    return [pattern for _, pattern in open_bins]
