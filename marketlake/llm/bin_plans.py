"""Bin packing on a histogram of item sizes, with a cost independent of the number of items."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinGroup(NamedTuple):
    """``n`` identical bins, each holding items of the given ``sizes`` in order."""

    sizes: tuple[int, ...]
    n: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Extract the dominant bins, then pack the remaining items with best-fit decreasing."""
    dominant_bins, remaining = reduce_by_dominance(counts, capacity)
    return dominant_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter]:
    """Return bins that belong to an optimal packing, and the counts of the remaining items.

    Uses the reduction of Martello and Toth (1990). A bin of up to three items is dominant if any
    items that could share a bin with its first item can be partitioned to fit in the slots of its
    other items. Removing items only removes alternatives, so a dominant bin is repeated until its
    items run out, and each pass may expose more dominant bins for the next.
    """
    remaining, dominant_bins = +Counter(counts), []
    while True:
        n_before = len(dominant_bins)
        items = _expand_counts(remaining)
        for size in sorted(remaining, reverse=True):
            while remaining[size] and (
                sizes := _find_dominant_bin(size, items, capacity)
            ):
                required = Counter(sizes)
                n_bins = min(
                    remaining[item] // count for item, count in required.items()
                )
                dominant_bins.append(BinGroup(sizes, n_bins))
                for item, count in required.items():
                    remaining[item] -= n_bins * count
                    item_slice = slice(
                        bisect_left(items, item), bisect_right(items, item)
                    )
                    items[item_slice] = _expand_counts({item: remaining[item]})
        if len(dominant_bins) == n_before:
            return dominant_bins, +remaining


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Place each item, largest first, in the fullest bin with space, batching identical bins."""
    bins: list[tuple[int, tuple[int, ...], int]] = []
    for size in sorted(counts, reverse=True):
        remaining = counts[size]
        while remaining:
            best = bisect_left(bins, (size,))
            free_space, sizes, n = (
                bins.pop(best) if best < len(bins) else (capacity, (), remaining)
            )
            # The chosen bin remains the best fit as long as another item of this size fits.
            per_bin = min(free_space // size, remaining)
            n_filled = min(n, remaining // per_bin)
            insort(
                bins, (free_space - per_bin * size, sizes + (size,) * per_bin, n_filled)
            )
            if sizes and n_filled < n:
                insort(bins, (free_space, sizes, n - n_filled))
            remaining -= n_filled * per_bin
    return [BinGroup(sizes, n) for _, sizes, n in bins]


def _expand_counts(counts: Mapping[int, int]) -> list[int]:
    """Expand counts into sorted sizes, capping repeats at the most a dominance check can use."""
    return [size for size in sorted(counts) for _ in range(min(counts[size], 4))]


def _find_dominant_bin(
    size: int, items: list[int], capacity: int
) -> tuple[int, ...] | None:
    free_space = capacity - size
    candidates = items[: bisect_right(items, free_space)]
    if size <= free_space:
        del candidates[bisect_left(candidates, size)]
    if not candidates:
        return (size,)
    largest = candidates[-1]
    if largest == free_space:
        return (size, largest)
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None

    # At most two more items fit. The largest candidate and the largest that fits with it dominate
    # any pair whose smaller item is at most the latter, or whose sum is at most the former.
    n_compatible = bisect_right(
        candidates, free_space - largest, hi=len(candidates) - 1
    )
    for low in range(n_compatible, len(candidates)):
        high = bisect_right(candidates, free_space - candidates[low]) - 1
        if high <= low:
            break
        if candidates[low] + candidates[high] > largest:
            return None
    return (
        (size, largest, candidates[n_compatible - 1])
        if n_compatible
        else (size, largest)
    )
