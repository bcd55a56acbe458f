"""Bin packing on a histogram of lengths.

Items of equal length are interchangeable, so a packing is a short list of patterns, each used for many
bins. The running time depends on the capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, islice, repeat

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``bins`` identical bins, with ``contents`` as ordered ``(length, count)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack a length histogram using dominance reduction, then best-fit decreasing for the remaining items."""
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], Counter]:
    """Fix bins of up to three items that belong to an optimal packing, and return them with the remaining items.

    A set of items dominates another if the other can be partitioned so that each subset is no longer than
    a distinct item of the first. A set that dominates every other feasible set containing a given item can be
    fixed permanently (Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin Packing Problem",
    1990). Removing items only removes alternatives, so the pattern is repeated while enough items remain.
    """
    remaining = +Counter(histogram)
    lengths = sorted(remaining)
    fixed_patterns: list[PackingPattern] = []
    made_progress = True
    while made_progress:
        made_progress = False
        for length in lengths[::-1]:
            while (
                remaining[length]
                and (
                    completion := _find_dominant_completion(
                        length, remaining, lengths, capacity
                    )
                )
                is not None
            ):
                bin_contents = Counter([length, *completion])
                n_bins = min(
                    remaining[item_length] // count
                    for item_length, count in bin_contents.items()
                )
                fixed_patterns.append(
                    PackingPattern(tuple(bin_contents.items()), n_bins)
                )
                for item_length, count in bin_contents.items():
                    remaining[item_length] -= count * n_bins
                    if not remaining[item_length]:
                        lengths.pop(bisect_left(lengths, item_length))
                made_progress = True
    return fixed_patterns, +remaining


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place items longest first into the tightest-fitting bin, opening a new bin when none fits."""
    groups: list[tuple[int, PackingPattern]] = []

    def insert_group(free_space: int, contents: tuple, n_bins: int) -> None:
        if n_bins:
            insort(
                groups,
                (free_space, PackingPattern(contents, n_bins)),
                key=lambda group: group[0],
            )

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            best_fit_index = bisect_left(groups, length, key=lambda group: group[0])
            fits_open_bin = best_fit_index < len(groups)
            free_space, pattern = (
                groups.pop(best_fit_index)
                if fits_open_bin
                else (capacity, PackingPattern((), n_remaining))
            )
            # The chosen bin remains the best fit for items of this length until no more fit.
            items_per_bin = min(free_space // length, n_remaining)
            n_filled = min(pattern.bins, n_remaining // items_per_bin)
            insert_group(
                free_space - items_per_bin * length,
                (*pattern.contents, (length, items_per_bin)),
                n_filled,
            )
            insert_group(
                free_space,
                pattern.contents,
                pattern.bins - n_filled if fits_open_bin else 0,
            )
            n_remaining -= items_per_bin * n_filled
    return [pattern for _, pattern in groups]


def _find_dominant_completion(
    item_length: int, remaining: Counter, lengths: list[int], capacity: int
) -> tuple[int, ...] | None:
    """Return the lengths that form a dominant bin with ``item_length``, or ``None`` if dominance is not proven."""

    def count_available(length: int) -> int:
        return remaining[length] - (length == item_length)

    def take_items(candidates, count: int) -> list[int]:
        return list(
            islice(
                chain.from_iterable(
                    repeat(length, count_available(length)) for length in candidates
                ),
                count,
            )
        )

    free_space = capacity - item_length
    feasible_lengths = lengths[: bisect_right(lengths, free_space)]
    shortest = take_items(feasible_lengths, 3)
    if not shortest:
        return ()
    [longest] = take_items(reversed(feasible_lengths), 1)
    if longest == free_space or len(shortest) == 1 or sum(shortest[:2]) > free_space:
        return (longest,)
    if len(shortest) == 3 and sum(shortest) <= free_space:
        return None

    # Two more items fit, but never three. Pair each item with the longest preceding item that fits.
    items = np.repeat(
        feasible_lengths,
        [min(count_available(length), 3) for length in feasible_lengths],
    )
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    if (items + items[pair_indices])[pair_indices >= 0].max() <= longest:
        return (longest,)
    if pair_indices[-1] >= 0 and items[pair_indices[-1]] == items[pair_indices.max()]:
        return longest, int(items[pair_indices[-1]])
    return None
