"""Bin packing within one shard: best-fit decreasing, followed by a local search that swaps items between underfull bins."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

Bin = list[int]


class _SizeIndex:
    """Stacks of values keyed by size, with an integer bitset that tracks which sizes are available."""

    def __init__(self):
        self._stacks = defaultdict(list)
        self._stocked = 0

    def push(self, size: int, value) -> None:
        self._stacks[size].append(value)
        self._stocked |= 1 << size

    def pop(self, size: int):
        stack = self._stacks[size]
        if len(stack) == 1:
            self._stocked ^= 1 << size
        return stack.pop()

    def smallest_from(self, min_size: int) -> int | None:
        high_bits = self._stocked >> min_size
        return (
            min_size + (high_bits & -high_bits).bit_length() - 1 if high_bits else None
        )

    def largest_up_to(self, max_size: int) -> int:
        """Return the largest available size that is at most `max_size`, or -1 if there is none."""
        return (self._stocked & ((2 << max_size) - 1)).bit_length() - 1


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[Bin]:
    """Pack sizes into bins, largest first, choosing the bin that would have the least free space left."""
    bins, bins_by_free_space = [], _SizeIndex()
    for size in sorted(sizes, reverse=True):
        free_space = bins_by_free_space.smallest_from(size)
        if free_space is None:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            target_bin = bins_by_free_space.pop(free_space)
        target_bin.append(size)
        bins_by_free_space.push(free_space - size, target_bin)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins until a pass finds no swap or the bin count reaches its lower bound.

    A swap moves one or two items, optionally in exchange for one or two others, and leaves one bin
    fuller than either was before. The sum of squared bin loads therefore strictly increases, which
    guarantees termination and concentrates free space in the least loaded bins until they are empty.
    """
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_swap_pass(
        [bin_items for bin_items in bins if sum(bin_items) < capacity], capacity
    ):
        bins = [bin_items for bin_items in bins if bin_items]
    return bins


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """For each bin, fullest first, apply its best swaps with the emptier bins. Return True if any swap was made."""
    bins.sort(key=sum, reverse=True)
    versions = [0] * len(bins)
    candidates = _SizeIndex()

    def add_candidates(source_idx: int) -> None:
        for items in _singles_and_pairs(bins[source_idx]):
            candidates.push(sum(items), (source_idx, versions[source_idx], items))

    def find_best_size(min_size: int, max_size: int) -> int | None:
        """Return the largest candidate size in the range, discarding stale candidates from bins that have changed."""
        while (size := candidates.largest_up_to(max_size)) >= min_size:
            source_idx, version, _ = candidate = candidates.pop(size)
            if versions[source_idx] == version:
                candidates.push(size, candidate)
                return size
        return None

    for bin_idx in range(len(bins)):
        add_candidates(bin_idx)
    swapped = False
    for bin_idx, target_bin in enumerate(bins):
        versions[bin_idx] += 1
        while target_bin and (free_space := capacity - sum(target_bin)):
            swaps = [
                (size - sum(outgoing), size, outgoing)
                for outgoing in [(), *_singles_and_pairs(target_bin)]
                if (
                    size := find_best_size(
                        sum(outgoing) + 1, sum(outgoing) + free_space
                    )
                )
            ]
            if not swaps:
                break
            _, size, outgoing = max(swaps)
            source_idx, _, incoming = candidates.pop(size)
            _move_items(outgoing, target_bin, bins[source_idx])
            _move_items(incoming, bins[source_idx], target_bin)
            versions[source_idx] += 1
            add_candidates(source_idx)
            swapped = True
    return swapped


def _singles_and_pairs(bin_items: Bin) -> list[tuple[int, ...]]:
    """Return the combinations of one or two items, deduplicated by size to keep the list short."""
    sizes = sorted(set(bin_items))
    same_size_pairs = [(size, size) for size in sizes if bin_items.count(size) > 1]
    return [*((size,) for size in sizes), *combinations(sizes, 2), *same_size_pairs]


def _move_items(items: tuple[int, ...], source: Bin, destination: Bin) -> None:
    for size in items:
        source.remove(size)
        destination.append(size)
