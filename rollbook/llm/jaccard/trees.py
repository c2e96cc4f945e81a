"""Signature trees and dual-tree traversal, vectorised across many small trees.

Each leaf represents one shingle set. An internal node stores the bitwise OR of its leaves' bitmaps
and the ranges of their set sizes and component ids. A node pair is expanded only if some pair of
its leaves could reach the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from rollbook.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

_FAN_OUT = 4
_PAIRS_PER_BATCH = 8192


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one height across all trees.

    `hidden` is the maximum, over a node's leaves, of the number of shingles lost to bitmap collisions.
    `usable` is an upper bound on the number of shingles that any of its leaves can share with another set.
    """

    bitmaps: np.ndarray
    hidden: np.ndarray
    usable: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    first_component: np.ndarray
    last_component: np.ndarray

    @classmethod
    def of_leaves(
        cls,
        bitmaps: np.ndarray,
        sizes: np.ndarray,
        max_overlap: np.ndarray,
        components: np.ndarray,
    ) -> TreeLevel:
        """Build the leaf level. `bitmaps` has one row of 64-bit words per set."""
        return cls(
            bitmaps,
            sizes - _popcount(bitmaps),
            max_overlap,
            sizes,
            sizes,
            components,
            components,
        )

    def parents(self, child_offsets: np.ndarray) -> TreeLevel:
        """Build the parent level by aggregating the consecutive nodes that start at each of `child_offsets`."""
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.maximum.reduceat(self.hidden, child_offsets),
            np.maximum.reduceat(self.usable, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
            np.minimum.reduceat(self.first_component, child_offsets),
            np.maximum.reduceat(self.last_component, child_offsets),
        )

    def promising(
        self, a: np.ndarray, b: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, ...]:
        """Return the node pairs that could contain an edge between two components, with their overlap upper bounds."""

        def can_reach_threshold(max_overlap: np.ndarray) -> np.ndarray:
            left_size = self.smallest[a]
            right_size = self.smallest[b]
            min_union = np.maximum.reduce(
                [left_size + right_size - max_overlap, left_size, right_size]
            )
            return (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )

        min_component = np.minimum(self.first_component[a], self.first_component[b])
        spans_components = min_component != np.maximum(
            self.last_component[a], self.last_component[b]
        )
        max_overlap = np.minimum.reduce(
            [self.usable[a], self.usable[b], self.largest[a], self.largest[b]]
        )
        is_candidate = spans_components & can_reach_threshold(max_overlap)
        a, b, max_overlap = a[is_candidate], b[is_candidate], max_overlap[is_candidate]

        bitmap_bound = _popcount(self.bitmaps[a] & self.bitmaps[b]) + np.minimum(
            self.hidden[a], self.hidden[b]
        )
        max_overlap = np.minimum(max_overlap, bitmap_bound)
        is_candidate = can_reach_threshold(max_overlap)
        return a[is_candidate], b[is_candidate], max_overlap[is_candidate]


class Forest:
    """Signature trees over consecutive groups of leaves, with group sizes given by `tree_sizes`.

    All trees have the same height, so the root of tree t is node t of the top level.
    """

    def __init__(self, leaves: TreeLevel, tree_sizes: np.ndarray):
        self._levels, self._children = [leaves], [None]
        while (tree_sizes > 1).any():
            positions = concat_ranges(np.zeros_like(tree_sizes), tree_sizes)
            child_offsets = np.flatnonzero(positions % _FAN_OUT == 0)
            self._levels.append(self._levels[-1].parents(child_offsets))
            self._children.append(np.append(child_offsets, len(positions)))
            tree_sizes = -(-tree_sizes // _FAN_OUT)

    def traverse(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse pairs of trees, where `left <= right`, yielding batches of (leaf, later leaf, overlap upper bound).

        The traversal is depth-first over batches of pairs, so memory is bounded however many pairs survive pruning.
        """
        stack = [(len(self._levels) - 1, left, right)]
        while stack:
            height, a, b = stack.pop()
            if len(a) > _PAIRS_PER_BATCH:
                stack.append((height, a[_PAIRS_PER_BATCH:], b[_PAIRS_PER_BATCH:]))
            a, b, max_overlap = self._levels[height].promising(
                a[:_PAIRS_PER_BATCH], b[:_PAIRS_PER_BATCH], threshold
            )
            if height == 0:
                yield a, b, max_overlap
            elif len(a):
                a, b = _expand_children(a, b, self._children[height])
                b, a = _expand_children(b, a, self._children[height])
                stack.append((height - 1, a[a <= b], b[a <= b]))


def _expand_children(
    nodes: np.ndarray, partners: np.ndarray, child_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = child_offsets[nodes + 1] - child_offsets[nodes]
    return concat_ranges(child_offsets[nodes], counts), np.repeat(partners, counts)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def select_top_partners(
    nodes: np.ndarray, partners: np.ndarray, scores: np.ndarray, top_k: int
) -> tuple[np.ndarray, ...]:
    """Return each node's `top_k` highest-scoring distinct partners. Ties are broken differently for each node."""
    order = np.lexsort((-scores, partners, nodes))
    order = order[run_start_mask(nodes[order], partners[order])]
    order = order[
        np.lexsort((nodes[order] ^ partners[order], -scores[order], nodes[order]))
    ]
    counts = np.diff(np.flatnonzero(np.append(run_start_mask(nodes[order]), True)))
    order = order[
        concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, top_k))
    ]
    return nodes[order], partners[order], scores[order]
