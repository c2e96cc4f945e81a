"""Build connected components from signature tree candidates without enumerating all pairs in a dense group.

In each pass, a set selects only its top-scoring candidates from other components, and these are
verified exactly. A set is finished once all relevant trees have been searched and it has no candidates
left. Unfinished sets are searched again with a larger quota, skipping pairs that are already connected.
A group of near-duplicates therefore costs a few checks per member, and no edge between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, greatest, least

from rollbook.llm.arrays import get_data_and_offsets, run_start_mask
from rollbook.llm.jaccard.trees import Forest, TreeLevel, select_top_partners
from rollbook.operators.frames import repartition_by_keys, summarise
from rollbook.operators.graphs import connected_components
from rollbook.operators.skew import broadcast_if_small, lookup_join
from rollbook.workspace import materialize, materialize_all

_FIRST_QUOTA, _QUOTA_GROWTH = 2, 16
_TREE_PAIR_KEY = ("bucket", "low", "high")
_MAX_BUFFERED_CANDIDATES = 500_000


def find_components(
    sets: DataFrame, entries: DataFrame, threshold: Fraction, tree_size: int
) -> DataFrame:
    """Return (node, component) for every (node, size, shingles) set that has a match, given its bucket `entries`."""
    components = entries.selectExpr("node", "node AS component").limit(0)
    edges = components.toDF("src", "dst")
    active_entries = entries.selectExpr("*", "node AS component")
    quota = _FIRST_QUOTA
    while True:
        buckets = materialize(_find_multi_component_buckets(active_entries, tree_size))
        if buckets.isEmpty():
            return components
        viable_entries = _filter_viable_entries(active_entries, buckets, threshold)
        across_trees = quota > _FIRST_QUOTA
        candidates = materialize(
            _select_top_candidates(
                _assign_tree_pairs(viable_entries, across_trees), threshold, quota + 1
            )
        )

        pending_nodes = candidates.where(f"place > {quota}").select("node")
        if not across_trees:
            pending_nodes = pending_nodes.union(
                viable_entries.where("trees > 1").select("node")
            )
        verified_edges, pending_nodes = materialize_all(
            _verified(candidates.where(f"place <= {quota}"), sets, threshold).select(
                "src", "dst"
            ),
            pending_nodes.distinct(),
        )
        if not verified_edges.isEmpty():
            edges = edges.union(verified_edges)
            components = connected_components(edges)
        if pending_nodes.isEmpty():
            return components
        active_entries = entries.join(broadcast_if_small(pending_nodes), "node")
        active_entries = active_entries.join(
            broadcast_if_small(components), "node", "left"
        )
        active_entries = active_entries.withColumn(
            "component", coalesce("component", "node")
        )
        quota = quota * _QUOTA_GROWTH


def find_edges(
    sets: DataFrame, entries: DataFrame, threshold: Fraction, tree_size: int
) -> DataFrame:
    """Return (src, dst, similarity) for every pair of matching sets, using a single exhaustive traversal."""
    active_entries = entries.selectExpr("*", "node AS component")
    viable_entries = _filter_viable_entries(
        active_entries,
        materialize(_find_multi_component_buckets(active_entries, tree_size)),
        threshold,
    )
    sorted_entries = _sort_in_tree_order(
        _assign_tree_pairs(viable_entries, across_trees=True)
    )
    return _verified(
        sorted_entries.mapInArrow(
            partial(_iter_all_candidates, threshold), "node bigint, partner bigint"
        ),
        sets,
        threshold,
    )


def _filter_viable_entries(
    entries: DataFrame, buckets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join entries to their buckets and keep those that could match the bucket's smallest set."""
    return lookup_join(entries, buckets, ["bucket"], ["node"]).where(
        f"usable * {threshold.denominator + threshold.numerator} >= (size + least_size) * {threshold.numerator}"
    )


def _find_multi_component_buckets(entries: DataFrame, tree_size: int) -> DataFrame:
    """Return the buckets that contain multiple components, with the number of `trees` each is split into.

    If a bucket is too large for one tree, its largest component gets separate trees, numbered after the `minor_trees`.
    """
    component_stats = summarise(
        entries, ["bucket", "component"], members="count(*)", least_size="min(size)"
    )
    bucket_stats = summarise(
        component_stats,
        ["bucket"],
        members="sum(members)",
        majority="max(members)",
        major="max_by(component, members)",
        least_size="min(least_size)",
    )
    minor_trees_expr = f"ceil((members - majority) / {tree_size})"
    return bucket_stats.where("members > majority").selectExpr(
        "bucket",
        "major",
        "least_size",
        f"int({minor_trees_expr}) AS minor_trees",
        f"int(if(members > {tree_size}, {minor_trees_expr} + ceil(majority / {tree_size}), 1)) AS trees",
    )


def _assign_tree_pairs(entries: DataFrame, across_trees: bool) -> DataFrame:
    """Hash-partition each bucket's sets into trees and replicate them to every (low, high) tree pair to compare.

    Trees of the largest component are never paired with each other. If `across_trees` is false, each
    tree is paired only with itself.
    """
    in_major_tree = "component = major AND trees > 1"
    hash_expr = "xxhash64(bucket, node)"
    tree_expr = f"int(if({in_major_tree}, minor_trees + pmod({hash_expr}, trees - minor_trees), pmod({hash_expr}, minor_trees)))"
    other_tree_expr = (
        f"explode(sequence(0, if({in_major_tree}, minor_trees, trees) - 1))"
        if across_trees
        else "tree"
    )
    return (
        entries.withColumn("tree", expr(tree_expr))
        .withColumn("other", expr(other_tree_expr))
        .withColumns({"low": least("tree", "other"), "high": greatest("tree", "other")})
        .select(
            *_TREE_PAIR_KEY, "tree", "node", "component", "size", "usable", "signature"
        )
    )


def _sort_in_tree_order(tree_pair_rows: DataFrame) -> DataFrame:
    """Partition by tree pair and sort so that sets with similar `size` and `usable` values become siblings.

    This keeps the value ranges of internal nodes narrow.
    """
    return repartition_by_keys(tree_pair_rows, *_TREE_PAIR_KEY).sortWithinPartitions(
        *_TREE_PAIR_KEY, "tree", "size", "usable", "component", "node"
    )


def _select_top_candidates(
    tree_pair_rows: DataFrame, threshold: Fraction, quota: int
) -> DataFrame:
    """Return (node, partner, place) for each set's top `quota` candidates, ranked by similarity upper bound."""
    candidates = _sort_in_tree_order(tree_pair_rows).mapInArrow(
        partial(_iter_top_candidates, threshold, quota),
        "node bigint, partner bigint, promise double",
    )
    distinct_candidates = summarise(
        candidates, ["node", "partner"], promise="max(promise)"
    )
    rank_expr = "row_number() OVER (PARTITION BY node ORDER BY promise DESC, node ^ partner) AS place"
    return distinct_candidates.selectExpr("node", "partner", rank_expr).where(
        f"place <= {quota}"
    )


def _verified(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (src, dst, similarity) for the candidate pairs whose exact Jaccard similarity meets the threshold."""
    pairs = materialize(
        candidates.selectExpr(
            "least(node, partner) AS src", "greatest(node, partner) AS dst"
        ).distinct()
    )
    left = sets.selectExpr("node AS src", "shingles AS a").join(
        broadcast_if_small(pairs), "src"
    )
    right = sets.selectExpr("node AS dst", "shingles AS b").join(
        broadcast_if_small(pairs), "dst", "left_semi"
    )
    overlaps = (
        left.hint("merge")
        .join(right, "dst")
        .selectExpr(
            "src",
            "dst",
            "size(array_intersect(a, b)) AS shared",
            "size(a) + size(b) AS total",
        )
    )
    meets_threshold = f"shared * {threshold.denominator + threshold.numerator}L >= total * {threshold.numerator}L"
    return overlaps.where(meets_threshold).selectExpr(
        "src", "dst", "shared / (total - shared) AS similarity"
    )


def _iter_top_candidates(
    threshold: Fraction, quota: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_tree_pair(batches):
        buffer = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        num_unsorted = 0
        for src, dst, upper_bounds in _generate_candidates(rows, threshold):
            buffer += [(src, dst, upper_bounds), (dst, src, upper_bounds)]
            if (num_unsorted := num_unsorted + len(src)) > _MAX_BUFFERED_CANDIDATES:
                buffer = [
                    select_top_partners(*map(np.concatenate, zip(*buffer)), quota)
                ]
                num_unsorted = 0
        top_candidates = select_top_partners(*map(np.concatenate, zip(*buffer)), quota)
        yield pa.record_batch(list(top_candidates), ["node", "partner", "promise"])


def _iter_all_candidates(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_tree_pair(batches):
        for src, dst, _ in _generate_candidates(rows, threshold):
            yield pa.record_batch([src, dst], ["node", "partner"])


def _generate_candidates(
    rows: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Build the trees for a batch of complete tree pairs and yield chunks of (node, partner, similarity upper bound)."""
    bucket, low, high, tree, nodes, components, sizes, usable = (
        rows[name].to_numpy()
        for name in (*_TREE_PAIR_KEY, "tree", "node", "component", "size", "usable")
    )
    signatures, _ = get_data_and_offsets(
        rows["signature"].combine_chunks().cast(pa.large_binary())
    )
    leaves = TreeLevel.of_leaves(
        signatures.view(np.uint64).reshape(len(rows), -1), sizes, usable, components
    )
    tree_starts = np.flatnonzero(run_start_mask(bucket, low, high, tree))
    forest = Forest(leaves, np.diff(np.append(tree_starts, len(rows))))
    self_paired_trees = np.flatnonzero(low[tree_starts] == high[tree_starts])
    right_trees = np.flatnonzero(
        ~run_start_mask(bucket[tree_starts], low[tree_starts], high[tree_starts])
    )
    for a, b, overlap in forest.traverse(
        np.append(self_paired_trees, right_trees - 1),
        np.append(self_paired_trees, right_trees),
        threshold,
    ):
        yield nodes[a], nodes[b], overlap / (sizes[a] + sizes[b] - overlap)


def _rebatch_by_tree_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tree pair is split across batches."""
    pending_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending_batches, batch])
        last_pair_start = int(
            np.flatnonzero(
                run_start_mask(*(rows[name].to_numpy() for name in _TREE_PAIR_KEY))
            )[-1]
        )
        if last_pair_start:
            yield rows.slice(0, last_pair_start)
        pending_batches = rows.slice(last_pair_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
