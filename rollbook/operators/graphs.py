"""Hierarchy traversal and connected components in a logarithmic number of passes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.operators.frames import summarise
from rollbook.operators.skew import lookup_join
from rollbook.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_JUMPS_PER_PASS = 4
_EDGES_PER_CHUNK = 500_000


def trace_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node's root from (node, parent) edges, at any depth. A root has a null parent.

    Returns node, state ('rooted', 'orphaned' or 'cyclic') and, for rooted nodes, root and depth.
    Uses pointer jumping: each pass makes every unfinished walk five times as long by appending other
    nodes' walks. Terminating chains occur at every length up to the longest, so once no finished walk
    reaches the current maximum length, the unfinished walks must lead into cycles.
    """
    walks = edges.selectExpr(
        "node",
        "parent AS ahead",
        "if(parent IS NULL, node, NULL) AS root",
        "1L AS length",
        "parent IS NULL AS ended",
    )
    max_length = 1
    while True:
        continuations = walks.selectExpr(
            "node AS ahead", "struct(ahead, root, length, ended) AS rest"
        )
        extended = walks.where("NOT ended")
        for _ in range(_JUMPS_PER_PASS):
            extended = _append_walk(extended, continuations)
        walks = materialize(walks.where("ended").unionByName(extended))
        max_length *= _JUMPS_PER_PASS + 1
        # Detecting a missing parent takes one extra step beyond the walk's length.
        if walks.where(
            f"ended AND length + int(root IS NULL) >= {max_length}"
        ).isEmpty():
            break
    return walks.selectExpr(
        "node",
        "CASE WHEN NOT ended THEN 'cyclic' WHEN root IS NULL THEN 'orphaned' ELSE 'rooted' END AS state",
        "root",
        "if(root IS NULL, NULL, int(length)) AS depth",
    )


def _append_walk(walks: DataFrame, continuations: DataFrame) -> DataFrame:
    # Finished walks use their own node as the join key to avoid skew in the next join.
    return lookup_join(walks, continuations, ["ahead"], ["node"], "left").selectExpr(
        "node",
        "if(ended OR coalesce(rest.ended, true), node, rest.ahead) AS ahead",
        "if(ended, root, rest.root) AS root",
        "if(ended, length, length + coalesce(rest.length, 0)) AS length",
        "ended OR coalesce(rest.ended, true) AS ended",
    )


def connected_components(
    edges: DataFrame, chunk_size: int = _EDGES_PER_CHUNK
) -> DataFrame:
    """Label each node of the undirected (src, dst) edges with `component`, a representative node of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass merges every node into the
    lowest-hash node it is connected to within any chunk of edges, and the merged nodes form the next,
    smaller graph. Edges are never grouped by node, so high-degree nodes do not cause skew.
    Iteration stops once the remaining edges fit in a single chunk.
    """
    mappings = []
    edges = materialize(edges.where("src != dst").select("src", "dst"))
    while n_edges := edges.count():
        seed = len(mappings)
        hashed = edges.selectExpr(
            "src", "dst", f"xxhash64({seed}, src) AS a", f"xxhash64({seed}, dst) AS b"
        )
        candidates = hashed.coalesce(math.ceil(n_edges / chunk_size)).mapInArrow(
            partial(_contract_chunks, chunk_size),
            "node bigint, leader bigint, priority bigint",
        )
        if n_edges <= chunk_size:
            mappings.append(
                materialize(candidates.selectExpr("node", "leader AS component"))
            )
            break
        mapping = materialize(
            summarise(candidates, ["node"], component="min_by(leader, priority)")
        )
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("src", "a"), "src")
            .join(mapping.toDF("dst", "b"), "dst")
            .where("a != b")
            .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
            .distinct()
        )
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        merged = lookup_join(
            mapping, labels.toDF("component", "merged"), ["component"], ["node"], "left"
        )
        labels = merged.select("node", expr("coalesce(merged, component) AS component"))
    return labels


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_chunks(
    chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map every node to the lowest-hash node in its component, within each bounded chunk of edges."""
    for chunk in _iter_chunks(batches, chunk_size):
        src, dst, src_hash, dst_hash = (column.to_numpy() for column in chunk.columns)
        nodes, first_idx, endpoints = np.unique(
            np.concatenate([src, dst]), return_index=True, return_inverse=True
        )
        priority = np.concatenate([src_hash, dst_hash])[first_idx]
        by_priority = np.argsort(priority)
        src_ranks, dst_ranks = np.split(np.argsort(by_priority)[endpoints], 2)
        leaders = by_priority[label_local_components(src_ranks, dst_ranks, len(nodes))]
        yield pa.record_batch(
            {
                "node": nodes[by_priority],
                "leader": nodes[leaders],
                "priority": priority[leaders],
            }
        )


def label_local_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the lowest node index in their component, given (src, dst) edges."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        src_labels, dst_labels = labels[src], labels[dst]
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
