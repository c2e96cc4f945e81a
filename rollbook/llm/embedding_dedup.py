"""Deduplicate embeddings using spherical k-means cells and blockwise cosine similarity, keeping one per group.

Each vector is assigned to its nearest cell and to every cell whose boundary is within half the
threshold angle. Two matching vectors therefore share the cell containing their midpoint, so no match
is missed at a cell boundary. The centroids affect only performance, never the result.

A large group of near-duplicates gets its own centroid. The vectors within half the threshold angle of
that centroid form the cell's core. They all match each other, so they are counted without pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr, greatest, least

from rollbook.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from rollbook.operators.frames import repartition_by_keys, summarise
from rollbook.operators.graphs import connected_components, label_local_components
from rollbook.operators.skew import broadcast_if_small, lookup_join
from rollbook.workspace import materialize, scratch_scope

_VALID_EMBEDDING_FILTER = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) != double('inf'))"""
_CELL_KEY = ("label", "dimensions", "cell")
_DOT_PRODUCTS_PER_BATCH = 2**21
_KMEANS_ITERATIONS = 10
_SAMPLES_PER_CELL = 128
_ROUNDING_TOLERANCE = 1e-7


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    cell_size: int = 1000,
    sample_size: int = 100_000,
    block_size: int = 1024,
) -> DataFrame:
    """Match (vec_id, embedding, label) rows with the same label and a cosine similarity of at least `threshold`.

    Returns, per row, vec_id, n_links (number of other rows it matches directly), component_id (smallest
    vec_id in its connected component) and kept (vec_id equals component_id). A vector matches nothing
    if its label is null, or if it is null, empty, all zeros or contains a null or non-finite value.
    Vectors of different dimensions never match. Duplicate rows match each other and get the same
    result. A row with a null id is never kept.

    Centroids are fitted on at most `sample_size` distinct vectors, with one centroid per `cell_size`
    vectors, capped at one per eight samples. Every vector is assigned to a cell. Identical vectors are
    deduplicated before comparison. Oversized cells are split into blocks of about `block_size` vectors,
    and each block pair is processed independently.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    keyed_rows = embeddings.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"coalesce({_VALID_EMBEDDING_FILTER}, false) AS usable",
    ).selectExpr(
        "*",
        "struct(usable, label, xxhash64(embedding) AS high, xxhash64(1, embedding) AS low) AS vector",
    )
    with scratch_scope(embeddings.sparkSession) as materialize_result:
        distinct_vectors = summarise(
            keyed_rows.where("usable"),
            ["vector"],
            embedding="first(embedding)",
            copies="count(*)",
            least="min(vec_id)",
        )
        vectors = materialize(
            distinct_vectors.selectExpr("*", "monotonically_increasing_id() AS node")
        )
        centroids = _fit_centroids(vectors, cell_size, sample_size, threshold)
        assignments = materialize(_with_cells(vectors, centroids, threshold))
        edges = materialize(
            _compare_in_blocks(assignments, threshold, block_size).union(
                _find_core_edges(assignments)
            )
        )

        components = connected_components(
            edges.selectExpr("node AS src", "leader AS dst")
        )
        matched_nodes = summarise(edges, ["node"], neighbours="sum(neighbours)").join(
            components, "node"
        )
        duplicates = vectors.join(matched_nodes, "node", "left").where(
            "copies > 1 OR neighbours > 0"
        )
        duplicates = duplicates.selectExpr(
            "vector",
            "least",
            "copies - 1 + coalesce(neighbours, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
        duplicates = materialize(duplicates)
        component_ids = materialize(
            summarise(duplicates, ["component"], component_id="min(least)")
        )
        results = materialize_result(
            lookup_join(duplicates, component_ids, ["component"], ["vector"])
        )
    return lookup_join(
        keyed_rows.select("vec_id", "vector"), results, ["vector"], ["vec_id"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(component_id, vec_id), false) AS kept",
    )


def spherical_kmeans(
    points: np.ndarray, num_cells: int, closest: float = 1.0
) -> np.ndarray:
    """Fit up to `num_cells` unit centroids to shuffled unit vectors. An empty cluster keeps its previous centroid.

    No two initial centroids have a cosine similarity above `closest`. Otherwise a dense group could be
    split across several cells and lie on the boundaries of all of them.
    """
    seeds = [
        seed
        for seed in range(num_cells)
        if (points[:seed] @ points[seed] <= closest).all()
    ]
    centroids = points[seeds]
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(seeds))
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros_like(centroids)
        for start in range(0, len(points), batch_size):
            batch = points[start : start + batch_size]
            np.add.at(cluster_sums, (batch @ centroids.T).argmax(axis=1), batch)
        norms = np.linalg.norm(cluster_sums, axis=1, keepdims=True)
        np.divide(cluster_sums, norms, out=centroids, where=norms > 0)
    return centroids


def _fit_centroids(
    vectors: DataFrame, cell_size: int, sample_size: int, threshold: float
) -> np.ndarray:
    num_vectors = vectors.count()
    sample_size = min(
        sample_size, _SAMPLES_PER_CELL * math.ceil(num_vectors / cell_size)
    )
    sampled_vectors = vectors.where(
        f"pmod(vector.high, {max(num_vectors, 1)}) < {sample_size}"
    ).orderBy("vector.low")
    sample = (
        sampled_vectors.limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    if not len(sample):
        return np.ones((1, 1))
    dimensions = int(np.median(sample.value_lengths()))
    num_cells = max(1, min(math.ceil(num_vectors / cell_size), len(sample) // 8))
    return spherical_kmeans(
        _normalize_vectors(sample, dimensions),
        num_cells,
        closest=math.cos(2 * math.acos(threshold)),
    )


def _normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalise, then zero-pad or truncate to `dimensions`. Resizing never increases the distance between vectors."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        concat_ranges(starts, np.minimum(lengths, dimensions))
    ]
    return matrix


def _with_cells(
    vectors: DataFrame, centroids: np.ndarray, threshold: float
) -> DataFrame:
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("cells array<int>, core int")
    def assign_cells_udf(embeddings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(
                _assign_cells(
                    embeddings, broadcast_centroids.value, math.acos(threshold) / 2
                )
            )
        )

    projected = vectors.selectExpr(
        "node", "copies", "embedding", "vector.label", "size(embedding) AS dimensions"
    )
    return projected.withColumn("place", assign_cells_udf("embedding")).select(
        *projected.columns, "place.*"
    )


def _assign_cells(
    embeddings: pa.Array, centroids: np.ndarray, half_angle: float
) -> Iterator[pa.Array]:
    """Yield batches of each vector's assigned `cells` and its `core` (the cell whose core contains it, or -1)."""
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // max(centroids.shape))
    radius = 2 * math.sin(half_angle / 2)
    squared_norms = (centroids**2).sum(axis=1)
    for start in range(0, len(embeddings), batch_size):
        scores = (
            _normalize_vectors(embeddings.slice(start, batch_size), centroids.shape[1])
            @ centroids.T
        )
        nearest = scores.argmax(axis=1)
        best_scores = scores.max(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(
                squared_norms[nearest, None]
                + squared_norms
                - 2 * centroids[nearest] @ centroids.T,
                0,
            )
        )
        is_nearby = (
            best_scores[:, None] - scores
            <= radius * centroid_distances + _ROUNDING_TOLERANCE
        )
        yield struct_array(
            cells=list_array(
                np.nonzero(is_nearby)[1].astype(np.int32),
                lengths_to_offsets(is_nearby.sum(axis=1)),
            ),
            core=np.where(
                best_scores >= math.cos(half_angle) + _ROUNDING_TOLERANCE, nearest, -1
            ).astype(np.int32),
        )


def _find_core_edges(assignments: DataFrame) -> DataFrame:
    """Return (node, neighbours, leader) for the matches within each core."""
    core_members = assignments.where("core >= 0")
    core_key = ["label", "dimensions", "core"]
    core_stats = materialize(
        summarise(core_members, core_key, total="sum(copies)", leader="min(node)")
    )
    edges = lookup_join(core_members, core_stats, core_key, ["node"]).selectExpr(
        "node", "total - copies AS neighbours", "leader"
    )
    return edges.where("neighbours > 0")


def _compare_in_blocks(
    assignments: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return (node, neighbours, leader) for each matched vector in each block pair, without emitting vector pairs.

    In an oversized cell, core vectors get separate blocks, numbered after the outer blocks. Core blocks
    are only compared with outer blocks.
    """
    cell_members = assignments.withColumn("cell", explode("cells"))
    oversized_cells = summarise(
        cell_members,
        _CELL_KEY,
        vectors="count(*)",
        outer_blocks=f"int(ceil(count_if(core != cell) / {block_size}))",
        core_blocks=f"int(ceil(count_if(core = cell) / {block_size}))",
    ).where(f"vectors > {block_size}")
    in_core_block = "core = cell AND core_blocks > 0"
    block_expr = f"int(if({in_core_block}, outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks)))"
    block_pair_rows = (
        cell_members.join(
            broadcast_if_small(materialize(oversized_cells)), list(_CELL_KEY), "left"
        )
        .fillna({"outer_blocks": 1, "core_blocks": 0})
        .where("outer_blocks > 0")
        .withColumn("block", expr(block_expr))
        .withColumn(
            "other",
            expr(
                f"explode(sequence(0, outer_blocks + if({in_core_block}, 0, core_blocks) - 1))"
            ),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    keys = (*_CELL_KEY, "low", "high")
    return (
        repartition_by_keys(
            block_pair_rows.drop("vectors", "outer_blocks", "core_blocks", "other"),
            *keys,
        )
        .groupBy(*keys)
        .applyInArrow(
            lambda block_pair: _compare_block_pair(block_pair, threshold),
            "node bigint, neighbours bigint, leader bigint",
        )
    )


def _compare_block_pair(block_pair: pa.Table, threshold: float) -> pa.Table:
    dimensions, cell, low, high = (
        block_pair[name][0].as_py() for name in ("dimensions", "cell", "low", "high")
    )
    nodes, copies, blocks, cores = (
        block_pair[name].to_numpy() for name in ("node", "copies", "block", "core")
    )
    unit_vectors = _normalize_vectors(
        block_pair["embedding"].combine_chunks(), dimensions
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
    if low == high:
        is_match = np.triu(is_match, 1)

    row_mask = is_match.any(axis=1)
    column_mask = is_match.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    is_match = is_match[np.ix_(row_mask, column_mask)]
    if len(left):
        is_match &= ~_shares_earlier_cell(
            block_pair["cells"].combine_chunks(), left, right, cell
        )
        is_match &= (cores[left, None] != cores[right]) | (cores[right] < 0)
    src, dst = np.nonzero(is_match)
    src, dst = left[src], right[dst]
    neighbours = (
        np.bincount(src, copies[dst], len(nodes))
        + np.bincount(dst, copies[src], len(nodes))
    ).astype(np.int64)
    representatives = nodes[label_local_components(src, dst, len(nodes))]
    return pa.table(
        {"node": nodes, "neighbours": neighbours, "leader": representatives}
    ).filter(neighbours > 0)


def _shares_earlier_cell(
    cells: pa.Array, left: np.ndarray, right: np.ndarray, cell: int
) -> np.ndarray:
    """Return a mask of pairs that also share a lower-numbered cell, where they are counted to avoid double counting."""
    cell_lists = cells.take(np.concatenate([left, right]))
    row_indices = cell_lists.value_parent_indices().to_numpy()
    cell_ids = cell_lists.flatten().to_numpy()
    earlier_cells, column_indices = np.unique(
        cell_ids[cell_ids < cell], return_inverse=True
    )
    membership = np.zeros((len(cell_lists), len(earlier_cells)), np.float32)
    membership[row_indices[cell_ids < cell], column_indices] = 1
    return membership[: len(left)] @ membership[len(left) :].T > 0
