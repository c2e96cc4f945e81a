import numpy as np
import pytest

from rollbook.llm.embedding_dedup import find_near_duplicates, spherical_kmeans
from tests.support import (
    assert_same_rows,
    find_connected_components,
    collect_sorted_rows,
)

SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.mark.parametrize(
    "dimensions, noise, cell_size, block_size",
    [(3, 0.13, 20, 1000), (16, 0.13, 40, 12), (16, 0.08, 40, 12)],
)
def test_links_across_cells_cores_and_blocks_match_brute_force(
    spark, dimensions, noise, cell_size, block_size
):
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(40, dimensions))
    vectors = centres[np.minimum(rng.integers(60, size=600), 39)] + rng.normal(
        scale=noise, size=(600, dimensions)
    )
    vectors = (
        np.concatenate([vectors, vectors[:30], vectors[:10], 4 * vectors[:10]])
        .astype(np.float32)
        .astype(float)
    )
    labels = rng.integers(2, size=len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_by_node = {
        node: min(group)
        for group in find_connected_components(np.argwhere(adjacency).tolist())
        for node in group
    }
    component_ids = [
        component_by_node.get(node, node) for node in range(len(unit_vectors))
    ]
    expected = [
        (node, n_links, component_ids[node], component_ids[node] == node)
        for node, n_links in enumerate(adjacency.sum(1))
    ]

    df = spark.createDataFrame(
        list(zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    result = find_near_duplicates(
        df, cell_size=cell_size, sample_size=300, block_size=block_size
    )
    assert adjacency.sum() > 1000
    assert_same_rows(collect_sorted_rows(result), expected)


def test_counts_links_in_large_cluster_without_materializing_pairs(spark):
    df = spark.range(100_000).selectExpr(
        "id AS vec_id", "array(1F, float(id / 1e7)) AS embedding", "0 AS label"
    )
    assert collect_sorted_rows(
        find_near_duplicates(df).groupBy("n_links", "component_id").count()
    ) == [(99_999, 0, 100_000)]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    invalid_rows = [
        (10 * copy + i, vector, 1)
        for copy in (1, 2)
        for i, vector in enumerate(invalid_vectors)
    ]
    singletons = [
        *invalid_rows,
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], 1),
        (33, [1.0, 0.0], 2),
    ]
    duplicates = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [3e38, 1.0], 1),
        (6, [1e-40, 0.0], 1),
    ]
    df = spark.createDataFrame(singletons + duplicates, SCHEMA).selectExpr(
        "*", "0 AS node", "0 AS cell", "0 AS kept"
    )
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 5, row[0] == 5) for row in duplicates
    ]
    assert_same_rows(collect_sorted_rows(find_near_duplicates(df)), expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_centroids_are_unit_mean_directions():
    points = np.array(
        [[1.0, 0.0], [-0.6, 0.8], [0.6, 0.8], [-0.6, -0.8], [0.6, -0.8], [-1.0, 0.0]]
    )
    assert np.allclose(spherical_kmeans(points, 2), [[1, 0], [-1, 0]])
