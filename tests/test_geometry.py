"""Test the spatial operators against brute-force results on synthetic points, including geographic edge cases."""

import math
import random

import pytest

from rollbook.operators.nearest import find_nearest
from rollbook.operators.proximity import (
    CELL_LIMIT_CONF,
    cluster_by_distance,
    aggregate_neighbours,
    find_pairs_within,
)
from rollbook.operators.skew import GROUP_LIMIT_CONF
from rollbook.session import settings
from tests.support import (
    assert_same_rows,
    find_connected_components,
    collect_sorted_rows,
)


def km(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def make_random_points():
    rng = random.Random(3)
    dense_cluster = [(rng.gauss(70, 0.012), rng.gauss(28, 0.012)) for _ in range(300)]
    adjacent_clusters = [
        (rng.gauss(71 + side * 0.0225, 0.0005), rng.gauss(28, 0.002))
        for side in (0, 1) * 30
    ]
    sparse_points = [(rng.uniform(70, 70.5), rng.uniform(28, 28.5)) for _ in range(150)]
    antimeridian_points = [
        ((rng.gauss(180, 0.05) + 180) % 360 - 180, rng.gauss(60, 0.02))
        for _ in range(40)
    ]
    polar_points = [
        (rng.uniform(-180, 180), 90 - abs(rng.gauss(0, 0.02))) for _ in range(40)
    ]
    chained_points = [(10 + step * 0.017, 0.0) for step in range(60)]
    coords = (
        dense_cluster
        + adjacent_clusters
        + sparse_points
        + antimeridian_points
        + polar_points
        + chained_points
        + [(70.001, 28.001)] * 60
        + [(-110.0, -27.0)]
    )
    return dict(zip(rng.sample(range(10**12), len(coords)), coords))


POINTS = make_random_points()


@pytest.fixture(scope="module")
def points(spark):
    rows = [(key, lon, lat, key % 97) for key, (lon, lat) in POINTS.items()]
    return spark.createDataFrame(
        rows, "id bigint, lon double, lat double, weight bigint"
    )


@pytest.fixture(
    params=[{}, {CELL_LIMIT_CONF: 8, GROUP_LIMIT_CONF: 20}], ids=["plain", "crowded"]
)
def limits(request, spark):
    with settings(spark, request.param):
        yield


def test_find_pairs_within_matches_brute_force(points, limits):
    centres = [key for key in POINTS if key % 5 == 0]
    distances = (
        (centre, key, km(POINTS[centre], POINTS[key]))
        for centre in centres
        for key in POINTS
    )
    result_df = find_pairs_within(points.where("id % 5 = 0"), points, 2.0)
    assert_same_rows(
        collect_sorted_rows(result_df), [pair for pair in distances if pair[2] <= 2]
    )


def test_aggregate_neighbours_matches_brute_force(points, limits):
    neighbours_by_id = {
        a: [b for b in POINTS if b != a and km(POINTS[a], POINTS[b]) <= 2]
        for a in POINTS
    }
    expected = [
        (
            key,
            key % 97,
            len(neighbours),
            sum(neighbour % 97 for neighbour in neighbours),
        )
        for key, neighbours in neighbours_by_id.items()
    ]
    assert_same_rows(collect_sorted_rows(aggregate_neighbours(points, 2.0)), expected)


def test_cluster_by_distance_matches_connected_components(points, limits):
    components = find_connected_components(
        (a, b)
        for a in POINTS
        for b in POINTS
        if a <= b and km(POINTS[a], POINTS[b]) <= 2
    )
    result_df = cluster_by_distance(points.drop("weight"), 2.0)
    assert_same_rows(
        collect_sorted_rows(result_df, "id", "group_id"),
        [(key, min(component)) for component in components for key in component],
    )


def test_find_nearest_matches_brute_force(points, limits):
    def is_probe(key):
        return key % 4 == 0 or POINTS[key][1] < 0

    def find_expected_nearest(key):
        kind = key % 3 if POINTS[key][1] >= 0 else 0
        targets = (
            candidate
            for candidate in POINTS
            if not is_probe(candidate) and candidate % 3 == kind != 2
        )
        return min(
            ((km(POINTS[key], POINTS[target]), target) for target in targets),
            default=(None, None),
        )[::-1]

    labelled_df = points.selectExpr(
        "*", "if(lat < 0, 0, id % 3) AS kind", "id % 4 = 0 OR lat < 0 AS is_probe"
    )
    result_df = find_nearest(
        labelled_df.where("is_probe"), labelled_df.where("NOT is_probe AND kind != 2")
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(key, *find_expected_nearest(key)) for key in POINTS if is_probe(key)],
    )


def test_find_pairs_within_rejects_zero_radius(points):
    with pytest.raises(ValueError):
        find_pairs_within(points, points, 0)
