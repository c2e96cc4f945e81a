"""Exact fixed-radius spatial queries. Points are rows of (id, lon, lat).

Neighbour aggregation and clustering compare grid cells to avoid enumerating every pair of points in
a dense area. Cell pairs entirely within the radius are resolved from their aggregates, pairs entirely
outside it are pruned, and pairs that straddle the boundary are subdivided until both cells are small
enough to compare point by point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.points import haversine_km
from rollbook.operators import grid
from rollbook.operators.frames import (
    prefix_columns,
    repartition_by_keys,
    summarise,
    union_all,
)
from rollbook.operators.graphs import connected_components
from rollbook.operators.skew import salted_join, tiled_join, with_group_totals
from rollbook.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

CELL_LIMIT_CONF = "spark.rollbook.maxCellPoints"
DEFAULT_CELL_LIMIT = 2048

_ROOT_COLUMNS = ["root", "other_root"]


def get_cell_limit(spark: SparkSession) -> int:
    """Return the maximum points per cell for pairwise comparison; larger cells are subdivided first."""
    return int(spark.conf.get(CELL_LIMIT_CONF, str(DEFAULT_CELL_LIMIT)))


def find_pairs_within(
    centres: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Return (centre, id, km) for every point at most `radius_km` from a centre.

    Each point belongs to one cell and each centre is joined to the roughly eight cells its radius
    overlaps, so no pair is duplicated. Dense cells are split across multiple tasks.
    """
    reach = grid.chord_length(radius_km) + grid.TOLERANCE_KM
    edge = f"{2 * reach}D"
    indexed_points = grid.with_cartesian_coords(points).selectExpr(
        "id", "lon", "lat", f"{grid.cell(edge)} AS cell"
    )
    search_cells = grid.with_cells_in_radius(
        grid.with_cartesian_coords(centres), f"{reach}D", edge, "cell"
    ).selectExpr("id AS centre", "lon AS centre_lon", "lat AS centre_lat", "cell")
    return (
        tiled_join(indexed_points, search_cells, ["cell"])
        .withColumn("km", haversine_km("centre_lon", "centre_lat", "lon", "lat"))
        .where(f"km <= {radius_km}")
        .selectExpr("centre", "id", "km")
    )


def aggregate_neighbours(points: DataFrame, radius_km: float) -> DataFrame:
    """Count the other points within `radius_km` of each point and sum their `weight`, which must be an integer.

    Returns (id, weight, neighbours, neighbour_weight).
    """
    reach = grid.chord_length(radius_km)
    points = materialize(grid.with_cartesian_coords(points))
    # Each point is counted as its own neighbour below; these rows cancel that contribution.
    partial_aggs = [points.selectExpr("id", "-1L AS n", "-weight AS total", "weight")]
    for indexed_points, pairs in _compare_cells(points, reach, links_only=False):
        cell_totals = summarise(
            pairs.where("verdict = 'within'"),
            ["cell"],
            n="sum(other_n)",
            total="sum(other_total)",
        )
        partial_aggs.append(
            salted_join(
                indexed_points, cell_totals, ["cell"], spread_by=["id"]
            ).selectExpr("id", "n", "total")
        )
        partial_aggs.append(
            _compare_points(indexed_points, pairs, reach).drop(*_ROOT_COLUMNS)
        )
    return summarise(
        union_all(partial_aggs),
        ["id"],
        weight="max(weight)",
        neighbours="sum(n)",
        neighbour_weight="sum(total)",
    )


def cluster_by_distance(points: DataFrame, radius_km: float) -> DataFrame:
    """Add `group_id`, the lowest id in each connected component formed by linking points at most `radius_km` apart.

    All points in a top-level cell are within the radius of each other, so the graph has one node per
    cell and bounded degree, regardless of how many points a cell contains.
    """
    reach = grid.chord_length(radius_km)
    xyz_points = materialize(
        grid.with_cartesian_coords(points).selectExpr("*", "0L AS weight")
    )
    levels = list(_compare_cells(xyz_points, reach, links_only=True))
    confirmed_links = union_all(
        pairs.where("verdict = 'within'") for _, pairs in levels
    )
    links = [confirmed_links]
    for indexed_points, pairs in levels:
        links.append(
            _compare_points(
                indexed_points,
                pairs.join(confirmed_links, _ROOT_COLUMNS, "left_anti"),
                reach,
            )
        )
    components = connected_components(
        union_all(df.selectExpr("root AS src", "other_root AS dst") for df in links)
    )

    indexed_points = xyz_points.selectExpr(
        *points.columns, f"{grid.cell(f'{_top_cell_edge(reach)}D')} AS cell"
    )
    labelled = with_group_totals(
        components, ["component"], spread_by=["node"], least="min(node)"
    )
    cell_groups = (
        summarise(indexed_points, ["cell"], node="min(id)")
        .join(labelled, "node", "left")
        .selectExpr("cell", "coalesce(least, node) AS group_id")
    )
    return salted_join(indexed_points, cell_groups, ["cell"], spread_by=["id"]).drop(
        "cell"
    )


def _top_cell_edge(reach: float) -> float:
    """Return the edge length of a cube whose diagonal is `reach`."""
    return reach / math.sqrt(3)


def _compare_cells(
    points: DataFrame, reach: float, links_only: bool
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """For each grid level, yield the points with their `cell` and the cell pairs that may be within `reach`.

    A pair's `verdict` is 'within', 'compare' (point by point) or 'refine' (at the next level). Its
    `root` and `other_root` are the lowest point ids in its top-level ancestor cells. With `links_only`,
    pairs are emitted in one direction only, and roots that are already linked are not refined further.
    """
    edge = _top_cell_edge(reach)
    cell_limit = get_cell_limit(points.sparkSession)
    verdict_sql = f"""CASE WHEN {grid.span("box", "other_box")} <= {reach + grid.TOLERANCE_KM}D THEN 'within'
                       WHEN greatest(n, other_n) <= {cell_limit} THEN 'compare'
                       ELSE 'refine' END AS verdict"""
    unresolved = None
    while True:
        indexed_points = points.selectExpr("*", f"{grid.cell(f'{edge}D')} AS cell")
        cells = summarise(
            indexed_points,
            ["cell"],
            n="count(*)",
            total="sum(weight)",
            least="min(id)",
            box=grid.BOUNDING_BOX,
        )
        cells = cells.selectExpr("*", f"{grid.parent_cell('cell')} AS parent")
        if unresolved is None:
            parent_edge = f"{edge * grid.REFINEMENT}D"
            search_cells = grid.with_cells_in_radius(
                cells, f"{reach}D", parent_edge, "other_parent", "box"
            )
            candidates = search_cells.join(
                prefix_columns(cells, "other_"), "other_parent"
            )
            candidates = candidates.selectExpr(
                "*", "least AS root", "other_least AS other_root"
            )
        else:
            candidates = unresolved.join(cells, "parent").join(
                prefix_columns(cells, "other_"), "other_parent"
            )
        predicate = f"{grid.min_box_distance('box', 'other_box')} <= {reach}D" + (
            " AND root < other_root" if links_only else ""
        )
        pairs = materialize(
            candidates.where(predicate).selectExpr(
                *_ROOT_COLUMNS,
                "cell",
                "other_cell",
                "other_n",
                "other_total",
                verdict_sql,
            )
        )
        yield indexed_points, pairs

        unresolved = pairs.where("verdict = 'refine'")
        if unresolved.isEmpty():
            return
        if links_only:
            unresolved = unresolved.join(
                pairs.where("verdict = 'within'"), _ROOT_COLUMNS, "left_anti"
            )
        points = materialize(
            indexed_points.join(
                _explode_cell_pairs(unresolved), "cell", "left_semi"
            ).drop("cell")
        )
        unresolved = unresolved.selectExpr(
            *_ROOT_COLUMNS, "cell AS parent", "other_cell AS other_parent"
        )
        edge /= grid.REFINEMENT


def _explode_cell_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(cell, other_cell)) AS cell")


def _compare_points(
    indexed_points: DataFrame, pairs: DataFrame, reach: float
) -> DataFrame:
    """Compare individual points for pairs of small cells that straddle the radius boundary.

    Each row gives the count `n` and `total` weight of the other cell's points within `reach` of point `id`.
    """
    boundary_pairs = pairs.where("verdict = 'compare'")
    boundary_points = indexed_points.join(
        _explode_cell_pairs(boundary_pairs), "cell", "left_semi"
    )
    points_by_cell = summarise(
        boundary_points, ["cell"], points="collect_list(struct(id, weight, x, y, z))"
    )
    return (
        repartition_by_keys(boundary_pairs, "cell")
        .join(points_by_cell, "cell")
        .join(prefix_columns(points_by_cell, "other_"), "other_cell")
        .select(*_ROOT_COLUMNS, "points", "other_points")
        .mapInArrow(
            partial(_count_within_radius, reach),
            "root long, other_root long, id long, n long, total long",
        )
    )


def _count_within_radius(
    reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch["points"].flatten(), batch["other_points"].flatten()
        left_xyz, right_xyz = (
            np.column_stack([side.field(axis) for axis in "xyz"])
            for side in (left, right)
        )
        weights = right.field("weight").to_numpy()
        counts, totals = np.zeros((2, len(left)), np.int64)
        for left_slice, right_slice in zip(
            _iter_list_slices(batch["points"]), _iter_list_slices(batch["other_points"])
        ):
            # Translate to a nearby origin to avoid precision loss in the expansion |a|^2 + |b|^2 - 2ab.
            a = left_xyz[left_slice] - left_xyz[left_slice.start]
            b = right_xyz[right_slice] - left_xyz[left_slice.start]
            in_radius = (b * b).sum(axis=1) - 2 * a @ b.T <= reach**2 - (a * a).sum(
                axis=1, keepdims=True
            )
            counts[left_slice], totals[left_slice] = (
                in_radius.sum(axis=1),
                in_radius @ weights[right_slice],
            )
        pair_idx = batch["points"].value_parent_indices()
        columns = {name: batch[name].take(pair_idx) for name in _ROOT_COLUMNS} | {
            "id": left.field("id"),
            "n": counts,
            "total": totals,
        }
        yield pa.record_batch(columns).filter(pa.array(counts > 0))


def _iter_list_slices(list_array: pa.ListArray) -> Iterator[slice]:
    return starmap(
        slice, pairwise(accumulate(list_array.value_lengths().to_pylist(), initial=0))
    )
