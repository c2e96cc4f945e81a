"""Exact geospatial nearest-neighbour join with no distance limit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.points import haversine_km
from rollbook.operators import grid
from rollbook.operators.frames import summarise, union_all
from rollbook.operators.proximity import get_cell_limit
from rollbook.operators.skew import lookup_join, salted_join
from rollbook.workspace import materialize, materialize_all

# Level 0 is a single cell covering the globe; cells at the finest level are four metres wide.
_TOP_EDGE_KM = 16384
_MAX_LEVEL = 11

_CELL_EDGE_SQL = f"({_TOP_EDGE_KM}D / shiftleft(1L, {grid.REFINE_BITS} * level))"
_CELL_KEY = ["kind", "level", "cell"]
_PROBE_COLUMNS = ["id", "kind", "lon", "lat", *grid.AXES]


def find_nearest(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (id, nearest_id, km) for each probe's nearest target of the same kind, with nulls if none exists.

    Both inputs have columns (id, kind, lon, lat). Targets at the same location are deduplicated to the lowest id.

    Targets are indexed in a hierarchical grid. The cells containing a probe give an upper bound (`reach`)
    on the distance to its nearest target, and only cells within that radius are searched. Dense cells are
    replaced by their children, which tightens the bound and avoids scanning every target in a dense area.
    """
    distinct_targets = summarise(targets, ["kind", "lon", "lat"], id="min(id)")
    target_points, probes = materialize_all(
        grid.with_cartesian_coords(distinct_targets), grid.with_cartesian_coords(probes)
    )
    indexed_targets = _explode_grid_levels(target_points)
    cells = materialize(
        summarise(indexed_targets, _CELL_KEY, n="count(*)", box=grid.BOUNDING_BOX)
    )

    candidates = salted_join(
        _find_candidate_cells(probes, cells),
        indexed_targets.selectExpr(*_CELL_KEY, "struct(id, lon, lat, x, y, z) AS site"),
        _CELL_KEY,
        spread_by=["id"],
    ).where(f"{grid.distance('site')} <= reach")
    distances = candidates.withColumn(
        "km", haversine_km("lon", "lat", "site.lon", "site.lat")
    )
    nearest = summarise(distances, ["id"], best="min(struct(km, site.id AS id))")
    return probes.join(nearest, "id", "left").selectExpr(
        "id", "best.id AS nearest_id", "best.km"
    )


def _explode_grid_levels(points: DataFrame) -> DataFrame:
    levels = points.selectExpr("*", f"explode(sequence(0, {_MAX_LEVEL})) AS level")
    return levels.selectExpr("*", f"{grid.cell(_CELL_EDGE_SQL)} AS cell")


def _find_candidate_cells(probes: DataFrame, cells: DataFrame) -> DataFrame:
    """Pair each probe with every cell that may contain its nearest target, subdividing dense cells."""
    is_dense = f"n > {get_cell_limit(probes.sparkSession)} AND level < {_MAX_LEVEL}"
    radius_bound = f"min({grid.span('box')}) + {grid.TOLERANCE_KM}"
    in_radius = f"{grid.min_box_distance('box')} <= reach"

    bounded = summarise(
        lookup_join(_explode_grid_levels(probes), cells, _CELL_KEY, ["id"]),
        _PROBE_COLUMNS,
        reach=radius_bound,
    )
    level_for_radius = f"int(log({grid.REFINEMENT}, {_TOP_EDGE_KM} / reach))"
    seeds = bounded.selectExpr("*", f"least({level_for_radius}, {_MAX_LEVEL}) AS level")
    frontier = lookup_join(
        grid.with_cells_in_radius(seeds, "reach", _CELL_EDGE_SQL, "cell"),
        cells,
        _CELL_KEY,
        ["id"],
    )

    child_lookup = cells.selectExpr(
        "kind",
        "level - 1 AS level",
        f"{grid.parent_cell('cell')} AS cell",
        "cell AS child",
        "n",
        "box",
    )
    candidate_dfs = []
    while True:
        frontier = materialize(frontier.where(in_radius).drop("box"))
        candidate_dfs.append(frontier.where(f"NOT ({is_dense})"))
        if frontier.where(is_dense).isEmpty():
            return union_all(candidate_dfs)
        children = lookup_join(
            frontier.where(is_dense).drop("n"), child_lookup, _CELL_KEY, ["id"]
        ).where(in_radius)
        radii = summarise(children, ["id"], reach=f"least(min(reach), {radius_bound})")
        frontier = children.selectExpr(
            *_PROBE_COLUMNS, "level + 1 AS level", "child AS cell", "n", "box"
        ).join(radii, "id")
