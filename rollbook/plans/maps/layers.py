"""Map layers, coordinate coverage and location outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.numbers import percent
from rollbook.functions.points import haversine_km, located, with_point
from rollbook.functions.text import title_cased
from rollbook.operators.frames import summarise, union_all
from rollbook.operators.ranking import summarise_with_medians
from rollbook.operators.skew import broadcast_if_small, lookup_join
from rollbook.plans.directory.hierarchy import (
    LEVELS,
    SCOPE_KEY,
    UNIT_DEPTHS,
    explode_scopes,
    build_school_paths,
    get_schools_with_type,
)
from rollbook.plans.directory.listings import count_schools_by_village
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize

# The valid layers for a boundary's point, and the zoom range in which each hierarchy depth is visible.
BOUNDARY_LAYERS = (
    "District",
    "Block",
    "Cluster",
    "PreSchoolDistrict",
    "Project",
    "Circle",
)
ZOOM_RANGE_BY_DEPTH = {1: (0, 7), 2: (8, 8), 3: (9, 10), 4: (11, None)}


def build_boundary_layer(boundaries: DataFrame) -> DataFrame:
    """Return the geolocated boundaries in `BOUNDARY_LAYERS`, with title-cased names."""
    points = located(boundaries.where(f"coord_type IN {BOUNDARY_LAYERS}")).withColumn(
        "name", title_cased("name")
    )
    return points.selectExpr(
        "lower(coord_type) AS level", "bid AS id", "name", "lon", "lat"
    )


def build_school_layer(tables: Tables) -> DataFrame:
    """Return the geolocated primary schools and preschools, with upper-cased names."""
    points = located(
        get_schools_with_type(tables, "name", "coord").where("school_type IN (1, 2)")
    )
    return points.selectExpr(
        "if(school_type = 1, 'school', 'preschool') AS level",
        "sid AS id",
        "upper(name) AS name",
        "lon",
        "lat",
    )


def build_village_layer(schools: DataFrame) -> DataFrame:
    """Return the distinct village names, which the map lists without coordinates."""
    return count_schools_by_village(schools).selectExpr(
        "'village' AS level", "0L AS id", "village AS name"
    )


def build_map_layers(tables: Tables) -> DataFrame:
    """Union the boundary, school and village layers, and add each row's zoom range."""
    zoom_cases = " ".join(
        f"WHEN level IN {LEVELS[depth]} THEN array({min_zoom}, {'NULL' if max_zoom is None else max_zoom})"
        for depth, (min_zoom, max_zoom) in ZOOM_RANGE_BY_DEPTH.items()
    )
    layer_rows = union_all(
        [
            build_boundary_layer(tables.boundaries),
            build_school_layer(tables),
            build_village_layer(tables.schools),
        ]
    )
    return layer_rows.selectExpr(
        "*",
        f"(CASE {zoom_cases} END)[0] AS min_zoom",
        f"(CASE {zoom_cases} END)[1] AS max_zoom",
    )


def filter_by_zoom(layer_rows: DataFrame, zoom: int) -> DataFrame:
    """Return the rows visible at `zoom`. Filtering by level enables partition pruning on the stored layers."""
    depth = max(
        (
            depth
            for depth, (min_zoom, _) in ZOOM_RANGE_BY_DEPTH.items()
            if min_zoom <= zoom
        ),
        default=1,
    )
    return layer_rows.where(f"level IN {LEVELS[depth]}")


def coverage(tables: Tables) -> DataFrame:
    """Return each unit's school count, and the count, median position and bounding box of its geolocated schools."""
    scoped = explode_scopes(
        with_point(build_school_paths(tables, "coord")), UNIT_DEPTHS
    ).selectExpr(*SCOPE_KEY, "sid", "lon", "lat", "lon AS x", "lat AS y")
    extent = {"west": "min(x)", "east": "max(x)", "south": "min(y)", "north": "max(y)"}
    unit_stats = summarise_with_medians(
        scoped,
        SCOPE_KEY,
        ["lon", "lat"],
        "sid",
        schools="count(*)",
        located="count(x)",
        **extent,
    )
    return unit_stats.withColumn("pct", percent("located", "schools")).selectExpr(
        *SCOPE_KEY, "schools", "located", "pct", "lon", "lat", *extent
    )


def find_location_outliers(tables: Tables, threshold_km: float) -> DataFrame:
    """Return the schools at (0, 0) or more than `threshold_km` from their unit's centre, with the likely `cause`.

    Every geolocated school is checked. A median needs three points to tolerate an outlier, so a unit with fewer
    falls back to its parent's or grandparent's centre. If none has enough, the one with the most points is used.
    """
    parent_links = tables.boundaries.select("bid", "parent")
    parent_links = parent_links.join(
        parent_links.selectExpr("bid AS parent"), "parent", "left_semi"
    )
    ancestors = parent_links.join(
        parent_links.selectExpr("bid AS parent", "parent AS grandparent"),
        "parent",
        "left",
    )
    schools = located(tables.schools.select("sid", "bid", "coord"))
    points = materialize(schools.join(broadcast_if_small(ancestors), "bid", "left"))

    unit_ids_expr = "array_distinct(array_compact(array(bid, parent, grandparent)))"
    candidates = points.selectExpr(
        "bid", f"posexplode({unit_ids_expr}) AS (height, unit)"
    ).distinct()
    unit_points = points.where("lon != 0 OR lat != 0").selectExpr(
        "sid", "lon", "lat", f"explode({unit_ids_expr}) AS unit"
    )
    best_centre_expr = "max(struct(least(peers, 3), -height, centre_lon, centre_lat))"
    centres = summarise(
        candidates.join(_compute_median_centres(unit_points), "unit"),
        ["bid"],
        centre=best_centre_expr,
    )
    centres = materialize(
        centres.select("bid", "centre.centre_lon", "centre.centre_lat")
    )

    distances = {
        "km": haversine_km("lon", "lat", "centre_lon", "centre_lat"),
        "km_if_swapped": haversine_km("lat", "lon", "centre_lon", "centre_lat"),
    }
    cause_expr = f"""CASE WHEN lon = 0 AND lat = 0 THEN 'zero'
                     WHEN km > {threshold_km} THEN if(km_if_swapped <= {threshold_km}, 'swapped', 'far') END AS cause"""
    with_distances = lookup_join(points, centres, ["bid"], ["sid"], "left").withColumns(
        distances
    )
    return with_distances.selectExpr(
        "sid", "bid", "lon", "lat", "km", cause_expr
    ).where("cause IS NOT NULL")


def _compute_median_centres(points: DataFrame) -> DataFrame:
    """Compute each unit's median point in 3D Cartesian coordinates to avoid the discontinuity at the antimeridian."""
    cartesian_points = points.selectExpr(
        "unit",
        "sid",
        "cos(radians(lat)) * cos(radians(lon)) AS x",
        "cos(radians(lat)) * sin(radians(lon)) AS y",
        "sin(radians(lat)) AS z",
    )
    return summarise_with_medians(
        cartesian_points, ["unit"], ["x", "y", "z"], "sid", peers="count(*)"
    ).selectExpr(
        "unit",
        "peers",
        "degrees(atan2(y, x)) AS centre_lon",
        "degrees(atan2(z, hypot(x, y))) AS centre_lat",
    )
