"""School proximity queries: radius search, catchments, nearest neighbours and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.points import located
from rollbook.operators.frames import summarise
from rollbook.operators.nearest import find_nearest
from rollbook.operators.proximity import (
    cluster_by_distance,
    aggregate_neighbours,
    find_pairs_within,
)
from rollbook.operators.skew import salted_join
from rollbook.plans.directory.hierarchy import get_schools_with_type
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize

WALKING_KM = 2.0


def find_schools_near_boundaries(tables: Tables, radius_km: float) -> DataFrame:
    """Return (bid, sid, km) for every school within `radius_km` of a boundary's point."""
    centres = located(tables.boundaries.selectExpr("bid AS id", "coord"))
    schools = located(tables.schools.selectExpr("sid AS id", "coord"))
    return find_pairs_within(centres, schools, radius_km).toDF("bid", "sid", "km")


def compute_catchments(
    schools: DataFrame, gender_counts: DataFrame, radius_km: float
) -> DataFrame:
    """Count each geolocated open school's students, the other open schools within `radius_km`, and their students."""
    points = (
        located(schools.where("status != 0"))
        .join(gender_counts, "sid", "left")
        .selectExpr("sid AS id", "lon", "lat", "coalesce(boys + girls, 0) AS weight")
    )
    return aggregate_neighbours(points, radius_km).toDF(
        "sid", "students", "neighbours", "neighbour_students"
    )


def find_replacement_schools(tables: Tables) -> DataFrame:
    """Find the nearest open school of the same type for each geolocated closed school."""
    schools = located(get_schools_with_type(tables, "status", "coord")).selectExpr(
        "sid AS id", "school_type AS kind", "lon", "lat", "status"
    )
    return find_nearest(schools.where("status = 0"), schools.where("status != 0")).toDF(
        "sid", "nearest_sid", "km"
    )


def cluster_nearby_schools(schools: DataFrame, radius_km: float) -> DataFrame:
    """Return each geolocated open school with its spatial cluster and that cluster's school and boundary counts."""
    points = located(
        schools.where("status != 0").selectExpr("sid AS id", "bid", "coord")
    )
    clustered = materialize(
        cluster_by_distance(points, radius_km).selectExpr(
            "id AS sid", "bid", "group_id"
        )
    )
    cluster_sizes = summarise(
        clustered, ["group_id"], schools="count(*)", boundaries="count(DISTINCT bid)"
    )
    return salted_join(
        clustered, cluster_sizes, ["group_id"], spread_by=["sid"]
    ).select("sid", *cluster_sizes.columns)
