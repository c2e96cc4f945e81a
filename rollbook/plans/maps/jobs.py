"""Map jobs. Distances are great-circle distances in km, and schools without valid coordinates are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.enrolment.summaries import get_school_gender_counts
from rollbook.plans.maps import access, layers
from rollbook.plans.maps.access import WALKING_KM
from rollbook.schema import REPORTING_YEAR
from rollbook.sources.store import write_documents
from rollbook.sources.tables import Tables
from rollbook.workspace import resolve_output_folder


def map_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zoom: int | None = None,
) -> DataFrame:
    """Publish all map layers: boundary points, school points and villages.

    Writes JSON to `map_layers`, partitioned by level. If `zoom` is given, returns only the layers visible at that zoom.
    """
    layer_rows = layers.build_map_layers(Tables(spark, data_dir))
    stored_layers = write_documents(
        layer_rows,
        resolve_output_folder(spark, out_dir),
        "map_layers",
        partition_by="level",
    )
    return stored_layers if zoom is None else layers.filter_by_zoom(stored_layers, zoom)


def map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unit's school coordinate coverage, map centre and bounding box.

    The centre is a median, so it is robust to a few outliers.
    """
    return layers.coverage(Tables(spark, data_dir))


def stray_school_points(
    spark: SparkSession, data_dir: str, km: float = 50.0
) -> DataFrame:
    """List school location outliers: far from the rest of their cluster, at (0, 0), or with lon and lat swapped."""
    return layers.find_location_outliers(Tables(spark, data_dir), km)


def schools_within_radius(
    spark: SparkSession, data_dir: str, km: float = WALKING_KM
) -> DataFrame:
    """List the schools within walking distance of each unit's map point, regardless of which unit they belong to."""
    return access.find_schools_near_boundaries(Tables(spark, data_dir), km)


def school_catchment(
    spark: SparkSession,
    data_dir: str,
    km: float = WALKING_KM,
    year: int = REPORTING_YEAR,
    summary_dir: str | None = None,
) -> DataFrame:
    """Count the other open schools and their students around each open school, to identify isolation and crowding."""
    tables = Tables(spark, data_dir, summary_dir)
    return access.compute_catchments(
        tables.schools, get_school_gender_counts(tables, year), km
    )


def nearest_open_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a replacement for each closed school: the nearest open school of the same type, with no distance limit."""
    return access.find_replacement_schools(Tables(spark, data_dir))


def school_neighbourhoods(
    spark: SparkSession, data_dir: str, km: float = WALKING_KM
) -> DataFrame:
    """Cluster open schools connected by hops of at most `km`, and count the administrative units each cluster spans."""
    return access.cluster_nearby_schools(Tables(spark, data_dir).schools, km)
