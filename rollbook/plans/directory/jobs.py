"""Directory jobs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.directory import duplicates, hierarchy, listings, profiles
from rollbook.sources.store import write_listings
from rollbook.sources.tables import Tables
from rollbook.workspace import resolve_output_folder


def school_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's cluster, block and district, for breadcrumbs and joins.

    Schools missing any of the three are excluded. `btype` comes from the top-level unit.
    """
    return profiles.build_display_paths(Tables(spark, data_dir)).selectExpr(
        "sid",
        "name",
        "l1_id",
        "l1_name",
        "l2_id",
        "l2_name",
        "l3_id",
        "l3_name",
        "btype",
    )


def school_scopes(
    spark: SparkSession,
    data_dir: str,
    levels: Collection[str] | None = None,
    ids: Collection[int] | None = None,
) -> DataFrame:
    """Build the bridge table from each school to its four scopes, for rolling up or filtering school-level facts.

    `levels` and `ids` filter the result, for example to the schools of one block.
    """
    return hierarchy.get_school_scopes(Tables(spark, data_dir), levels, ids)


def school_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each school's ancestors, attributes and address for display, filling nulls with defaults."""
    return profiles.build_school_profiles(Tables(spark, data_dir))


def school_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's assembly and parliamentary constituencies and their representatives."""
    return profiles.get_representatives(Tables(spark, data_dir).schools)


def drilldown_listing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the drill-down menus from district to block, cluster and school.

    Writes one JSON listing per unit to `drilldown_listings` and returns their items.
    """
    items = listings.build_drilldown(Tables(spark, data_dir))
    return write_listings(
        items,
        resolve_output_folder(spark, out_dir),
        "drilldown_listings",
        hierarchy.SCOPE_KEY,
    )


def village_schools(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each village's list of schools, for visitors who know the village but not the cluster.

    Writes one JSON listing per village to `village_listings` and returns their items.
    """
    items = listings.list_schools_by_village(Tables(spark, data_dir).schools)
    return write_listings(
        items, resolve_output_folder(spark, out_dir), "village_listings", ["village"]
    )


def village_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable villages with their school counts. Schools without a village are grouped under null."""
    return listings.count_schools_by_village(Tables(spark, data_dir).schools)


def duplicate_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate schools by official code or by name and location, as duplicates split a school's metrics."""
    return duplicates.find_duplicate_candidates(Tables(spark, data_dir).schools)


def hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each boundary to its root to detect cycles, missing parents and incorrect levels that hide schools.

    `schools` counts the schools attached directly to the boundary, which shows how many a fix would recover.
    """
    return hierarchy.audit_hierarchy(Tables(spark, data_dir))
