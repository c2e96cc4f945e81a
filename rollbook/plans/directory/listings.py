"""Ordered listings for the site's drop-down menus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.text import capitalised
from rollbook.operators.frames import summarise, union_all
from rollbook.operators.ranking import with_row_number
from rollbook.plans.directory.hierarchy import (
    SCOPE_KEY,
    build_boundary_hierarchy,
    level_sql,
)
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize


def build_drilldown(tables: Tables) -> DataFrame:
    """List the children of each unit, numbered in order of their raw names.

    Only complete three-level paths are included, so every listed block has at least one cluster.
    """
    units = materialize(build_boundary_hierarchy(tables.boundaries))
    schools = tables.schools.selectExpr("sid", "name", "bid AS l3_id").join(
        units, "l3_id"
    )

    def select_children(
        df: DataFrame, depth: int, id_column: str, name_column: str
    ) -> DataFrame:
        return df.selectExpr(
            level_sql(depth), f"l{depth}_id", id_column, name_column
        ).toDF(*SCOPE_KEY, "child_id", "child_name")

    children = union_all(
        [
            select_children(units, 1, "l2_id", "l2_name").distinct(),
            select_children(units, 2, "l3_id", "l3_name"),
            select_children(schools, 3, "sid", "name"),
        ]
    )
    numbered = with_row_number(children, SCOPE_KEY, ["child_name", "child_id"])
    return numbered.withColumn("child_name", capitalised("child_name"))


def list_schools_by_village(schools: DataFrame) -> DataFrame:
    """List each village's schools, numbered in order of their raw names. Villages are grouped by exact name only."""
    village_schools = schools.where("area IS NOT NULL").selectExpr(
        "sid", "area AS village", "name"
    )
    return with_row_number(village_schools, ["village"], ["name", "sid"]).withColumn(
        "name", capitalised("name")
    )


def count_schools_by_village(schools: DataFrame) -> DataFrame:
    """Count schools per `village`, including the null group."""
    return summarise(
        schools.selectExpr("area AS village"), ["village"], schools="count(*)"
    )
