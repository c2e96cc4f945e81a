"""The administrative hierarchy, and roll-ups of school-level facts to each of its levels.

A *scope* is a school or one of the three units above it. School and boundary ids overlap, so a scope
is identified by the composite key (`level`, `scope_id`).
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exists

from rollbook.operators.frames import summarise
from rollbook.operators.graphs import trace_roots
from rollbook.operators.skew import broadcast_if_small, lookup_join
from rollbook.sources.tables import Tables

PRESCHOOL_TYPE = 2
SCOPE_KEY = ("level", "scope_id")
UNIT_DEPTHS = (1, 2, 3)
ALL_DEPTHS = (1, 2, 3, 4)

# Level names by depth, as (school hierarchy, preschool hierarchy).
LEVELS = {
    1: ("district", "preschooldistrict"),
    2: ("block", "project"),
    3: ("cluster", "circle"),
    4: ("school", "preschool"),
}
IS_SCHOOL_LEVEL = f"level IN {LEVELS[4]}"
# Maps a boundary's `hid` to its declared level.
LEVEL_BY_HID = {
    9: "district",
    10: "block",
    11: "cluster",
    13: "preschooldistrict",
    14: "project",
    15: "circle",
}

_ID_COLUMN_BY_DEPTH = {1: "l1_id", 2: "l2_id", 3: "l3_id", 4: "sid"}
_NAME_COLUMN_BY_DEPTH = {1: "l1_name", 2: "l2_name", 3: "l3_name", 4: "school_name"}


def level_sql(depth: int) -> str:
    """Return a SQL expression for the level name at `depth`, based on the top-level unit's `btype`."""
    school_level, preschool_level = LEVELS[depth]
    return f"if(btype = {PRESCHOOL_TYPE}, '{preschool_level}', '{school_level}')"


def scope_partition_sql(*keys: str) -> str:
    """Return a PARTITION BY clause for scope and `keys`. `scope_id` is first as it decides most sort comparisons."""
    return f"PARTITION BY {', '.join(['scope_id', 'level', *keys])}"


def build_boundary_hierarchy(boundaries: DataFrame) -> DataFrame:
    """Inner-join each boundary (l3) to its parent (l2) and grandparent (l1), taking `btype` from the grandparent."""
    children = boundaries.selectExpr(
        "bid AS l3_id", "name AS l3_name", "parent AS l2_id"
    )
    parents = boundaries.selectExpr(
        "bid AS l2_id", "name AS l2_name", "parent AS l1_id"
    )
    grandparents = boundaries.selectExpr("bid AS l1_id", "name AS l1_name", "btype")
    return children.join(parents, "l2_id").join(grandparents, "l1_id")


def build_school_paths(tables: Tables, *school_columns: str) -> DataFrame:
    """Return the hierarchy path and any extra `school_columns` for each school that has all three ancestors."""
    schools = tables.schools.selectExpr(
        "sid", "name AS school_name", "bid AS l3_id", *school_columns
    )
    return schools.join(
        broadcast_if_small(build_boundary_hierarchy(tables.boundaries)), "l3_id"
    )


def get_schools_with_type(tables: Tables, *school_columns: str) -> DataFrame:
    """Return each school whose boundary exists, with that boundary's `btype` as `school_type`."""
    boundary_types = tables.boundaries.selectExpr("bid", "btype AS school_type")
    return tables.schools.join(boundary_types, "bid").selectExpr(
        "sid", "school_type", *school_columns
    )


def join_school_paths(facts: DataFrame, school_paths: DataFrame) -> DataFrame:
    """Join facts to school paths on `sid`, dropping rows whose school has no path."""
    return facts.join(broadcast_if_small(school_paths), "sid")


def explode_scopes(
    df: DataFrame, depths: Sequence[int] = ALL_DEPTHS, named: bool = False
) -> DataFrame:
    """Explode each row's path into one row per scope, adding `depth`, `level`, `scope_id` and optionally `name`."""
    scope_structs = ", ".join(
        f"struct({depth} AS depth, {level_sql(depth)} AS level, {_ID_COLUMN_BY_DEPTH[depth]} AS scope_id"
        + (f", {_NAME_COLUMN_BY_DEPTH[depth]} AS name)" if named else ")")
        for depth in depths
    )
    return df.selectExpr("*", f"inline(array({scope_structs}))")


def get_school_scopes(
    tables: Tables,
    levels: Collection[str] | None = None,
    ids: Collection[int] | None = None,
) -> DataFrame:
    """Return the scopes of every school, optionally filtered by level and scope id."""
    depths = [
        depth for depth in ALL_DEPTHS if set(LEVELS[depth]) & set(levels or ())
    ] or ALL_DEPTHS
    schools = build_school_paths(tables)
    if ids is not None:
        path_ids = array(*(_ID_COLUMN_BY_DEPTH[depth] for depth in depths))
        schools = schools.where(
            exists(path_ids, lambda scope_id: scope_id.isin(list(ids)))
        )
    scopes = explode_scopes(schools, depths, named=True).selectExpr(
        "sid", "depth", *SCOPE_KEY, "name"
    )
    if levels is not None:
        scopes = scopes.where(col("level").isin(list(levels)))
    return scopes if ids is None else scopes.where(col("scope_id").isin(list(ids)))


def roll_up(
    facts: DataFrame,
    school_paths: DataFrame,
    keys: Sequence[str],
    depths: Sequence[int] = ALL_DEPTHS,
    **measures: str,
) -> DataFrame:
    """Aggregate school-level facts (`sid`) by scope and `keys`. The key 'name' refers to the scope's name.

    Pass facts pre-aggregated to a few rows per school. Each task then partially aggregates its rows
    for a large district before the shuffle.
    """
    scoped_facts = explode_scopes(
        join_school_paths(facts, school_paths), depths, named="name" in keys
    )
    return summarise(scoped_facts, [*SCOPE_KEY, *keys], **measures)


def audit_hierarchy(tables: Tables) -> DataFrame:
    """Trace each boundary to its root, check that its `hid` matches its depth, and count its schools."""
    boundaries = tables.boundaries
    root_traces = trace_roots(
        boundaries.selectExpr("bid AS node", "nullif(parent, 0) AS parent")
    )
    expected_hid = f"depth + if(root_type = {PRESCHOOL_TYPE}, 12, 8)"
    roots = boundaries.selectExpr("bid AS root_id", "btype AS root_type")
    return (
        lookup_join(
            root_traces.toDF("bid", "state", "root_id", "depth"),
            roots,
            ["root_id"],
            ["bid"],
            "left",
        )
        .join(boundaries.selectExpr("bid", "hid"), "bid")
        .join(summarise(tables.schools, ["bid"], schools="count(*)"), "bid", "left")
        .selectExpr(
            "bid",
            "state",
            "root_id",
            "depth",
            f"coalesce(depth <= 3 AND hid = {expected_hid}, false) AS level_ok",
            "coalesce(schools, 0) AS schools",
        )
    )
