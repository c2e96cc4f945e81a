"""Map summary cards for schools and boundaries, and their totals per constituency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, upper

from rollbook.functions.text import null_if_empty, trimmed
from rollbook.operators.frames import summarise
from rollbook.plans.assessment import programmes
from rollbook.plans.directory.hierarchy import LEVEL_BY_HID, build_school_paths
from rollbook.plans.directory.profiles import NOT_AVAILABLE, SEAT_KINDS, explode_seats
from rollbook.plans.enrolment.summaries import (
    HEADCOUNT_AGGREGATES,
    get_school_gender_counts,
)
from rollbook.plans.stories.answers import deduplicate_stories
from rollbook.sources.tables import Tables


def school_cards(tables: Tables, year: int, *school_columns: str) -> DataFrame:
    """Return every school with its counts of boys, girls, students and stories."""
    story_counts = summarise(
        deduplicate_stories(tables.stories, "sid"), ["sid"], stories="count(*)"
    )
    return (
        tables.schools.select("sid", "name", *school_columns)
        .join(get_school_gender_counts(tables, year), "sid", "left")
        .join(story_counts, "sid", "left")
        .fillna(0, ["boys", "girls", "stories"])
        .selectExpr(
            "sid",
            "name",
            "boys",
            "girls",
            "boys + girls AS students",
            "stories",
            *school_columns,
        )
    )


def boundary_cards(tables: Tables, student_counts: DataFrame, year: int) -> DataFrame:
    """Return every boundary with its counts of schools, boys and girls, and the programmes that have results there."""
    # A cycle in the hierarchy can repeat a school's ancestor; deduplicate so the school counts once per boundary.
    school_ancestors = build_school_paths(tables).selectExpr(
        "sid", "explode(array_distinct(array(l1_id, l2_id, l3_id))) AS bid"
    )
    headcounts = summarise(
        get_school_gender_counts(tables, year).join(school_ancestors, "sid"),
        ["bid"],
        **HEADCOUNT_AGGREGATES,
    )
    boundary_programmes = (
        programmes.list_by_school(student_counts)
        .join(school_ancestors, "sid")
        .select("bid", "pid")
        .distinct()
    )
    programme_lists = programmes.packed(
        programmes.with_header(boundary_programmes, tables.programmes), ["bid"]
    )
    level_expr = (
        "CASE hid "
        + " ".join(f"WHEN {hid} THEN '{name}'" for hid, name in LEVEL_BY_HID.items())
        + " END AS level"
    )
    return (
        tables.boundaries.join(headcounts, "bid", "left")
        .join(programme_lists, "bid", "left")
        .selectExpr(
            "bid",
            level_expr,
            "name",
            *HEADCOUNT_AGGREGATES,
            "coalesce(packed, '') AS programmes",
        )
        .fillna(0, list(HEADCOUNT_AGGREGATES))
    )


def aggregate_by_constituency(tables: Tables, year: int) -> DataFrame:
    """Aggregate the school cards by seat kind and constituency, ignoring case and surrounding whitespace in names."""
    normalised_name = coalesce(
        upper(null_if_empty(trimmed("constituency"))), lit(NOT_AVAILABLE)
    )
    return summarise(
        explode_seats(school_cards(tables, year, "status", *SEAT_KINDS)).withColumn(
            "constituency", normalised_name
        ),
        ["kind", "constituency"],
        schools="count(*)",
        closed="count_if(status = 0)",
        boys="sum(boys)",
        girls="sum(girls)",
        stories="sum(stories)",
    )
