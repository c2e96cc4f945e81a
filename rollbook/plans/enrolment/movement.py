"""Track individual students across classes, schools and years."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.operators.frames import summarise
from rollbook.operators.skew import broadcast_if_small
from rollbook.plans.enrolment.summaries import get_active_enrolments, counted
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize

# Partition sizing weight: each enrolment is emitted for two years, and several aggregations and a sort buffer each copy.
_FLOW_WEIGHT = 8


def compute_student_flows(tables: Tables) -> DataFrame:
    """Count the students per year and school who repeated, advanced, moved or departed the following year.

    Each enrolment is also emitted under the previous year, so one chain of aggregations can compare
    the two years. This avoids a self-join, which would pair each of a student's rows with all their others.
    """
    stacked_enrolments = counted(tables, weight=_FLOW_WEIGHT).selectExpr(
        "stuid",
        "sid",
        "cohort",
        "stack(2, bigint(ayid), true, ayid - 1L, false) AS (ayid, is_current)",
    )
    cohort_flags = summarise(
        stacked_enrolments,
        ["stuid", "ayid", "sid", "cohort"],
        now="bool_or(is_current)",
        later="bool_or(NOT is_current)",
    )
    school_flags = summarise(
        cohort_flags,
        ["stuid", "ayid", "sid"],
        here="bool_or(now)",
        stays="bool_or(later)",
        repeats="bool_or(now AND later)",
    ).selectExpr("*", "bool_or(stays) OVER (PARTITION BY stuid, ayid) AS continues")
    totals = materialize(
        summarise(
            school_flags,
            ["ayid", "sid"],
            students="count_if(here)",
            repeated="count_if(repeats)",
            advanced="count_if(here AND stays AND NOT repeats)",
            moved="count_if(here AND continues AND NOT stays)",
            departed="count_if(NOT continues)",
            has_next_year="bool_or(stays)",
        )
    )
    comparable_years = totals.where("has_next_year").select("ayid").distinct()
    return (
        totals.where("students > 0")
        .join(broadcast_if_small(materialize(comparable_years)), "ayid")
        .selectExpr(
            "int(ayid) AS ayid",
            "sid",
            "students",
            "repeated",
            "advanced",
            "moved",
            "departed",
        )
    )


def find_duplicate_enrolments(tables: Tables) -> DataFrame:
    """Return the children with more than one valid active enrolment in a year, and the most likely cause.

    A plain count finds the few candidates first, so the three distinct counts run only on their rows.
    """
    student_ids = tables.students.selectExpr("stuid", "cid")
    candidates = summarise(
        get_active_enrolments(tables).join(student_ids, "stuid"),
        ["ayid", "cid"],
        filed="count(*)",
    ).where("filed > 1")
    candidate_enrolments = tables.enrolments.join(
        student_ids.join(candidates, "cid"), ["stuid", "ayid"], "left_semi"
    )
    counts_per_child = summarise(
        counted(tables.replacing(enrolments=candidate_enrolments)),
        ["ayid", "cid"],
        enrolments="count(*)",
        records="count(DISTINCT stuid)",
        classes="count(DISTINCT clid)",
        schools="count(DISTINCT sid)",
    )
    return counts_per_child.where("enrolments > 1").selectExpr(
        "*",
        """CASE WHEN records > 1 THEN 'several_records'
                WHEN schools > 1 THEN 'several_schools'
                WHEN classes > 1 THEN 'several_classes'
                ELSE 'repeated_row' END AS cause""",
    )
