"""Approximate distinct counts of children, from per-school HyperLogLog sketches that can be merged for any scope."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.operators.frames import summarise
from rollbook.plans.directory.hierarchy import UNIT_DEPTHS, roll_up
from rollbook.plans.enrolment.summaries import get_active_enrolments
from rollbook.sources.tables import Tables

# 2^14 registers: at most 16 KB per sketch, far less for a small school, and a standard error under 1%.
SKETCH_PRECISION = 14


def build_school_sketches(tables: Tables) -> DataFrame:
    """Return each school's active enrolment count over all years, with sketches of its enrolled and evaluated children."""
    evaluated_students = tables.evaluations.selectExpr(
        "stuid", "true AS sat"
    ).distinct()
    children = tables.students.join(evaluated_students, "stuid", "left").selectExpr(
        "stuid", "cid", "sat"
    )
    enrolment_counts = summarise(
        get_active_enrolments(tables).join(
            tables.classes.selectExpr("clid", "sid").dropna(), "clid"
        ),
        ["stuid", "sid"],
        num="count(*)",
    )
    return summarise(
        enrolment_counts.join(children, "stuid"),
        ["sid"],
        enrolments="sum(num)",
        children=f"hll_sketch_agg(cid, {SKETCH_PRECISION})",
        evaluated=f"hll_sketch_agg(if(sat, cid, NULL), {SKETCH_PRECISION})",
    )


def merge_sketches(sketches: DataFrame, school_paths: DataFrame) -> DataFrame:
    """Return exact enrolment counts and estimated distinct children, enrolled and evaluated, per administrative unit."""
    return roll_up(
        sketches,
        school_paths,
        [],
        UNIT_DEPTHS,
        enrolments="sum(enrolments)",
        children="hll_sketch_estimate(hll_union_agg(children))",
        evaluated="hll_sketch_estimate(hll_union_agg(evaluated))",
    )
