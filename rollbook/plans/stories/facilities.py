"""Visitors' verdicts on facilities, rolled up from schools to administrative units."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.numbers import percent
from rollbook.plans.directory.hierarchy import SCOPE_KEY, UNIT_DEPTHS, roll_up
from rollbook.plans.stories.answers import CONFIRMED


def aggregate_facilities_by_unit(
    verdicts: DataFrame, gender_counts: DataFrame, school_paths: DataFrame
) -> DataFrame:
    """Per unit and facility, count the schools reported on, those where it is confirmed, and the students at the rest."""
    unit_totals = roll_up(
        verdicts.where("qtext IS NOT NULL").join(gender_counts, "sid", "left"),
        school_paths,
        ["qtext"],
        UNIT_DEPTHS,
        schools_reported="count(*)",
        schools_yes=f"count_if(verdict = '{CONFIRMED}')",
        students_lacking=f"sum(if(verdict = '{CONFIRMED}', 0, coalesce(boys + girls, 0)))",
    )
    return unit_totals.withColumn(
        "pct", percent("schools_yes", "schools_reported")
    ).selectExpr(
        *SCOPE_KEY,
        "qtext",
        "schools_reported",
        "schools_yes",
        "pct",
        "students_lacking",
    )
