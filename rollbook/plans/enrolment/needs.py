"""Reports on students who are not taught in their mother tongue or are over age for their class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from rollbook.functions.numbers import percent
from rollbook.functions.text import trimmed
from rollbook.operators.frames import summarise
from rollbook.operators.skew import broadcast_if_small
from rollbook.plans.directory.hierarchy import UNIT_DEPTHS, build_school_paths, roll_up
from rollbook.plans.enrolment.summaries import counted, get_enrolment_counts
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize

# Lower-cased language values that do not identify a specific language.
UNSPECIFIC_LANGUAGES = ("", "multi lng", "not known", "other", "others")
# A student at least this many years older than the cohort's modal age is over age.
OVER_AGE_YEARS = 2
# Sentinel values that databases and spreadsheets use for an unknown date.
PLACEHOLDER_DATES = (
    "0001-01-01",
    "1753-01-01",
    "1899-12-30",
    "1900-01-01",
    "1970-01-01",
    "9999-12-31",
)


def count_language_mismatches(tables: Tables, year: int) -> DataFrame:
    """Count the students per scope with a known mother tongue and medium of instruction, and those where they differ.

    A value such as 'English and Hindi' matches any of the languages it lists.
    """
    language_counts = summarise(
        get_enrolment_counts(tables, year), ["sid", "mt"], num="sum(num)"
    ).join(tables.schools, "sid")
    known_languages = language_counts.withColumns(
        {name: lower(trimmed(name)) for name in ("mt", "moi")}
    ).where(f"mt NOT IN {UNSPECIFIC_LANGUAGES} AND moi NOT IN {UNSPECIFIC_LANGUAGES}")
    match_expr = "arrays_overlap(split(mt, ', | and '), split(moi, ', | and '))"
    mismatch_counts = roll_up(
        known_languages,
        build_school_paths(tables),
        [],
        students="sum(num)",
        other_medium=f"sum(if({match_expr}, 0, num))",
    )
    return mismatch_counts.withColumn("pct", percent("other_medium", "students"))


def over_age(
    tables: Tables, year: int, placeholder_dates: Sequence[str] = PLACEHOLDER_DATES
) -> DataFrame:
    """Count `students` per unit and cohort by birth date status, with the over-age percentage of the `dated` ones.

    The expected birth year is the mode within each cohort and hierarchy. Ties resolve to the latest year.
    """
    school_paths = build_school_paths(tables)
    is_placeholder = col("dob").cast("string").isin(list(placeholder_dates))
    birth_year = when(~is_placeholder, F.year("dob"))
    students = counted(tables, year).withColumns(
        {"placeholder": is_placeholder, "born": birth_year}
    )
    school_counts = materialize(
        summarise(
            students, ["sid", "cohort", "born", "placeholder"], num="count(*)"
        ).join(school_paths.selectExpr("sid", "btype AS hierarchy"), "sid")
    )
    birth_year_counts = summarise(
        school_counts.where("born IS NOT NULL"),
        ["hierarchy", "cohort", "born"],
        num="sum(num)",
    )
    modal_birth_years = summarise(
        birth_year_counts, ["hierarchy", "cohort"], usual="max(struct(num, born)).born"
    )
    unit_counts = roll_up(
        school_counts.join(
            broadcast_if_small(materialize(modal_birth_years)),
            ["hierarchy", "cohort"],
            "left",
        ),
        school_paths,
        ["cohort"],
        UNIT_DEPTHS,
        students="sum(num)",
        dated="sum(if(born IS NOT NULL, num, 0))",
        placeholder="sum(if(placeholder, num, 0))",
        undated="sum(if(placeholder IS NULL, num, 0))",
        over_age=f"sum(if(usual - born >= {OVER_AGE_YEARS}, num, 0))",
    )
    return unit_counts.withColumn("pct", percent("over_age", "dated"))
