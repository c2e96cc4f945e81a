"""The enrolment summary and the reports derived solely from it.

The summary counts enrolment rows rather than distinct children: rows are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.text import title_cased, trimmed
from rollbook.operators.frames import summarise
from rollbook.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    repartition_by_row_count,
)
from rollbook.plans.directory.hierarchy import roll_up
from rollbook.schema import Field, table
from rollbook.sources.store import replace_partition, write_table
from rollbook.sources.tables import Tables

ENROLMENT_SUMMARY = table(
    "enrolment_summary",
    Field("ayid", "int"),
    Field("sid", "bigint"),
    Field("sex"),
    Field("mt"),
    Field("name"),
    Field("bid", "bigint"),
    Field("num", "bigint"),
)

UNKNOWN_LANGUAGE = "Not known"
OTHER_LANGUAGES = "Others"

# Only these exact values count as boys and girls; any other value is excluded from both counts.
GENDER_AGGREGATES = {
    "boys": "sum(if(sex = 'male', num, 0))",
    "girls": "sum(if(sex = 'female', num, 0))",
}
HEADCOUNT_AGGREGATES = {
    "schools": "count(*)",
    "boys": "sum(boys)",
    "girls": "sum(girls)",
    "students": "sum(boys + girls)",
}


def pupils(tables: Tables) -> DataFrame:
    """Return the students with the attributes that reports group by."""
    return tables.students.selectExpr(
        "stuid", "cid", "dob", "sex", f"coalesce(mt, '{UNKNOWN_LANGUAGE}') AS mt"
    )


def get_class_cohorts(tables: Tables) -> DataFrame:
    """Return each class with its school and `cohort`, the trimmed name that its sections share."""
    return tables.classes.withColumn("cohort", trimmed("name")).selectExpr(
        "clid", "sid", "cohort"
    )


def get_active_enrolments(tables: Tables, year: int | None = None) -> DataFrame:
    """Return the active enrolments for one academic year, or for all years if `year` is None."""
    enrolments = tables.enrolments.where(
        "status = 1" if year is None else f"status = 1 AND ayid = {int(year)}"
    )
    return enrolments.drop("status")


def counted(
    tables: Tables, year: int | None = None, weight: int | None = None
) -> DataFrame:
    """Return the rows that the summary counts: active enrolments whose student, class and school all exist.

    If `weight` is given (see `repartition_by_row_count`), the result is partitioned by student, so
    downstream per-student steps need no further shuffle.
    """
    enrolments = get_active_enrolments(tables, year)
    classes = get_class_cohorts(tables).join(tables.schools, "sid", "left_semi")
    if weight is None:
        return enrolments.join(pupils(tables), "stuid").join(classes, "clid")
    if not fits_broadcast(classes):
        enrolments = repartition_by_row_count(
            enrolments, "clid", sized_by=tables.enrolments
        )
    class_enrolments = enrolments.join(broadcast_if_small(classes), "clid")
    return repartition_by_row_count(
        class_enrolments, "stuid", sized_by=tables.enrolments, weight=weight
    ).join(pupils(tables), "stuid")


def get_enrolment_counts(tables: Tables, year: int | None = None) -> DataFrame:
    """Return (ayid, sid, sex, mt, num) from the stored summary if configured, otherwise one row per active enrolment.

    A row may reference a school that does not exist. Reports aggregate before joining to schools,
    which reduces even the largest school to a few rows.
    """
    if tables.summary_dir:
        stored_summary = tables.stored(ENROLMENT_SUMMARY).drop("name", "bid")
        return (
            stored_summary
            if year is None
            else stored_summary.where(f"ayid = {int(year)}")
        )
    enrolments = (
        get_active_enrolments(tables, year)
        .join(pupils(tables), "stuid")
        .join(tables.classes.selectExpr("clid", "sid"), "clid")
    )
    return enrolments.selectExpr("ayid", "sid", "sex", "mt", "1L AS num")


def summary(tables: Tables, year: int | None = None) -> DataFrame:
    """Count active enrolments (`num`) per year, school, sex and mother tongue, with the school's name and boundary."""
    return (
        summarise(
            get_enrolment_counts(tables, year),
            ["ayid", "sid", "sex", "mt"],
            num="sum(num)",
        )
        .join(tables.schools.selectExpr("sid", "name", "bid"), "sid")
        .select(*ENROLMENT_SUMMARY.columns)
    )


def write_enrolment_summary(
    tables: Tables, out_dir: str, year: int | None = None
) -> DataFrame:
    """Overwrite the stored summary, or only one year's partition, and return the full stored table."""
    if year is None:
        return write_table(
            summary(tables), out_dir, ENROLMENT_SUMMARY.name, partition_by="ayid"
        )
    return replace_partition(
        summary(tables, year), out_dir, ENROLMENT_SUMMARY.name, "ayid", year
    )


def count_by_gender(enrolment: DataFrame) -> DataFrame:
    """Count boys and girls per year and school."""
    return summarise(enrolment, ["ayid", "sid"], **GENDER_AGGREGATES)


def get_school_gender_counts(tables: Tables, year: int) -> DataFrame:
    """Return (sid, boys, girls) for one year."""
    return summarise(get_enrolment_counts(tables, year), ["sid"], **GENDER_AGGREGATES)


def aggregate_enrolment_by_scope(
    enrolment: DataFrame, school_paths: DataFrame
) -> DataFrame:
    """Count schools with enrolments, boys, girls and students (boys plus girls) per year and scope."""
    scope_totals = roll_up(
        count_by_gender(enrolment),
        school_paths,
        ["ayid", "name"],
        **HEADCOUNT_AGGREGATES,
    )
    return scope_totals.selectExpr(
        "ayid", "level", "scope_id", "name", *HEADCOUNT_AGGREGATES
    )


def with_normalised_language(enrolment: DataFrame) -> DataFrame:
    """Add `language`, the trimmed and title-cased mother tongue."""
    return enrolment.withColumn("language", title_cased(trimmed("mt")))


def languages(enrolment: DataFrame) -> DataFrame:
    """Count students per school and language in one year's enrolment. Raw values are aggregated, then normalised."""
    raw_counts = summarise(enrolment, ["sid", "mt"], num="sum(num)")
    return summarise(
        with_normalised_language(raw_counts).repartition("sid"),
        ["sid", "language"],
        students="sum(num)",
    )


def rank_top_languages(counts: DataFrame, top_n: int = 4) -> DataFrame:
    """Return each school's `top_n` languages and an 'Others' row for the rest, ranked by student count.

    A language recorded as 'Other' can take one of the `top_n` ranks, but is then merged into 'Others'.
    """
    rank_expr = "row_number() OVER (PARTITION BY sid ORDER BY students DESC, language)"
    label_expr = f"if({rank_expr} <= {int(top_n)} AND language != 'Other', language, '{OTHER_LANGUAGES}') AS language"
    with_empty_others = counts.selectExpr("sid", label_expr, "students").selectExpr(
        "sid",
        f"stack(2, language, students, '{OTHER_LANGUAGES}', 0L) AS (language, students)",
    )
    totals = summarise(with_empty_others, ["sid", "language"], students="sum(students)")
    return totals.selectExpr("*", f"{rank_expr} AS pos")
