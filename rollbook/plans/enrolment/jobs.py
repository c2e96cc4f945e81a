"""Enrolment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.directory.hierarchy import build_school_paths
from rollbook.plans.enrolment import movement, needs, reach, summaries
from rollbook.schema import REPORTING_YEAR
from rollbook.sources.store import write_table
from rollbook.sources.tables import Tables
from rollbook.workspace import resolve_output_folder


def enrolment_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Store active enrolment counts per year, school, sex and mother tongue, the input to most reports.

    Writes `enrolment_summary`, partitioned by year, and returns it. If `year` is given, only that
    partition is recomputed and overwritten; the others are left unchanged.
    """
    return summaries.write_enrolment_summary(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir), year
    )


def scope_enrolment(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Count schools, boys and girls for every school, cluster, block and district in every year.

    A school is counted only in years where it has an active enrolment.
    """
    tables = Tables(spark, data_dir, summary_dir)
    return summaries.aggregate_enrolment_by_scope(
        summaries.get_enrolment_counts(tables), build_school_paths(tables)
    )


def language_counts(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORTING_YEAR,
    summary_dir: str | None = None,
) -> DataFrame:
    """Count each school's students by mother tongue, normalising case and surrounding whitespace."""
    tables = Tables(spark, data_dir, summary_dir)
    return summaries.languages(summaries.get_enrolment_counts(tables, year)).join(
        tables.schools, "sid", "left_semi"
    )


def top_languages(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORTING_YEAR,
    summary_dir: str | None = None,
) -> DataFrame:
    """Return each school's top four mother tongues for its language chart, grouping the rest as 'Others'."""
    return summaries.rank_top_languages(
        language_counts(spark, data_dir, year, summary_dir)
    )


def enrolment_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report next-year outcomes for each school's students: repeated, advanced, moved or departed.

    The latest year has no following year to compare against, so it produces no rows.
    """
    return movement.compute_student_flows(Tables(spark, data_dir))


def double_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with duplicate enrolments in a year, which inflate that year's enrolment counts."""
    return movement.find_duplicate_enrolments(Tables(spark, data_dir))


def medium_of_instruction_gap(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORTING_YEAR,
    summary_dir: str | None = None,
) -> DataFrame:
    """Compute the share of students per scope not taught in their mother tongue, to target language support."""
    return needs.count_language_mismatches(Tables(spark, data_dir, summary_dir), year)


def over_age_students(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute the share of students two or more years over age per unit and cohort, an indicator of falling behind."""
    return needs.over_age(Tables(spark, data_dir), year)


def approx_children_reached(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct children ever enrolled, and ever evaluated, in each unit.

    Distinct counts are not additive across schools, so the job stores mergeable sketches in
    `school_reach_sketches` and merges them per unit. They can be reused for any other grouping of schools.
    """
    tables = Tables(spark, data_dir)
    sketches = write_table(
        reach.build_school_sketches(tables),
        resolve_output_folder(spark, out_dir),
        "school_reach_sketches",
    )
    return reach.merge_sketches(sketches, build_school_paths(tables))
