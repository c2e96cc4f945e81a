"""Data quality and deletion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook import schema
from rollbook.operators.frames import union_all
from rollbook.operators.integrity import orphans, violations
from rollbook.plans.assessment.summaries import (
    BAND_SUMMARY,
    PARTICIPATION_SUMMARY,
    get_summaries,
)
from rollbook.plans.quality.purging import purge
from rollbook.sources.tables import Tables
from rollbook.workspace import resolve_output_folder


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the boundaries, schools, students and stories that violate their table's constraints.

    Parquet does not enforce constraints, so this job checks for missing values ('null'), overlong text
    ('length'), values outside the allowed set ('enum') and duplicate keys ('duplicate').
    """
    tables = Tables(spark, data_dir)
    specs = (schema.BOUNDARIES, schema.SCHOOLS, schema.STUDENTS, schema.STORIES)
    return union_all(violations(tables[spec.name], spec) for spec in specs)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every foreign key value with no matching parent row. Joins silently drop such orphaned rows."""
    return orphans(Tables(spark, data_dir), list(schema.SOURCE_TABLES.values()))


def cascade_delete_year_and_students(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = schema.REPORTING_YEAR - 1,
) -> DataFrame:
    """Purge an old academic year and all withdrawn students, cascading to their dependent rows.

    Writes six tables to `snapshot` and returns the deleted and kept row counts for each key with deletions.
    """
    year_filter = f"ayid = {int(year)}"
    table_names = (
        "students",
        "enrolments",
        "programmes",
        "assessments",
        "questions",
        "evaluations",
    )
    return purge(
        Tables(spark, data_dir),
        [schema.SOURCE_TABLES[name] for name in table_names],
        {
            "students": "status = 0",
            "enrolments": year_filter,
            "programmes": year_filter,
        },
        resolve_output_folder(spark, out_dir),
    )


def cascade_delete_boundaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, btype: int = 3
) -> DataFrame:
    """Delete one hierarchy's boundaries (high schools by default), cascading to their schools and results.

    Classes, enrolments and boundaries of other hierarchies are kept. Writes four tables to `snapshot` and
    returns the deleted row counts for each boundary and school.
    """
    tables = Tables(spark, data_dir)
    participation, bands = get_summaries(tables)
    specs = (schema.BOUNDARIES, schema.SCHOOLS, PARTICIPATION_SUMMARY, BAND_SUMMARY)
    sources = dict(
        zip(
            (spec.name for spec in specs),
            (tables.boundaries, tables.schools, participation, bands),
        )
    )
    return purge(
        sources,
        specs,
        {"boundaries": f"btype = {int(btype)}"},
        resolve_output_folder(spark, out_dir),
    ).drop("kept")
