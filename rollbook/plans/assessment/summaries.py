"""Participation and band summaries, and the student counts used by the reports.

Student counts are grouped by school, assessment, class, sex and mother tongue. Each row contributes
`num` students to its `band` and `participants` to the group's denominator. Keeping both in one table
lets a report compute shares in a single pass, with participants who have no band still in the denominator.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.operators.frames import summarise, union_all
from rollbook.operators.skew import broadcast_if_small
from rollbook.plans.assessment.results import filter_to_assessments, participants
from rollbook.schema import Field, table
from rollbook.sources.store import replace_partition, write_table
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize

_SCHOOL_FIELD = Field("sid", "bigint", required=True, parent="schools", cascades=True)
_ASSESSMENT_FIELD = Field(
    "assid", "bigint", required=True, parent="assessments", cascades=True
)
_CLASS_FIELD = Field("clid", "bigint", required=True, parent="classes", cascades=True)
_GROUP_FIELDS = (
    _SCHOOL_FIELD,
    _ASSESSMENT_FIELD,
    _CLASS_FIELD,
    Field("sex"),
    Field("mt"),
)
_DETAIL_FIELDS = (Field("pid", "bigint"), Field("cohort"), Field("num", "bigint"))

PARTICIPATION_SUMMARY = table("participation_summary", *_GROUP_FIELDS, *_DETAIL_FIELDS)
BAND_SUMMARY = table(
    "band_summary", *_GROUP_FIELDS, Field("band", required=True), *_DETAIL_FIELDS
)

_GROUP_KEYS = [name for name in PARTICIPATION_SUMMARY.columns if name != "num"]
_BAND_KEYS = [name for name in BAND_SUMMARY.columns if name != "num"]


def get_student_counts(tables: Tables) -> DataFrame:
    """Return student counts from the stored summaries if configured, else one row per participant from the sources."""
    if tables.summary_dir:
        return student_counts_from_summaries(*get_summaries(tables), tables.assessments)
    return participants(tables).selectExpr(
        *_BAND_KEYS, "baseline", "bigint(band IS NOT NULL) AS num", "1L AS participants"
    )


def student_counts_from_summaries(
    participation: DataFrame, bands: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Union the two summaries into student counts. `bands` may be computed externally with a different rule."""
    counts = union_all(
        [
            participation.withColumnRenamed("num", "participants").selectExpr(
                "*", "0L AS num"
            ),
            bands.selectExpr("*", "0L AS participants"),
        ]
    )
    return counts.join(
        broadcast_if_small(assessments.selectExpr("assid", "baseline")), "assid"
    )


def participation(tally_rows: DataFrame) -> DataFrame:
    """Count participants (`num`) per school, assessment, class, sex and mother tongue."""
    return summarise(tally_rows, _GROUP_KEYS, num="sum(participants)")


def bands(tally_rows: DataFrame) -> DataFrame:
    """Count students per `participation` group and band, excluding those with a null band."""
    return summarise(tally_rows.where("band IS NOT NULL"), _BAND_KEYS, num="sum(num)")


def get_summaries(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Read the stored participation and band summaries, or compute both in one pass over the evaluations."""
    if tables.summary_dir:
        return tables.stored(PARTICIPATION_SUMMARY), tables.stored(BAND_SUMMARY)
    counts = materialize(
        summarise(
            get_student_counts(tables),
            _BAND_KEYS,
            num="sum(num)",
            participants="sum(participants)",
        )
    )
    return participation(counts), counts.where("band IS NOT NULL").drop("participants")


def store(
    tables: Tables,
    build_summary: Callable[[DataFrame], DataFrame],
    out_dir: str,
    name: str,
    assessment_id: int | None = None,
) -> DataFrame:
    """Overwrite a summary table, or only one assessment's partition, and return the full stored table."""
    if assessment_id is None:
        return write_table(
            build_summary(get_student_counts(tables)),
            out_dir,
            name,
            partition_by="assid",
        )
    filtered_tables = filter_to_assessments(
        tables, tables.assessments.where(f"assid = {int(assessment_id)}")
    )
    return replace_partition(
        build_summary(get_student_counts(filtered_tables)),
        out_dir,
        name,
        "assid",
        assessment_id,
    )
