"""The raw data that the site offers for download."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.text import null_if_empty, trimmed
from rollbook.operators.frames import summarise
from rollbook.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    repartition_by_row_count,
)
from rollbook.plans.assessment.results import (
    ENROLMENT_KEY,
    join_class_enrolments,
    with_programme,
)
from rollbook.plans.directory.hierarchy import build_boundary_hierarchy
from rollbook.session import settings
from rollbook.sources.store import repartition_by_folder, write_csv
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize

PARTITION_EXPRS = {
    "programme": "pid",
    "in_district": "coalesce(string(district_id), 'none')",
}

# Keep partitions small: the data grows about tenfold when a task explodes the answer arrays and sorts them for writing.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def export_evaluations(tables: Tables, out_dir: str) -> DataFrame:
    """Overwrite the CSV files for all programmes and districts, and return the exported rows."""
    export_df = build_export_rows(tables)
    with settings(tables.spark, _SMALL_PARTITION_CONF):
        return write_csv(
            export_df, out_dir, "rawdata", gathered=True, **PARTITION_EXPRS
        )


def build_export_rows(tables: Tables) -> DataFrame:
    """Return each stored evaluation with its school and district, once per class through which the student takes part.

    The only personal fields are the student record id, sex and mother tongue. The result is partitioned
    by `PARTITION_EXPRS`. To keep that shuffle small, it moves one row per student, programme and class,
    and school and district names are joined afterwards if they can be broadcast.
    """
    districts = build_boundary_hierarchy(tables.boundaries).selectExpr(
        "l3_id AS bid", "l1_id AS district_id", "l1_name AS district"
    )
    schools = tables.schools.selectExpr("sid", "bid", "name AS school")
    schools = materialize(
        schools.join(broadcast_if_small(districts), "bid", "left").drop("bid")
    )
    student_answers = join_class_enrolments(_collect_student_answers(tables), tables)
    if fits_broadcast(schools):
        district_lookup = summarise(schools, ["sid"], district_id="min(district_id)")
        repartitioned = repartition_by_folder(
            student_answers.join(broadcast_if_small(district_lookup), "sid"),
            **PARTITION_EXPRS,
        )
        enriched = repartitioned.drop("district_id").join(
            broadcast_if_small(schools), "sid"
        )
    else:
        enriched = repartition_by_folder(
            repartition_by_row_count(
                student_answers, "sid", sized_by=tables.evaluations
            ).join(schools, "sid"),
            **PARTITION_EXPRS,
        )
    key_columns = (
        "qid",
        "stuid",
        "clid",
        "pid",
        "assid",
        "district_id",
        "district",
        "sid",
        "school",
    )
    exploded = enriched.selectExpr("*", "inline(answers)")
    return exploded.selectExpr(
        *key_columns, "cohort", "sex", "mt", "double(mark) AS mark", "grade"
    )


def _collect_student_answers(tables: Tables) -> DataFrame:
    """Return one row per student and programme with an array of distinct `answers`, at most one per question."""
    evaluations = repartition_by_row_count(tables.evaluations, "stuid").withColumn(
        "grade", null_if_empty(trimmed("grade"))
    )
    with_assessment_ids = evaluations.join(
        broadcast_if_small(tables.questions.select("qid", "assid")), "qid"
    )
    answers_expr = "sort_array(collect_set(struct(qid, assid, mark, grade)))"
    return summarise(
        with_programme(with_assessment_ids, tables),
        [*ENROLMENT_KEY, "pid"],
        answers=answers_expr,
    )
