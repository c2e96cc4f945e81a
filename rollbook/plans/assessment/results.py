"""Aggregate raw evaluations into one result per student and assessment, and attribute results to schools.

Marks and scores are represented as integers scaled by 100, so sums and comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, element_at, lit

from rollbook.functions.numbers import rounded_quotient
from rollbook.functions.text import null_if_empty, trimmed
from rollbook.operators.frames import summarise
from rollbook.operators.skew import broadcast_if_small, repartition_by_row_count
from rollbook.plans.directory.hierarchy import get_schools_with_type
from rollbook.plans.enrolment.summaries import get_class_cohorts, pupils
from rollbook.sources.tables import Tables

MARK_BANDS = 5
ENROLMENT_KEY = ["stuid", "ayid", "school_type"]
_MAX_PUSHDOWN_IDS = 1000
_MAX_RANKED_GRADES = 100

# Percentage of the attainable marks, clamped to [0, 100] and scaled by 100.
SCORE = (
    f"int(least({rounded_quotient('10000 * greatest(marks, 0)', 'attainable')}, 10000))"
)
# The band depends on the programme's kind: either the best grade or one of five equal-width mark buckets.
BAND = f"""CASE WHEN kind = 'grade' THEN grade
                WHEN kind = 'mark' AND attainable > 0
                THEN string(least(greatest({MARK_BANDS} * marks div attainable, 0), {MARK_BANDS - 1})) END"""


def filter_to_assessments(tables: Tables, assessments: DataFrame) -> Tables:
    """Filter the tables to the given assessments, so that other evaluations are dropped before any shuffle.

    If there are few enough question ids, they are also pushed down to the scan to enable file skipping.
    """
    questions = tables.questions.join(assessments, "assid", "left_semi")
    qids = [row.qid for row in questions.select("qid").take(_MAX_PUSHDOWN_IDS + 1)]
    evaluations = tables.evaluations.where(
        col("qid").isin(qids) if len(qids) <= _MAX_PUSHDOWN_IDS else "true"
    )
    return tables.replacing(
        assessments=assessments, questions=questions, evaluations=evaluations
    )


def filter_to_baselines(tables: Tables) -> Tables:
    """Filter the tables to the baseline assessments."""
    return filter_to_assessments(tables, tables.assessments.where("baseline"))


def filter_to_baselines_and_finals(tables: Tables) -> Tables:
    """Filter the tables to each programme's baselines and final assessment (the latest non-baseline by start date)."""
    final_sql = "max(if(baseline OR start_date IS NULL, NULL, struct(start_date, assid))) OVER (PARTITION BY pid)"
    assessments = tables.assessments.selectExpr("*", f"{final_sql} AS final").where(
        "baseline OR assid = final.assid"
    )
    return filter_to_assessments(tables, assessments.drop("final"))


def answers(tables: Tables) -> DataFrame:
    """Return evaluations with their assessment id, setting invalid marks and blank grades to null.

    A mark is valid only if its question has a positive maximum; `attainable` is that maximum scaled by 100.
    """
    questions = tables.questions.where("assid IS NOT NULL").selectExpr(
        "qid", "assid", "if(maxmarks > 0, bigint(maxmarks * 100), NULL) AS maximum"
    )
    evaluations = tables.evaluations.withColumn(
        "grade", null_if_empty(trimmed("grade"))
    )
    return evaluations.join(broadcast_if_small(questions), "qid").selectExpr(
        "stuid",
        "assid",
        "grade",
        "if(maximum IS NULL, NULL, mark) AS mark",
        "if(mark IS NULL, NULL, maximum) AS attainable",
    )


def compute_results(tables: Tables) -> DataFrame:
    """Compute the best grade and the count, sum and attainable sum of valid marks per student and assessment.

    Spark uses sort aggregation for `min` over strings but hash aggregation over numbers. Grades are
    therefore encoded as integer ranks, unless their cardinality exceeds any realistic grading scale.
    """
    grade_scale = _build_grade_scale(tables)
    if grade_scale is None:
        return _aggregate_answers(answers(tables), tables, grade="min(grade)")
    encoded_answers = answers(tables).withColumn(
        "grade", array_position(grade_scale, col("grade"))
    )
    return _aggregate_answers(
        encoded_answers, tables, grade="int(min(grade))"
    ).withColumn("grade", element_at(grade_scale, col("grade")))


def compute_mark_totals(tables: Tables) -> DataFrame:
    """Return the same rows as `compute_results`, without the `grade` column."""
    return _aggregate_answers(answers(tables), tables)


def _build_grade_scale(tables: Tables) -> Column | None:
    """Return an array of the observed grades, best first, or None if there are too many for a per-row search."""
    distinct_grades = (
        tables.evaluations.select("grade")
        .dropna()
        .distinct()
        .select(trimmed("grade").cast("binary"))
    )
    grades = sorted(
        bytes(row[0]) for row in distinct_grades.take(_MAX_RANKED_GRADES + 1)
    )
    if len(grades) > _MAX_RANKED_GRADES:
        return None
    return array(*map(lit, grades)).cast("array<string>")


def _aggregate_answers(
    answers_df: DataFrame, tables: Tables, **extra_measures: str
) -> DataFrame:
    """Aggregate answers per student and assessment.

    A student's answers are spread across partitions, so map-side aggregation would save nothing. A
    student has at most one answer per question, so there are no hot keys. One shuffle by student
    therefore serves this aggregation, any later per-student aggregation, and the join to `students`.
    """
    return summarise(
        repartition_by_row_count(answers_df, "stuid", sized_by=tables.evaluations),
        ["stuid", "assid"],
        **extra_measures,
        answered="count(mark)",
        marks="bigint(sum(mark) * 100)",
        attainable="sum(attainable)",
    )


def scores(tables: Tables) -> DataFrame:
    """Compute each student's `score` in hundredths of a percent, for assessments where they have a valid mark."""
    filtered_tables = tables.replacing(
        evaluations=tables.evaluations.where("mark IS NOT NULL"),
        questions=tables.questions.where("maxmarks > 0"),
    )
    return compute_mark_totals(filtered_tables).selectExpr(
        "stuid", "assid", "answered", f"{SCORE} AS score"
    )


def programme_rules(tables: Tables) -> DataFrame:
    """Return each programme's academic year, school type and result kind."""
    return broadcast_if_small(
        tables.programmes.selectExpr("pid", "ayid", "btype AS school_type", "kind")
    )


def assessment_roles(tables: Tables) -> DataFrame:
    """Return each assessment's programme id and baseline flag."""
    return broadcast_if_small(tables.assessments.selectExpr("assid", "pid", "baseline"))


def with_programme(df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add `pid`, `baseline` and the `programme_rules` columns to rows with an `assid`."""
    return df.join(assessment_roles(tables), "assid", how).join(
        programme_rules(tables), "pid", how
    )


def classes_with_school_type(tables: Tables) -> DataFrame:
    """Return classes with their cohort and `school_type`, dropping those with a missing school or boundary."""
    return broadcast_if_small(
        get_class_cohorts(tables).join(
            broadcast_if_small(get_schools_with_type(tables)), "sid"
        )
    )


def class_enrolments(tables: Tables) -> DataFrame:
    """Return the class enrolments that make a student eligible for programmes of a given year and school type.

    Enrolments of any status are included. Duplicates are combined map-side before the shuffle.
    """
    return (
        tables.enrolments.select("stuid", "clid", "ayid")
        .distinct()
        .join(classes_with_school_type(tables), "clid")
    )


def school_enrolments(tables: Tables) -> DataFrame:
    """Return eligible enrolments as in `class_enrolments`, deduplicated to one row per student, year and school."""
    return (
        tables.enrolments.join(classes_with_school_type(tables), "clid")
        .select(*ENROLMENT_KEY, "sid")
        .distinct()
    )


def join_school_enrolments(df: DataFrame, tables: Tables) -> DataFrame:
    """Join student-programme rows to each eligible school enrolment, dropping unknown students."""
    return df.join(pupils(tables), "stuid").join(
        school_enrolments(tables), ENROLMENT_KEY
    )


def participants(tables: Tables) -> DataFrame:
    """Return one row per known student, assessment and class, with the student's nullable `band`."""
    results = with_programme(compute_results(tables), tables)
    return join_class_enrolments(
        results.selectExpr(
            *ENROLMENT_KEY, "assid", "pid", "baseline", f"{BAND} AS band"
        ),
        tables,
    )


def join_class_enrolments(df: DataFrame, tables: Tables) -> DataFrame:
    """Join student-programme rows to each eligible class enrolment, dropping duplicates and unknown students.

    `stuid` is the only join key, so input already partitioned by student is not reshuffled. Year and
    school type are matched with range predicates to keep Spark from adding them to the join key.
    """
    enrolments = tables.enrolments.join(
        classes_with_school_type(tables), "clid"
    ).selectExpr(
        "stuid",
        "clid",
        "sid",
        "cohort",
        "ayid AS seat_year",
        "school_type AS seat_type",
    )
    joined = df.join(pupils(tables).select("stuid", "sex", "mt"), "stuid").join(
        enrolments, "stuid"
    )
    is_eligible = "seat_year BETWEEN ayid AND ayid AND seat_type BETWEEN school_type AND school_type"
    return (
        joined.where(is_eligible)
        .drop("seat_year", "seat_type", "ayid", "school_type")
        .distinct()
    )


def school_scores(tables: Tables) -> DataFrame:
    """Return one `score` per student, assessment and school."""
    return join_school_enrolments(with_programme(scores(tables), tables), tables)


def score_pairs(tables: Tables) -> DataFrame:
    """Return the mean baseline (`before`) and final (`after`) percentage scores per student, programme and school."""
    tables = filter_to_baselines_and_finals(tables)
    assessment_scores = scores(tables).join(assessment_roles(tables), "assid")
    per_student = summarise(
        assessment_scores,
        ["stuid", "pid"],
        baselines="count_if(baseline)",
        baseline_sum="sum(if(baseline, score, 0))",
        final="max(if(baseline, NULL, score))",
    ).where("baselines > 0 AND final IS NOT NULL")
    return join_school_enrolments(
        per_student.join(programme_rules(tables), "pid"), tables
    ).selectExpr(
        "sid",
        "pid",
        "baseline_sum / (100 * baselines) AS before",
        "final / 100 AS after",
        "final * baselines > baseline_sum AS improved",
    )


def band_pairs(tables: Tables) -> DataFrame:
    """Return `baseline_band` and the programme's `final_band` per student, school and baseline assessment (`assid`)."""
    tables = filter_to_baselines_and_finals(tables)
    final_band_sql = (
        f"max(if(baseline, NULL, {BAND})) OVER (PARTITION BY stuid, pid) AS final_band"
    )
    student_bands = with_programme(compute_results(tables), tables).selectExpr(
        "*", f"{BAND} AS baseline_band", final_band_sql
    )
    return join_school_enrolments(
        student_bands.where(
            "baseline AND baseline_band IS NOT NULL AND final_band IS NOT NULL"
        ),
        tables,
    )
