"""Assessment data quality audits: coverage, participation reconciliation and question statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.numbers import percent
from rollbook.functions.text import null_if_empty, trimmed
from rollbook.operators.frames import summarise
from rollbook.operators.skew import broadcast_if_small
from rollbook.plans.assessment.results import (
    compute_mark_totals,
    programme_rules,
    classes_with_school_type,
    with_programme,
)
from rollbook.plans.directory.hierarchy import (
    SCOPE_KEY,
    UNIT_DEPTHS,
    build_school_paths,
    roll_up,
    get_schools_with_type,
)
from rollbook.sources.tables import Tables


def coverage(
    student_counts: DataFrame, enrolment_counts: DataFrame, tables: Tables
) -> DataFrame:
    """Compare participation per unit and assessment with enrolment for the programme's year and school type."""
    school_paths = build_school_paths(tables)
    assessed = roll_up(
        summarise(student_counts, ["sid", "assid", "pid"], num="sum(participants)"),
        school_paths,
        ["assid", "pid"],
        UNIT_DEPTHS,
        schools_assessed="count(*)",
        assessed="sum(num)",
    )
    enrolled = roll_up(
        summarise(enrolment_counts, ["sid", "ayid"], num="sum(num)").join(
            get_schools_with_type(tables), "sid"
        ),
        school_paths,
        ["ayid", "school_type"],
        UNIT_DEPTHS,
        schools_enrolled="count(*)",
        enrolled="sum(num)",
    )
    return (
        assessed.join(programme_rules(tables), "pid")
        .join(enrolled, [*SCOPE_KEY, "ayid", "school_type"], "left")
        .fillna(0, ["schools_enrolled", "enrolled"])
        .selectExpr(
            *SCOPE_KEY,
            "assid",
            "schools_enrolled",
            "schools_assessed",
            "enrolled",
            "assessed",
        )
        .withColumn("pct", percent("assessed", "enrolled"))
    )


def reconcile_participation(tables: Tables) -> DataFrame:
    """Count evaluated students per assessment by outcome: the first participation rule they fail, or 'counted'."""
    enrolments = tables.enrolments.join(
        classes_with_school_type(tables), "clid", "left"
    )
    school_types = summarise(
        enrolments, ["stuid", "ayid"], types="collect_set(school_type)"
    )
    outcome_sql = """CASE WHEN school_type IS NULL THEN 'no_programme'
                      WHEN known IS NULL THEN 'no_student'
                      WHEN types IS NULL THEN 'not_enrolled'
                      WHEN size(types) = 0 THEN 'no_school'
                      WHEN NOT array_contains(types, school_type) THEN 'wrong_type'
                      ELSE 'counted' END AS outcome"""
    evaluated = compute_mark_totals(tables).join(
        tables.students.selectExpr("stuid", "true AS known"), "stuid", "left"
    )
    enriched = with_programme(evaluated, tables, "left").join(
        school_types, ["stuid", "ayid"], "left"
    )
    return summarise(
        enriched.selectExpr("assid", outcome_sql),
        ["assid", "outcome"],
        students="count(*)",
    )


def profile_questions(tables: Tables) -> DataFrame:
    """Compute response counts, mean and median mark, and item-rest correlation for every question.

    Marks have five digits of precision, so each question's histogram stays small regardless of the
    number of responses. The exact median is computed from that histogram.
    """
    evaluations = tables.evaluations.withColumn(
        "grade", null_if_empty(trimmed("grade"))
    )
    histogram = summarise(
        evaluations, ["qid", "mark"], n="count(*)", ungraded="count_if(grade IS NULL)"
    )
    profiles = summarise(
        histogram.join(
            tables.questions.selectExpr("qid", "minmarks", "maxmarks"), "qid"
        ),
        ["qid"],
        responses="sum(n)",
        blanks="sum(if(mark IS NULL, ungraded, 0))",
        out_of_range="sum(if(mark < minmarks OR mark > maxmarks, n, 0))",
        mean_mark="try_divide(double(sum(mark * n)), sum(if(mark IS NULL, 0, n)))",
        median_mark="percentile(mark, 0.5, n)",
    )
    return (
        tables.questions.select("qid")
        .join(profiles, "qid", "left")
        .join(_compute_discrimination(tables), "qid", "left")
        .fillna(0, ["responses", "blanks", "out_of_range"])
    )


def _compute_discrimination(tables: Tables) -> DataFrame:
    assessment_lookup = tables.questions.where("assid IS NOT NULL").selectExpr(
        "qid", "assid"
    )
    window = "OVER (PARTITION BY stuid, assid)"
    item_rest_scores = (
        tables.evaluations.where("mark IS NOT NULL")
        .join(broadcast_if_small(assessment_lookup), "qid")
        .selectExpr(
            "qid",
            "mark",
            f"sum(mark) {window} - mark AS rest",
            f"count(*) {window} AS answered",
        )
        .where("answered > 1")
    )
    # Detect constant values using the exact decimals; their floating-point variance may not be exactly zero.
    has_variance = "min(mark) < max(mark) AND min(rest) < max(rest)"
    pearson_sql = "covar_pop(mark, rest) / (stddev_pop(mark) * stddev_pop(rest))"
    return summarise(
        item_rest_scores,
        ["qid"],
        discrimination=f"if({has_variance}, {pearson_sql}, NULL)",
    )
