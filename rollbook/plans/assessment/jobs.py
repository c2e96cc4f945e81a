"""Assessment jobs.

A student counts as an assessment participant for a class if they were evaluated on any of the assessment's
questions and were enrolled in that class in the programme's year, at a school of the programme's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.assessment import (
    audits,
    programmes,
    reports,
    results,
    standings,
    summaries,
)
from rollbook.plans.assessment.summaries import (
    BAND_SUMMARY,
    PARTICIPATION_SUMMARY,
    get_student_counts,
)
from rollbook.plans.directory.hierarchy import SCOPE_KEY, build_school_paths
from rollbook.plans.enrolment import summaries as enrolment
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize, resolve_output_folder


def participation_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    assessment: int | None = None,
) -> DataFrame:
    """Write participant counts per assessment, school, class, sex and mother tongue.

    The output is `participation_summary`, partitioned by assessment. If `assessment` is given, only
    that partition is overwritten.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    tables = Tables(spark, data_dir)
    return summaries.store(
        tables, summaries.participation, out_dir, PARTICIPATION_SUMMARY.name, assessment
    )


def band_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    assessment: int | None = None,
) -> DataFrame:
    """Write participant counts per result band: the best grade, or one of five equal-width mark buckets (0 to 4).

    The output is `band_summary`, partitioned by assessment. If `assessment` is given, only that
    partition is overwritten.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    return summaries.store(
        Tables(spark, data_dir), summaries.bands, out_dir, BAND_SUMMARY.name, assessment
    )


def scope_programmes(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """List the partner-run programmes with results in each scope, which determine the reports available for it."""
    tables = Tables(spark, data_dir, summary_dir)
    return programmes.list_by_scope(
        get_student_counts(tables), build_school_paths(tables), tables.programmes
    )


def programme_list(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Concatenate each scope's programmes into two ordered strings, one machine-readable and one human-readable."""
    return programmes.packed(scope_programmes(spark, data_dir, summary_dir), SCOPE_KEY)


def baseline_cohort(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Count the boys and girls in each programme's baseline, per scope and cohort."""
    tables = results.filter_to_baselines(Tables(spark, data_dir, summary_dir))
    return reports.baseline_cohorts(
        get_student_counts(tables), build_school_paths(tables)
    )


def baseline_bands(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Compute each band's share of a programme's baseline participants, per scope and cohort."""
    tables = results.filter_to_baselines(Tables(spark, data_dir, summary_dir))
    return reports.baseline_shares(
        get_student_counts(tables), build_school_paths(tables)
    )


def baseline_by_gender(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Compute baseline band shares separately for boys and girls, to compare their starting levels."""
    tables = results.filter_to_baselines(Tables(spark, data_dir, summary_dir))
    return reports.baseline_gender_shares(
        get_student_counts(tables), build_school_paths(tables)
    )


def baseline_language_totals(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Count baseline participants by mother tongue, the denominators of `baseline_by_language`."""
    tables = results.filter_to_baselines(Tables(spark, data_dir, summary_dir))
    return reports.baseline_languages(
        get_student_counts(tables), build_school_paths(tables)
    )


def baseline_by_language(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Compute baseline band shares within each mother tongue, to compare language groups' starting levels."""
    tables = results.filter_to_baselines(Tables(spark, data_dir, summary_dir))
    return reports.baseline_language_shares(
        get_student_counts(tables), build_school_paths(tables)
    )


def assessed_totals(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Count the participants of every assessment per scope and cohort, the denominators of `band_progress`."""
    tables = Tables(spark, data_dir, summary_dir)
    totals = reports.with_assessment(
        reports.count_participants(
            get_student_counts(tables), build_school_paths(tables)
        ),
        tables.assessments,
    )
    return totals.selectExpr(
        *SCOPE_KEY, "cohort", "assid", "pid", "assessment", "start_date", "total"
    )


def band_progress(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Track band shares across a programme's assessments in chronological order, per scope and cohort."""
    tables = Tables(spark, data_dir, summary_dir)
    return reports.progress(
        get_student_counts(tables), build_school_paths(tables), tables.assessments
    )


def ancestor_totals(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Compare each school's participant count with the totals for its cluster, block and district."""
    tables = Tables(spark, data_dir, summary_dir)
    return reports.ancestor_totals(
        get_student_counts(tables), build_school_paths(tables)
    )


def peer_comparison(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Compare a school's band shares with those of its cluster, block and district, each relative to its own total."""
    tables = Tables(spark, data_dir, summary_dir)
    school_paths = build_school_paths(tables)
    shares = materialize(
        reports.assessment_shares(get_student_counts(tables), school_paths)
    )
    return reports.with_assessment(
        reports.build_peer_comparisons(shares, school_paths), tables.assessments
    ).selectExpr(
        "sid",
        "cohort",
        "assid",
        "level",
        "band",
        "pid",
        "assessment",
        "start_date",
        "name",
        "pct",
    )


def band_shift(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Compute the percentage-point change in each band's share between the baseline and final assessments."""
    tables = results.filter_to_baselines_and_finals(
        Tables(spark, data_dir, summary_dir)
    )
    return reports.compute_band_shifts(
        get_student_counts(tables), build_school_paths(tables)
    )


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute student transitions from baseline band to final band, showing whether the lowest performers also improved."""
    tables = Tables(spark, data_dir)
    return standings.compute_band_transitions(
        results.band_pairs(tables), build_school_paths(tables)
    )


def student_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each student out of 100 on every marked assessment, and rank them among all students who took it."""
    return standings.rank_students(results.scores(Tables(spark, data_dir)))


def school_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools by their mean score in each assessment, within their cluster, block and district."""
    tables = Tables(spark, data_dir)
    return standings.rank_schools(
        results.school_scores(tables), build_school_paths(tables)
    )


def learning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline and final scores of the same students, so that attendance changes are not mistaken for gains."""
    tables = Tables(spark, data_dir)
    return standings.compute_score_gains(
        results.score_pairs(tables), build_school_paths(tables)
    )


def gender_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare girls' and boys' mean scores per scope and assessment; a parity of 1 means no gap."""
    tables = Tables(spark, data_dir)
    return standings.compute_gender_parity(
        results.school_scores(tables), build_school_paths(tables)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th to 90th score percentiles per unit and assessment, to show the score distribution."""
    tables = Tables(spark, data_dir)
    return standings.compute_score_quantiles(
        results.school_scores(tables), build_school_paths(tables)
    )


def assessment_coverage(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Report each assessment's coverage of a unit's enrolled students and schools.

    Coverage can exceed 100%, because students with inactive enrolments can participate but do not count as enrolled.
    """
    tables = Tables(spark, data_dir, summary_dir)
    return audits.coverage(
        get_student_counts(tables), enrolment.get_enrolment_counts(tables), tables
    )


def question_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each question for test authors: blank responses, out-of-range marks, difficulty and discrimination.

    `discrimination` is the correlation between students' marks and their totals on the test's other questions.
    """
    return audits.profile_questions(Tables(spark, data_dir))


def participation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the evaluated students included in the reports and those excluded, by exclusion reason."""
    return audits.reconcile_participation(Tables(spark, data_dir))
