"""Participant totals and band shares for every scope, computed from student counts and school paths.

A share's denominator is always the number of participants, not the sum of the bands, so the shares
of a group may add up to less than 100. A programme's baselines are summed before dividing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import percent, rounded_quotient
from rollbook.functions.text import capitalised
from rollbook.operators.frames import repartition_by_keys, summarise
from rollbook.operators.skew import broadcast_if_small, lookup_join
from rollbook.plans.directory.hierarchy import (
    ALL_DEPTHS,
    IS_SCHOOL_LEVEL,
    SCOPE_KEY,
    UNIT_DEPTHS,
    explode_scopes,
    scope_partition_sql,
    roll_up,
    join_school_paths,
)
from rollbook.workspace import materialize

GENDER = "CASE sex WHEN 'male' THEN 'Boys' WHEN 'female' THEN 'Girls' END"


def sum_by_scope(
    rows: DataFrame,
    paths: DataFrame,
    keys: Sequence[str],
    depths: Sequence[int] = ALL_DEPTHS,
    **measures: str,
) -> DataFrame:
    """Sum each SQL expression in `measures` by school and `keys`, then roll the sums up to each scope."""
    per_school = summarise(
        rows,
        ["sid", *keys],
        **{name: f"sum({expr})" for name, expr in measures.items()},
    )
    return roll_up(
        per_school, paths, keys, depths, **{name: f"sum({name})" for name in measures}
    )


def band_counts(
    student_counts: DataFrame,
    paths: DataFrame,
    keys: Sequence[str],
    **extra_measures: str,
) -> DataFrame:
    """Sum `students` and `participants` by scope, `keys` and band, including the null band."""
    return sum_by_scope(
        student_counts,
        paths,
        [*keys, "band"],
        students="num",
        participants="participants",
        **extra_measures,
    )


def compute_band_shares(
    student_counts: DataFrame, paths: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute `students`, the group's `total` participants and the share `pct` per scope, `keys` and band."""
    return _with_share(
        band_counts(student_counts, paths, keys), scope_partition_sql(*keys)
    )


def _with_share(counts: DataFrame, group_window: str) -> DataFrame:
    with_totals = counts.selectExpr(
        "* EXCEPT (participants)", f"sum(participants) OVER ({group_window}) AS total"
    )
    return with_totals.where("band IS NOT NULL").withColumn(
        "pct", percent("students", "total")
    )


def with_language(student_counts: DataFrame) -> DataFrame:
    """Add a `language` column with the mother tongue capitalised for reports."""
    return student_counts.withColumn("language", capitalised("mt"))


def baseline_cohorts(student_counts: DataFrame, paths: DataFrame) -> DataFrame:
    """Count baseline boys, girls and participants per scope, programme and cohort, with cross-cohort totals by sex."""
    per_school = summarise(
        student_counts.where("baseline"),
        ["sid", "pid", "cohort"],
        boys="sum(if(sex = 'male', participants, 0))",
        girls="sum(if(sex = 'female', participants, 0))",
        total="sum(participants)",
    )
    cohorts = roll_up(
        per_school,
        paths,
        ["pid", "cohort", "name"],
        boys="sum(boys)",
        girls="sum(girls)",
        total="sum(total)",
    )
    programme_window = f"OVER ({scope_partition_sql('pid')})"
    return cohorts.withColumn("name", capitalised("name")).selectExpr(
        "*",
        f"sum(boys) {programme_window} AS all_boys",
        f"sum(girls) {programme_window} AS all_girls",
    )


def baseline_shares(student_counts: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute baseline band shares per scope, programme and cohort."""
    return compute_band_shares(
        student_counts.where("baseline"), paths, ["pid", "cohort"]
    )


def baseline_gender_shares(student_counts: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute baseline band shares separately for boys and girls."""
    baseline_counts = student_counts.selectExpr("*", f"{GENDER} AS gender").where(
        "baseline AND gender IS NOT NULL"
    )
    return compute_band_shares(baseline_counts, paths, ["pid", "cohort", "gender"])


def baseline_language_shares(student_counts: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute baseline band shares within each mother tongue."""
    return compute_band_shares(
        with_language(student_counts.where("baseline")),
        paths,
        ["pid", "cohort", "language"],
    )


def baseline_languages(student_counts: DataFrame, paths: DataFrame) -> DataFrame:
    """Count baseline participants per scope, programme, cohort and mother tongue."""
    baseline_counts = with_language(student_counts.where("baseline"))
    return sum_by_scope(
        baseline_counts, paths, ["pid", "cohort", "language"], total="participants"
    )


def count_participants(student_counts: DataFrame, paths: DataFrame) -> DataFrame:
    """Count participants per scope, cohort and assessment."""
    return sum_by_scope(
        student_counts, paths, ["cohort", "assid", "pid"], total="participants"
    )


def assessment_shares(student_counts: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute band shares per scope, cohort and assessment."""
    return compute_band_shares(student_counts, paths, ["cohort", "assid", "pid"])


def with_assessment(
    rows: DataFrame, assessments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the assessment's name and start date. Rows stay keyed by `assid` because names are not unique."""
    details = assessments.selectExpr("assid", "name AS assessment", "start_date")
    return rows.join(broadcast_if_small(details), "assid", how)


def progress(
    student_counts: DataFrame, paths: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Compute band shares per assessment, with `pos` as its chronological rank in the scope, programme and cohort."""
    counts = with_assessment(
        band_counts(student_counts, paths, ["cohort", "assid", "pid"]), assessments
    )
    # An assessment's rows tie in this ordering, so a single sort yields both their total and their rank.
    chronological_window = (
        f"{scope_partition_sql('pid', 'cohort')} ORDER BY start_date NULLS LAST, assid"
    )
    return (
        _with_share(
            counts, f"{chronological_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
        )
        .withColumn("pos", F.expr(f"dense_rank() OVER ({chronological_window})"))
        .select(
            *SCOPE_KEY,
            "cohort",
            "assid",
            "band",
            "pid",
            "assessment",
            "start_date",
            "pos",
            "students",
            "total",
            "pct",
        )
    )


def _join_school_scopes(
    schools: DataFrame, scope_rows: DataFrame, paths: DataFrame, depths: Sequence[int]
) -> DataFrame:
    school_scopes = explode_scopes(
        join_school_paths(schools, paths), depths, named=True
    ).withColumn("name", capitalised("name"))
    join_keys = ["scope_id", "level", "cohort", "assid"]
    return lookup_join(
        school_scopes.select(*schools.columns, "btype", *SCOPE_KEY, "name"),
        scope_rows,
        join_keys,
        spread_by=["sid"],
    )


def ancestor_totals(student_counts: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each school's participant count per cohort and assessment, alongside those of its three ancestors."""
    scope_totals = materialize(count_participants(student_counts, paths))
    school_totals = scope_totals.where(IS_SCHOOL_LEVEL).selectExpr(
        "scope_id AS sid", "cohort", "assid", "total AS school_total"
    )
    return _join_school_scopes(
        school_totals, scope_totals.where(f"NOT {IS_SCHOOL_LEVEL}"), paths, UNIT_DEPTHS
    ).select(
        "sid",
        "cohort",
        "assid",
        "level",
        "pid",
        "scope_id",
        "name",
        "total",
        "school_total",
    )


def build_peer_comparisons(
    materialized_shares: DataFrame, paths: DataFrame
) -> DataFrame:
    """Join each school (`sid`) to the shares of its four scopes, for each cohort and assessment it has data for.

    `materialized_shares` is keyed by scope, cohort and assessment and is read twice. The scope's `name` is added.
    """
    school_keys = materialized_shares.where(IS_SCHOOL_LEVEL).selectExpr(
        "scope_id AS sid", "cohort", "assid"
    )
    return _join_school_scopes(
        repartition_by_keys(school_keys, "sid", "assid").distinct(),
        materialized_shares,
        paths,
        ALL_DEPTHS,
    )


def compute_band_shifts(student_counts: DataFrame, paths: DataFrame) -> DataFrame:
    """Compare each band's baseline and final shares. The input must contain only baseline and final assessments."""
    group_keys = (*SCOPE_KEY, "pid", "cohort")
    counts = sum_by_scope(
        student_counts,
        paths,
        ["pid", "cohort", "band"],
        baseline_num="if(baseline, num, 0)",
        baseline_all="if(baseline, participants, 0)",
        final_num="if(baseline, 0, num)",
        final_all="if(baseline, 0, participants)",
    )
    cohort_window = f"OVER ({scope_partition_sql('pid', 'cohort')})"
    basis_points = counts.selectExpr(
        *group_keys,
        "band",
        f"{rounded_quotient('10000 * baseline_num', f'sum(baseline_all) {cohort_window}')} AS before",
        f"{rounded_quotient('10000 * final_num', f'sum(final_all) {cohort_window}')} AS after",
        f"sum(baseline_num) {cohort_window} > 0 AND sum(final_num) {cohort_window} > 0 AS comparable",
    )
    return basis_points.where("comparable AND band IS NOT NULL").selectExpr(
        *group_keys,
        "band",
        "before / 100 AS baseline_pct",
        "after / 100 AS final_pct",
        "(after - before) / 100 AS shift",
    )
