"""Score rankings and comparisons by student, school and sex, and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.numbers import percent, rounded_quotient
from rollbook.operators.frames import summarise
from rollbook.operators.ranking import with_rank
from rollbook.plans.assessment.reports import sum_by_scope
from rollbook.plans.directory.hierarchy import (
    SCOPE_KEY,
    UNIT_DEPTHS,
    explode_scopes,
    scope_partition_sql,
    roll_up,
    join_school_paths,
)
from rollbook.workspace import materialize

PERCENTILES = (10, 25, 50, 75, 90)
# Limits the quantile sketch's rank error to 0.1% of the group size.
SKETCH_ACCURACY = 1000


def rank_students(scores: DataFrame) -> DataFrame:
    """Return each student's percentage score and rank within the assessment. Ties share a rank."""
    return with_rank(materialize(scores), ["assid"], "score").selectExpr(
        "stuid",
        "assid",
        "answered",
        "score / 100 AS score",
        "place",
        "entrants AS sitters",
    )


def rank_schools(school_scores: DataFrame, paths: DataFrame) -> DataFrame:
    """Rank schools by mean score per assessment within their cluster, block and district."""
    means = summarise(
        school_scores,
        ["assid", "sid"],
        students="count(*)",
        mean=rounded_quotient("sum(score)", "count(*)"),
    )
    scoped_means = explode_scopes(
        join_school_paths(means, paths), UNIT_DEPTHS
    ).selectExpr(*means.columns, "depth", "scope_id")
    return summarise(
        with_rank(materialize(scoped_means), ["assid", "depth", "scope_id"], "mean"),
        ["assid", "sid", "students"],
        mean_score="max(mean) / 100",
        **{
            f"l{depth}_rank": f"max(if(depth = {depth}, place, NULL))"
            for depth in reversed(UNIT_DEPTHS)
        },
    )


def compute_score_gains(score_pairs: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute the paired student count, mean baseline and final scores, and number improved per scope and programme."""
    sums = sum_by_scope(
        score_pairs,
        paths,
        ["pid"],
        pairs="1",
        before="before",
        after="after",
        improved="int(improved)",
    )
    return sums.selectExpr(
        *SCOPE_KEY,
        "pid",
        "pairs",
        "before / pairs AS mean_before",
        "after / pairs AS mean_after",
        "improved",
    )


def compute_band_transitions(band_pairs: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute the distribution of final bands per unit, baseline assessment and baseline band."""
    baseline_keys = ("pid", "assid", "baseline_band")
    transitions = sum_by_scope(
        band_pairs, paths, [*baseline_keys, "final_band"], UNIT_DEPTHS, students="1"
    )
    total_sql = f"sum(students) OVER ({scope_partition_sql(*baseline_keys)}) AS total"
    return transitions.selectExpr("*", total_sql).withColumn(
        "pct", percent("students", "total")
    )


def compute_gender_parity(school_scores: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute counts and mean scores by sex, and the girls-to-boys ratio of means, per scope and assessment."""
    sums = sum_by_scope(
        school_scores.where("sex IN ('male', 'female')"),
        paths,
        ["assid"],
        boys="int(sex = 'male')",
        girls="int(sex = 'female')",
        boys_sum="if(sex = 'male', score, 0)",
        girls_sum="if(sex = 'female', score, 0)",
    )
    means = sums.selectExpr(
        "* EXCEPT (boys_sum, girls_sum)",
        "try_divide(boys_sum, 100 * boys) AS boys_mean",
        "try_divide(girls_sum, 100 * girls) AS girls_mean",
    )
    return means.selectExpr("*", "try_divide(girls_mean, boys_mean) AS parity")


def compute_score_quantiles(school_scores: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute the score count and five approximate percentiles per unit and assessment, using bounded-size sketches."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    score_stats = roll_up(
        school_scores,
        paths,
        ["assid"],
        UNIT_DEPTHS,
        n="count(*)",
        cuts=f"approx_percentile(score, array({quantiles_sql}), {SKETCH_ACCURACY})",
    )
    percentile_columns = (
        f"cuts[{index}] / 100 AS p{percentile}"
        for index, percentile in enumerate(PERCENTILES)
    )
    return score_stats.selectExpr(*SCOPE_KEY, "assid", "n", *percentile_columns)
