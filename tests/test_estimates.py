"""Test approximate jobs by comparing sketches with exact values and model predictions with held-out outcomes."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from rollbook.definitions import load_definition, expand_dependencies
from rollbook.plans.assessment.jobs import approx_score_quantiles
from rollbook.plans.enrolment import reach
from rollbook.plans.enrolment.jobs import approx_children_reached
from rollbook.plans.models import jobs, leavers
from rollbook.session import settings
from rollbook.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    read_json_documents,
    collect_sorted_rows,
    run_sql,
)


def test_approx_children_reached_is_close_to_exact_count(spark, medium_data):
    exact = sorted(
        run_sql(load_definition("exact_children_reached"), medium_data).fetchall()
    )
    exact = [row for row in exact if row[0] not in ("school", "preschool")]
    estimated = collect_sorted_rows(approx_children_reached(spark, medium_data))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.03, abs=1)


def test_hll_sketch_is_compact_and_accurate_for_large_school(spark):
    ids_df = spark.range(300_000)
    tables = Tables(
        spark,
        students=ids_df.selectExpr("id AS stuid", "id div 2 AS cid"),
        enrolments=ids_df.selectExpr(
            "id AS stuid", "1L AS clid", "102 AS ayid", "1 AS status"
        ),
        classes=spark.sql("SELECT 1L AS clid, 1L AS sid"),
        evaluations=spark.sql("SELECT -1L AS stuid"),
    )
    sketches_df = reach.build_school_sketches(tables)
    metric_exprs = (
        "length(children)",
        "hll_sketch_estimate(children)",
        "hll_sketch_estimate(evaluated)",
    )
    [(size_bytes, children, evaluated)] = collect_sorted_rows(
        sketches_df.selectExpr(*metric_exprs)
    )
    assert (
        size_bytes < 17_000
        and children == pytest.approx(150_000, rel=0.03)
        and evaluated == 0
    )


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, medium_data):
    scores_sql = """-- uses: school_scores, school_scopes
        SELECT level, scope_id, assid, list(score ORDER BY score)
        FROM school_scores JOIN school_scopes USING (sid) WHERE depth < 4 GROUP BY ALL"""
    scores = {
        row[:3]: row[3]
        for row in run_sql(expand_dependencies(scores_sql), medium_data).fetchall()
    }
    estimated = collect_sorted_rows(approx_score_quantiles(spark, medium_data))
    assert [row[:4] for row in estimated] == sorted(
        (*key, len(values)) for key, values in scores.items()
    )
    for row in estimated:
        values, n, tolerance = scores[row[:3]], row[3], 0.01 * row[3] + 1
        assert list(row[4:]) == sorted(row[4:])
        for q, estimate in zip((0.1, 0.25, 0.5, 0.75, 0.9), row[4:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n <= max_rank + tolerance
            )


def area_under_roc(predictions) -> float:
    negative_scores = sorted(risk for departed, risk in predictions if not departed)
    concordant_counts = [
        (bisect_left(negative_scores, risk) + bisect_right(negative_scores, risk)) / 2
        for departed, risk in predictions
        if departed
    ]
    return mean(concordant_counts) / len(negative_scores)


def test_leaver_risk_generalises_to_held_out_year(spark, medium_data, out_dir):
    labels_sql = """-- uses: counted_enrolments
        SELECT ayid, stuid, min(cohort),
               NOT EXISTS (FROM counted_enrolments n WHERE n.stuid = e.stuid AND n.ayid = e.ayid + 1)
        FROM counted_enrolments e GROUP BY ayid, stuid"""
    students_by_year = defaultdict(list)
    for year, *student in run_sql(
        expand_dependencies(labels_sql), medium_data
    ).fetchall():
        students_by_year[year].append(student)
    labels_by_cohort = defaultdict(list)
    for _, cohort, departed in students_by_year[101]:
        labels_by_cohort[cohort].append(departed)
    cohort_rates = {cohort: mean(labels) for cohort, labels in labels_by_cohort.items()}
    base_rate = mean(departed for *_, departed in students_by_year[101])
    baseline_auc = area_under_roc(
        [
            (departed, cohort_rates.get(cohort, base_rate))
            for _, cohort, departed in students_by_year[102]
        ]
    )

    predictions = collect_sorted_rows(jobs.leaver_risk(spark, medium_data, out_dir))
    auc = area_under_roc([row[1:] for row in predictions])
    assert [row[:2] for row in predictions] == sorted(
        (stuid, departed) for stuid, _, departed in students_by_year[102]
    )
    assert auc >= baseline_auc - 0.02
    assert mean(row[2] for row in predictions) == pytest.approx(base_rate, abs=0.05)
    assert read_json_documents(f"{out_dir}/leaver_metrics")[0][
        "area_under_roc"
    ] == pytest.approx(auc)


def test_future_enrolments_do_not_leak_into_training_set_or_features(spark, small_data):
    tables = Tables(spark, small_data)
    example_sets = [
        collect_sorted_rows(
            leavers.build_labelled_examples(input_tables, 102).selectExpr(
                "stuid", "ayid", "departed AND ayid = 101", *leavers.FEATURES
            )
        )
        for input_tables in (
            tables,
            tables.replacing(enrolments=tables.enrolments.where("ayid <= 102")),
        )
    ]
    assert example_sets[0] == example_sets[1]


ONE_STUDENT = {
    "schools": [{"sid": 1}],
    "classes": [{"clid": 1, "sid": 1}],
    "students": [{"stuid": 1, "sex": "female"}],
    "enrolments": [{"stuid": 1, "clid": 1, "ayid": 102}],
}


def test_leaver_risk_uses_default_without_training_data(spark, made_up):
    assert_same_rows(
        collect_sorted_rows(jobs.leaver_risk(spark, made_up(**ONE_STUDENT))),
        [(1, True, 0.5)],
    )


def test_peer_groups_handle_single_school(spark, made_up):
    assert collect_sorted_rows(
        jobs.school_peer_groups(spark, made_up(**ONE_STUDENT))
    ) == [(1, 0.0, 1.0, 1.0, 0)]


def test_peer_groups_are_compact_and_deterministic(spark, medium_data, out_dir):
    features_sql = """-- uses: school_card, language_counts
        SELECT sid, log10(c.students), girls / c.students, max(l.students) / sum(l.students)
        FROM school_card c JOIN language_counts l USING (sid) WHERE c.students > 0 GROUP BY ALL"""
    rows = collect_sorted_rows(jobs.school_peer_groups(spark, medium_data, out_dir))
    assert_same_rows(
        [row[:4] for row in rows],
        run_sql(expand_dependencies(features_sql), medium_data).fetchall(),
    )

    points = np.array([row[1:4] for row in rows])
    groups = np.array([row[4] for row in rows])
    assert set(groups) == set(range(6))
    centroids = np.array([points[groups == group].mean(axis=0) for group in range(6)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == groups
    ).mean() >= 0.95
    assert ((points - centroids[groups]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    assert np.allclose(
        [
            row[2:]
            for row in collect_sorted_rows(
                spark.read.parquet(f"{out_dir}/peer_group_centres")
            )
        ],
        centroids,
    )

    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        assert collect_sorted_rows(jobs.school_peer_groups(spark, medium_data)) == rows


def test_value_added_is_centred_and_coefficients_are_stored(spark, small_data, out_dir):
    schools = jobs.school_value_added(spark, small_data, out_dir).collect()
    coefficients = collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/value_added_coefficients"),
        "pid",
        "slope",
        "intercept",
    )
    assert coefficients and coefficients == sorted(
        {(row.pid, row.slope, row.intercept) for row in schools}
    )
    for pid, *_ in coefficients:
        assert sum(
            row.students * row.value_added for row in schools if row.pid == pid
        ) == pytest.approx(0, abs=1e-6)
