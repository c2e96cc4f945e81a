from datetime import date
from decimal import Decimal

import pytest

from rollbook.plans.assessment import jobs
from rollbook.plans.publishing.jobs import assessment_report
from tests.support import (
    read_parquet_bytes,
    read_json_documents,
    make_boundary_hierarchy,
    collect_sorted_rows,
)


def programme(*evaluations, kind="mark"):
    """Build the source tables for one programme with the given evaluations.

    Students 1 and 2 are in school 1, and students 3 to 8 are in school 2. There are two baseline assessments and two
    follow-up assessments; each pair shares a name.
    """
    return {
        "boundaries": make_boundary_hierarchy(),
        "schools": [{"sid": sid, "bid": 3, "name": f"SCHOOL {sid}"} for sid in (1, 2)],
        "classes": [{"clid": sid, "sid": sid, "name": "4  "} for sid in (1, 2)],
        "students": [
            {"stuid": stuid, "sex": ("female", "male")[stuid % 2]}
            for stuid in range(1, 9)
        ],
        "enrolments": [
            {"stuid": stuid, "clid": 1 + (stuid > 2), "ayid": 102, "status": 0}
            for stuid in (1, *range(1, 9))
        ],
        "programmes": [
            {
                "name": "Sums",
                "ayid": 102,
                "kind": kind,
                "partner": "Fund",
                "start_date": date(2022, 6, 1),
            }
        ],
        "assessments": [
            {
                "assid": 1,
                "pid": 1,
                "name": "Opening",
                "baseline": True,
                "start_date": date(2022, 7, 1),
            },
            {
                "assid": 2,
                "pid": 1,
                "name": "Opening",
                "baseline": True,
                "start_date": date(2022, 6, 1),
            },
            {"assid": 3, "pid": 1, "name": "Test"},
            {"assid": 4, "pid": 1, "name": "Test", "start_date": date(2023, 2, 1)},
        ],
        "questions": [
            {"qid": qid, "assid": qid // 10, "maxmarks": Decimal("0.15")}
            for qid in (10, 11, 20, 30, 40)
        ],
        "evaluations": [
            {
                "stuid": stuid,
                "qid": qid,
                kind: result if kind == "grade" else result and Decimal(result),
            }
            for stuid, qid, result in evaluations
        ],
    }


def test_mark_bands_are_exact_at_thresholds_and_clamped(spark, made_up):
    marks = [(3, 10, "0.09"), (4, 10, "0.08"), (5, 10, "9"), (6, 10, "-1")]
    marks += [(7, 10, "0.15"), (7, 11, None), (8, 10, None)]
    school_bands_df = jobs.baseline_bands(spark, made_up(**programme(*marks))).where(
        "level = 'school'"
    )
    assert collect_sorted_rows(school_bands_df, "band", "students", "total") == [
        ("0", 1, 6),
        ("2", 1, 6),
        ("3", 1, 6),
        ("4", 2, 6),
    ]


def test_baselines_are_summed_and_denominator_includes_unbanded_participants(
    spark, made_up
):
    grades = [(1, 10, "B"), (1, 11, "A "), (2, 10, "  "), (1, 20, "a"), (2, 20, "A")]
    school_bands_df = jobs.baseline_bands(
        spark, made_up(**programme(*grades, kind="grade"))
    ).where("level = 'school'")
    assert collect_sorted_rows(school_bands_df, "cohort", "band", "pct") == [
        ("4", "A", 50.0),
        ("4", "a", 25.0),
    ]


def test_peer_comparison_uses_per_level_denominator(spark, made_up):
    grades = [(stuid, 30, grade) for stuid, grade in enumerate("ABACCCCC", 1)]
    comparison_df = jobs.peer_comparison(
        spark, made_up(**programme(*grades, kind="grade"))
    )
    assert collect_sorted_rows(
        comparison_df.where("sid = 1 AND level IN ('school', 'cluster')"),
        "level",
        "band",
        "pct",
    ) == [
        ("cluster", "A", 25.0),
        ("cluster", "B", 12.5),
        ("cluster", "C", 62.5),
        ("school", "A", 50.0),
        ("school", "B", 50.0),
    ]


def test_discrimination_is_null_for_constant_marks(spark, made_up):
    marks = [(stuid, 10, "0.1") for stuid in (1, 2, 3)] + [
        (1, 11, "0.01"),
        (2, 11, "0.02"),
        (3, 11, None),
    ]
    statistics_df = jobs.question_statistics(spark, made_up(**programme(*marks))).where(
        "qid IN (11, 20)"
    )
    assert collect_sorted_rows(statistics_df) == [
        (11, 3, 1, 0, 0.015, 0.015, None),
        (20, 0, 0, 0, None, None, None),
    ]


@pytest.mark.parametrize("job", [jobs.participation_summary, jobs.band_summary])
def test_assessment_rebuild_overwrites_only_its_partition(spark, made_up, out_dir, job):
    job(spark, made_up(**programme((1, 10, "0.1"), (1, 20, "0.1"))), out_dir)
    other_partition_files = read_parquet_bytes(f"{out_dir}/{job.__name__}/assid=1")
    summary_df = job(
        spark,
        made_up(**programme((3, 10, "0.1"), (3, 20, "0.1"))),
        out_dir,
        assessment=2,
    )
    assert collect_sorted_rows(summary_df, "assid", "sid", "num") == [
        (1, 1, 1),
        (2, 2, 1),
    ]
    assert (
        other_partition_files
        and read_parquet_bytes(f"{out_dir}/{job.__name__}/assid=1")
        == other_partition_files
    )


def test_report_documents_are_built_from_stored_summaries(spark, made_up, out_dir):
    data_dir = made_up(**programme(*((1, qid, "0.15") for qid in (10, 20, 30, 40))))
    jobs.participation_summary(spark, data_dir, out_dir)
    jobs.band_summary(spark, data_dir, out_dir)
    assessment_report(spark, made_up(**programme()), out_dir, summary_dir=out_dir)

    reports = {
        report["level"]: report
        for report in read_json_documents(f"{out_dir}/assessment_reports")
    }
    school_report = reports["school"]
    header = [
        school_report[field]
        for field in ("name", "programme", "year", "partner", "boys", "girls")
    ]
    assert header == ["School 1", "Sums", 2022, "Fund", 2, 0]
    assert school_report["baseline"] == [
        {"cohort": "4", "boys": 2, "girls": 0, "bands": [{"band": "4", "pct": 100.0}]}
    ]
    assert [
        (entry["assid"], entry["assessment"], entry.get("start_date"))
        for entry in school_report["progress"]
    ] == [
        (2, "Opening", "2022-06-01"),
        (1, "Opening", "2022-07-01"),
        (4, "Test", "2023-02-01"),
        (3, "Test", None),
    ]
    assert {level: len(report["comparison"]) for level, report in reports.items()} == {
        "school": 16,
        "cluster": 0,
        "block": 0,
        "district": 0,
    }
