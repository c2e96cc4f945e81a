import pytest

from rollbook.plans.enrolment import jobs
from rollbook.plans.enrolment.summaries import rank_top_languages
from tests.support import (
    read_parquet_bytes,
    make_boundary_hierarchy,
    collect_sorted_rows,
)

SCHOOL = {
    "boundaries": make_boundary_hierarchy(),
    "schools": [{"sid": sid, "bid": 3} for sid in (1, 2, 3)],
    "classes": [
        {"clid": 1, "sid": 1, "name": "1 "},
        {"clid": 2, "sid": 1, "name": " 1"},
        {"clid": 3, "sid": 1, "name": "2"},
        {"clid": 4, "sid": 2, "name": "1"},
        {"clid": 5, "sid": 99, "name": "1"},
    ],
    "students": [
        {"stuid": stuid, "cid": min(stuid, 5), "sex": "male"} for stuid in range(1, 7)
    ],
}


def enrolled(*rows):
    return [dict(zip(("stuid", "clid", "ayid", "status"), row)) for row in rows]


def test_scope_enrolment_counts_rows_and_excludes_schools_without_enrolments(
    spark, made_up
):
    data_dir = made_up(
        **SCHOOL,
        enrolments=enrolled(
            (1, 1, 102), (1, 1, 102), (2, 4, 102), (3, 4, 102, 0), (4, 5, 102)
        ),
    )
    assert collect_sorted_rows(
        jobs.scope_enrolment(spark, data_dir).where("level = 'district'")
    ) == [(102, "district", 1, "UNIT 1", 2, 3, 0, 3)]


@pytest.mark.parametrize(
    "remaining, expected",
    [([(2, 4, 102)], [(102, 2, 1)]), ([], [])],
    ids=["changed", "emptied"],
)
def test_year_refresh_overwrites_only_its_partition(
    spark, made_up, out_dir, remaining, expected
):
    jobs.enrolment_summary(
        spark, made_up(**SCHOOL, enrolments=enrolled((1, 1, 101), (1, 1, 102))), out_dir
    )
    other_partition_files = read_parquet_bytes(f"{out_dir}/enrolment_summary/ayid=101")
    updated_data_dir = made_up(**SCHOOL, enrolments=enrolled(*remaining))
    for _ in range(2):
        summary_df = jobs.enrolment_summary(spark, updated_data_dir, out_dir, year=102)
        assert collect_sorted_rows(summary_df, "ayid", "sid", "num") == [
            (101, 1, 1),
            *expected,
        ]
    assert (
        other_partition_files
        and read_parquet_bytes(f"{out_dir}/enrolment_summary/ayid=101")
        == other_partition_files
    )
    assert (
        collect_sorted_rows(
            jobs.enrolment_summary(spark, updated_data_dir, out_dir),
            "ayid",
            "sid",
            "num",
        )
        == expected
    )


def test_top_languages_preserve_ties_and_totals(spark):
    counts_by_school = {
        1: {"Hindi": 5, "Urdu": 5, "Tamil": 2},
        2: {"Hindi": 9, "Other": 8, "Urdu": 7, "Tamil": 6, "Nepali": 2, "English": 1},
    }
    rows = [
        (sid, *language_count)
        for sid, languages in counts_by_school.items()
        for language_count in languages.items()
    ]
    counts_df = spark.createDataFrame(
        rows, "sid bigint, language string, students bigint"
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            rank_top_languages(counts_df), "sid", "pos", "language", "students"
        )
    ] == [
        *[("Hindi", 5), ("Urdu", 5), ("Tamil", 2), ("Others", 0)],
        *[("Others", 11), ("Hindi", 9), ("Urdu", 7), ("Tamil", 6)],
    ]


def test_enrolment_flow_assigns_one_outcome_per_student(spark, made_up):
    first_year = [(stuid, 1, 101) for stuid in (1, 1, 2, 3, 4)]
    second_year = [(1, 2, 102), (1, 3, 102), (2, 3, 102), (3, 4, 102), (4, 5, 102)]
    data_dir = made_up(**SCHOOL, enrolments=enrolled(*first_year, *second_year))
    assert collect_sorted_rows(jobs.enrolment_flow(spark, data_dir)) == [
        (101, 1, 4, 1, 1, 1, 1)
    ]


def test_classifies_duplicate_enrolments_by_cause(spark, made_up):
    pairs = [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 4),
        (4, 1),
        (4, 5),
        (5, 1),
        (6, 4),
    ]
    data_dir = made_up(**SCHOOL, enrolments=enrolled(*((*pair, 102) for pair in pairs)))
    assert collect_sorted_rows(
        jobs.double_enrolments(spark, data_dir), "cid", "cause"
    ) == [
        (1, "repeated_row"),
        (2, "several_classes"),
        (3, "several_schools"),
        (5, "several_records"),
    ]
