from rollbook.plans.quality import jobs
from rollbook.schema import STUDENTS
from rollbook.sources.tables import Tables
from tests.support import read_parquet_bytes, collect_sorted_rows


def test_multiple_violations_in_a_row_are_each_reported_once(spark, made_up):
    data_dir = made_up(
        schools=[
            {
                "sid": 1,
                "name": None,
                "sex": "boys",
                "pincode": "🙂" * 20,
                "dise_code": "0" * 15,
            }
        ],
        stories=[{"story_id": 7, "telephone": " " * 51}] * 3,
    )
    assert collect_sorted_rows(jobs.constraint_violations(spark, data_dir)) == [
        ("schools", 1, "dise_code", "length"),
        ("schools", 1, "name", "null"),
        ("schools", 1, "sex", "enum"),
        ("stories", 7, "story_id", "duplicate"),
        ("stories", 7, "telephone", "length"),
    ]


def test_cascade_delete_follows_each_path_once_and_preserves_orphans_and_source_files(
    spark, made_up, out_dir
):
    data_dir = made_up(
        students=[{"stuid": 1, "status": 0}, {"stuid": 2}],
        enrolments=[
            {"stuid": stuid, "ayid": ayid} for stuid in (1, 2, 2) for ayid in (101, 102)
        ],
        programmes=[{"pid": 1, "ayid": 101}, {"pid": 2}],
        assessments=[{"assid": 1, "pid": 1}, {"assid": 2, "pid": 9}, {"assid": 3}],
        questions=[{"qid": 1, "assid": 1}, {"qid": 2, "assid": 2}],
        evaluations=[
            {"qid": qid, "stuid": stuid} for qid in (1, 2) for stuid in (1, 2, 9)
        ],
    )
    source_bytes = read_parquet_bytes(data_dir)
    assert collect_sorted_rows(
        jobs.cascade_delete_year_and_students(spark, data_dir, out_dir)
    ) == [
        ("assessments", 1, 1, 0),
        ("enrolments", 1, 2, 0),
        ("enrolments", 2, 2, 2),
        ("evaluations", 1, 3, 0),
        ("evaluations", 2, 1, 2),
        ("programmes", 1, 1, 0),
        ("questions", 1, 1, 0),
        ("students", 1, 1, 0),
    ]
    assert collect_sorted_rows(
        Tables(spark, f"{out_dir}/snapshot").evaluations, "qid", "stuid"
    ) == [(2, 2), (2, 9)]
    assert read_parquet_bytes(data_dir) == source_bytes
