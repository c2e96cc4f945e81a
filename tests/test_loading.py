"""Tests for the loading jobs. All SQL dumps, including the malformed lines, are synthetic."""

import os
from pathlib import Path

import pytest

from rollbook.definitions import load_definition
from rollbook.plans.loading import jobs, merging
from rollbook.session import settings
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql


def make_dump_files(**files):
    return [
        {"file_path": f"load/1/{name}.sql", "body": "\n".join(lines)}
        for name, lines in files.items()
    ]


def school(sid, name="'S'", aid=1):
    return f"INSERT INTO tb_school (id, bid, aid, name, status) VALUES ({sid}, 1, {aid}, {name}, 1);"


PARENTS = {
    "tb_boundary": [
        "INSERT INTO tb_boundary (id, name, hid, type) VALUES (1, 'B', '11', 1);"
    ],
    "tb_address": ["INSERT INTO tb_address (area, id) VALUES (7, 1);"],
}


def test_dump_parse_handles_literals_and_malformed_lines(spark, made_up, out_dir):
    long_text = "it''s, " * 20_000
    valid = [
        r" insert  into T_1(a,b , c,d,e)values( -1.50,nUlL ,'NULL','a''),;\', geomfromtext ( '''' ) ) ;"
        + "\r",
        f"INSERT INTO t (a, b) VALUES ('{long_text}', '');",
    ]
    malformed = [
        "INSERT INTO t (a) VALUES (1, 2);",
        "INSERT INTO t (a) VALUES (1)",
        "INSERT INTO t (a) VALUES (1); DROP TABLE t;",
        "INSERT INTO t (a) VALUES (1e3);",
        f"INSERT INTO t (a) VALUES ('{long_text});",
    ]
    data_dir = made_up(
        site_files=make_dump_files(any=["-- note", "", *valid, *malformed])
    )
    assert collect_sorted_rows(
        jobs.dump_parse(spark, data_dir, out_dir), "line_no", "pos", "value"
    ) == [
        *[
            (3, 1, "-1.50"),
            (3, 2, None),
            (3, 3, "NULL"),
            (3, 4, "a'),;\\"),
            (3, 5, "'"),
        ],
        *[(4, 1, "it's, " * 20_000), (4, 2, "")],
        *[(line_no, 0, None) for line_no in range(5, 10)],
    ]
    assert [
        row[1]
        for row in collect_sorted_rows(
            spark.read.parquet(f"{out_dir}/malformed_lines"), "line_no", "text"
        )
    ] == malformed


def test_every_line_is_loaded_or_quarantined(spark, made_up, out_dir):
    outcome_by_line = {
        school(1, aid=9): "reference",
        school(1, "NULL"): "value",
        school("'1'"): "loaded",
        school(1): "duplicate",
        school(2**63): "value",
        school("2.0"): "value",
        school(3).replace("status", "Status"): "syntax",
        school(3).replace("aid", "bid"): "syntax",
        "INSERT INTO inst_coord (instid) VALUES (1);": "syntax",
    }
    audit_df = jobs.directory_load(
        spark,
        made_up(site_files=make_dump_files(**PARENTS, tb_school=outcome_by_line)),
        out_dir,
    )
    outcomes = collect_sorted_rows(
        audit_df.where("endswith(file_path, 'school.sql')"), "line_no", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == list(outcome_by_line.values())
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/directory_quarantine"), "text", "reason"
    )
    assert quarantined_rows == sorted(
        item for item in outcome_by_line.items() if item[1] != "loaded"
    )
    loaded_df = spark.read.parquet(f"{out_dir}/school")
    assert collect_sorted_rows(loaded_df, "id", "sex", "moi", "cat") == [
        (1, "Co-ed", "English", None)
    ]


def test_coordinate_load_keeps_first_valid_point_from_any_file(spark, made_up, out_dir):
    def make_point_insert(instid, wkt):
        return f"INSERT INTO inst_coord (instid, coord) VALUES ({instid}, GeomFromText('{wkt}'));"

    files = make_dump_files(
        coords=[
            make_point_insert(1, "POINT EMPTY"),
            make_point_insert(1, "POINT(1 2)"),
            make_point_insert(1, "POINT(3 4)"),
            "INSERT INTO",
        ],
        tb_school=[
            school(1),
            "INSERT INTO boundary_coord (id_bndry, type) VALUES ('5', 'block');",
        ],
    )
    assert collect_sorted_rows(
        jobs.coordinate_load(spark, made_up(site_files=files), out_dir)
    ) == [
        ("boundary", 5, "block", None, None),
        ("school", 1, None, 1.0, 2.0),
    ]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/point_quarantine"), "line_no", "reason"
    )
    assert quarantined_rows == [(1, "value"), (3, "duplicate"), (4, "syntax")]


def test_dump_parse_from_directory_with_small_partitions_matches_table(
    spark, small_data, tmp_path
):
    for path, body in run_sql(
        "SELECT file_path, body FROM site_files WHERE body IS NOT NULL", small_data
    ).fetchall():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(body.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        parsed_df = jobs.dump_parse(spark, "unused", site_dir=str(tmp_path))
    assert_matches_sql(parsed_df, load_definition("dump_parse"), small_data)


def test_rebuild_after_failure_overwrites_previous_output(
    spark, made_up, out_dir, monkeypatch
):
    student_tables = {
        "classes": [{"sid": 2}],
        "students": [{}],
        "enrolments": [{"ayid": 102}, {"ayid": 101}],
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs, "summary", lambda *_: 1 / 0)
        jobs.database_rebuild(
            spark,
            made_up(
                site_files=make_dump_files(**PARENTS, tb_school=[school(1), school(2)])
            ),
            out_dir,
        )
    data_dir = made_up(
        site_files=make_dump_files(**PARENTS, tb_school=[school(2)]), **student_tables
    )
    for _ in range(2):
        assert collect_sorted_rows(jobs.database_rebuild(spark, data_dir, out_dir)) == [
            (2, "S", 1, "B", "7", "English", 1)
        ]


def test_upsert_preserves_data_absent_from_source_and_recovers_from_partial_write(
    spark, made_up, out_dir
):
    existing_schools = [
        {"sid": 1, "area": "Oru", "cat": "Primary", "mp": {"rep": "R"}},
        {"sid": 2},
    ]
    changes = [school(1), school(1, "'Last'"), school(2, "NULL"), school(3)]
    data_dir = made_up(
        schools=existing_schools, site_files=make_dump_files(tb_school=changes)
    )
    first_run_rows = collect_sorted_rows(jobs.school_upsert(spark, data_dir, out_dir))
    assert collect_sorted_rows(
        merging.read_stored_schools(spark, out_dir),
        "sid",
        "name",
        "cat",
        "area",
        "mp.rep",
        "action",
    ) == [
        (1, "Last", None, "Oru", "R", "updated"),
        (2, "x", None, None, None, "kept"),
        (3, "S", None, None, None, "inserted"),
    ]
    quarantine_df = spark.read.parquet(f"{out_dir}/school_change_quarantine")
    assert collect_sorted_rows(quarantine_df, "line_no", "reason") == [
        (3, "missing name")
    ]

    partial_version_dir = Path(out_dir, "school_versions/version=2")
    partial_version_dir.mkdir()
    (partial_version_dir / "part-0.parquet").write_bytes(b"half a file")
    assert merging.read_stored_schools(spark, out_dir).count() == 3

    second_run_rows = collect_sorted_rows(jobs.school_upsert(spark, data_dir, out_dir))
    assert [row[:-1] for row in second_run_rows] == [row[:-1] for row in first_run_rows]
    assert [row[-1] for row in second_run_rows] == ["unchanged", "kept", "unchanged"]
