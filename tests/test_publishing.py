"""End-to-end tests from raw inputs to published files. All dumps, forms and marks are synthetic."""

import csv
from pathlib import Path

from rollbook.plans.loading.jobs import directory_assemble
from rollbook.plans.maps.jobs import map_layers
from rollbook.plans.publishing import jobs
from tests.support import read_json_documents, collect_sorted_rows
from tests.test_assessment import programme
from tests.test_loading import make_dump_files
from tests.test_stories import QUESTIONS, make_form, photo

DUMPS = make_dump_files(
    tb_boundary=[
        f"INSERT INTO tb_boundary (id, parent, name, hid, type) VALUES ({bid}, {bid - 1}, 'UNIT {bid}', {8 + bid}, 1);"
        for bid in (1, 2, 3)
    ],
    tb_address=["INSERT INTO tb_address (id, area) VALUES (1, 'Oru');"],
    tb_school=[
        f"INSERT INTO tb_school (id, bid, aid, name, status) VALUES ({sid}, {bid}, 1, 'School {sid}', {sid % 2});"
        for sid, bid in ((1, 3), (2, 3), (3, 2), (4, 99))
    ],
    coords=[
        "INSERT INTO inst_coord (instid, coord) VALUES (1, 'POINT(0.00001 28)');",
        "INSERT INTO boundary_coord (id_bndry, type, coord) VALUES (2, 'Block', 'SRID=4326;POINT(71 29)');",
    ],
)


def test_map_layers_are_built_from_assembled_directory(spark, made_up, out_dir):
    directory_assemble(spark, made_up(site_files=DUMPS), out_dir)
    assert collect_sorted_rows(
        map_layers(spark, out_dir), "level", "id", "name", "lon", "lat"
    ) == [
        ("block", 2, "Unit 2", 71, 29),
        ("school", 1, "SCHOOL 1", 0.00001, 28),
        ("village", 0, "Oru", None, None),
    ]


def test_site_publish_includes_only_accepted_records_and_overwrites_previous_output(
    spark, made_up, out_dir
):
    def publish(*stories):
        data_dir = made_up(
            site_files=DUMPS,
            story_questions=QUESTIONS,
            stories=list(stories),
            classes=[{"clid": 1, "sid": 1}],
            students=[{"stuid": 1, "sex": "female", "mt": "Urdu"}],
            enrolments=[{"ayid": 102}, {"ayid": 103}],
        )
        return collect_sorted_rows(jobs.site_publish(spark, data_dir, out_dir))

    publish(
        make_form(9, files=[photo(b"9", "Y")]),
        make_form(1, files=[photo(b"1", "Y"), photo(b"2", "Y")]),
    )
    accepted = make_form(
        1,
        comments="\t",
        chkboxes="tap|yes,roof|no",
        files=[photo(b"1", "Y"), photo(b"2")],
    )
    rejected = make_form(
        2, email="nobody", comments="spam", chkboxes="tap|no", files=[photo(b"3", "Y")]
    )
    boundary_names = ("Unit 1", "Unit 2", "Unit 3")
    assert publish(accepted, accepted, rejected, make_form(3, comments="")) == [
        (
            1,
            "School 1",
            *boundary_names,
            False,
            0,
            1,
            1,
            "Urdu:1;Others:0",
            2,
            2,
            1,
            1,
            1,
            1,
            1,
            0.00001,
            28,
            "school",
        ),
        (
            2,
            "School 2",
            *boundary_names,
            True,
            0,
            0,
            0,
            None,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            None,
            None,
            None,
        ),
    ]
    assert len(read_json_documents(f"{out_dir}/school_pages")) == 2
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/directory_quarantine"), "row_id", "reason"
    ) == [(4, "reference")]


def test_republishing_one_programme_leaves_other_partitions_unchanged(
    spark, made_up, out_dir
):
    def publish(*marks, programme_id=None):
        tables = programme(*marks)
        tables["programmes"].append(tables["programmes"][0] | {"pid": 2})
        tables["assessments"][1]["pid"] = 2
        report_df = jobs.assessment_report(
            spark, made_up(**tables), out_dir, programme=programme_id
        )
        return collect_sorted_rows(
            report_df.where("level = 'school' AND section = 'baseline'"),
            "pid",
            "scope_id",
            "band",
        )

    def read_other_partition():
        return {
            file: file.read_bytes()
            for file in Path(out_dir, "assessment_reports/programme_id=2").iterdir()
        }

    assert publish((1, 10, "0"), (1, 20, "0")) == [(1, 1, "0"), (2, 1, "0")]
    original_files = read_other_partition()
    assert publish((3, 10, "0.15"), (1, 20, "0.15"), programme_id=1) == [
        (1, 2, "4"),
        (2, 1, "0"),
    ]
    assert publish((1, 20, "0.15"), programme_id=1) == [(2, 1, "0")]
    assert read_other_partition() == original_files


def test_csv_export_round_trips_special_characters(spark, made_up, out_dir):
    name = ' "St. Ané", No\\1\r\nannexe '
    tables = programme((1, 10, "-1"), (3, 10, None))
    tables["schools"] = [
        {"sid": 1, "bid": 3, "name": name},
        {"sid": 2, "bid": 2, "name": ""},
    ]
    exported_df = jobs.rawdata_export(spark, made_up(**tables), out_dir)
    assert collect_sorted_rows(exported_df, "stuid", "district", "school", "mark") == [
        (1, "UNIT 1", name, -1),
        (3, None, "", None),
    ]
    (csv_path,) = Path(out_dir, "rawdata/programme=1/in_district=1").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert list(row) == exported_df.columns and row["school"] == name
