import pytest

from rollbook.definitions import load_definition
from rollbook.plans.directory import jobs
from rollbook.plans.maps import jobs as maps
from rollbook.plans.publishing.jobs import boundary_card
from tests.support import (
    assert_matches_sql,
    read_json_documents,
    make_boundary_hierarchy,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize(
    "levels, ids",
    [
        (["block", "preschool"], None),
        (None, [1, 5]),
        (["district"], [1, 2]),
        (["village"], None),
        ([], None),
        (None, []),
    ],
)
def test_school_scopes_filters_by_level_and_id(spark, small_data, levels, ids):
    all_rows = run_sql(load_definition("school_scopes"), small_data).fetchall()
    expected = [
        row
        for row in all_rows
        if (levels is None or row[2] in levels) and (ids is None or row[3] in ids)
    ]
    assert collect_sorted_rows(
        jobs.school_scopes(spark, small_data, levels, ids)
    ) == sorted(expected)


def test_drilldown_excludes_empty_blocks_but_includes_empty_clusters(
    spark, made_up, out_dir
):
    data_dir = made_up(
        boundaries=[
            *make_boundary_hierarchy(),
            {"bid": 4, "parent": 1, "name": "EMPTY BLOCK"},
        ]
    )
    assert collect_sorted_rows(jobs.drilldown_listing(spark, data_dir, out_dir)) == [
        ("block", 2, 3, "Unit 3", 1),
        ("district", 1, 2, "Unit 2", 1),
    ]
    assert len(read_json_documents(f"{out_dir}/drilldown_listings")) == 2


def test_listing_is_sorted_by_raw_name_then_id(spark, made_up, out_dir):
    schools = [
        {"sid": sid, "area": "Oru", "name": name}
        for sid, name in enumerate(["b", "B", "a", "B", "É"])
    ]
    data_dir = made_up(schools=[*schools, {"sid": 9, "area": ""}, {"sid": 10}])
    jobs.village_schools(spark, data_dir, out_dir)
    listings = read_json_documents(f"{out_dir}/village_listings")
    assert sorted(
        (listing["village"], [item["sid"] for item in listing["items"]])
        for listing in listings
    ) == [
        ("", [9]),
        ("Oru", [1, 3, 2, 0, 4]),
    ]
    assert collect_sorted_rows(jobs.village_list(spark, data_dir)) == [
        ("", 1),
        ("Oru", 5),
        (None, 1),
    ]


def test_large_listing_is_written_as_single_document(spark, made_up, out_dir):
    schools = [
        {"sid": sid, "bid": 3, "area": "Oru", "name": f"{30_000 - sid:05}"}
        for sid in range(25_001)
    ]
    data_dir = made_up(boundaries=make_boundary_hierarchy(), schools=schools)
    jobs.village_schools(spark, data_dir, out_dir)
    jobs.drilldown_listing(spark, data_dir, out_dir)
    (village,) = read_json_documents(f"{out_dir}/village_listings")
    (cluster,) = (
        listing
        for listing in read_json_documents(f"{out_dir}/drilldown_listings")
        if listing["scope_id"] == 3
    )
    assert [item["sid"] for item in village["items"]] == list(range(25_000, -1, -1))
    assert [item["child_id"] for item in cluster["items"]] == list(
        range(25_000, -1, -1)
    )


@pytest.mark.parametrize(
    "job",
    [jobs.school_scopes, jobs.drilldown_listing, jobs.hierarchy_audit, boundary_card],
)
def test_handles_self_referencing_and_zero_id_boundaries(spark, made_up, job):
    data_dir = made_up(
        boundaries=[
            *make_boundary_hierarchy(),
            {"bid": 0, "btype": 2},
            {"bid": 7, "parent": 7},
        ],
        schools=[{"sid": 1, "bid": 7}, {"sid": 2, "bid": 2}],
        classes=[{"clid": 1, "sid": 1}],
        students=[{"stuid": 1, "sex": "male"}],
        enrolments=[{"ayid": 102}],
    )
    assert_matches_sql(job(spark, data_dir), load_definition(job.__name__), data_dir)


def test_duplicate_schools_ignores_case_and_punctuation_but_not_location(
    spark, made_up
):
    schools = [
        {"sid": 1, "name": "G.L.S. Oru", "area": "Oru", "dise_code": "12"},
        {"sid": 2, "name": "GLS ORU", "area": "oru ", "dise_code": " "},
        {"sid": 3, "name": "GLS ORU", "area": "Oru", "dise_code": " ", "bid": 2},
        {"sid": 4, "name": "GLS ORU", "dise_code": "1-2"},
    ]
    assert collect_sorted_rows(
        jobs.duplicate_schools(spark, made_up(schools=schools))
    ) == [(2, "name", 1, 2), (4, "code", 1, 2)]


def test_map_layers_filters_by_zoom_range(spark, small_data, out_dir):
    all_rows = run_sql(load_definition("map_layers"), small_data).fetchall()
    for zoom in (7, 8, 10, 11):
        visible_rows = [
            row
            for row in all_rows
            if row[5] is not None and row[5] <= zoom <= (row[6] or zoom)
        ]
        assert collect_sorted_rows(
            maps.map_layers(spark, small_data, out_dir, zoom)
        ) == sorted(visible_rows)
    assert read_json_documents(f"{out_dir}/map_layers/level=village")


@pytest.mark.parametrize(
    "clusters, strays",
    [
        (
            {
                3: [
                    "70 28",
                    "70.01 28",
                    "70 28.01",
                    "70.01 28.01",
                    "28 70",
                    "0 0",
                    "75 28",
                ],
                9: ["0 0"],
            },
            [(34, "swapped"), (35, "zero"), (36, "far"), (90, "zero")],
        ),
        ({3: ["70 28", "0 0"]}, [(31, "zero")]),
        ({3: ["70 28", "0 0", "0 0"]}, [(31, "zero"), (32, "zero")]),
        ({3: ["179.99 -17", "179.98 -17", "-179.99 -17", "-179.98 -17"]}, []),
        (
            {
                3: ["70 28", "70.01 28", "70 28.01"],
                4: ["28 70"],
                5: ["70.1 28", "80 10"],
            },
            [(40, "swapped"), (51, "far")],
        ),
    ],
)
def test_detects_and_classifies_coordinate_outliers(spark, made_up, clusters, strays):
    schools = [
        {"sid": 10 * bid + index, "bid": bid, "coord": f"POINT({lon_lat})"}
        for bid, coords in clusters.items()
        for index, lon_lat in enumerate(coords)
    ]
    data_dir = made_up(
        boundaries=[
            *make_boundary_hierarchy(),
            {"bid": 4, "parent": 2},
            {"bid": 5, "parent": 2},
        ],
        schools=schools,
    )
    assert (
        collect_sorted_rows(maps.stray_school_points(spark, data_dir), "sid", "cause")
        == strays
    )
