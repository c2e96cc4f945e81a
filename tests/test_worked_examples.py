"""Small synthetic test cases with expected rows calculated by hand from each job's intended behaviour."""

from datetime import date, datetime

import pytest

from rollbook.registry import discover_batch_jobs
from tests.support import (
    assert_same_rows,
    run_checks_concurrently,
    make_boundary_hierarchy,
    collect_sorted_rows,
    write_tables,
)
from tests.test_assessment import programme
from tests.test_stories import QUESTIONS, make_form, photo

# Students with odd IDs are boys. In school 1, student 1 goes from 20% to 100% and student 2 stays at 60%.
# In school 2, student 3 goes from 20% to 0%, student 5 has 60% and no final score, and student 4 has a null mark.
MARKS = programme(
    *[
        (1, 10, "0.03"),
        (2, 10, "0.09"),
        (3, 10, "0.03"),
        (4, 10, None),
        (5, 10, "0.09"),
        (99, 10, "0.15"),
    ],
    *[(1, 40, "0.15"), (2, 40, "0.09"), (3, 40, "0")],
)
MARKS["students"] = [
    student | {"mt": {1: "URDU", 2: "Urdu"}.get(student["stuid"])}
    for student in MARKS["students"]
]
MARKS["enrolments"] = [
    row | {"status": int(row["stuid"] > 5)} for row in MARKS["enrolments"]
]

BIRTH_DATES = [date(year, 6, 1) for year in (2015, 2015, 2015, 2012, 2005)] + [
    date(1970, 1, 1),
    None,
]
MOTHER_TONGUES = ["Hindi", " english", "Urdu", "Other", None, "Urdu", "Hindi"]
SEAT = {"constituency": " oru", "rep": "Ana Bo", "party": "QZF"}
SCHOOLS = {
    "boundaries": [*make_boundary_hierarchy(), {"bid": 7, "parent": 70, "btype": 3}],
    "schools": [
        {
            "sid": 1,
            "bid": 3,
            "moi": "English and Hindi",
            "coord": "POINT(70 20)",
            "mla": SEAT,
            "mp": {"rep": "Cy"},
        },
        {"sid": 2, "bid": 3, "coord": "POINT(72 26)", "mla": {"constituency": "ORU "}},
        {"sid": 3, "bid": 3, "coord": "POINT(720 26)"},
        {"sid": 4, "bid": 7, "status": 0},
    ],
    "classes": [{"clid": 1, "sid": 1, "name": "2"}, {"clid": 2}],
    "students": [
        {"stuid": stuid, "sex": "male", "dob": dob, "mt": mt}
        for stuid, (dob, mt) in enumerate(zip(BIRTH_DATES, MOTHER_TONGUES))
    ],
    "enrolments": [{"stuid": stuid, "ayid": 102} for stuid in (*range(7), 50, 50)],
    "story_questions": [
        *QUESTIONS,
        {
            "sqid": 5,
            "display": True,
            "hiertype": 1,
            "qtype": "checkbox",
            "choices": [["tap", "Tap"], ["roof"]],
        },
        {
            "sqid": 6,
            "display": True,
            "hiertype": 2,
            "qtype": "radio",
            "qfield": "fed",
            "choices": [["Yes"]],
        },
        {"sqid": 7, "display": True, "hiertype": 2, "qtype": "text", "qfield": "more"},
    ],
    "stories": [
        make_form(
            1,
            chkboxes="tap|no",
            files=[photo(b"same")] * 2,
            received_at=datetime(2023, 3, 2),
        ),
        *[
            make_form(
                2,
                email=" A@example.org",
                dateofvisit="1-2-23",
                received_at=datetime(2023, 3, 1),
            )
        ]
        * 2,
        make_form(
            3,
            sid=2,
            chkboxes="tap|yes",
            files=[photo(b"same"), photo(b"")],
            received_at=datetime(2023, 3, 2),
        ),
        make_form(
            4,
            sid=3,
            dateofvisit="1/2/33",
            files=[photo(b"")],
            received_at=datetime(2023, 3, 2),
        ),
    ],
}
DATA = {"marks": MARKS, "schools": SCHOOLS}
DISTRICT, ALL = "level = 'district'", "true"

# Job name -> (dataset, row filter, columns to compare, expected rows).
EXAMPLES = {
    "baseline_cohort": (
        "marks",
        DISTRICT,
        "name boys girls total all_boys",
        [("Unit 1", 3, 2, 5, 3)],
    ),
    "baseline_by_gender": (
        "marks",
        DISTRICT,
        "gender band students total pct",
        [
            ("Boys", "1", 2, 3, 66.67),
            ("Boys", "3", 1, 3, 33.33),
            ("Girls", "3", 1, 2, 50.0),
        ],
    ),
    "baseline_language_totals": (
        "marks",
        DISTRICT,
        "language total",
        [("Not known", 3), ("Urdu", 2)],
    ),
    "baseline_by_language": (
        "marks",
        DISTRICT,
        "language band pct",
        [
            ("Not known", "1", 33.33),
            ("Not known", "3", 33.33),
            ("Urdu", "1", 50.0),
            ("Urdu", "3", 50.0),
        ],
    ),
    "assessed_totals": (
        "marks",
        DISTRICT,
        "assid assessment total",
        [(1, "Opening", 5), (4, "Test", 3)],
    ),
    "band_progress": (
        "marks",
        DISTRICT,
        "pos band pct",
        [
            (1, "1", 40.0),
            (1, "3", 40.0),
            (2, "0", 33.33),
            (2, "3", 33.33),
            (2, "4", 33.33),
        ],
    ),
    "ancestor_totals": (
        "marks",
        DISTRICT,
        "sid assid total school_total",
        [(1, 1, 5, 2), (1, 4, 3, 2), (2, 1, 5, 3), (2, 4, 3, 1)],
    ),
    "scope_programmes": (
        "marks",
        DISTRICT,
        "pid name year partner",
        [(1, "Sums", 2022, "Fund")],
    ),
    "programme_list": (
        "marks",
        DISTRICT,
        "packed labels",
        [("Sums|2022|1|Fund", "Fund-Sums (2022)")],
    ),
    "band_shift": (
        "marks",
        DISTRICT,
        "band shift",
        [("0", 33.33), ("1", -40.0), ("3", -6.67), ("4", 33.33)],
    ),
    "band_transitions": (
        "marks",
        DISTRICT,
        "baseline_band final_band students pct",
        [("1", "0", 1, 50.0), ("1", "4", 1, 50.0), ("3", "3", 1, 100.0)],
    ),
    "student_scores": (
        "marks",
        "assid = 1",
        "stuid score place sitters",
        [
            (99, 100.0, 1, 5),
            (2, 60.0, 2, 5),
            (5, 60.0, 2, 5),
            (1, 20.0, 4, 5),
            (3, 20.0, 4, 5),
        ],
    ),
    "school_ranking": (
        "marks",
        ALL,
        "assid sid mean_score l1_rank",
        [(1, 1, 40.0, 1), (1, 2, 40.0, 1), (4, 1, 80.0, 1), (4, 2, 0.0, 2)],
    ),
    "learning_gain": (
        "marks",
        DISTRICT,
        "pairs mean_before mean_after improved",
        [(3, 100 / 3, 160 / 3, 1)],
    ),
    "gender_parity": (
        "marks",
        "level = 'school' AND assid = 1",
        "boys girls boys_mean girls_mean parity",
        [(1, 1, 20.0, 60.0, 3.0), (2, 0, 40.0, None, None)],
    ),
    "assessment_coverage": (
        "marks",
        DISTRICT,
        "assid schools_enrolled schools_assessed enrolled assessed pct",
        [(1, 1, 2, 3, 5, 166.67), (4, 1, 2, 3, 3, 100.0)],
    ),
    "participation_reconciliation": (
        "marks",
        ALL,
        "assid outcome students",
        [(1, "counted", 5), (1, "no_student", 1), (4, "counted", 3)],
    ),
    "over_age_students": (
        "schools",
        DISTRICT,
        "students dated placeholder undated over_age pct",
        [(7, 5, 1, 1, 2, 40.0)],
    ),
    "medium_of_instruction_gap": (
        "schools",
        DISTRICT,
        "students other_medium pct",
        [(5, 2, 40.0)],
    ),
    "visit_priorities": (
        "schools",
        ALL,
        "pos sid last_visit students",
        [(1, 3, None, 0), (2, 1, date(2023, 2, 1), 7), (3, 2, date(2023, 2, 1), 0)],
    ),
    "orphan_references": (
        "schools",
        ALL,
        "table_name column_name value n",
        [("boundaries", "parent", 70, 1), ("enrolments", "stuid", 50, 2)],
    ),
    "cascade_delete_boundaries": (
        "schools",
        ALL,
        "table_name row_id deleted",
        [("boundaries", 7, 1), ("schools", 4, 1)],
    ),
    "facility_rollup": (
        "schools",
        DISTRICT,
        "qtext schools_reported pct students_lacking",
        [("Tap", 2, 50.0, 7)],
    ),
    "reused_photos": (
        "schools",
        ALL,
        "uploads stories schools bytes first_story_id",
        [(3, 2, 2, 4, 1)],
    ),
    "duplicate_stories": ("schools", ALL, "story_id original_id posts", [(1, 2, 2)]),
    "map_coverage": (
        "schools",
        DISTRICT,
        "schools located pct lon lat west north",
        [(3, 2, 66.67, 71, 23, 70, 26)],
    ),
    "constituency_summary": (
        "schools",
        ALL,
        "kind constituency schools closed boys stories",
        [
            ("mla", "ORU", 2, 0, 7, 3),
            ("mla", "Not available", 2, 1, 0, 1),
            ("mp", "Not available", 4, 1, 7, 4),
        ],
    ),
    "questionnaire": (
        "schools",
        ALL,
        "sqid pos field label",
        [
            (5, 1, "tap", "Tap"),
            (5, 2, "roof", None),
            (6, 1, "fed", "Yes"),
            (7, 0, "more", None),
        ],
    ),
    "school_representatives": (
        "schools",
        ALL,
        "sid mla_constituency mla_rep mp_constituency mp_rep",
        [(1, " oru", "Ana bo (qzf)", "Not available", "Not available")],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in DATA.items()
    }

    def check_example(name):
        dataset, condition, columns, expected = EXAMPLES[name]
        result_df = discover_batch_jobs()[name](spark, data_dirs[dataset]).where(
            condition
        )
        assert_same_rows(collect_sorted_rows(result_df, *columns.split()), expected)

    return run_checks_concurrently(request, check_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(request, outcomes, name):
    outcomes[request.node.name].result()
