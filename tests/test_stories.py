"""Tests for the story jobs. All names, addresses and comments are synthetic."""

from pathlib import Path

from rollbook.plans.publishing.jobs import school_page
from rollbook.plans.stories import jobs
from rollbook.plans.stories.intake import StoryStore
from tests.support import (
    read_parquet_bytes,
    read_json_documents,
    make_boundary_hierarchy,
    collect_sorted_rows,
)

QUESTIONS = [
    {"sqid": 1, "qfield": "tap", "qtext": "Old wording"},
    {"sqid": 2, "qfield": "tap", "qtext": "Tap"},
    {"sqid": 3, "qfield": "roof", "qtext": "Roof"},
    {"sqid": 4, "qfield": "shown", "display": True},
]


def make_form(story_id, **fields):
    return {
        "story_id": story_id,
        "sid": 1,
        "email": "a@example.org",
        "dateofvisit": "1/2/23",
    } | fields


def photo(content, verified=None):
    return {"name": "a.jpg", "content": content, "verified": verified}


def test_story_answers_keeps_last_duplicate_and_skips_invalid_entries(spark, made_up):
    raw_answers = "tap|yes,roof|,tap|no|x,tap,,shown|y, roof|z"
    data_dir = made_up(
        story_questions=QUESTIONS, stories=[make_form(1, chkboxes=raw_answers)] * 2
    )
    assert collect_sorted_rows(
        jobs.story_answers(spark, data_dir), "sqid", "answer"
    ) == [(2, "no"), (3, "")]


def test_facility_consensus_is_yes_only_if_all_answers_are_affirmative(spark, made_up):
    raw_answers = ["tap|YES,roof|yes", "tap|Available but not functional,roof| yes"]
    data_dir = made_up(
        story_questions=QUESTIONS,
        stories=[make_form(i, chkboxes=text) for i, text in enumerate(raw_answers)],
    )
    assert collect_sorted_rows(jobs.facility_consensus(spark, data_dir)) == [
        (1, "Roof", 2, "No or Not known"),
        (1, "Tap", 2, "Yes"),
    ]


def test_rejected_forms_report_first_validation_failure(spark, made_up, out_dir):
    forms = [
        make_form(
            1,
            email="a@example.org\n",
            chkboxes="tap|yes",
            files=[photo(b"1")],
            comments="x" * 600,
        ),
        make_form(2, email=" a@example.org", dateofvisit=None),
        make_form(3, dateofvisit=" \t", chkboxes="junk"),
        make_form(4, chkboxes="tap|yes,", name="n" * 101, files=[photo(b"2")]),
        make_form(5, telephone="0" * 51),
        make_form(6, name="🙂" * 100 + "\n", chkboxes=""),
    ]
    ledger_df = jobs.story_ingest(
        spark, made_up(story_questions=QUESTIONS, stories=forms), out_dir
    )
    assert collect_sorted_rows(
        ledger_df, "story_id", "outcome", "answers", "photos"
    ) == [
        (1, "accepted", 1, 1),
        (2, "email", 0, 0),
        (3, "date", 0, 0),
        (4, "answers", 0, 0),
        (5, "length", 0, 0),
        (6, "accepted", 0, 0),
    ]
    stored_tables = StoryStore(spark, out_dir).tables()
    assert collect_sorted_rows(stored_tables["photo_contents"], "content") == [(b"1",)]
    assert collect_sorted_rows(
        stored_tables["stories"].selectExpr("length(comments)", "verified")
    ) == [(500, "N"), (None, "N")]


def test_story_ingest_upserts_by_story_id(spark, made_up, out_dir):
    first_batch = [
        make_form(i, chkboxes="tap|yes,roof|no", files=[photo(b"1"), photo(b"2")])
        for i in (1, 2, 3)
    ]
    second_batch = [
        make_form(2, files=[photo(b"1")]),
        make_form(3, email=None),
        make_form(4, files=[photo(b"3")]),
    ]
    jobs.story_ingest(
        spark, made_up(story_questions=QUESTIONS, stories=first_batch), out_dir
    )
    ledger_df = jobs.story_ingest(
        spark, made_up(story_questions=QUESTIONS, stories=second_batch), out_dir
    )
    assert collect_sorted_rows(
        ledger_df, "story_id", "outcome", "answers", "photos"
    ) == [
        (1, "accepted", 2, 2),
        (2, "accepted", 0, 1),
        (3, "email", 0, 0),
        (4, "accepted", 0, 1),
    ]
    store = StoryStore(spark, out_dir)
    assert collect_sorted_rows(store.tables()["photo_contents"], "content") == [
        (b"1",),
        (b"2",),
        (b"3",),
    ]

    # Remove one _SUCCESS marker to simulate an interrupted write of the second batch.
    Path(out_dir, "story_photos/batch=1/_SUCCESS").unlink()
    assert collect_sorted_rows(store.ledger(), "story_id", "answers") == [
        (1, 2),
        (2, 2),
        (3, 2),
    ]


def test_school_page_lists_visits_in_order(spark, made_up, out_dir):
    visit_dates = ["01/02/2011", " 01-02-2011", None, "5/5/12", ""]
    data_dir = made_up(
        boundaries=make_boundary_hierarchy(),
        schools=[{"sid": 1, "bid": 3, "coord": "POINT(70 28)"}, {"sid": 2, "bid": 3}],
        story_questions=QUESTIONS,
        stories=[
            make_form(
                i,
                dateofvisit=visit_date,
                comments=f" note {4 - i}",
                chkboxes="tap|yes",
                files=[photo(b"1", "YyYNY"[i])],
            )
            for i, visit_date in enumerate(visit_dates)
        ],
    )
    summary_df = school_page(spark, data_dir, out_dir)
    rows = collect_sorted_rows(
        summary_df, "sid", "visits", "dates", "comments", "photos", "facilities_yes"
    )
    assert rows == [(1, 3, 2, 5, 3, 1), (2, 0, 0, 0, 0, 0)]

    visited, unvisited = sorted(
        read_json_documents(f"{out_dir}/school_pages"), key=lambda page: page["sid"]
    )
    assert visited["comments"] == [f"note {n}" for n in (4, 3, 2, 1, 0)]
    assert visited["dates"] == ["01-02-2011", "5-5-12"]
    assert visited["facilities"] == [
        {"question": "Tap", "verdict": "Yes", "answers": 5}
    ]
    assert (
        visited["point"] == {"lon": 70, "lat": 28}
        and unvisited["profile"]["moi"] == "Kannada"
    )


def test_school_with_many_visits_produces_one_complete_page(spark, made_up, out_dir):
    comments = [f"note {i}" for i in range(10_001)]
    stories = [
        make_form(story_id, comments=comment)
        for story_id, comment in enumerate(comments)
    ]
    school_page(
        spark,
        made_up(
            boundaries=make_boundary_hierarchy(),
            schools=[{"sid": 1, "bid": 3}],
            stories=stories,
        ),
        out_dir,
    )
    assert [
        page["comments"] for page in read_json_documents(f"{out_dir}/school_pages")
    ] == [comments]


def test_photo_moderation_approves_and_withdraws_gallery_photos(
    spark, made_up, out_dir, tmp_path
):
    forms = [
        make_form(1, files=[photo(b"1")] * 2),
        make_form(2, files=[photo(b"2")]),
        make_form(3, email="", files=[photo(b"3")]),
    ]
    jobs.story_ingest(spark, made_up(stories=forms), out_dir)
    ingested_files = read_parquet_bytes(out_dir)

    def apply_decisions(name, *decisions):
        path = str(tmp_path / name)
        spark.createDataFrame(
            list(decisions), "story_id bigint, slot int, verified string"
        ).write.parquet(path)
        gallery_df = jobs.photo_moderation(spark, "unused", out_dir, path)
        return collect_sorted_rows(
            gallery_df, "story_id", "slot", "verified", "decided", "pos"
        )

    expected_after_approval = [
        (1, 1, "N", False, None),
        (1, 2, "Y", True, 1),
        (2, 1, "Y", True, 2),
    ]
    assert (
        apply_decisions(
            "first", (1, 1, "y"), (1, 2, "Y"), (2, 1, "Y"), (2, 1, "Y"), (3, 1, "Y")
        )
        == expected_after_approval
    )
    assert apply_decisions("second", (1, 2, "N")) == [
        (1, 1, "N", False, None),
        (1, 2, "N", True, None),
        (2, 1, "Y", True, 1),
    ]
    assert ingested_files.items() <= read_parquet_bytes(out_dir).items()

    # Remove the _SUCCESS marker to simulate an interrupted write of the second update.
    Path(out_dir, "story_photos/moderation/changes=1/_SUCCESS").unlink()
    assert (
        collect_sorted_rows(
            StoryStore(spark, out_dir).gallery(),
            "story_id",
            "slot",
            "verified",
            "decided",
            "pos",
        )
        == expected_after_approval
    )
