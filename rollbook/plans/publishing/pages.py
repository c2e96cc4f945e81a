"""Denormalised documents for the school pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.points import with_point
from rollbook.operators.frames import summarise, union_all
from rollbook.operators.skew import broadcast_if_small
from rollbook.plans.directory.profiles import build_school_profiles
from rollbook.plans.enrolment.summaries import (
    GENDER_AGGREGATES,
    languages,
    rank_top_languages,
    summary,
)
from rollbook.plans.stories import answers, photos, visits
from rollbook.plans.stories.intake import StoryStore
from rollbook.sources.store import collect_ordered_lists
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize, run_concurrently

_ITEM_KIND_BY_LIST = {"dates": "date", "comments": "comment", "photos": "photo"}


def documents(tables: Tables, year: int) -> DataFrame:
    """Build one nested row per school: profile, location, enrolment, languages, and visits and photos from all forms."""
    enrolment, visit_items, albums = run_concurrently(
        tables.spark,
        lambda: materialize(summary(tables, year)),
        lambda: visits.items(tables.stories),
        lambda: photos.approved(tables.stories),
    )
    return _assemble_documents(
        tables, enrolment, visit_items, answers.get_story_answers(tables), albums
    )


def build_documents_from_store(
    tables: Tables, year: int, store: StoryStore
) -> DataFrame:
    """Build the school page documents using only the accepted stories and approved photos in `store`."""
    stored_tables = store.tables()
    question_texts = broadcast_if_small(tables.story_questions.select("sqid", "qtext"))
    story_answers = (
        stored_tables["story_answers"]
        .join(stored_tables["stories"].select("story_id", "sid"), "story_id")
        .join(question_texts, "sqid")
    )
    visit_items = visits.extract_visit_items(stored_tables["stories"])
    albums = photos.build_albums(stored_tables["story_photos"])
    return _assemble_documents(
        tables, summary(tables, year), visit_items, story_answers, albums
    )


def _assemble_documents(
    tables: Tables,
    enrolment: DataFrame,
    visit_items: DataFrame,
    story_answers: DataFrame,
    albums: DataFrame,
) -> DataFrame:
    """Join the sections to the profiles, first aggregating each to one row per school to avoid join fan-out."""
    sections = [
        summarise(enrolment, ["sid"], **GENDER_AGGREGATES),
        summarise(
            rank_top_languages(languages(enrolment)),
            ["sid"],
            languages="sort_array(collect_list(struct(pos, language, students)))",
        ),
        summarise(
            answers.compute_consensus(story_answers),
            ["sid"],
            facilities="sort_array(collect_list(struct(qtext AS question, verdict, answers)))",
        ),
        summarise(visit_items, ["sid"], visits="sum(dated)"),
        collect_ordered_lists(
            union_all(
                [
                    visit_items,
                    albums.selectExpr("sid", "'photo' AS kind", "pos", "url AS value"),
                ]
            ),
            ["sid"],
            **{
                name: f"if(kind = '{kind}', value, NULL)"
                for name, kind in _ITEM_KIND_BY_LIST.items()
            },
        ),
    ]
    pages = profiles = with_point(build_school_profiles(tables, "coord"))
    for section in sections:
        pages = pages.join(section, "sid", "left")
    return pages.selectExpr(
        "sid",
        f"struct({', '.join(name for name in profiles.columns if name not in ('sid', 'lon', 'lat'))}) AS profile",
        "if(lon IS NULL, NULL, struct(lon, lat)) AS point",
        *(f"coalesce({name}, 0) AS {name}" for name in ("boys", "girls", "visits")),
        *(
            f"coalesce({name}, array()) AS {name}"
            for name in ("languages", "facilities", *_ITEM_KIND_BY_LIST)
        ),
    )


def summarise_pages(pages: DataFrame) -> DataFrame:
    """Flatten each school's document to one summary row, with counts in place of the arrays."""
    header_columns = ("name", "l1_name", "l2_name", "l3_name", "closed")
    return pages.selectExpr(
        "sid",
        *(f"profile.{name}" for name in header_columns),
        "boys",
        "girls",
        "boys + girls AS students",
        "nullif(array_join(transform(languages, l -> concat(l.language, ':', l.students)), ';'), '') AS languages",
        "visits",
        *(f"bigint(size({name})) AS {name}" for name in _ITEM_KIND_BY_LIST),
        f"bigint(size(filter(facilities, f -> f.verdict = '{answers.CONFIRMED}'))) AS facilities_yes",
        f"bigint(size(filter(facilities, f -> f.verdict != '{answers.CONFIRMED}'))) AS facilities_no",
        "point.lon",
        "point.lat",
    )
