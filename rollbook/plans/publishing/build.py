"""End-to-end site build from the raw dumps and submitted forms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.plans.enrolment.summaries import ENROLMENT_SUMMARY, summary
from rollbook.plans.loading.assembly import assemble_directory
from rollbook.plans.maps.layers import build_map_layers
from rollbook.plans.publishing import cards, pages
from rollbook.plans.stories.intake import StoryStore
from rollbook.plans.stories.photos import decisions
from rollbook.sources.store import write_documents, write_table
from rollbook.sources.tables import Tables
from rollbook.workspace import scratch_scope, run_concurrently


def build_site(
    sources: Tables, dump_lines: DataFrame, year: int, out_dir: str
) -> DataFrame:
    """Populate the stores in `out_dir`, publish from them, and return an overview of each school's documents.

    The build is idempotent: every step overwrites its output and depends only on the inputs, so it can be
    rerun after a failure at any point. For that reason the forms are always ingested as batch 0.
    """
    spark = sources.spark
    store = StoryStore(spark, out_dir)

    def ingest_directory() -> dict[str, DataFrame]:
        directory = assemble_directory(dump_lines, out_dir)
        write_table(
            summary(sources.replacing(**directory), year),
            out_dir,
            ENROLMENT_SUMMARY.name,
            "ayid",
        )
        return directory

    def ingest_stories() -> DataFrame:
        store.ingest(sources.stories, sources.story_questions, batch=0)
        store.moderate(decisions(sources.stories), batch=0)
        return store.tables()["stories"]

    with scratch_scope(spark):
        directory, stories = run_concurrently(spark, ingest_directory, ingest_stories)
        stored_tables = Tables(
            spark,
            None,
            out_dir,
            stories=stories,
            story_questions=sources.story_questions,
            **directory,
        )
        school_pages, school_cards, map_layers = run_concurrently(
            spark,
            lambda: write_documents(
                pages.build_documents_from_store(stored_tables, year, store),
                out_dir,
                "school_pages",
            ),
            lambda: write_documents(
                cards.school_cards(stored_tables, year), out_dir, "school_cards"
            ),
            lambda: write_documents(
                build_map_layers(stored_tables),
                out_dir,
                "map_layers",
                partition_by="level",
            ),
        )
    school_layers = map_layers.where("level IN ('school', 'preschool')").selectExpr(
        "id AS sid", "level AS layer"
    )
    overview = pages.summarise_pages(school_pages)
    visits_index = overview.columns.index("visits")
    return (
        overview.join(school_cards.select("sid", "stories"), "sid")
        .join(school_layers, "sid", "left")
        .select(
            *overview.columns[:visits_index],
            "stories",
            *overview.columns[visits_index:],
            "layer",
        )
    )
