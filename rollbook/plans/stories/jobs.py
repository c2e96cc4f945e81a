"""Story jobs. Redelivered stories are deduplicated, and only `story_ingest` rejects invalid forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import summarise
from rollbook.plans.directory.hierarchy import build_school_paths
from rollbook.plans.enrolment.summaries import get_school_gender_counts
from rollbook.plans.stories import answers, facilities, intake, photos, visits
from rollbook.schema import REPORTING_YEAR
from rollbook.sources.store import write_table
from rollbook.sources.tables import Tables
from rollbook.workspace import resolve_output_folder


def questionnaire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layout of the school and preschool visit forms: each item's choices and the field each one submits."""
    return answers.build_form_layout(Tables(spark, data_dir).story_questions)


def story_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each story's e-mail address, date, file types and numeric answers, to find gaps in form validation."""
    return intake.check_form_fields(Tables(spark, data_dir))


def story_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and validate submitted forms, store the valid ones with their answers and photos, and quarantine the rest.

    Appends a batch to the story store in `out_dir`, replacing existing stories with the same id. Returns
    every story in the store, with 'accepted' or its rejection reason.
    """
    tables = Tables(spark, data_dir)
    store = intake.StoryStore(spark, resolve_output_folder(spark, out_dir))
    store.ingest(tables.stories, tables.story_questions)
    return store.ledger()


def story_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each story's answers into one row per question, skipping malformed entries and unknown fields."""
    return answers.get_story_answers(Tables(spark, data_dir)).selectExpr(
        "story_id", "sqid", "sid", "qtext", "answer"
    )


def story_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all submitted stories and photos, the two totals shown on the front page."""
    stories = answers.deduplicate_stories(
        Tables(spark, data_dir).stories, f"{photos.PHOTO_COUNT_SQL} AS photos"
    )
    return summarise(stories, [], stories="count(*)", images="coalesce(sum(photos), 0)")


def visit_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each school's visit dates and visitor comments in submission order, with its visit count."""
    return visits.digest(Tables(spark, data_dir).stories)


def visit_priorities(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORTING_YEAR,
    summary_dir: str | None = None,
) -> DataFrame:
    """Rank each cluster's open schools by how overdue a visit is, so volunteers can prioritise schools with no data."""
    tables = Tables(spark, data_dir, summary_dir)
    return visits.rank_overdue_schools(tables, get_school_gender_counts(tables, year))


def duplicate_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits resubmitted under a new id, which inflate visit counts, and link each to its original story."""
    return visits.repeated_posts(Tables(spark, data_dir).stories)


def facility_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether a school has each facility. The result is 'Yes' only if every answer confirms it."""
    return answers.compute_consensus(answers.get_story_answers(Tables(spark, data_dir)))


def facility_rollup(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORTING_YEAR,
    summary_dir: str | None = None,
) -> DataFrame:
    """Count, per unit, the visited schools that have each facility and the students who may lack it."""
    tables = Tables(spark, data_dir, summary_dir)
    return facilities.aggregate_facilities_by_unit(
        answers.compute_consensus(answers.get_story_answers(tables)),
        get_school_gender_counts(tables, year),
        build_school_paths(tables),
    )


def photo_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register each upload under its content hash, so that identical photos are stored only once.

    Writes the distinct photos to `photo_store`.
    """
    stories = Tables(spark, data_dir).stories
    registered_photos = photos.register(stories)
    write_table(
        photos.get_distinct_photo_contents(stories, registered_photos),
        resolve_output_folder(spark, out_dir),
        "photo_store",
    )
    return registered_photos


def photo_moderation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    decisions: str | None = None,
) -> DataFrame:
    """Apply moderation decisions to the story store's photos, and list each with its position in the school's album.

    `decisions` is the path to a Parquet table of (story_id, slot, verified) for the store in `out_dir`. If
    omitted, the submitted forms are ingested first and the decisions recorded on them are applied.
    """
    store = intake.StoryStore(spark, resolve_output_folder(spark, out_dir))
    if decisions:
        store.moderate(spark.read.parquet(decisions))
    else:
        tables = Tables(spark, data_dir)
        store.ingest(tables.stories, tables.story_questions)
        store.moderate(photos.decisions(tables.stories))
    return store.gallery()


def verified_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs of the photos that a moderator has approved for each school's page."""
    return photos.approved(Tables(spark, data_dir).stories)


def reused_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photos submitted with multiple stories, which suggests they were not taken on the reported visit."""
    return photos.find_reused_photos(Tables(spark, data_dir).stories)


def photo_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract camera, orientation, time and location from JPEG and TIFF uploads. Corrupt files yield any readable tags."""
    return photos.extract_camera_details(Tables(spark, data_dir).stories)


def photo_tag_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every image, Exif and GPS tag of every upload, to audit what a photo exposes before it is published."""
    return photos.all_tags(
        photos.uploads(Tables(spark, data_dir).stories), "story_id", "slot"
    )


def camera_tag_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tag of the original camera files, which retain the thumbnails and private tags missing from uploads."""
    return photos.all_tags(Tables(spark, data_dir).camera_files, "story_id")


def photo_location_check(
    spark: SparkSession, data_dir: str, km: float = 2.0
) -> DataFrame:
    """Report for moderators whether each photo was taken within `km` of the school and on the visit date."""
    tables = Tables(spark, data_dir)
    return photos.check_photo_locations(tables.stories, tables.schools, km)
