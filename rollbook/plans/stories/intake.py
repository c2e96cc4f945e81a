"""Validation and ingestion of submitted story forms."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr

from rollbook.functions.forms import (
    DIGITS_PATTERN,
    EMAIL_PATTERN,
    PHOTO_NAME_PATTERN,
    cleaned,
    matches,
    to_single_line,
    visit_date,
    visit_text,
)
from rollbook.operators.frames import summarise, union_all
from rollbook.plans.stories import answers, photos
from rollbook.schema import STORIES
from rollbook.sources.batches import (
    KeyedTable,
    list_committed_batches,
    read_batches,
    filter_new_rows,
    write_batch,
)
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize, scratch_scope, run_concurrently

TEXT_LIMITS = {
    field.name: field.max_length for field in STORIES.fields if field.max_length
}

_TEXT_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in TEXT_LIMITS)
_FORM_SCHEMA = (
    f"story_id bigint, sid bigint, {_TEXT_FIELDS_SCHEMA}, received_at timestamp"
)
STORE_SCHEMAS = {
    "stories": f"{_FORM_SCHEMA}, verified string",
    "story_quarantine": f"{_FORM_SCHEMA}, reason string",
    "story_answers": "story_id bigint, sqid bigint, answer string",
    "story_photos": "story_id bigint, slot int, sid bigint, original_file string, hash_file string, verified string",
    "photo_contents": "hash_file string, content binary",
}
# The moderation key includes the content hash, so a different photo in the same slot does not inherit an approval.
_PHOTO_COLUMNS = ["story_id", "slot", "hash_file"]


def check_form_fields(tables: Tables) -> DataFrame:
    """Return the results of the form's field validation rules for each raw story."""
    checks = {
        "email_ok": matches("email", EMAIL_PATTERN),
        "date_given": matches("dateofvisit", r"\S"),
        "visit_text": visit_text("dateofvisit"),
        "visit_date": visit_date("dateofvisit"),
        "files_ok": expr(
            f"exists({photos.PHOTO_NAMES_SQL}, name -> name NOT RLIKE r'{PHOTO_NAME_PATTERN}') IS NOT TRUE"
        ),
    }
    numeric_fields = tables.story_questions.where(
        "display AND qtype = 'numeric'"
    ).selectExpr("qfield AS field")
    numeric_questions = answers.build_question_catalog(tables.story_questions).join(
        numeric_fields, "field", "left_semi"
    )
    invalid_numbers = (
        answers.explode_answers(
            tables.stories.select("story_id", "chkboxes"), numeric_questions
        )
        .where(f"answer NOT RLIKE r'{DIGITS_PATTERN}'")
        .selectExpr("story_id", "false AS numbers_ok")
        .distinct()
    )
    check_results = answers.deduplicate_stories(
        tables.stories.withColumns(checks), *checks
    )
    return check_results.join(invalid_numbers, "story_id", "left").fillna(
        True, ["numbers_ok"]
    )


def validate_forms(forms: DataFrame, questions: DataFrame) -> DataFrame:
    """Clean the text fields and add `reason`, the first rule that each form fails, or null if it is valid.

    The list of known fields is short and fixed, so each row is checked against it without a join.
    """
    cleaned_columns = {name: cleaned(name) for name in TEXT_LIMITS}
    cleaned_columns["comments"] = cleaned(
        to_single_line("comments", TEXT_LIMITS["comments"])
    )
    known_fields = questions.agg(collect_list("field")).scalar()
    unknown_field_sql = f"piece -> array_contains(known_fields, {answers.field_name_sql('piece')}) IS NOT TRUE"
    too_long_sql = " OR ".join(
        f"length({name}) > {limit}" for name, limit in TEXT_LIMITS.items()
    )
    reason_sql = rf"""CASE WHEN (email RLIKE r'{EMAIL_PATTERN}') IS NOT TRUE THEN 'email'
                       WHEN (dateofvisit RLIKE r'\S') IS NOT TRUE THEN 'date'
                       WHEN chkboxes != '' AND exists(split(chkboxes, ','), {unknown_field_sql}) THEN 'answers'
                       WHEN {too_long_sql} THEN 'length' END AS reason"""
    return forms.withColumns(
        cleaned_columns | {"known_fields": known_fields}
    ).selectExpr(*forms.columns, reason_sql)


@dataclass(frozen=True)
class StoryStore:
    """Storage for stories, answers, photos, photo contents and quarantined forms.

    Each ingest writes one batch to all five tables, and the batch is visible only once it is committed
    in all of them. A story is read from the latest batch that contains it, so re-ingesting it replaces
    the story, its answers and its photos without rewriting older files. Assumes a single writer.
    """

    spark: SparkSession
    folder: str

    def ingest(
        self, forms: DataFrame, story_questions: DataFrame, batch: int | None = None
    ) -> None:
        """Validate and write the forms as the next batch, or idempotently as batch number `batch`."""
        committed_per_table = self._finished()
        if batch is None:
            # Skip batch numbers that a failed ingest committed to any table, so two ingests never share a batch.
            batch = max(set.union(*committed_per_table), default=-1) + 1
        existing_photos = self.rows(
            "photo_contents",
            [n for n in set.intersection(*committed_per_table) if n < batch],
        )
        self.write(forms, story_questions, batch, existing_photos)

    def write(
        self,
        forms: DataFrame,
        story_questions: DataFrame,
        batch: int,
        existing_photos: DataFrame,
    ) -> None:
        """Validate and write one batch, skipping photo contents whose `hash_file` is in `existing_photos`."""
        questions = answers.build_question_catalog(story_questions)
        validated_forms = validate_forms(forms, questions)

        def write_table_batch(name: str, df: DataFrame) -> None:
            write_batch(df, f"{self.folder}/{name}", batch)

        def write_text_tables() -> None:
            form_fields = materialize(validated_forms.drop("files").distinct())
            accepted_forms = form_fields.where("reason IS NULL").drop("reason")
            parsed_answers = answers.explode_answers(
                accepted_forms.select("story_id", "chkboxes"), questions
            )
            run_concurrently(
                self.spark,
                partial(
                    write_table_batch,
                    "stories",
                    accepted_forms.drop("chkboxes").selectExpr("*", "'N' AS verified"),
                ),
                partial(
                    write_table_batch,
                    "story_quarantine",
                    form_fields.where("reason IS NOT NULL").drop("chkboxes"),
                ),
                partial(
                    write_table_batch,
                    "story_answers",
                    parsed_answers.select("story_id", "sqid", "answer"),
                ),
            )

        def write_photo_tables() -> None:
            registered_photos = photos.register(validated_forms.where("reason IS NULL"))
            run_concurrently(
                self.spark,
                partial(write_table_batch, "story_photos", registered_photos),
                lambda: write_table_batch(
                    "photo_contents",
                    photos.get_distinct_photo_contents(
                        forms,
                        filter_new_rows(
                            registered_photos, existing_photos, "hash_file"
                        ),
                    ),
                ),
            )

        with scratch_scope(self.spark):
            run_concurrently(self.spark, write_text_tables, write_photo_tables)

    def moderate(self, decisions: DataFrame, batch: int | None = None) -> None:
        """Upsert photo moderation decisions from (story_id, slot, verified) rows, as the next batch or as `batch`.

        Values other than 'Y' or 'N' and decisions on unknown photos are ignored. If a batch has both
        values for a photo, 'N' takes precedence. A batch is visible only once committed, and rewrites no other table.
        """
        resolved_decisions = summarise(
            decisions.where("verified IN ('Y', 'N')"),
            ["story_id", "slot"],
            decision="min(verified)",
        )
        moderated_photos = self.tables()["story_photos"].join(
            resolved_decisions, ["story_id", "slot"]
        )
        batch_id = self._decisions.next_batch() if batch is None else batch
        self._decisions.upsert(
            moderated_photos.select(*_PHOTO_COLUMNS, "decision"), batch_id
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the current rows of the five tables, keyed by name. `decided` flags photos that have been moderated."""
        batch_ids = sorted(set.intersection(*self._finished()))
        dfs = {name: self.rows(name, batch_ids) for name in STORE_SCHEMAS}
        if len(batch_ids) > 1:
            latest_batches = summarise(
                union_all([dfs["stories"], dfs["story_quarantine"]]),
                ["story_id"],
                batch="max(batch)",
            )
            for name in STORE_SCHEMAS.keys() - {"photo_contents"}:
                dfs[name] = dfs[name].join(
                    latest_batches, ["story_id", "batch"], "left_semi"
                )
        photos_with_decisions = dfs["story_photos"].join(
            self._decisions.read(), _PHOTO_COLUMNS, "left"
        )
        dfs["story_photos"] = photos_with_decisions.selectExpr(
            *dfs["story_photos"].drop("verified").columns,
            "coalesce(decision, verified) AS verified",
            "decision IS NOT NULL AS decided",
        )
        return {name: df.drop("batch") for name, df in dfs.items()}

    def gallery(self) -> DataFrame:
        """Return every stored photo, with its `url` and `pos` if it is in a school's album."""
        stored_photos = self.tables()["story_photos"]
        return stored_photos.join(
            photos.build_albums(stored_photos).drop("sid"), ["story_id", "slot"], "left"
        )

    def ledger(self) -> DataFrame:
        """Return every accepted or quarantined story with its `outcome` and its counts of stored answers and photos."""
        tables = self.tables()
        forms = union_all([tables["stories"], tables["story_quarantine"]])
        return (
            forms.selectExpr(
                "story_id",
                "sid",
                *TEXT_LIMITS,
                "coalesce(reason, 'accepted') AS outcome",
            )
            .join(
                summarise(tables["story_answers"], ["story_id"], answers="count(*)"),
                "story_id",
                "left",
            )
            .join(
                summarise(tables["story_photos"], ["story_id"], photos="count(*)"),
                "story_id",
                "left",
            )
            .fillna(0, ["answers", "photos"])
        )

    def rows(self, name: str, batch_ids: list[int]) -> DataFrame:
        """Read the given batches of the named table."""
        return read_batches(
            self.spark, f"{self.folder}/{name}", STORE_SCHEMAS[name], batch_ids
        )

    @property
    def _decisions(self) -> KeyedTable:
        schema = "story_id bigint, slot int, hash_file string, decision string"
        return KeyedTable(
            self.spark, f"{self.folder}/story_photos/moderation", schema, _PHOTO_COLUMNS
        )

    def _finished(self) -> list[set[int]]:
        return [
            set(list_committed_batches(self.spark, f"{self.folder}/{name}"))
            for name in STORE_SCHEMAS
        ]
