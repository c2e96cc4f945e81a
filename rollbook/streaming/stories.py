"""Streaming jobs for submitted visit forms (stories).

A story may be redelivered at any time, so each job retains every story id, but no payload, for deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from rollbook.functions.forms import visit_date
from rollbook.operators.frames import summarise, union_all
from rollbook.operators.skew import broadcast_if_small
from rollbook.plans.directory.hierarchy import (
    SCOPE_KEY,
    explode_scopes,
    build_school_paths,
)
from rollbook.plans.stories import answers
from rollbook.plans.stories.intake import StoryStore
from rollbook.plans.stories.photos import PHOTO_COUNT_SQL
from rollbook.schema import STORIES
from rollbook.sources.batches import KeyedTable, filter_new_rows
from rollbook.streaming.base import StreamJob, UpsertJob
from rollbook.workspace import materialize

_NUM_SALT_BUCKETS = 256


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Unlike the batch version, streaming `dropDuplicates` does no partial aggregation before the shuffle,
    so a salted first pass spreads the deduplication of hot keys across tasks.
    """
    salted_df = stream_df.selectExpr(
        "*", f"pmod(spark_partition_id(), {_NUM_SALT_BUCKETS}) AS salt"
    )
    return (
        salted_df.dropDuplicates([*keys, "salt"])
        .drop("salt")
        .dropDuplicates(list(keys))
    )


def deduplicate_story_stream(stream_df: DataFrame, *columns: str) -> DataFrame:
    """Select `story_id` and the given columns, deduplicated by `story_id`."""
    return deduplicate_stream(stream_df.selectExpr("story_id", *columns), "story_id")


class StoryIngest(StreamJob):
    """Validate incoming forms and append each exactly once to the story store or its quarantine.

    Two narrow, regularly compacted indexes track the stored story ids and photo hashes, so a
    batch never scans the store's earlier batches, and only the bytes of new photos are shuffled.
    """

    name = "story_ingest"
    source = STORIES

    @property
    def stories(self) -> StoryStore:
        return StoryStore(self.tables.spark, f"{self.out_dir}/{self.name}")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        story_index = self._index("story_id", "bigint")
        photo_index = self._index("hash_file", "string")
        incoming_ids = materialize(batch_df.select("story_id").distinct())
        new_ids = materialize(
            filter_new_rows(incoming_ids, story_index.versions(batch_id), "story_id")
        )
        new_forms = batch_df.join(broadcast_if_small(new_ids), "story_id", "left_semi")
        self.stories.write(
            new_forms,
            self.tables.story_questions,
            batch_id,
            photo_index.versions(batch_id),
        )
        story_index.upsert(new_ids, batch_id)
        photo_index.upsert(
            self.stories.rows("photo_contents", [batch_id]).select("hash_file"),
            batch_id,
        )

    def _index(self, key: str, key_type: str) -> KeyedTable:
        return KeyedTable(
            self.tables.spark,
            f"{self.out_dir}/{self.name}/{key}_index",
            f"{key} {key_type}",
            [key],
        )

    def current(self) -> DataFrame:
        return self.stories.ledger().select(
            "story_id", "sid", "outcome", "answers", "photos"
        )


class StoryCounts(UpsertJob):
    """Maintain story and photo counts per school."""

    name = "story_counts"
    source = STORIES
    schema = "sid bigint, stories bigint, images bigint"
    keys = ("sid",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        stories = deduplicate_story_stream(
            stream_df, "sid", f"{PHOTO_COUNT_SQL} AS photos"
        )
        return summarise(stories, self.keys, stories="count(*)", images="sum(photos)")


class MonthlyVisits(UpsertJob):
    """Maintain monthly visit and distinct school counts per district, by visit date rather than submission date."""

    name = "monthly_visits"
    source = STORIES
    schema = "level string, scope_id bigint, month date, visits bigint, schools bigint"
    keys = (*SCOPE_KEY, "month")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        districts = materialize(
            explode_scopes(build_school_paths(self.tables), [1]).select(
                "sid", *SCOPE_KEY
            )
        )
        month = trunc(visit_date("dateofvisit"), "month")
        visits = stream_df.withColumn("month", month).dropna(subset=["sid", "month"])
        # Streaming does not support distinct counts, so emit a separate event for each school's first visit of the month.
        first_visits = deduplicate_stream(visits.select("sid", "month"), "sid", "month")
        events = union_all(
            [deduplicate_story_stream(visits, "sid", "month"), first_visits]
        ).join(districts, "sid")
        return summarise(
            events,
            self.keys,
            visits="count(story_id)",
            schools="count_if(story_id IS NULL)",
        )


class FacilityConsensus(UpsertJob):
    """Maintain the consensus verdict and the most recently received answer per school and facility."""

    name = "facility_consensus"
    source = STORIES
    schema = "sid bigint, qtext string, answers bigint, verdict string, latest_story_id bigint, latest_answer string"
    keys = ("sid", "qtext")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        forms = deduplicate_story_stream(
            stream_df.where("sid IS NOT NULL"), "sid", "received_at", "chkboxes"
        )
        answers_df = answers.explode_answers(
            forms,
            materialize(answers.build_question_catalog(self.tables.story_questions)),
        )
        latest_sql = "max(struct(received_at, story_id, sqid, answer))"
        return summarise(
            answers_df, self.keys, **answers.CONSENSUS_AGGREGATES, latest=latest_sql
        ).selectExpr(
            *self.keys,
            *answers.CONSENSUS_AGGREGATES,
            "latest.story_id AS latest_story_id",
            "latest.answer AS latest_answer",
        )
