"""Tests for the streaming jobs, including parity with the batch jobs after a failure and restart."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.definitions import load_definition
from rollbook.sources.batches import KeyedTable, list_committed_batches
from rollbook.sources.tables import Tables
from rollbook.streaming.bands import BandCounts
from rollbook.streaming.enrolment import EnrolmentRollup
from rollbook.streaming.stories import (
    FacilityConsensus,
    MonthlyVisits,
    StoryCounts,
    StoryIngest,
)
from rollbook.workspace import get_shared_folder
from tests.support import (
    assert_matches_sql,
    make_boundary_hierarchy,
    collect_sorted_rows,
)
from tests.test_assessment import programme


def write_to_inbox(inbox, table):
    inbox.mkdir(exist_ok=True)
    pq.write_table(table, inbox / f"{len(list(inbox.iterdir()))}.parquet")


@pytest.mark.parametrize(
    "job, columns, name",
    [
        (StoryIngest, "story_id, sid, outcome, answers, photos", "story_ingest"),
        (EnrolmentRollup, "* EXCLUDE (name)", "scope_enrolment"),
        (BandCounts, "sid, assid, band, sum(num)::BIGINT AS students", "band_summary"),
        (FacilityConsensus, "*", "facility_consensus"),
    ],
)
def test_replay_of_written_but_uncheckpointed_batch_is_idempotent(
    spark, small_data, tmp_path, job, columns, name
):
    class FailAfterWriteJob(job):
        def store(self, df, batch_id):
            super().store(df, batch_id)
            if batch_id == 1:
                raise ConnectionError("stopped for the test")

    table = pq.read_table(f"{small_data}/{job.source.name}.parquet")
    indices = random.Random(5).sample(range(len(table)), len(table))
    duplicate_indices = indices[:20] if job.source.name == "stories" else []
    for batch_indices in (
        indices[0::3],
        indices[1::3],
        indices[2::3] + duplicate_indices,
    ):
        write_to_inbox(tmp_path / "inbox", table.take(batch_indices))

    job_args = (
        Tables(spark, small_data),
        str(tmp_path / "inbox"),
        str(tmp_path / "out"),
        1,
        2,
    )
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        FailAfterWriteJob(*job_args).catch_up()
    result_df = job(*job_args).catch_up().drop("latest_story_id", "latest_answer")
    assert_matches_sql(
        result_df,
        f"SELECT {columns} FROM ({load_definition(name)}) GROUP BY ALL",
        small_data,
    )


@pytest.mark.parametrize("job", [StoryIngest, EnrolmentRollup, BandCounts])
def test_scratch_files_are_cleaned_up_between_batches(spark, small_data, tmp_path, job):
    scratch_before_batch = []

    class ScratchTrackingJob(job):
        def store(self, df, batch_id):
            scratch_before_batch.append(set(Path(get_shared_folder(spark)).glob("*")))
            super().store(df, batch_id)

    table = pq.read_table(f"{small_data}/{job.source.name}.parquet")
    for start in range(0, 60, 20):
        write_to_inbox(tmp_path / "inbox", table.slice(start, 20))
    ScratchTrackingJob(
        Tables(spark, small_data), str(tmp_path / "inbox"), str(tmp_path / "out"), 1, 2
    ).catch_up()
    assert scratch_before_batch == scratch_before_batch[:1] * 3


@pytest.fixture
def feed(spark, made_up, tmp_path):
    """Provide a helper that writes rows to a job's inbox, processes all available input and returns the stored rows."""

    def write_and_run(job, static_tables, rows):
        data_dir = made_up(**static_tables | {job.source.name: rows})
        write_to_inbox(
            tmp_path / "inbox", pq.read_table(f"{data_dir}/{job.source.name}.parquet")
        )
        return collect_sorted_rows(
            job(
                Tables(spark, data_dir),
                str(tmp_path / "inbox"),
                str(tmp_path / "out"),
                1,
                2,
            ).catch_up()
        )

    return write_and_run


def test_story_counts_ignore_redeliveries_and_keep_null_school_id(feed):
    story = {"story_id": 1, "files": [{"name": "a"}, {"name": ""}, None]}
    assert feed(StoryCounts, {}, [story, {"story_id": 2, "sid": 7}]) == [
        (7, 1, 0),
        (None, 1, 1),
    ]
    assert feed(
        StoryCounts, {}, [story, {"story_id": 3, "files": [{"name": "a"}] * 6}]
    ) == [(7, 1, 0), (None, 2, 6)]


def test_late_arriving_story_updates_its_visit_month(feed):
    def make_visit(story_id, sid, visit_date):
        return {"story_id": story_id, "sid": sid, "dateofvisit": visit_date}

    static_tables = {
        "boundaries": make_boundary_hierarchy(),
        "schools": [{"sid": 1, "bid": 3}, {"sid": 2, "bid": 3}],
    }
    feed(
        MonthlyVisits,
        static_tables,
        [
            make_visit(1, 1, "9/1/22"),
            make_visit(2, 1, "9/5/24"),
            make_visit(3, 1, "never"),
        ],
    )
    late_visits = [
        make_visit(1, 1, "9/1/22"),
        make_visit(4, 1, "2-1-2022"),
        make_visit(5, 2, "3/1/22"),
        make_visit(6, 2, "3/1/0022"),
    ]
    assert [row[2:] for row in feed(MonthlyVisits, static_tables, late_visits)] == [
        (date(22, 1, 1), 1, 1),
        (date(2022, 1, 1), 3, 2),
        (date(2024, 5, 1), 1, 1),
    ]


def test_out_of_order_answer_changes_consensus_but_not_latest_answer(feed):
    def make_story(story_id, answer, year):
        return {
            "story_id": story_id,
            "sid": 1,
            "chkboxes": f"tap|{answer}",
            "received_at": datetime(year, 1, 1),
        }

    static_tables = {"story_questions": [{"qfield": "tap"}]}
    assert feed(FacilityConsensus, static_tables, [make_story(1, "YES", 2024)]) == [
        (1, None, 1, "Yes", 1, "YES")
    ]
    assert feed(FacilityConsensus, static_tables, [make_story(2, "no", 2021)]) == [
        (1, None, 2, "No or Not known", 1, "YES")
    ]


def test_empty_band_is_removed_and_reappears_when_repopulated(feed):
    def ingest_marks(*marks):
        tables = programme(*marks)
        return feed(BandCounts, tables, tables["evaluations"])

    assert ingest_marks((1, 10, "0.15")) == [(1, 1, "4", 1)]
    assert ingest_marks((1, 11, "0")) == [(1, 1, "2", 1)]
    assert ingest_marks((2, 10, "0.15")) == [(1, 1, "2", 1), (1, 1, "4", 1)]


def test_keyed_table_is_consistent_across_snapshots_and_replays(spark, tmp_path):
    table_dir = str(tmp_path / "counts")
    table = KeyedTable(
        spark,
        table_dir,
        "key string, n bigint",
        ["key"],
        exists_if="n > 0",
        compact_every=2,
    )
    batches = [
        "('a', 1L), (NULL, 1L), ('b', 1L)",
        "('a', 1L), ('b', -1L)",
        "('b', 5L)",
        "('a', -2L)",
        "(NULL, 2L)",
    ]
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.add(
            spark.sql(f"VALUES {batches[batch_id]} AS increments (key, n)"), batch_id
        )
    assert collect_sorted_rows(table.read()) == [("b", 5), (None, 3)]
    assert collect_sorted_rows(table.read(before=2)) == [("a", 2), (None, 1)]
    assert list_committed_batches(spark, table_dir, "snapshot") == [1, 3]
