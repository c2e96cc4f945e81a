"""Tests for micro-batch shuffles and write volume. All marks are synthetic."""

import pyarrow.parquet as pq
import pytest

from rollbook.operators.skew import BROADCAST_LIMIT_CONF, DEFAULT_BROADCAST_LIMIT
from rollbook.session import settings
from rollbook.sources.batches import KeyedTable
from rollbook.sources.tables import Tables
from rollbook.streaming.bands import BandCounts
from tests.support import collect_sorted_rows
from tests.test_assessment import programme
from tests.test_streaming import write_to_inbox


@pytest.fixture(autouse=True, params=[0, DEFAULT_BROADCAST_LIMIT])
def broadcast_limit(request, spark):
    with settings(
        spark, {BROADCAST_LIMIT_CONF: request.param, "spark.rollbook.rowsPerTask": 2}
    ):
        yield


def test_answer_updates_sheet_but_not_counts_when_band_is_unchanged(
    spark, made_up, tmp_path
):
    for qid in (10, 11):
        data_dir = made_up(**programme((1, qid, "0.15")))
        write_to_inbox(
            tmp_path / "inbox", pq.read_table(f"{data_dir}/evaluations.parquet")
        )
    job = BandCounts(
        Tables(spark, data_dir), str(tmp_path / "inbox"), str(tmp_path / "out"), 1, 2
    )
    assert collect_sorted_rows(job.catch_up()) == [(1, 1, "4", 1)]
    assert collect_sorted_rows(job.sheets.read()) == [(1, 1, None, 30, 30)]
    assert collect_sorted_rows(job.table.versions(before=2), "batch") == [(0,)]


def test_incoming_rows_merge_with_latest_state_in_one_shuffle(spark, tmp_path, capsys):
    def make_df(values):
        return spark.sql(f"VALUES {values} AS given (key, n)")

    table = KeyedTable(
        spark, str(tmp_path), "key string, n bigint", ["key"], exists_if="n > 0"
    )
    table.upsert(make_df("('a', 1L), (NULL, 2L), ('gone', 3L), ('idle', 4L)"), 0)
    table.upsert(make_df("('a', 5L), ('gone', -1L)"), 1)
    merged_df = table.merged(
        make_df("('a', 10L), ('a', 10L), (NULL, 10L), ('gone', 10L), ('new', 10L)"),
        2,
        n="sum(n)",
    )
    merged_df.explain("formatted")
    assert capsys.readouterr().out.count(") Exchange") == 1
    expected = [("a", 25, 5), ("gone", 10, None), ("new", 10, None), (None, 12, 2)]
    assert collect_sorted_rows(merged_df, "key", "n", "earlier.n") == expected
