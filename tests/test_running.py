"""Tests for the CLI, the shared checkpoint directory and the source tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from rollbook.cli import main
from rollbook.registry import discover_batch_jobs, discover_stream_jobs
from rollbook.sources.tables import Tables
from rollbook.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    get_shared_folder,
    run_concurrently,
)
from tests.support import collect_sorted_rows, run_sql


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert discover_batch_jobs().keys() <= set(capsys.readouterr().out.split())


def test_job_guide_lists_every_job():
    guide = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert [
        name for name in discover_batch_jobs() if f"| `{name}` |" not in guide
    ] == []


def test_run_command_applies_options_and_saves_result(spark, small_data, tmp_path):
    options = [
        "--out-dir",
        str(tmp_path / "store"),
        "--year",
        "103",
        "--where",
        "sex = 'male'",
    ]
    main(
        [
            "run",
            "enrolment_summary",
            small_data,
            *options,
            "--save",
            str(tmp_path / "result"),
        ],
        spark,
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "result")), "ayid", "sex")
    ) == {(103, "male")}
    assert (tmp_path / "store/enrolment_summary/ayid=103").is_dir()


def test_stream_command_processes_all_available_input(
    spark, small_data, tmp_path, out_dir
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{small_data}/stories.parquet", input_dir)
    main(
        [
            "stream",
            "story_counts",
            small_data,
            "--inbox",
            str(input_dir),
            "--out-dir",
            out_dir,
        ],
        spark,
    )
    counts_df = discover_stream_jobs()["story_counts"](
        Tables(spark), str(input_dir), out_dir
    ).current()
    expected = run_sql(
        "SELECT count(DISTINCT story_id) FROM stories", small_data
    ).fetchall()
    assert collect_sorted_rows(counts_df.selectExpr("sum(stories)")) == expected


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_cluster_session_never_falls_back_to_local_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_unknown_or_missing_table_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="pupils"):
        Tables(spark, pupils=spark.range(1))
    with pytest.raises(ValueError, match="schools"):
        Tables(spark)["schools"]
