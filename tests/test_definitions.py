"""Test that every job with a SQL definition returns the same result as that definition."""

import inspect

import pytest

from rollbook.definitions import list_definitions, load_definition
from rollbook.registry import discover_batch_jobs
from tests.odd_rows import make_edge_case_tables
from tests.support import assert_matches_sql, run_checks_concurrently, write_tables

JOBS = discover_batch_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & set(list_definitions()))
JOBS_USING_SUMMARIES = [
    name
    for name in JOBS_WITH_SQL
    if "summary_dir" in inspect.signature(JOBS[name]).parameters
]
EDGE_CASE_TABLES = make_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def folders(medium_data, tmp_path_factory):
    return {
        "sample": medium_data,
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def from_sources(request, spark, folders):
    def check_job(name, folder):
        assert_matches_sql(
            JOBS[name](spark, folders[folder]), load_definition(name), folders[folder]
        )

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample", "odd", "empty"])
def test_job_matches_sql_definition(request, from_sources, name, folder):
    from_sources[request.node.name].result()


@pytest.fixture(scope="module")
def from_summaries(request, spark, folders, tmp_path_factory):
    """Check jobs on the edge-case tables, with the three stored summaries replacing enrolments and evaluations."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("summarised"),
        **EDGE_CASE_TABLES | {"enrolments": [], "evaluations": []}
    )
    for summary in ("enrolment_summary", "participation_summary", "band_summary"):
        JOBS[summary](spark, folders["odd"], data_dir)

    def check_job(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir, summary_dir=data_dir),
            load_definition(name),
            folders["odd"],
        )

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", JOBS_USING_SUMMARIES)
def test_job_matches_sql_definition_using_stored_summaries(
    request, from_summaries, name
):
    from_summaries[request.node.name].result()


def test_only_jobs_not_expressible_in_sql_lack_a_definition():
    assert JOBS.keys() - set(JOBS_WITH_SQL) == {
        "approx_children_reached",
        "approx_score_quantiles",
        "camera_tag_dump",
        "constituency_report_match",
        "leaver_risk",
        "photo_location_check",
        "photo_metadata",
        "photo_tag_dump",
        "school_peer_groups",
        "site_publish",
    }
