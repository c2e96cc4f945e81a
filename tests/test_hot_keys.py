"""Test jobs on skewed data, where a single key accounts for a third of a table's rows.

The thresholds are set low enough to exercise every hot-key plan.
"""

import pytest

from rollbook.definitions import load_definition
from rollbook.operators.proximity import CELL_LIMIT_CONF
from rollbook.operators.skew import BROADCAST_LIMIT_CONF, GROUP_LIMIT_CONF
from rollbook.registry import discover_batch_jobs
from rollbook.schema import SOURCE_TABLES
from rollbook.session import settings
from tests.support import assert_matches_sql, run_checks_concurrently, run_sql

SKEW_EXPRS = {
    "schools": """if(sid % 3 = 0, (SELECT max(bid) FROM schools WHERE sid = 1), bid) AS bid,
                  if(sid % 3 = 0, 'Oru', area) AS area,
                  if(sid % 3 = 0, '0', dise_code) AS dise_code,
                  if(sid % 3 = 0, format('POINT(70.1{:02d} 28.1{:02d})', sid % 41, sid % 29), coord) AS coord""",
    "students": "if(stuid % 3 = 0, 1, cid) AS cid",
    "enrolments": "if(stuid % 3 = 0, 1, stuid) AS stuid, if(stuid % 3 = 1, 1, clid) AS clid",
    "stories": """if(story_id % 3 < 2, 1, sid) AS sid,
                  if(story_id % 3 = 0, 'a@example.org', email) AS email,
                  if(story_id % 3 = 0, '1/2/23', dateofvisit) AS dateofvisit""",
}
LOW_LIMIT_CONF = {
    BROADCAST_LIMIT_CONF: 0,
    GROUP_LIMIT_CONF: 8,
    CELL_LIMIT_CONF: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory, medium_data):
    data_dir = tmp_path_factory.mktemp("crowded")
    for name in SOURCE_TABLES:
        columns = f"* REPLACE ({SKEW_EXPRS[name]})" if name in SKEW_EXPRS else "*"
        run_sql(
            f"COPY (SELECT {columns} FROM {name}) TO '{data_dir}/{name}.parquet'",
            medium_data,
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, crowded_data):
    def check_job(name):
        assert_matches_sql(
            discover_batch_jobs()[name](spark, crowded_data),
            load_definition(name),
            crowded_data,
        )

    with settings(spark, LOW_LIMIT_CONF):
        return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize(
    "name",
    [
        "band_progress",
        "directory_load",
        "double_enrolments",
        "drilldown_listing",
        "duplicate_schools",
        "duplicate_stories",
        "enrolment_flow",
        "map_coverage",
        "nearest_open_school",
        "photo_moderation",
        "report_catalog",
        "school_catchment",
        "school_neighbourhoods",
        "school_page",
        "school_ranking",
        "schools_within_radius",
        "stray_school_points",
        "verified_album",
        "village_schools",
        "visit_digest",
        "visit_priorities",
    ],
)
def test_job_matches_sql_definition(request, outcomes, name):
    outcomes[request.node.name].result()
