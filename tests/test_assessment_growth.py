"""Test that the number of evaluation rows per task stays bounded as the table grows."""

import math

from rollbook.definitions import load_definition
from rollbook.operators.skew import BROADCAST_LIMIT_CONF
from rollbook.plans.assessment.results import compute_results
from rollbook.plans.publishing.jobs import assessment_report
from rollbook.session import settings
from rollbook.sources.tables import Tables
from tests.support import assert_matches_sql


def test_partition_count_scales_with_evaluation_count(spark, small_data):
    tables = Tables(spark, small_data)
    with settings(spark, {"spark.rollbook.rowsPerTask": 300}):
        assert compute_results(tables).rdd.getNumPartitions() == math.ceil(
            tables.evaluations.count() / 300
        )


def test_reports_match_sql_with_small_partitions_and_no_broadcast_joins(
    spark, small_data
):
    no_broadcast_conf = {
        BROADCAST_LIMIT_CONF: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, {"spark.rollbook.rowsPerTask": 2000, **no_broadcast_conf}):
        assert_matches_sql(
            assessment_report(spark, small_data),
            load_definition("assessment_report"),
            small_data,
        )
