"""Test which columns the raw data export shuffles."""

import re

import pytest

from rollbook.definitions import load_definition
from rollbook.operators.skew import BROADCAST_LIMIT_CONF, DEFAULT_BROADCAST_LIMIT
from rollbook.plans.publishing import downloads, jobs
from rollbook.session import settings
from rollbook.sources.tables import Tables
from tests.support import assert_matches_sql


@pytest.mark.parametrize("broadcast_limit", [0, DEFAULT_BROADCAST_LIMIT])
def test_student_attributes_are_not_shuffled_with_each_answer(
    spark, small_data, capsys, broadcast_limit
):
    with settings(
        spark,
        {
            BROADCAST_LIMIT_CONF: broadcast_limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        downloads.build_export_rows(Tables(spark, small_data)).explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput(.*)", capsys.readouterr().out)
        assert any("in_district#" in columns for columns in exchange_inputs)
        assert not any(
            "qid#" in columns and "cohort#" in columns for columns in exchange_inputs
        )
        assert_matches_sql(
            jobs.rawdata_export(spark, small_data),
            load_definition("rawdata_export"),
            small_data,
        )
