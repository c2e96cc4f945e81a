"""Test that the number of enrolment rows per task stays bounded as the table grows."""

import math
import re

import pytest

from rollbook.definitions import load_definition
from rollbook.operators.skew import BROADCAST_LIMIT_CONF, DEFAULT_BROADCAST_LIMIT
from rollbook.plans.enrolment import movement
from rollbook.session import settings
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize
from tests.support import assert_matches_sql


@pytest.mark.parametrize("broadcast_limit", [0, DEFAULT_BROADCAST_LIMIT])
def test_partition_count_scales_with_enrolment_count(
    spark, small_data, monkeypatch, capsys, broadcast_limit
):
    monkeypatch.setattr(
        movement, "materialize", lambda df: df.explain() or materialize(df)
    )
    tables = Tables(spark, small_data)
    with settings(
        spark,
        {"spark.rollbook.rowsPerTask": 800, BROADCAST_LIMIT_CONF: broadcast_limit},
    ):
        assert_matches_sql(
            movement.compute_student_flows(tables),
            load_definition("enrolment_flow"),
            small_data,
        )
    partition_counts = re.findall(
        r"hashpartitioning\(stuid[^)]*, (\d+)\)", capsys.readouterr().out
    )
    assert set(map(int, partition_counts)) == {
        math.ceil(tables.enrolments.count() / 100)
    }
