"""Streaming rollup of enrolment counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.plans.directory.hierarchy import (
    SCOPE_KEY,
    explode_scopes,
    build_school_paths,
    roll_up,
    join_school_paths,
)
from rollbook.plans.enrolment.summaries import (
    HEADCOUNT_AGGREGATES,
    count_by_gender,
    get_enrolment_counts,
)
from rollbook.schema import ENROLMENTS
from rollbook.streaming.base import UpsertJob
from rollbook.workspace import materialize


class EnrolmentRollup(UpsertJob):
    """Maintain counts of schools, boys and girls per scope and year.

    The stored totals are the only state. Each micro-batch is aggregated with the batch job's logic and added to them.
    """

    name = "enrolment_rollup"
    source = ENROLMENTS
    schema = "ayid int, level string, scope_id bigint, schools bigint, boys bigint, girls bigint, students bigint"
    keys = ("ayid", *SCOPE_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        self._paths = materialize(
            build_school_paths(self.tables).select(
                "sid", "l1_id", "l2_id", "l3_id", "btype"
            )
        )
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = count_by_gender(
            get_enrolment_counts(self.tables.replacing(enrolments=batch_df))
        )
        school_counts = materialize(
            explode_scopes(join_school_paths(batch_counts, self._paths), [4]).select(
                *self.keys, "boys", "girls"
            )
        )
        existing_schools = self.table.lookup(school_counts, batch_id).selectExpr(
            *self.keys, "true AS counted"
        )
        school_deltas = (
            school_counts.join(existing_schools, list(self.keys), "left")
            .withColumnRenamed("scope_id", "sid")
            .drop("level")
        )
        aggregates = HEADCOUNT_AGGREGATES | {"schools": "count_if(counted IS NULL)"}
        self.table.add(
            roll_up(school_deltas, self._paths, ["ayid"], **aggregates), batch_id
        )
