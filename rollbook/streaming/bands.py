"""Streaming aggregation of marks and grades into band counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    repartition_by_row_count,
)
from rollbook.plans.assessment.results import (
    BAND,
    ENROLMENT_KEY,
    answers,
    class_enrolments,
    with_programme,
)
from rollbook.schema import EVALUATIONS
from rollbook.sources.batches import KeyedTable
from rollbook.streaming.base import UpsertJob
from rollbook.workspace import materialize, run_concurrently

_STATE_KEYS = ["stuid", "assid"]
_STATE_AGGREGATES = {
    "grade": "min(grade)",
    "marks": "sum(marks)",
    "attainable": "sum(attainable)",
}


class BandCounts(UpsertJob):
    """Maintain student counts per school, assessment and band as marks arrive.

    The state is one fixed-size row per student and assessment: the best grade, total marks and
    attainable marks. Each batch looks up the affected rows and adjusts the counts for any band changes.
    """

    name = "band_counts"
    source = EVALUATIONS
    schema = "sid bigint, assid bigint, band string, students bigint"
    keys = ("sid", "assid", "band")
    exists_if = "students > 0"

    @property
    def sheets(self) -> KeyedTable:
        schema = (
            "stuid bigint, assid bigint, grade string, marks bigint, attainable bigint"
        )
        return KeyedTable(
            self.tables.spark, f"{self.out_dir}/{self.name}_sheets", schema, _STATE_KEYS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_enrolments = class_enrolments(self.tables).join(
            self.tables.students, "stuid", "left_semi"
        )
        self._seats = materialize(valid_enrolments.select(*ENROLMENT_KEY, "sid"))
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_answers = answers(self.tables.replacing(evaluations=batch_df)).where(
            "grade IS NOT NULL OR mark IS NOT NULL"
        )
        new_scores = materialize(
            scored_answers.selectExpr(
                *_STATE_KEYS, "grade", "bigint(mark * 100) AS marks", "attainable"
            )
        )
        state_changes = materialize(
            self.sheets.merged(new_scores, batch_id, **_STATE_AGGREGATES)
        )
        new_state = state_changes.drop("earlier")
        deltas = self._moves(state_changes)
        run_concurrently(
            self.tables.spark,
            lambda: self.sheets.upsert(new_state, batch_id),
            lambda: self.table.add(deltas, batch_id),
        )

    def _moves(self, state_changes: DataFrame) -> DataFrame:
        """Return count deltas for each enrolment of a student whose band changed: -1 for the old band, +1 for the new."""
        key_columns = (*ENROLMENT_KEY, "assid")
        band_changes = (
            with_programme(state_changes, self.tables)
            .selectExpr(*key_columns, f"{BAND} AS new_band", "kind", "earlier")
            .select(*key_columns, "new_band", "kind", "earlier.*")
            .selectExpr(*key_columns, "new_band", f"{BAND} AS old_band")
            .where("old_band IS DISTINCT FROM new_band")
        )
        enrolments = (
            self._seats
            if fits_broadcast(band_changes)
            else repartition_by_row_count(self._seats, *ENROLMENT_KEY)
        )
        deltas_sql = "stack(2, old_band, -1L, new_band, 1L) AS (band, students)"
        deltas = enrolments.join(
            broadcast_if_small(band_changes), ENROLMENT_KEY
        ).selectExpr("sid", "assid", deltas_sql)
        return deltas.where("band IS NOT NULL")
