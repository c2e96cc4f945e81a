"""Parquet tables written incrementally in numbered batches.

A batch is a folder `<label>=<batch_id>`, and it is committed once Spark writes its `_SUCCESS` marker.
Rewriting a batch id overwrites that batch, so replays are idempotent, and readers never see a
partially written batch. Cleanup of superseded batches is left to the storage retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rollbook.operators.frames import summarise, union_all
from rollbook.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    repartition_by_row_count,
)
from rollbook.workspace import materialize


def list_committed_batches(
    spark: SparkSession, folder: str, label: str = "batch"
) -> list[int]:
    """Return the ids of the committed batches in a folder, in ascending order."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(
        f"{escaped_folder}/{label}=*/_SUCCESS"
    )
    markers = (
        pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
        or ()
    )
    return sorted(
        int(marker.getPath().getParent().getName().partition("=")[2])
        for marker in markers
    )


def write_batch(
    df: DataFrame, folder: str, batch_id: int, label: str = "batch"
) -> None:
    """Write or overwrite one batch, adding its id as a `batch` column."""
    writer = df.withColumn("batch", expr(f"{batch_id}L")).write.mode("overwrite")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        f"{folder}/{label}={batch_id}"
    )


def read_batches(
    spark: SparkSession,
    folder: str,
    schema: str,
    batch_ids: Sequence[int],
    label: str = "batch",
) -> DataFrame:
    """Read the given batches, including their `batch` column."""
    schema = f"{schema}, batch bigint"
    if not batch_ids:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(
        *(f"{folder}/{label}={n}" for n in batch_ids)
    )


def filter_new_rows(incoming: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the rows of a materialized DataFrame whose key is not in `history`. Small inputs avoid shuffling `history`."""
    existing_keys = history.select(key).join(
        broadcast_if_small(incoming.select(key)), key, "left_semi"
    )
    return incoming.join(existing_keys, key, "left_anti")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a snapshot plus subsequent change batches.

    An upsert writes only the changed rows. Every `compact_every`-th upsert compacts the table into
    a new snapshot instead, which bounds the number of versions read per key. `exists_if` is a
    SQL predicate; a changed row that fails it acts as a tombstone and deletes its key.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    exists_if: str = "true"
    compact_every: int = 20

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table's state prior to batch `before`."""
        return self._latest(self._versions(*self._live_batches(before)))

    def lookup(self, lookup_keys: DataFrame, before: int) -> DataFrame:
        """Return the rows for the materialized `lookup_keys` prior to batch `before`. Only matching rows are shuffled."""
        return self._latest(self._with_keys_of(lookup_keys, self.versions(before)))

    def merged(self, incoming: DataFrame, before: int, **measures: str) -> DataFrame:
        """Aggregate the materialized `incoming` rows by key, together with each key's row prior to batch `before`.

        The previous values are returned in the `earlier` struct, which is null for a new key. The lookup and
        aggregation share one shuffle. If `incoming` is small, only the versions of its keys are shuffled.
        """
        versions = self.versions(before)
        if fits_broadcast(incoming):
            combined = union_all(
                [self._with_keys_of(incoming, versions), incoming]
            ).repartition(*self.keys)
        else:
            combined = repartition_by_row_count(
                union_all([versions, incoming]), *self.keys
            )
        with_latest_batch = combined.selectExpr(
            "*", f"max(batch) OVER (PARTITION BY {', '.join(self.keys)}) AS _newest"
        )
        totals = summarise(
            with_latest_batch.where(
                f"batch IS NULL OR (batch = _newest AND ({self.exists_if}))"
            ),
            self.keys,
            **measures,
            earlier=f"first(struct({', '.join(measures)})) FILTER (WHERE batch IS NOT NULL)",
            _arrived="bool_or(batch IS NULL)",
        )
        return totals.where("_arrived").drop("_arrived")

    def versions(self, before: int) -> DataFrame:
        """Return all row versions prior to batch `before`, starting from the latest snapshot that precedes it."""
        return self._versions(*self._live_batches(before))

    def next_batch(self) -> int:
        """Return the id following the last committed batch, or 0 if there is none."""
        batch_ids = (
            n
            for label in ("snapshot", "changes")
            for n in list_committed_batches(self.spark, self.folder, label)
        )
        return max(batch_ids, default=-1) + 1

    def upsert(self, changes: DataFrame, batch: int) -> None:
        """Write one new row version per changed key, compacting into a snapshot when one is due."""
        snapshot_ids, change_ids = self._live_batches(batch)
        if len(change_ids) + 1 < self.compact_every:
            write_batch(changes, self.folder, batch, "changes")
        else:
            versions = self._versions(snapshot_ids, change_ids).unionByName(
                changes.withColumn("batch", lit(batch))
            )
            write_batch(self._latest(versions), self.folder, batch, "snapshot")

    def add(self, increments: DataFrame, batch: int) -> None:
        """Sum `increments` by key, add the sums to the values stored before this batch, and upsert the totals."""
        sums = {
            name: f"sum({name})" for name in increments.columns if name not in self.keys
        }
        changes = materialize(summarise(increments, self.keys, **sums))
        self.upsert(self.merged(changes, batch, **sums).drop("earlier"), batch)

    def _with_keys_of(self, lookup_keys: DataFrame, versions: DataFrame) -> DataFrame:
        key_sql = f"struct({', '.join(self.keys)}) AS _key"
        join_keys = broadcast_if_small(lookup_keys.selectExpr(key_sql))
        return (
            versions.selectExpr("*", key_sql)
            .join(join_keys, "_key", "left_semi")
            .drop("_key")
        )

    def _live_batches(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the ids of the latest snapshot and subsequent changes, scanning backwards to avoid listing older batches."""
        change_ids = []
        for batch_id in reversed(
            range(self.next_batch() if before is None else before)
        ):
            if self._is_finished("snapshot", batch_id):
                return [batch_id], change_ids
            if self._is_finished("changes", batch_id):
                change_ids.append(batch_id)
        return [], change_ids

    def _is_finished(self, label: str, batch_id: int) -> bool:
        marker = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.folder}/{label}={batch_id}/_SUCCESS"
        )
        return marker.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(
            marker
        )

    def _versions(self, snapshot_ids: list[int], change_ids: list[int]) -> DataFrame:
        snapshot = read_batches(
            self.spark, self.folder, self.schema, snapshot_ids, "snapshot"
        )
        return snapshot.unionByName(
            read_batches(self.spark, self.folder, self.schema, change_ids, "changes")
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY batch DESC) AS _age"
        return (
            versions.selectExpr("*", row_number_sql)
            .where(f"_age = 1 AND ({self.exists_if})")
            .drop("_age", "batch")
        )
