"""Base classes for streaming jobs: the file source, checkpointing and a sink versioned by batch id."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.schema import TableSpec
from rollbook.session import settings
from rollbook.sources.batches import KeyedTable
from rollbook.sources.tables import Tables
from rollbook.workspace import scratch_scope


@dataclass
class StreamJob(ABC):
    """Stream files of one `source` table as they arrive in `inbox`. The other `tables` are fixed at startup.

    Offsets and state are checkpointed in `<out_dir>/<name>_progress`, so a new job on the same folders
    resumes where the last one stopped. Output is written by micro-batch id, so a replayed batch
    overwrites its own output. There is no watermark: late rows are never dropped.

    The checkpoint and the output must stay in sync; keep or delete them together.
    `state_partitions` is fixed on the first run and defaults to the session's shuffle partition count.
    """

    tables: Tables
    inbox: str
    out_dir: str
    files_per_batch: int = 1000
    state_partitions: int | None = None

    name: ClassVar[str]
    source: ClassVar[TableSpec]

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of new or updated rows. Scratch tables created here last as long as the stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent. Scratch tables created here are deleted after the batch."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '1 minute'). If unset, process available files and stop."""
        spark = self.tables.spark
        reader = spark.readStream.schema(self.source.ddl).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        writer = (
            self.transform(reader.parquet(self.inbox))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.out_dir}/{self.name}_progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._store_and_release)
        )
        # A query copies the session config when it starts.
        with settings(
            spark,
            (
                {"spark.sql.shuffle.partitions": self.state_partitions}
                if self.state_partitions
                else {}
            ),
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available files and return the current output."""
        self.start().awaitTermination()
        return self.current()

    def _store_and_release(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.tables.spark):
            self.store(batch_df, batch_id)


class UpsertJob(StreamJob):
    """A streaming job that upserts into one keyed table at `<out_dir>/<name>`."""

    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]
    exists_if: ClassVar[str] = "true"

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.tables.spark,
            f"{self.out_dir}/{self.name}",
            self.schema,
            self.keys,
            self.exists_if,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def current(self) -> DataFrame:
        return self.table.read()
