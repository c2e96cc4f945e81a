"""Cascading deletes that write new snapshots and leave the source tables unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rollbook.operators.frames import union_all
from rollbook.operators.integrity import cascade, losses
from rollbook.schema import TableSpec
from rollbook.sources.store import write_table
from rollbook.workspace import run_concurrently


def purge(
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    delete_where: Mapping[str, str],
    out_dir: str,
) -> DataFrame:
    """Write each table to `snapshot/<table>.parquet`, excluding rows matching `delete_where` and their dependants.

    Returns the deletion counts per key.
    """
    flagged_tables = cascade(tables, specs, delete_where)

    def write_snapshot(spec: TableSpec) -> DataFrame:
        write_table(
            flagged_tables[spec.name].where("NOT _deleted").drop("_deleted"),
            out_dir,
            f"snapshot/{spec.name}.parquet",
        )
        return losses(flagged_tables[spec.name], spec)

    spark = tables[specs[0].name].sparkSession
    return union_all(
        run_concurrently(spark, *(partial(write_snapshot, spec) for spec in specs))
    )
