"""Upsert incoming school rows into the stored directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import summarise
from rollbook.schema import DUMPED_SCHOOL, SCHOOL_ATTRIBUTES, SCHOOLS
from rollbook.sources.batches import list_committed_batches, read_batches, write_batch
from rollbook.sources.dumps import LINE_KEYS, parse_statements, typed_row_sql
from rollbook.sources.store import write_table
from rollbook.workspace import materialize, run_concurrently

DELIVERED_COLUMNS = ("bid", *(field.name for field in SCHOOL_ATTRIBUTES))

_REQUIRED_COLUMNS = [field.name for field in SCHOOLS.fields if field.required]


def parse_delivered_schools(lines: DataFrame) -> DataFrame:
    """Parse every school statement in the dumps, applying types and defaults without validation."""
    statements = parse_statements(lines).where(f"table_name = '{DUMPED_SCHOOL.name}'")
    typed = statements.selectExpr(
        *LINE_KEYS, "text", f"{typed_row_sql(DUMPED_SCHOOL)} AS school"
    ).select("*", "school.*")
    return typed.selectExpr(*LINE_KEYS, "id AS sid", "aid", *DELIVERED_COLUMNS, "text")


def merged(schools: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each school's latest change to `schools` and record the outcome in `action`.

    A change overwrites all `DELIVERED_COLUMNS`, even with nulls. Address, coordinates and constituencies are preserved.
    """
    change_columns = ", ".join(DELIVERED_COLUMNS)
    latest_changes = summarise(
        changes,
        ["sid"],
        change=f"max_by(struct({change_columns}), struct(file_path, line_no))",
    )
    action_expr = f"""CASE WHEN change IS NULL THEN 'kept'
                      WHEN known IS NULL THEN 'inserted'
                      WHEN change <=> struct({change_columns}) THEN 'unchanged'
                      ELSE 'updated' END AS action"""
    column_exprs = [
        (
            f"if(change IS NULL, {name}, change.{name}) AS {name}"
            if name in DELIVERED_COLUMNS
            else name
        )
        for name in SCHOOLS.columns
    ]
    existing_schools = schools.selectExpr(*SCHOOLS.columns, "true AS known")
    return existing_schools.join(latest_changes, "sid", "full").selectExpr(
        *column_exprs, action_expr
    )


def read_stored_schools(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest committed version of the stored directory, with each row's merge `action`."""
    versions_dir = f"{out_dir}/school_versions"
    latest_version = list_committed_batches(spark, versions_dir, "version")[-1:]
    return read_batches(
        spark, versions_dir, f"{SCHOOLS.ddl}, action string", latest_version, "version"
    ).drop("batch")


def upsert(initial_schools: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Merge `changes` into the stored directory, seeded from `initial_schools` on the first run, and return it.

    The result is written as a new version. The previous version remains current until the write succeeds.
    """
    spark = initial_schools.sparkSession
    versions_dir = f"{out_dir}/school_versions"
    versions = list_committed_batches(spark, versions_dir, "version")
    if not versions:
        write_batch(initial_schools, versions_dir, 0, "version")
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in _REQUIRED_COLUMNS
    )
    changes = materialize(
        changes.selectExpr("*", f"concat_ws(', ', {null_checks}) AS missing")
    )
    invalid_changes = changes.where("missing != ''").selectExpr(
        *LINE_KEYS, "text", "concat('missing ', missing) AS reason"
    )
    result = merged(read_stored_schools(spark, out_dir), changes.where("missing = ''"))
    run_concurrently(
        spark,
        lambda: write_table(invalid_changes, out_dir, "school_change_quarantine"),
        lambda: write_batch(
            result, versions_dir, max(versions, default=0) + 1, "version"
        ),
    )
    return read_stored_schools(spark, out_dir)
