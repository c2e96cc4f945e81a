"""Write Parquet tables, JSON documents and CSV files, each to its own subfolder of the output folder."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rollbook.operators.frames import summarise
from rollbook.workspace import materialize

_ITEMS_PER_CHUNK = 10_000


def write_table(
    df: DataFrame, out_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table with `df` and read it back."""
    if partition_by:
        # Rebalancing merges small partitions into few files and splits large ones across tasks.
        df = df.hint("rebalance", partition_by)
    return _replace(df, f"{out_dir}/{name}", "parquet", partition_by)


def write_documents(
    df: DataFrame,
    out_dir: str,
    name: str,
    partition_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Overwrite a JSON Lines dataset with one document per row of `df` and read it back."""
    return _replace(df, f"{out_dir}/{name}", "json", partition_by, **options)


def repartition_by_folder(df: DataFrame, **partition_exprs: str) -> DataFrame:
    """Rebalance rows by output partition, given as SQL expressions. Large partitions are split across tasks."""
    return (
        _with_partition_columns(df, partition_exprs)
        .hint("rebalance", *partition_exprs)
        .drop(*partition_exprs)
    )


def _with_partition_columns(
    df: DataFrame, partition_exprs: dict[str, str]
) -> DataFrame:
    return df.withColumns(
        {column: expr(sql) for column, sql in partition_exprs.items()}
    )


def write_csv(
    df: DataFrame,
    out_dir: str,
    name: str,
    gathered: bool = False,
    **partition_exprs: str,
) -> DataFrame:
    """Overwrite a CSV dataset with headers, partitioned by the given SQL expressions, and read it back.

    Strings are preserved exactly. Nulls are written as empty fields, and empty strings as a pair of quotes.
    Set `gathered` to skip the shuffle if `repartition_by_folder` has already been applied.
    """
    path = f"{out_dir}/{name}"
    csv_options = {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    partitioned_df = _with_partition_columns(
        df if gathered else repartition_by_folder(df, **partition_exprs),
        partition_exprs,
    )
    partitioned_df.write.save(
        path,
        "csv",
        "overwrite",
        list(partition_exprs),
        partitionOverwriteMode="static",
        **csv_options,
    )
    # Spark's reader distinguishes nulls from empty strings only if `nullValue` is non-empty.
    reader = df.sparkSession.read.options(
        multiLine=True, nullValue=uuid.uuid4().hex, **csv_options
    )
    return reader.csv(path, df.schema).select(*df.columns)


def replace_partition(
    df: DataFrame,
    out_dir: str,
    name: str,
    column: str,
    value: int,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Overwrite one partition, leaving the other partitions' files untouched, and return the full dataset.

    The new rows are materialized before the old ones are deleted, so a failure computing them loses no data.
    """
    path = f"{out_dir}/{name}"
    partition_df = materialize(df.where(col(column) == value))
    if partition_df.isEmpty():
        # Dynamic overwrite only replaces partitions that receive rows, so it would leave the old rows in place.
        partition_df.drop(column).write.save(
            f"{path}/{column}={int(value)}", file_format, "overwrite", **options
        )
    else:
        partition_df.write.save(
            path,
            file_format,
            "overwrite",
            column,
            partitionOverwriteMode="dynamic",
            **options,
        )
    return _read_with_same_schema(df, path, file_format)


def _replace(
    df: DataFrame, path: str, file_format: str, partition_by: str | None, **options: str
) -> DataFrame:
    df.write.save(
        path,
        file_format,
        "overwrite",
        partition_by,
        partitionOverwriteMode="static",
        **options,
    )
    return _read_with_same_schema(df, path, file_format)


def _read_with_same_schema(df: DataFrame, path: str, file_format: str) -> DataFrame:
    return df.sparkSession.read.load(path, file_format, df.schema).selectExpr(
        *df.columns
    )


def collect_ordered_lists(
    rows: DataFrame, group_keys: Sequence[str], **item_exprs: str
) -> DataFrame:
    """Return one row per group, collecting each SQL expression's non-null values into an array ordered by `pos`.

    Long arrays are collected and sorted in chunks across tasks. The final aggregation only concatenates the chunks.
    """
    chunks = summarise(
        rows.selectExpr("*", f"pos div {_ITEMS_PER_CHUNK} AS _chunk"),
        [*group_keys, "_chunk"],
        **{
            name: f"sort_array(collect_list(struct(pos, {sql} AS item)) FILTER (WHERE {sql} IS NOT NULL)).item"
            for name, sql in item_exprs.items()
        },
    )
    concat_exprs = {
        name: f"flatten(sort_array(collect_list(struct(_chunk, {name}))).{name})"
        for name in item_exprs
    }
    return summarise(chunks, group_keys, **concat_exprs)


def write_listings(
    items: DataFrame, out_dir: str, name: str, group_keys: Sequence[str]
) -> DataFrame:
    """Write each group's items as one JSON listing ordered by `pos`, and read the items back."""
    item_columns = [
        column for column in items.columns if column not in (*group_keys, "pos")
    ]
    listings = collect_ordered_lists(
        items, group_keys, items=f"struct(pos, {', '.join(item_columns)})"
    )
    return (
        write_documents(listings, out_dir, name)
        .selectExpr(*group_keys, "inline(items)")
        .selectExpr(*items.columns)
    )
