"""Helpers for common DataFrame operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr


def summarise(df: DataFrame, keys: Sequence[str], **aggregations: str) -> DataFrame:
    """Group by `keys` and compute named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in aggregations.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name to avoid ambiguous columns in a self-join."""
    return df.toDF(*(prefix + name for name in df.columns))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys` across all shuffle partitions, for work that is expensive relative to its input size.

    The explicit partition count prevents adaptive query execution from coalescing the small partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
