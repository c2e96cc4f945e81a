"""Skew-aware joins and group aggregates.

Adaptive query execution splits a skewed join partition only when both sides come directly from a
shuffle, and it detects skew by bytes rather than by fan-out. These operators cover the other cases.
They count rows per key first, so evenly distributed data uses the regular plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from rollbook.operators.frames import (
    get_shuffle_partitions,
    repartition_by_keys,
    summarise,
)
from rollbook.workspace import materialize

GROUP_LIMIT_CONF = "spark.rollbook.maxGroupRows"
DEFAULT_GROUP_LIMIT = 50_000
BROADCAST_LIMIT_CONF = "spark.rollbook.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 8 * 2**20
ROWS_PER_TASK_CONF = "spark.rollbook.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000

# Approximate on-disk row size, and the fan-out factor that lowers the row limit for many-to-many joins.
_STORED_ROW_BYTES = 32
_FAN_OUT = 50


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(GROUP_LIMIT_CONF, str(DEFAULT_GROUP_LIMIT)))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame's source files. Spark reports a very large value for sources of unknown size."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table's source files are small; larger tables use a shuffle join.

    The table must have no more rows than its source files. Spark's automatic broadcast is not enough:
    it greatly overestimates the size of joins between small tables, and clusters often disable it. A
    shuffle join on a low-cardinality key, such as the question id, then skews all fact rows into a few tasks.
    """
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup table's source files are within the broadcast size limit."""
    max_bytes = int(
        lookup.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT))
    )
    return estimate_input_bytes(lookup) <= max_bytes


def _may_exceed_task_limit(df: DataFrame, max_rows: int | None = None) -> bool:
    return (
        estimate_input_bytes(df)
        > (max_rows or get_group_limit(df.sparkSession)) * _STORED_ROW_BYTES
    )


def repartition_by_row_count(
    df: DataFrame, *keys: str, sized_by: DataFrame | None = None, weight: int = 1
) -> DataFrame:
    """Hash-partition by `keys`, scaling the partition count with the row count to keep memory per task constant.

    Pass `sized_by` to count that DataFrame instead when `df` is expensive to compute. `weight` is each
    row's downstream memory cost relative to an ordinary row. The count is skipped for small inputs.
    """
    spark = df.sparkSession
    sizing_df = df if sized_by is None else sized_by
    rows_per_task = max(
        1, int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK))) // weight
    )
    if estimate_input_bytes(sizing_df) <= rows_per_task:
        return df.repartition(*keys)
    return df.repartition(
        max(
            math.ceil(sizing_df.count() / rows_per_task), get_shuffle_partitions(spark)
        ),
        *keys,
    )


def materialize_for_skew_check(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame large enough to need a skew check, so that its sources are read only once."""
    return materialize(df) if _may_exceed_task_limit(df) else df


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int, buckets_col: str = "_parts"
) -> DataFrame:
    """Return keys with more than `max_rows` rows and their salt bucket counts, capped at four per shuffle partition."""
    max_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    return summarise(
        df, keys, **{buckets_col: f"least(ceil(count(*) / {max_rows}), {max_buckets})"}
    ).where(f"{buckets_col} > 1")


def has_hot_key(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> bool:
    """Return whether any key exceeds the per-task row limit. Small inputs return False without being counted."""
    max_rows = max_rows or get_group_limit(df.sparkSession)
    return (
        _may_exceed_task_limit(df, max_rows)
        and not _find_hot_keys(df, keys, max_rows).isEmpty()
    )


def _hash_salt(buckets_col: str, spread_by: Sequence[str]) -> Column:
    return expr(f"pmod(xxhash64({', '.join(spread_by)}), coalesce({buckets_col}, 1))")


def _explode_salts(buckets_col: str) -> Column:
    return expr(f"explode(sequence(0L, coalesce({buckets_col}, 1) - 1))")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `facts` to a table with few rows per key, salting hot keys to split them across tasks.

    The salt is a hash of the `spread_by` columns, which should distinguish fact rows that share a key.
    Only the `lookup` rows for hot keys are replicated, once per salt bucket.
    """
    hot_keys = _materialize_hot_keys(facts, keys)
    if hot_keys is None:
        return facts.join(lookup, list(keys), how)
    return _join_with_salt(facts, lookup, hot_keys, keys, spread_by, how)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized table with few rows per key, broadcasting it if small and using `salted_join` otherwise."""
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, spread_by, how)


def _materialize_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    if not _may_exceed_task_limit(df):
        return None
    hot_keys = materialize(_find_hot_keys(df, keys, get_group_limit(df.sparkSession)))
    return None if hot_keys.isEmpty() else broadcast_if_small(hot_keys)


def _join_with_salt(
    facts: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    salted_facts = facts.join(hot_keys, list(keys), "left").withColumn(
        "_parts", _hash_salt("_parts", spread_by)
    )
    replicated_lookup = lookup.join(hot_keys, list(keys), "left").withColumn(
        "_parts", _explode_salts("_parts")
    )
    return (
        repartition_by_keys(salted_facts, *keys, "_parts")
        .join(replicated_lookup, [*keys, "_parts"], how)
        .drop("_parts")
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting keys that are hot on either side.

    Each side's rows for a hot key are split into salt buckets, and each pair of buckets (a tile) is joined separately.
    """
    max_rows = max(1, get_group_limit(left.sparkSession) // _FAN_OUT)
    if not has_hot_key(left, keys, max_rows) and not has_hot_key(right, keys, max_rows):
        return left.join(right, list(keys))
    hot_keys = _find_hot_keys(left, keys, max_rows, "_left").join(
        _find_hot_keys(right, keys, max_rows, "_right"), list(keys), "full"
    )
    hot_keys = broadcast_if_small(materialize(hot_keys))

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted = df.join(hot_keys, list(keys), "left").withColumn(
            salt_col, _hash_salt(salt_col, df.columns)
        )
        return repartition_by_keys(
            salted.withColumn(other_salt_col, _explode_salts(other_salt_col)),
            *keys,
            "_left",
            "_right",
        )

    joined = add_salts(left, "_left", "_right").join(
        add_salts(right, "_right", "_left"), [*keys, "_left", "_right"]
    )
    return joined.drop("_left", "_right")


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], spread_by: Sequence[str], **measures: str
) -> DataFrame:
    """Add group-level SQL aggregates to every row. Null keys are grouped like any other value."""
    keys_sql = ", ".join(group_cols)
    df = materialize_for_skew_check(df)
    keyed = df.selectExpr("*", f"struct({keys_sql}) AS _group")
    hot_keys = _materialize_hot_keys(keyed, ["_group"])
    if hot_keys is None:
        return df.selectExpr(
            "*",
            *(
                f"{sql} OVER (PARTITION BY {keys_sql}) AS {name}"
                for name, sql in measures.items()
            ),
        )
    totals = summarise(keyed, ["_group"], **measures)
    return _join_with_salt(
        keyed, totals, hot_keys, ["_group"], spread_by, "inner"
    ).drop("_group")
