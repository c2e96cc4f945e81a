"""Exact row numbers, ranks and medians within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.operators.frames import summarise
from rollbook.operators.skew import (
    broadcast_if_small,
    has_hot_key,
    materialize_for_skew_check,
)
from rollbook.workspace import materialize


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `pos`, the 1-based row number within each group.

    Rows are sorted ascending (nulls first) by `order_cols`, which must be unique within a group.
    """
    df = materialize_for_skew_check(df)
    if not has_hot_key(df, group_cols):
        window = (
            f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_cols)}"
        )
        return df.selectExpr("*", f"row_number() OVER ({window}) AS pos")
    return _number_by_range_partition(df, group_cols, order_cols).selectExpr(
        *df.columns, "int(_position) AS pos"
    )


def _number_by_range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add the row number `_position` and group size `_size`, sorting large groups across multiple tasks.

    Range partition bounds are sampled, so the partitions are materialized before they are counted.
    The window then processes only one row per group and partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    ).selectExpr("*", f"struct({', '.join(group_cols)}) AS _group")
    offsets = summarise(
        partitioned, ["_group", "_slice"], _rows="count(*)", _last="max(_row)"
    ).selectExpr(
        "_group",
        "_slice",
        "sum(_rows) OVER (PARTITION BY _group ORDER BY _slice) - _last AS _offset",
        "sum(_rows) OVER (PARTITION BY _group) AS _size",
    )
    with_offsets = partitioned.join(
        broadcast_if_small(materialize(offsets)), ["_group", "_slice"]
    )
    return with_offsets.selectExpr(*df.columns, "_row + _offset AS _position", "_size")


def with_rank(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add `place`, the rank within the group by descending value (with gaps after ties), and `entrants`, the group size.

    `value_col` must have low cardinality, such as scores to two decimals, and the keys must not be
    null. The window runs over each group's histogram rather than its rows. `df` is read twice.
    """
    keys_sql = ", ".join(group_cols)
    ranks = summarise(df, [*group_cols, value_col], tied="count(*)").selectExpr(
        *group_cols,
        value_col,
        f"sum(tied) OVER (PARTITION BY {keys_sql} ORDER BY {value_col} DESC) - tied + 1 AS place",
        f"sum(tied) OVER (PARTITION BY {keys_sql}) AS entrants",
    )
    return df.join(broadcast_if_small(materialize(ranks)), [*group_cols, value_col])


def summarise_with_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    median_cols: Sequence[str],
    id_col: str,
    **measures: str,
) -> DataFrame:
    """Aggregate like `summarise`, adding the exact median of each of `median_cols` under its original name.

    Nulls are ignored, and an even count averages the two middle values. Spark's `median` holds a
    whole group in memory, so it is used only when every group is small. Keys must not be null.
    """
    df = materialize_for_skew_check(df)
    if not has_hot_key(df, group_cols):
        return summarise(
            df,
            group_cols,
            **measures,
            **{name: f"median({name})" for name in median_cols},
        )
    unpivoted = df.unpivot(
        [*group_cols, id_col], list(median_cols), "_column", "_value"
    ).where("_value IS NOT NULL")
    middle_rows = _number_by_range_partition(
        unpivoted, [*group_cols, "_column"], ["_value", id_col]
    ).where("_position IN ((_size + 1) div 2, _size div 2 + 1)")
    medians = summarise(
        middle_rows,
        group_cols,
        **{
            name: f"avg(_value) FILTER (WHERE _column = '{name}')"
            for name in median_cols
        },
    )
    return summarise(df, group_cols, **measures).join(medians, list(group_cols), "left")
