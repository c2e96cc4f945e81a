"""Programme listings by school and scope, and their display format for cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.operators.frames import summarise
from rollbook.operators.skew import broadcast_if_small
from rollbook.plans.directory.hierarchy import (
    SCOPE_KEY,
    explode_scopes,
    join_school_paths,
)


def get_programme_headers(programmes: DataFrame) -> DataFrame:
    """Return the name, start year and partner of each programme."""
    return broadcast_if_small(
        programmes.selectExpr("pid", "name", "year(start_date) AS year", "partner")
    )


def with_header(df: DataFrame, programmes: DataFrame) -> DataFrame:
    """Join programme headers on `pid`, dropping rows whose programme has no partner."""
    return df.join(
        get_programme_headers(programmes).where("partner IS NOT NULL"), "pid"
    )


def list_by_school(student_counts: DataFrame) -> DataFrame:
    """Return the distinct (sid, pid) pairs that have at least one student with a band."""
    return student_counts.where("band IS NOT NULL").selectExpr("sid", "pid").distinct()


def list_by_scope(
    student_counts: DataFrame, paths: DataFrame, programmes: DataFrame
) -> DataFrame:
    """Return, per scope, the headers of programmes that have at least one student with a band."""
    scope_programmes = (
        explode_scopes(join_school_paths(list_by_school(student_counts), paths))
        .selectExpr(*SCOPE_KEY, "pid")
        .distinct()
    )
    return with_header(scope_programmes, programmes).selectExpr(
        *SCOPE_KEY, "pid", "name", "year", "partner"
    )


def packed(headers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate distinct programme headers per `keys` into the `packed` and `labels` strings used by cards.

    Entries are sorted by the string 'year-pid'. Each collected list is bounded by the number of programmes.
    """
    year_sql = "coalesce(string(year), '')"
    entry_sql = f"""struct(concat({year_sql}, '-', pid) AS sort_key,
                       concat_ws('|', name, {year_sql}, pid, partner) AS packed,
                       concat(partner, '-', name, ' (', {year_sql}, ')') AS label)"""
    return summarise(
        headers, keys, entries=f"sort_array(collect_list({entry_sql}))"
    ).selectExpr(
        *keys,
        "array_join(entries.packed, ',') AS packed",
        "array_join(entries.label, '; ') AS labels",
    )
