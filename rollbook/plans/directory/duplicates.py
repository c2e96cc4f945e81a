"""Duplicate detection for the school directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.operators.skew import with_group_totals


def find_duplicate_candidates(schools: DataFrame) -> DataFrame:
    """Find schools that share a match key with a lower-id school. `first_sid` is the lowest id in the group.

    `evidence` identifies the match key: the official 'code', or the 'name' combined with village and
    boundary. Case, whitespace and punctuation are ignored, and blank values never match.
    """

    def normalise_sql(column: str) -> str:
        return rf"nullif(regexp_replace(lower({column}), r'[^\p{{L}}\p{{M}}\p{{N}}]+', ''), '')"

    name_key_sql = (
        f"concat({normalise_sql('name')}, ' ', {normalise_sql('area')}, ' ', bid)"
    )
    match_keys_sql = f"stack(2, 'code', {normalise_sql('dise_code')}, 'name', {name_key_sql}) AS (evidence, key)"
    match_keys = schools.selectExpr("sid", match_keys_sql).where("key IS NOT NULL")
    grouped = with_group_totals(
        match_keys,
        ["key", "evidence"],
        ["sid"],
        first_sid="min(sid)",
        schools="count(*)",
    )
    return grouped.where("sid != first_sid").drop("key")
