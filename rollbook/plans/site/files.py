"""The download catalog, and fuzzy matching of constituencies to their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.operators.frames import summarise
from rollbook.operators.ranking import with_row_number
from rollbook.operators.similarity import find_best_matches
from rollbook.plans.directory.profiles import explode_seats
from rollbook.workspace import materialize_all

_DOWNLOAD_PATH_PATTERN = r"\A(?:reports/(English|Kannada)|rawdata)/([^/]+)\z"


def list_downloads(site_files: DataFrame) -> DataFrame:
    """Return (file_path, name, language, kind) for each report and raw-data file, excluding zipped reports."""
    files = site_files.where(f"file_path RLIKE r'{_DOWNLOAD_PATH_PATTERN}'").selectExpr(
        "file_path",
        f"regexp_extract(file_path, r'{_DOWNLOAD_PATH_PATTERN}', 2) AS name",
        f"nullif(regexp_extract(file_path, r'{_DOWNLOAD_PATH_PATTERN}', 1), '') AS language",
    )
    return files.where("language IS NULL OR NOT contains(name, '.zip')").selectExpr(
        "*",
        "CASE WHEN language IS NULL THEN 'raw' WHEN contains(name, 'MP_') THEN 'mp' ELSE 'mla' END AS kind",
    )


def build_download_catalog(site_files: DataFrame) -> DataFrame:
    """Return the downloads, numbered in name order within each language and kind."""
    return with_row_number(list_downloads(site_files), ["language", "kind"], ["name"])


def match_constituency_reports(
    schools: DataFrame, site_files: DataFrame, cutoff: float
) -> DataFrame:
    """Match each constituency to the English report whose name is most similar to `<kind>_<constituency>`, ignoring case."""
    constituencies = (
        explode_seats(schools)
        .where("constituency IS NOT NULL")
        .select("kind", "constituency")
        .distinct()
    )
    english_reports = (
        list_downloads(site_files)
        .where("language = 'English'")
        .selectExpr("name", "lower(name) AS candidate")
    )
    probe_expr = "concat(kind, '_', replace(lower(constituency), ' ', '_')) AS probe"
    seats, reports = materialize_all(
        constituencies.selectExpr("*", probe_expr),
        summarise(english_reports, ["candidate"], file="max(name)"),
    )
    best_matches = find_best_matches(
        seats.select("probe").distinct(), reports.select("candidate"), cutoff
    )
    return seats.join(best_matches.join(reports, "candidate"), "probe", "left").select(
        "kind", "constituency", "file", "score"
    )
