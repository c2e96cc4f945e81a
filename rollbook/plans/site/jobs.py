"""Jobs that process the site's files, read from `site_dir` if given and otherwise from the `site_files` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.site import feeds, files
from rollbook.sources.folders import list_tree, read_tree
from rollbook.sources.tables import Tables


def _file_paths(spark: SparkSession, data_dir: str, site_dir: str | None) -> DataFrame:
    return (
        list_tree(spark, site_dir) if site_dir else Tables(spark, data_dir).site_files
    )


def report_catalog(
    spark: SparkSession, data_dir: str, site_dir: str | None = None
) -> DataFrame:
    """List the constituency reports and raw-data files for the download page, using only their paths."""
    return files.build_download_catalog(_file_paths(spark, data_dir, site_dir))


def constituency_report_match(
    spark: SparkSession, data_dir: str, site_dir: str | None = None, cutoff: float = 0.6
) -> DataFrame:
    """Fuzzy-match each constituency to its report by name, since spelling is inconsistent in both sources.

    `file` and `score` are null where no report reaches the similarity cutoff.
    """
    return files.match_constituency_reports(
        Tables(spark, data_dir).schools, _file_paths(spark, data_dir, site_dir), cutoff
    )


def feed_digest(
    spark: SparkSession, data_dir: str, site_dir: str | None = None, entries: int = 2
) -> DataFrame:
    """Extract the front-page previews from each news feed. Malformed feeds produce no rows."""
    return feeds.digest(
        read_tree(spark, site_dir) if site_dir else Tables(spark, data_dir).site_files,
        entries,
    )
