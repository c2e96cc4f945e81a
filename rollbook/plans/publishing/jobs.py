"""Publishing jobs. Documents are written as JSON Lines, and jobs that write them return rows read back from the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.assessment.summaries import get_student_counts
from rollbook.plans.publishing import build, cards, downloads, pages, reports
from rollbook.schema import REPORTING_YEAR
from rollbook.sources.dumps import read_dump_lines
from rollbook.sources.store import write_csv, write_documents
from rollbook.sources.tables import Tables
from rollbook.workspace import resolve_output_folder


def school_card(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORTING_YEAR,
    summary_dir: str | None = None,
) -> DataFrame:
    """Publish each school's map card to `school_cards`, with its counts of boys, girls and stories."""
    cards_df = cards.school_cards(Tables(spark, data_dir, summary_dir), year)
    return write_documents(
        cards_df, resolve_output_folder(spark, out_dir), "school_cards"
    )


def boundary_card(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORTING_YEAR,
    summary_dir: str | None = None,
) -> DataFrame:
    """Publish each boundary's map card to `boundary_cards`, with its programmes and counts of schools, boys and girls."""
    tables = Tables(spark, data_dir, summary_dir)
    cards_df = cards.boundary_cards(tables, get_student_counts(tables), year)
    return write_documents(
        cards_df, resolve_output_folder(spark, out_dir), "boundary_cards"
    )


def constituency_summary(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORTING_YEAR,
    summary_dir: str | None = None,
) -> DataFrame:
    """Aggregate the school cards by assembly and parliament constituency, for use by elected representatives."""
    return cards.aggregate_by_constituency(Tables(spark, data_dir, summary_dir), year)


def school_page(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORTING_YEAR,
    summary_dir: str | None = None,
) -> DataFrame:
    """Publish one denormalised document per school to `school_pages`, so the site can serve a page with one read."""
    documents = pages.documents(Tables(spark, data_dir, summary_dir), year)
    return pages.summarise_pages(
        write_documents(
            documents, resolve_output_folder(spark, out_dir), "school_pages"
        )
    )


def assessment_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    summary_dir: str | None = None,
    programme: int | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Publish to `assessment_reports` each programme's baseline, progress and comparisons for every scope.

    It works from the participation and band summaries stored in `summary_dir`, or counts afresh. With
    `programme`, only that one's documents are recomputed and replaced. Returns one row per stored percentage.
    Beyond 5,000 schools the files are gzipped; `compression` fixes the choice at any size.
    """
    tables = Tables(spark, data_dir, summary_dir)
    return reports.flatten_percentages(
        reports.publish_reports(
            tables, resolve_output_folder(spark, out_dir), programme, compression
        )
    )


def rawdata_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the reports' source answers to `rawdata` as CSV partitioned by programme and district, without student names."""
    return downloads.export_evaluations(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def site_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_dir: str | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Build the site's school pages, cards and map layers from the raw dumps and submitted forms.

    The directory, enrolment summary and moderated stories are stored first, along with their quarantined
    records, and the documents are built from those stores. Returns one row per published page.
    """
    lines = read_dump_lines(spark, data_dir, site_dir)
    return build.build_site(
        Tables(spark, data_dir), lines, year, resolve_output_folder(spark, out_dir)
    )
