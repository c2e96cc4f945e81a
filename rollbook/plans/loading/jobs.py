"""Loading jobs.

Each job reads the dumps under `load/` in the `site_files` table, or in the `site_dir` directory tree if given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import summarise
from rollbook.plans.enrolment.summaries import ENROLMENT_SUMMARY, summary
from rollbook.plans.loading import assembly, loader, merging
from rollbook.schema import REPORTING_YEAR
from rollbook.sources import dumps
from rollbook.sources.dumps import read_dump_lines
from rollbook.sources.store import write_table
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize, resolve_output_folder


def dump_parse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_dir: str | None = None,
) -> DataFrame:
    """Parse dumps of any table into one row per value, for inspection before loading.

    A malformed line produces one row with `pos` 0, and its text is written to `malformed_lines`.
    """
    parsed = materialize(
        dumps.parse_statements(read_dump_lines(spark, data_dir, site_dir))
    )
    malformed = parsed.where("table_name IS NULL").select(*dumps.LINE_KEYS, "text")
    write_table(malformed, resolve_output_folder(spark, out_dir), "malformed_lines")
    return dumps.cells(parsed)


def dump_conform_schools(
    spark: SparkSession, data_dir: str, site_dir: str | None = None
) -> DataFrame:
    """Apply the schema's types and defaults to every dumped school row, without validating or dropping any."""
    return merging.parse_delivered_schools(
        read_dump_lines(spark, data_dir, site_dir)
    ).drop("text")


def directory_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_dir: str | None = None,
) -> DataFrame:
    """Load the boundary, address and school dumps into typed tables, and report the outcome of each line.

    Overwrites `boundary`, `address`, `school` and `directory_quarantine`. An invalid line is quarantined
    with its text and reason; it neither fails the load nor blocks a later line with the same id.
    """
    result = loader.load_directory(
        read_dump_lines(spark, data_dir, site_dir),
        resolve_output_folder(spark, out_dir),
    )
    return loader.directory_ledger(result)


def coordinate_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_dir: str | None = None,
) -> DataFrame:
    """Load the first valid coordinates in the dumps for each school and boundary.

    Overwrites `school_point`, `boundary_point` and `point_quarantine`.
    """
    result = loader.load_points(
        read_dump_lines(spark, data_dir, site_dir),
        resolve_output_folder(spark, out_dir),
    )
    return loader.all_points(
        result.tables["school_point"], result.tables["boundary_point"]
    )


def directory_assemble(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_dir: str | None = None,
) -> DataFrame:
    """Load the dumps and join them into `boundaries.parquet` and `schools.parquet`, which every report can read.

    Also overwrites the output and quarantine tables of `directory_load` and `coordinate_load`.
    """
    directory = assembly.assemble_directory(
        read_dump_lines(spark, data_dir, site_dir),
        resolve_output_folder(spark, out_dir),
    )
    return assembly.union_directory_tables(**directory)


def school_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_dir: str | None = None,
) -> DataFrame:
    """Upsert the dumped schools into the stored directory. No schools are deleted.

    Adds a version to `school_versions`, and writes changes missing required values to `school_change_quarantine`.
    """
    changes = merging.parse_delivered_schools(
        read_dump_lines(spark, data_dir, site_dir)
    )
    upserted = merging.upsert(
        Tables(spark, data_dir).schools, changes, resolve_output_folder(spark, out_dir)
    )
    return upserted.selectExpr("sid", *merging.DELIVERED_COLUMNS, "action")


def database_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_dir: str | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Rebuild the reporting store from scratch: load the directory, then summarise one year's enrolment against it.

    The job is idempotent and safe to rerun after a failure at any point: each stage fully overwrites its
    tables and depends only on the inputs. Returns each loaded school with its student count.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    loaded_tables = loader.load_directory(
        read_dump_lines(spark, data_dir, site_dir), out_dir
    ).tables
    tables = Tables(
        spark,
        data_dir,
        schools=loaded_tables["school"].selectExpr(
            "id AS sid", "name", "bid", "aid", "moi"
        ),
    )
    enrolment = write_table(
        summary(tables, year), out_dir, ENROLMENT_SUMMARY.name, partition_by="ayid"
    )
    return (
        tables.schools.join(
            loaded_tables["boundary"].selectExpr("id AS bid", "name AS boundary_name"),
            "bid",
        )
        .join(loaded_tables["address"].selectExpr("id AS aid", "area"), "aid")
        .join(summarise(enrolment, ["sid"], students="sum(num)"), "sid", "left")
        .selectExpr(
            "sid",
            "name",
            "bid",
            "boundary_name",
            "area",
            "moi",
            "coalesce(students, 0) AS students",
        )
    )
