"""Build the two denormalised directory tables that every report reads from the loaded dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.points import with_point
from rollbook.operators.frames import union_all
from rollbook.plans.loading.loader import load_directory, load_points
from rollbook.schema import ADDRESS_FIELDS, BOUNDARIES, SCHOOLS, TableSpec
from rollbook.sources.store import write_table
from rollbook.workspace import run_concurrently


def assemble_directory(lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Load dump lines, overwrite `boundaries.parquet` and `schools.parquet` in `out_dir`, and return both by name.

    Units and schools without coordinates are retained. Dumps contain no constituencies, so those columns are null.
    """
    spark = lines.sparkSession
    directory, points = run_concurrently(
        spark,
        lambda: load_directory(lines, out_dir),
        lambda: load_points(lines, out_dir),
    )
    loaded_tables = {**directory.tables, **points.tables}

    boundary_points = loaded_tables["boundary_point"].selectExpr(
        "id_bndry AS id", "type AS coord_type", "coord"
    )
    boundaries = (
        loaded_tables["boundary"]
        .join(boundary_points, "id", "left")
        .withColumnsRenamed({"id": "bid", "type": "btype"})
    )
    addresses = loaded_tables["address"].selectExpr(
        "id AS aid", *(field.name for field in ADDRESS_FIELDS)
    )
    school_points = loaded_tables["school_point"].selectExpr("instid AS id", "coord")
    schools = (
        loaded_tables["school"].join(addresses, "aid").join(school_points, "id", "left")
    )
    schools = schools.selectExpr("*", "id AS sid", "NULL AS mla", "NULL AS mp")

    def cast_and_write(df: DataFrame, spec: TableSpec) -> tuple[str, DataFrame]:
        typed = df.select(*(df[field.name].cast(field.type) for field in spec.fields))
        return spec.name, write_table(typed, out_dir, f"{spec.name}.parquet")

    return dict(
        run_concurrently(
            spark,
            lambda: cast_and_write(boundaries, BOUNDARIES),
            lambda: cast_and_write(schools, SCHOOLS),
        )
    )


def union_directory_tables(boundaries: DataFrame, schools: DataFrame) -> DataFrame:
    """Union both tables as (kind, id, parent, ...), keeping each kind's own columns and coordinates."""
    combined = union_all(
        [
            boundaries.selectExpr("'boundary' AS kind", "bid AS id", "* EXCEPT (bid)"),
            schools.selectExpr(
                "'school' AS kind", "sid AS id", "bid AS parent", "* EXCEPT (sid, bid)"
            ),
        ]
    )
    boundary_columns = ("hid", "btype", "coord_type")
    school_columns = ("dise_code", "cat", "sex", "moi", "mgmt", "status")
    address_columns = (
        "address",
        "area",
        "pincode",
        "landmark",
        "instidentification",
        "bus",
        "instidentification2",
    )
    return with_point(combined).select(
        "kind",
        "id",
        "parent",
        "name",
        *boundary_columns,
        *school_columns,
        *address_columns,
        "lon",
        "lat",
    )
