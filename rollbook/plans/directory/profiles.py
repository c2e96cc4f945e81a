"""School profiles formatted for display on the site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.text import capitalised, displayed
from rollbook.plans.directory.hierarchy import build_school_paths
from rollbook.schema import ADDRESS_FIELDS
from rollbook.sources.tables import Tables

SEAT_KINDS = ("mla", "mp")
NOT_AVAILABLE = "Not available"
DEFAULT_MEDIUM = "Kannada"

_DETAIL_COLUMNS = (
    "cat",
    "sex",
    "moi",
    "mgmt",
    "dise_code",
    *(field.name for field in ADDRESS_FIELDS),
)


def build_display_paths(tables: Tables, *school_columns: str) -> DataFrame:
    """Return the output of `build_school_paths` with the school's `name` and its three ancestors' names capitalised."""
    ancestor_names = {
        column: capitalised(column) for column in ("l1_name", "l2_name", "l3_name")
    }
    return build_school_paths(tables, *school_columns).withColumns(
        ancestor_names | {"name": capitalised("school_name")}
    )


def build_school_profiles(tables: Tables, *school_columns: str) -> DataFrame:
    """Return each school's ancestors, attributes and address, filling missing values with defaults."""
    details = {
        column: displayed(column, DEFAULT_MEDIUM if column == "moi" else "-")
        for column in _DETAIL_COLUMNS
    }
    return (
        build_display_paths(
            tables, "status = 0 AS closed", *_DETAIL_COLUMNS, *school_columns
        )
        .withColumns(details)
        .selectExpr(
            "sid",
            "name",
            "l1_name",
            "l2_name",
            "l3_name",
            "btype",
            "closed",
            *_DETAIL_COLUMNS,
            *school_columns,
        )
    )


def explode_seats(schools: DataFrame) -> DataFrame:
    """Unpivot each school's assembly and parliamentary seats into two rows with `kind` and `constituency`."""
    stack_args = ", ".join(f"'{kind}', {kind}.constituency" for kind in SEAT_KINDS)
    return schools.selectExpr(
        "*", f"stack({len(SEAT_KINDS)}, {stack_args}) AS (kind, constituency)"
    )


def get_representatives(schools: DataFrame) -> DataFrame:
    """Return the constituency and 'Member (party)' label for both seats, excluding schools missing either seat."""
    labels = {}
    for seat in SEAT_KINDS:
        labels[f"{seat}_constituency"] = displayed(
            f"{seat}.constituency", NOT_AVAILABLE
        )
        labels[f"{seat}_rep"] = displayed(
            expr(f"concat({seat}.rep, ' (', {seat}.party, ')')"), NOT_AVAILABLE
        )
    return (
        schools.where("mla IS NOT NULL AND mp IS NOT NULL")
        .withColumns(labels)
        .selectExpr("sid", *labels)
    )
