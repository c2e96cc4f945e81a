"""Parse SQL dump files with one INSERT per line using regular expressions. The SQL is never executed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exists, expr, isnotnull, isnull, when

from rollbook.functions.points import point
from rollbook.functions.text import trimmed
from rollbook.operators.integrity import sql_literal, value_rules
from rollbook.schema import Field, TableSpec
from rollbook.sources.folders import read_lines
from rollbook.sources.tables import Tables

DUMP_FOLDER = "load"
LINE_KEYS = ("file_path", "line_no")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_IDENTIFIER_PATTERN = r"\w++"
_STRING_PATTERN = r"'(?:[^']++|'')*+'"
_LITERAL_PATTERN = rf"(?i:-?\d++(?:\.\d++)?|NULL|{_STRING_PATTERN}|GeomFromText *+\( *+{_STRING_PATTERN} *+\))"
_INSERT_PREFIX_PATTERN = rf"\A(?i:INSERT ++INTO) ++({_IDENTIFIER_PATTERN}) *+\( *+({_IDENTIFIER_PATTERN}(?: *+, *+{_IDENTIFIER_PATTERN})*+) *+\) *+(?i:VALUES) *+\("
_INSERT_PATTERN = rf"{_INSERT_PREFIX_PATTERN} *+({_LITERAL_PATTERN}(?: *+, *+{_LITERAL_PATTERN})*+) *+\) *+;\z"


def read_dump_lines(
    spark: SparkSession, data_dir: str, site_dir: str | None = None
) -> DataFrame:
    """Read numbered dump lines from `site_dir` if given, otherwise from the `site_files` table."""
    return (
        read_lines(spark, site_dir, DUMP_FOLDER)
        if site_dir
        else split_dump_files(Tables(spark, data_dir).site_files)
    )


def split_dump_files(site_files: DataFrame) -> DataFrame:
    """Split the dump files in the `site_files` table into (file_path, line_no, text) rows."""
    dumps = site_files.where(f"startswith(file_path, '{DUMP_FOLDER}/')")
    lines = dumps.selectExpr(
        "file_path", r"posexplode(split(body, '\n')) AS (index, text)"
    )
    # One file may hold a large share of the lines, so rebalance before the expensive regex matching.
    return lines.selectExpr("file_path", "index + 1 AS line_no", "text").hint(
        "rebalance"
    )


def parse_statements(lines: DataFrame) -> DataFrame:
    """Add `table_name`, `names` and `literals` to each line, all null unless it is a single well-formed INSERT.

    Blank lines and comments are dropped. Literals are returned as unquoted strings, and NULL becomes null.
    """
    statements = lines.withColumn("line", trimmed("text")).where(
        "line != '' AND NOT startswith(line, '--')"
    )
    values_sql = f"regexp_extract(line, {sql_literal(_INSERT_PATTERN)}, 3)"
    parts_sql = f"""struct(regexp_extract(line, {sql_literal(_INSERT_PREFIX_PATTERN)}, 1) AS table_name,
                       split(regexp_extract(line, {sql_literal(_INSERT_PREFIX_PATTERN)}, 2), ' *, *') AS names,
                       regexp_extract_all({values_sql}, {sql_literal(_LITERAL_PATTERN)}, 0) AS raw)"""
    unquote_sql = """CASE WHEN contains(literal, "'") THEN replace(regexp_extract(literal, "(?s)'(.*)'", 1), "''", "'")
                       WHEN NOT literal RLIKE '(?i)NULL' THEN literal END"""
    is_well_formed = "size(raw) = size(names)"
    # Use a generator so the regexes run once per line, however many downstream expressions use the results.
    return statements.selectExpr(
        *LINE_KEYS, "text", f"inline(array({parts_sql}))"
    ).selectExpr(
        *LINE_KEYS,
        "text",
        f"if({is_well_formed}, table_name, NULL) AS table_name",
        f"if({is_well_formed}, names, NULL) AS names",
        f"if({is_well_formed}, transform(raw, literal -> {unquote_sql}), NULL) AS literals",
    )


def cells(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per literal with a 1-based `pos`. A malformed line yields one row with `pos` 0."""
    return parsed_df.selectExpr(
        "*", "posexplode_outer(names) AS (index, column_name)"
    ).selectExpr(
        *LINE_KEYS,
        "coalesce(index + 1, 0) AS pos",
        "table_name",
        "column_name",
        "literals[index] AS value",
    )


def typed_row_sql(spec: TableSpec) -> str:
    """Build SQL that casts a statement's values to a struct of the table's columns, matched by name.

    Defaults apply only to omitted columns, not to explicit NULLs. Values of the wrong type become null.
    """
    return (
        "struct("
        + ", ".join(
            f"{_cast_field_sql(field)} AS `{field.name}`" for field in spec.fields
        )
        + ")"
    )


def validate_statements(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return each line with its typed row, in a column named after the table, and its rejection `reason`, if any.

    The reason is 'syntax' for a malformed line, an unknown table, or an unknown or duplicate column,
    and 'value' for a row that violates its table spec.
    """
    df = parse_statements(lines).selectExpr("*", "'syntax' AS reason")
    # One projection per table keeps each generated method small enough for the JVM to compile.
    for spec in specs:
        columns_sql = ", ".join(map(sql_literal, spec.columns))
        matches_spec = f"table_name = '{spec.name}' AND size(array_intersect(names, array({columns_sql}))) = size(names)"
        reason = when(isnull(spec.name), col("reason")).when(
            _has_invalid_value(spec), "value"
        )
        df = df.selectExpr(
            "*", f"if({matches_spec}, {typed_row_sql(spec)}, NULL) AS {spec.name}"
        ).withColumn("reason", reason)
    return df.drop("names", "literals")


def _field_literal_sql(field: Field) -> str:
    return f"get(literals, int(array_position(names, '{field.name}')) - 1)"


def _cast_field_sql(field: Field) -> str:
    value_sql = _field_literal_sql(field)
    if field.default is not None:
        value_sql = f"if(array_contains(names, '{field.name}'), {value_sql}, {sql_literal(field.default)})"
    if field.type in ("int", "bigint"):
        value_sql = rf"regexp_extract({value_sql}, r'\A-?[0-9]+\z', 0)"
    return f"try_cast({value_sql} AS {field.type})"


def _has_invalid_value(spec: TableSpec) -> Column:
    violations = []
    for field in spec.fields:
        value_sql = f"{spec.name}.`{field.name}`"
        violations += [
            expr(violation_sql) for _, violation_sql in value_rules(field, value_sql)
        ]
        if field.type != "string":
            violations.append(
                expr(f"{value_sql} IS NULL AND {_field_literal_sql(field)} IS NOT NULL")
            )
        if field.is_point:
            violations.append(isnotnull(value_sql) & isnull(point(value_sql)))
    return exists(array(*violations), lambda violation: violation)
