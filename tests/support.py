"""Helpers for comparing jobs with their SQL definitions and for building small test datasets."""

from __future__ import annotations

import json
import math
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollbook.schema import SOURCE_TABLES
from rollbook.session import build_local_session

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def start_session(temp_dir: Path, **overrides: str) -> SparkSession:
    test_conf = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Disable the optimising JIT compiler: its overhead outweighs the speedup on small inputs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_local_session(overrides=test_conf | overrides)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_checks_concurrently(request, check) -> dict[str, Future]:
    """Run `check` with the parameters of each selected test using the calling fixture and return futures by test name.

    Small jobs spend most of their time in single-threaded query planning, so running them concurrently is much faster.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(5) as pool:
        return {
            item.name: pool.submit(check, **item.callspec.params)
            for item in tests
            if request.fixturename in item.fixturenames
        }


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample data in sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection.execute(sql)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls last."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    result = run_sql(sql, data_dir)
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype)))
        for name, dtype, *_ in result.description
    ]
    assert_same_rows(collect_sorted_rows(df), result.fetchall())


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write test rows as Parquet tables. Omitted tables are empty; omitted columns are null, or defaulted if required."""
    data_dir.mkdir(parents=True, exist_ok=True)
    defaults_by_type = {
        "string": "x",
        "int": 1,
        "bigint": 1,
        "boolean": False,
        "timestamp": 0,
    }
    for name, spec in SOURCE_TABLES.items():
        required_defaults = {
            field.name: defaults_by_type[field.type]
            for field in spec.fields
            if field.required
        }
        schema = pq.read_schema(f"{get_data_folder('sf0.001')}/{name}.parquet")
        rows = [required_defaults | row for row in tables.pop(name, [])]
        assert all(row.keys() <= set(schema.names) for row in rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    assert not tables
    return str(data_dir)


def find_connected_components(edges) -> set[frozenset]:
    """Return the connected components, found by merging the components of each edge's endpoints."""
    components: dict[int, frozenset] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def read_json_documents(folder: str) -> list[dict]:
    files = sorted(Path(folder).rglob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def read_parquet_bytes(folder: str) -> dict[str, bytes]:
    return {
        str(file): file.read_bytes()
        for file in Path(folder).rglob("*.parquet")
        if file.is_file()
    }


def make_boundary_hierarchy(btype: int = 1) -> list[dict]:
    """Return boundary rows for a three-level hierarchy: district 1, block 2 and cluster 3."""
    return [
        {
            "bid": bid,
            "parent": bid - 1,
            "name": f"UNIT {bid}",
            "btype": btype,
            "hid": 8 + bid,
        }
        for bid in (1, 2, 3)
    ]
