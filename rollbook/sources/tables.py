"""Lazy access to the source tables in a data folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from rollbook.schema import SOURCE_TABLES, TableSpec


class Tables(Mapping[str, DataFrame]):
    """Load `<data_dir>/<table>.parquet` on first access, using the table's declared schema.

    Tables are also available as attributes (`tables.schools`). Pass a keyword argument to supply a table
    from another source, such as a catalog, a database or a stream. If `summary_dir` is set, reports read
    precomputed summaries from it instead of re-aggregating enrolments and evaluations.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        summary_dir: str | None = None,
        **overrides: DataFrame,
    ):
        unknown_tables = overrides.keys() - SOURCE_TABLES.keys()
        if unknown_tables:
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self.data_dir = data_dir
        self.summary_dir = summary_dir
        self._frames = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            spec = SOURCE_TABLES[name]
            if self.data_dir is None:
                raise ValueError(
                    f"Table {name} was not given, and there is no data folder to read it from"
                )
            self._frames[name] = self.spark.read.schema(spec.ddl).parquet(
                f"{self.data_dir}/{name}.parquet"
            )
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise AttributeError(name)
        return self[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def stored(self, spec: TableSpec) -> DataFrame:
        """Read a precomputed summary table from `summary_dir`."""
        return self.spark.read.schema(spec.ddl).parquet(
            f"{self.summary_dir}/{spec.name}"
        )

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, for example by filtered versions."""
        return Tables(
            self.spark, self.data_dir, self.summary_dir, **(self._frames | overrides)
        )
