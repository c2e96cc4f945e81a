"""Column expressions shared by the jobs. Each takes columns or column names."""

from pyspark.sql import Column

ColumnOrName = Column | str
