"""SparkSession builders and the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    # Capturing Python call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LOCAL_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-Xms4g -XX:+UseParallelGC",
    "spark.buffer.pageSize": "4m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and cluster sizing to spark-submit."""
    return (
        SparkSession.builder.appName("rollbook")
        .config(map={**DEFAULT_CONF, **(overrides or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int | str = "*", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    return build_session(
        {"spark.master": f"local[{cores}]", **LOCAL_CONF, **(overrides or {})}
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
