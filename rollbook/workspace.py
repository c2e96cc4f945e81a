"""Shared scratch storage and helpers for running Spark jobs."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting unset. It gets a temporary folder that
    lasts until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/rollbook-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(_get_temp_folder())
    return sc.getCheckpointDir()


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="rollbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a unique path in the shared folder."""
    return out_dir or f"{get_shared_folder(spark)}/{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a scratch table and read it back, so it is computed only once.

    The table survives executor loss and truncates the lineage. It also gives Spark accurate size
    statistics, so a later join broadcasts it only if it really is small.
    """
    return _materialize_in_folder(_scope_folder.get(), frame)


def _materialize_in_folder(folder: str | None, frame: DataFrame) -> DataFrame:
    spark = frame.sparkSession
    path = f"{folder or get_shared_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Redirect `materialize` output to a new scratch folder, and delete the folder on exit.

    Yields a version of `materialize` bound to the enclosing scope, for tables that must outlive the block.
    """
    materialize_in_parent = partial(_materialize_in_folder, _scope_folder.get())
    scratch_dir = resolve_output_folder(spark)
    token = _scope_folder.set(scratch_dir)
    try:
        yield materialize_in_parent
    finally:
        _scope_folder.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's helpers by value, so the package need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
