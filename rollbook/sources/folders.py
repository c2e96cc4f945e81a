"""Read a directory tree as the `site_files` table or as numbered lines."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollbook.operators.frames import repartition_by_keys, summarise
from rollbook.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

_NAMES_PER_FILE = 100_000


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List the `file_path` of every file under `root`, including empty and hidden files, without opening any.

    Executors list directories one level at a time and write the paths to a scratch table. If they cannot
    access the filesystem through Arrow, the driver lists it with the Hadoop client, in bounded chunks.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    root_uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    )
    uri = f"{root_uri.getScheme()}://{root_uri.getRawAuthority() or ''}{quote(root_uri.getPath())}"
    table_path = resolve_output_folder(spark)
    with scratch_scope(spark):
        for paths_df in (
            _list_on_executors(spark, uri)
            if _executors_can_access(spark, uri)
            else _list_on_driver(spark, root)
        ):
            paths_df.write.mode("append").parquet(table_path)
    return spark.read.schema("file_path string").parquet(table_path)


def _executors_can_access(spark: SparkSession, uri: str) -> bool:
    def check_access(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            fs, root_path = FileSystem.from_uri(uri)
            is_accessible = fs.get_file_info(root_path).type == FileType.Directory
        except (OSError, pa.ArrowException):
            is_accessible = False
        yield pa.record_batch({"reached": [is_accessible]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_access, "reached boolean")
        .collect()[0]
        .reached
    )


def _list_on_executors(spark: SparkSession, uri: str) -> Iterator[DataFrame]:
    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(uri)
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            file_infos = fs.get_file_info(
                FileSelector(f"{root_path.rstrip('/')}/{prefix}")
            )
            entries = [entry for entry in file_infos if not _is_checksum(fs, entry)]
            columns = {
                "file_path": pa.array(
                    [prefix + entry.base_name for entry in entries], pa.string()
                ),
                "is_directory": pa.array(
                    [entry.type == FileType.Directory for entry in entries], pa.bool_()
                ),
            }
            yield from pa.table(columns).to_batches(_NAMES_PER_FILE)

    pending_dirs = spark.sql("SELECT '' AS prefix")
    while not pending_dirs.isEmpty():
        listing = repartition_by_keys(pending_dirs, "prefix").mapInArrow(
            list_directories, "file_path string, is_directory boolean"
        )
        level_entries = materialize(listing)
        yield level_entries.where("NOT is_directory").select("file_path")
        pending_dirs = level_entries.where("is_directory").selectExpr(
            "concat(file_path, '/') AS prefix"
        )


def _is_checksum(fs: FileSystem, entry: FileInfo) -> bool:
    """Check for a `.<name>.crc` sidecar, which Hadoop writes beside each local file and omits from listings."""
    return (
        fs.type_name == "local"
        and entry.base_name.startswith(".")
        and entry.base_name.endswith(".crc")
    )


def _list_on_driver(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    paths = _file_paths(spark, root)
    while True:
        chunk = pa.table(
            {"file_path": pa.array(islice(paths, _NAMES_PER_FILE), pa.string())}
        )
        yield spark.createDataFrame(chunk)
        if len(chunk) < _NAMES_PER_FILE:
            return


def _file_paths(spark: SparkSession, root: str) -> Iterator[str]:
    root_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def walk(directory, prefix: str) -> Iterator[str]:
        entries = fs.listStatusIterator(directory)
        while entries.hasNext():
            entry = entries.next()
            relative_path = prefix + entry.getPath().getName()
            yield from (
                walk(entry.getPath(), f"{relative_path}/")
                if entry.isDirectory()
                else [relative_path]
            )

    return walk(root_path, "")


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under `root` as (file_path, modified_at, body). Files are opened only if `body` is used.

    As usual in Spark, empty files and names that start with a dot or an underscore are skipped.
    """
    files = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    return files.select(
        _relative_path(spark, root),
        expr("modificationTime AS modified_at"),
        expr("string(content) AS body"),
    )


def read_lines(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Read the files under `<root>/<folder>` as (file_path, line_no, text), splitting on line feeds.

    Large files are split across tasks. Each task numbers the lines in its own block, and these numbers
    are then offset by the line counts of the preceding blocks.
    """
    text_df = spark.read.text(
        f"{root}/{folder}", lineSep="\n", recursiveFileLookup=True
    )
    lines = materialize(
        text_df.select(
            _relative_path(spark, root),
            expr("_metadata.file_block_start AS block"),
            expr("monotonically_increasing_id() AS serial"),
            expr("value AS text"),
        )
    )
    offsets = summarise(
        lines, ["file_path", "block"], n="count(*)", last="max(serial)"
    ).selectExpr(
        "file_path",
        "block",
        "sum(n) OVER (PARTITION BY file_path ORDER BY block) - last AS shift",
    )
    return lines.join(materialize(offsets), ["file_path", "block"]).selectExpr(
        "file_path", "int(serial + shift) AS line_no", "text"
    )


def _relative_path(spark: SparkSession, root: str) -> Column:
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    prefix = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .getPath()
        .rstrip("/")
    )
    decoded_path_sql = (
        "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B'))"
    )
    return expr(f"substring({decoded_path_sql}, {len(prefix) + 2}) AS file_path")
