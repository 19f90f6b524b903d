"""File system utilities for operations that Spark's readers and writers do not cover.

Marker files and globs use the session's Hadoop file system. Tasks have no Spark session, so they
open files by path through Arrow's file systems.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from obsgrid.session import make_unique_path, get_default_task_count

Writer = Callable[[BinaryIO, Iterator[tuple]], None]

# Maps Hadoop object store URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# On these file systems Arrow deletes the destination before renaming, whereas Hadoop can overwrite it atomically.
_HDFS_SCHEMES = ("hdfs", "viewfs")
# Connecting to a store is slow, so tasks cache each file system along with its root path.
_OPENED: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths of the files and folders that match a glob."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def get_next_run_number(spark: SparkSession, folder: str) -> int:
    """Return the highest existing `<folder>/run=<number>` plus one, or 1 if there are no runs."""
    run_paths = glob_paths(spark, f"{folder}/run=*")
    return 1 + max((int(path.rpartition("=")[2]) for path in run_paths), default=0)


def get_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each file in a folder."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    return [status.getLen() for status in filesystem.listStatus(hadoop_path)]


def get_parquet_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each Parquet file in a folder, keyed by file name."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in filesystem.listStatus(hadoop_path)
    }
    return {name: size for name, size in sizes.items() if name.endswith(".parquet")}


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small text file."""
    filesystem, target_path = resolve_hadoop_path(spark, path)
    if filesystem.getScheme() not in _HDFS_SCHEMES:
        with open_atomic_write(*resolve_arrow_path(qualify_path(spark, path))) as file:
            file.write(text.encode())
        return
    _, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(filesystem.create(temp_path, False)) as file:
        file.write(text.encode())
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_cls.getFileContext(filesystem.getUri(), filesystem.getConf()).rename(
        temp_path, target_path, options
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder shared by all executors, and delete it on exit."""
    temp_dir = make_folder(spark, make_unique_path(spark, purpose))
    try:
        yield temp_dir
    finally:
        filesystem, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        filesystem.delete(hadoop_path, True)


def is_parquet_table(path: str) -> bool:
    """Return whether an input path refers to a Parquet table of files, rather than the raw files."""
    return path.rstrip("/").endswith(".parquet")


def open_in_task(uri: str) -> BinaryIO:
    """Open a file for random access from inside a task."""
    filesystem, path = resolve_arrow_path(uri)
    return filesystem.open_input_file(path)


def write_bytes(file: BinaryIO, rows: Iterator[tuple]) -> None:
    """Concatenate rows with a single binary column into a file. Can be used as a `Writer`."""
    for (data,) in rows:
        file.write(data)


def write_files(
    rows: DataFrame, folder: str, sort_cols: Sequence[str], writer: Writer
) -> None:
    """Write one file per value of the `target` column, a path relative to `folder`, in parallel.

    `writer` receives the open file and the remaining columns of the target's rows, sorted by `sort_cols`.
    Rows are streamed, so a file may be larger than memory. Each file is overwritten atomically, so task
    retries are safe.
    """
    spark = rows.sparkSession
    root_uri = make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(root_uri)
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        for target, group in groupby(records, key=itemgetter(0)):
            with open_atomic_write(filesystem, f"{base_path}/{target}") as file:
                writer(file, (record[1:] for record in group))
        return iter(())

    (
        rows.select("target", *rows.drop("target").columns)
        .repartition(get_default_task_count(spark), "target")
        .sortWithinPartitions("target", *sort_cols)
        .mapInArrow(write_partition, "target string")
        .write.format("noop")
        .mode("append")
        .save()
    )


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system for a fully qualified URI, and the path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), rest
    authority, _, path = rest.removeprefix("//").partition("/")
    store_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if store_uri not in _OPENED:
        _OPENED[store_uri] = arrow_fs.FileSystem.from_uri(store_uri)
    filesystem, root = _OPENED[store_uri]
    return filesystem, posixpath.join(root or "/", path)


@contextmanager
def open_atomic_write(filesystem: arrow_fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file, and rename it to `path` only on success."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    file = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with file:
            yield file
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)
