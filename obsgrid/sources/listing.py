"""List files and split large ones across tasks.

Spark's built-in file sources skip empty files and names that start with '_' or '.', and cannot load a file
larger than 2 GiB. A listing has one row for every file, and each task then reads only the bytes it needs.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, struct

from obsgrid.session import checkpoint, get_default_task_count
from obsgrid.sources.storage import resolve_arrow_path, glob_paths
from obsgrid.sources.versions import VersionedTable

# Target split size. Larger files are read by multiple tasks.
SPLIT_BYTES = 32 << 20

_ENTRY_DDL = "path string, length long, modified_ns long"
_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "modified_ns": pa.int64()}
)
# Folders that hold job metadata and uncommitted output.
_IGNORED_FOLDERS = {"_records", "_temporary"}


def list_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Recursively list `path`, `length` and `modified_ns` for files ending in `suffix` under a folder or glob.

    `name` identifies the file in reports and is set to its path. For a versioned table, only the current
    files are listed.
    """
    versioned_table = VersionedTable(spark, path)
    if versioned_table.exists():
        roots = versioned_table.locations(versioned_table.folders())
    elif not (roots := glob_paths(spark, path)):
        raise FileNotFoundError(f"nothing matches {path}")
    num_partitions = spark.sparkContext.defaultParallelism
    entries = spark.createDataFrame(
        pa.Table.from_pylist([{"path": root} for root in roots], _ENTRY_SCHEMA)
    )
    entries = entries.mapInArrow(partial(_expand_folders, suffix, False), _ENTRY_DDL)
    entries = entries.repartition(num_partitions, "path").mapInArrow(
        partial(_expand_folders, suffix, True), _ENTRY_DDL
    )
    return checkpoint(entries.withColumn("name", col("path")))


def plan_file_splits(listing: DataFrame, split_bytes: int) -> DataFrame:
    """Return one row per split: the file's `name` and a `stretch` struct of `path`, `length`, `start` and `stop`."""
    last_offset = greatest(col("length") - 1, lit(0))
    splits = listing.withColumn(
        "start", explode(sequence(lit(0), last_offset, lit(split_bytes)))
    )
    stop = least(col("start") + split_bytes, "length").alias("stop")
    return splits.select(
        "name", struct("path", "length", "start", stop).alias("stretch")
    )


def repartition_splits(splits: DataFrame) -> DataFrame:
    """Repartition splits across the cluster, since the rows are too small for Spark to spread them by size."""
    return splits.repartition(get_default_task_count(splits.sparkSession), "stretch")


def _expand_folders(
    suffix: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each unresolved entry (null `length`) with the listing of its path."""
    for batch in batches:
        yield batch.filter(batch["length"].is_valid())
        for uri in batch["path"].filter(batch["length"].is_null()).to_pylist():
            yield pa.RecordBatch.from_pylist(
                list(_list_entries(uri, suffix, recursive)), _ENTRY_SCHEMA
            )


def _list_entries(uri: str, suffix: str, recursive: bool) -> Iterator[dict]:
    filesystem, path = resolve_arrow_path(uri)
    root_info = filesystem.get_file_info(path)
    selector = arrow_fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    for entry in (
        [root_info] if root_info.is_file else filesystem.get_file_info(selector)
    ):
        relative_path = entry.path.removeprefix(path)
        if _IGNORED_FOLDERS.intersection(relative_path.split("/")):
            continue
        if entry.is_file and entry.path.endswith(suffix):
            yield {
                "path": uri + relative_path,
                "length": entry.size,
                "modified_ns": entry.mtime_ns,
            }
        elif entry.type == arrow_fs.FileType.Directory and not recursive:
            yield {"path": uri + relative_path}
