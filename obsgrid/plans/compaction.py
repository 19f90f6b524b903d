"""An append-only table of raw readings with small-file compaction.

Each delivery is plain Parquet in `<path>/deliveries/delivery=<name>`, partitioned by year. Only compaction writes
to `<path>/compacted`, where it records which delivery partitions it has merged. Readers union the compacted files
with the remaining deliveries, so appends and compaction never block each other.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr

from obsgrid.operators.readings import drop_header_rows
from obsgrid.schema import RAW_COLUMNS, OBSERVATION_SCHEMA
from obsgrid.session import override_conf
from obsgrid.sources.storage import exists, get_file_sizes, glob_paths
from obsgrid.sources.tables import (
    read_partitions,
    write_table,
    concurrent_partition_writers,
)
from obsgrid.sources.versions import VersionedTable, parse_partition_values

TARGET_FILE_BYTES = 128 << 20
# Task sizes are uneven. A file may reach this multiple of the mean row count before a new file is started.
_FILE_SIZE_MARGIN = 1.25

_METRIC_COLUMNS = ("files_before", "bytes_before", "files_after", "bytes_after")
_COMPACTION_RECORD_SCHEMA = pa.schema(
    {"data_year": pa.int32(), **dict.fromkeys(_METRIC_COLUMNS, pa.int64())}
)


def append_readings(raw_df: DataFrame, path: str, delivery_name: str) -> None:
    """Append the readings in `raw_df` as a new delivery. Does nothing if that delivery is already committed."""
    delivery_dir = f"{path}/deliveries/delivery={quote(delivery_name, safe='')}"
    if not exists(raw_df.sparkSession, f"{delivery_dir}/_SUCCESS"):
        readings_df = drop_header_rows(raw_df).selectExpr(
            *RAW_COLUMNS, "data_year", "landed_at"
        )
        with concurrent_partition_writers(raw_df.sparkSession):
            write_table(readings_df, delivery_dir, ["data_year"])


def read_appended_readings(spark: SparkSession, path: str) -> DataFrame:
    """Return every appended reading exactly once, whether or not it has been compacted."""
    table = _get_compacted_table(spark, path)
    return _read_folders(table, path, *_list_current_folders(table, path))


def compact_readings(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    attempts: int = 4,
) -> DataFrame:
    """Rewrite each year partition that needs compaction into files of about `target_bytes`.

    A year is compact if no file exceeds twice the target size and, allowing for one extra file, the average
    size is at least a quarter of it. New files are committed one year at a time, after verifying that they are
    compact and contain the same rows. If `attempts` rewrites yield no such files, the job raises and leaves
    that year unchanged. Returns each year's file count and total bytes before and after, and appends the
    metrics of rewritten years to `<path>/compactions`.
    """
    table = _get_compacted_table(spark, path)
    folders_by_year = defaultdict(lambda: ([], []))
    metrics = []
    for source_index, folders in enumerate(_list_current_folders(table, path)):
        for folder in folders:
            folders_by_year[int(parse_partition_values(folder)[0])][
                source_index
            ].append(folder)
    for year, (compacted_folders, delivery_folders) in sorted(folders_by_year.items()):
        locations = [
            *table.locations(compacted_folders),
            *(f"{path}/deliveries/{folder}" for folder in delivery_folders),
        ]
        sizes_before = sizes_after = _list_file_sizes(spark, locations)
        if not _is_compact(sizes_before, target_bytes):
            year_df = _read_folders(table, path, compacted_folders, delivery_folders)
            new_folders = _rewrite_files(
                table,
                year_df,
                -(-sum(sizes_before) // target_bytes),
                target_bytes,
                attempts,
            )
            table.commit(new_folders, compacted_folders, applied=delivery_folders)
            sizes_after = _list_file_sizes(spark, table.locations(new_folders))
        metrics.append(
            dict(
                zip(
                    _COMPACTION_RECORD_SCHEMA.names,
                    (
                        year,
                        len(sizes_before),
                        sum(sizes_before),
                        len(sizes_after),
                        sum(sizes_after),
                    ),
                )
            )
        )
        if sizes_after is not sizes_before:
            metrics_df = spark.createDataFrame(
                pa.Table.from_pylist(metrics[-1:], _COMPACTION_RECORD_SCHEMA)
            )
            metrics_df.withColumn("at", current_timestamp()).write.parquet(
                f"{path}/compactions", "append"
            )
    return spark.createDataFrame(
        pa.Table.from_pylist(metrics, _COMPACTION_RECORD_SCHEMA)
    )


def _get_compacted_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, f"{path}/compacted", "data_year")


def _list_current_folders(
    table: VersionedTable, path: str
) -> tuple[list[str], list[str]]:
    """Return the compacted folders and the year partitions of committed deliveries that are not yet compacted."""

    def glob_deliveries(pattern: str) -> list[list[str]]:
        return [
            match.split("/")[-2:]
            for match in glob_paths(table.spark, f"{path}/deliveries/*/{pattern}")
        ]

    state = table.state()
    committed_deliveries = {delivery for delivery, _ in glob_deliveries("_SUCCESS")}
    delivery_folders = {
        f"{delivery}/{year}"
        for delivery, year in glob_deliveries("data_year=*")
        if delivery in committed_deliveries
    }
    return state["folders"], sorted(delivery_folders.difference(state["applied"]))


def _read_folders(
    table: VersionedTable,
    path: str,
    compacted_folders: Sequence[str],
    delivery_folders: Sequence[str],
) -> DataFrame:
    uncompacted_df = read_partitions(
        table.spark, f"{path}/deliveries", delivery_folders, OBSERVATION_SCHEMA
    )
    return table.read(OBSERVATION_SCHEMA, compacted_folders).union(uncompacted_df)


def _rewrite_files(
    table: VersionedTable,
    df: DataFrame,
    num_files: int,
    target_bytes: int,
    attempts: int,
) -> list[str]:
    """Coalesce `df` into new files without a shuffle or sort, verify them, and return the new folders.

    Small files compress worse than large ones, so the initial `num_files` estimate may need adjusting on retry.
    """
    spark = table.spark
    expected_checksum = _compute_checksum(df)
    for _ in range(attempts):
        max_rows_per_file = math.ceil(
            _FILE_SIZE_MARGIN * expected_checksum[0] / num_files
        )
        with concurrent_partition_writers(spark), override_conf(
            spark, "spark.sql.files.maxRecordsPerFile", max_rows_per_file
        ):
            new_folders = table.write(df.coalesce(num_files))
        sizes = _list_file_sizes(spark, table.locations(new_folders))
        if _is_compact(sizes, target_bytes):
            if (
                _compute_checksum(table.read(OBSERVATION_SCHEMA, new_folders))
                != expected_checksum
            ):
                raise RuntimeError(
                    f"the compacted copy {new_folders[0]} differs, and is not used"
                )
            return new_folders
        estimated_bytes = (
            max(sizes) * num_files if max(sizes) > 2 * target_bytes else sum(sizes)
        )
        num_files = -(-estimated_bytes // target_bytes)
    raise RuntimeError(
        f"{attempts} attempts gave no files of about {target_bytes} bytes in {table.path}"
    )


def _list_file_sizes(spark: SparkSession, locations: Sequence[str]) -> list[int]:
    return [size for location in locations for size in get_file_sizes(spark, location)]


def _is_compact(sizes: list[int], target_bytes: int) -> bool:
    return max(sizes) <= 2 * target_bytes and len(sizes) <= 1 + sum(sizes) / (
        target_bytes / 4
    )


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and the sum of row hashes. `xxhash64` skips nulls, so null flags are hashed too."""
    hash_args = ", ".join(f"{column}, isnull({column})" for column in df.columns)
    return df.agg(
        count("*"), F.sum(expr(f"xxhash64({hash_args})").cast("decimal(38, 0)"))
    ).first()
