"""Export the published readings and derived datasets for consumers who do not use this library.

A release folder holds three datasets as plain Parquet shards, each in its own folder and without
superseded rows: `readings`, `monthly_means` and `map_points`. `manifest` lists every shard in JSON Lines
format, and `release.json` records whether the release is complete.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, substr, when

from obsgrid.functions.fields import select_measures
from obsgrid.operators.means import monthly_means
from obsgrid.operators.readings import parse_dated_readings, drop_null_coordinates
from obsgrid.plans.publishing import published_table
from obsgrid.schema import (
    RAW_COLUMNS,
    DEFAULT_REQUEST,
    LOCATION_COLUMNS,
    OBSERVATION_SCHEMA,
)
from obsgrid.session import checkpoint, get_default_task_count
from obsgrid.sources import storage
from obsgrid.sources.listing import list_files
from obsgrid.sources.tables import read_table, write_table
from obsgrid.sources.versions import VersionedTable, parse_partition_values

DATASETS = ("readings", "monthly_means", "map_points")

_ROW_GROUP_ROWS = 100_000
_MANIFEST_DDL = "file string, records long, bytes long, sha256 string"
_MANIFEST = pa.schema(
    {"file": pa.utf8(), "records": pa.int64(), "bytes": pa.int64(), "sha256": pa.utf8()}
)
# Matches non-data files: release metadata, and the _SUCCESS markers and checksums that Spark writes.
_NO_DATA = r"^manifest/|^release\.json\z|/_SUCCESS\z|(^|/)\.[^/]*\.crc\z"


def release(
    spark: SparkSession, published: str, folder: str, request: str = DEFAULT_REQUEST
) -> DataFrame:
    """Write a snapshot of a published table to `folder`, overwriting any previous release.

    `published` is the output folder of `publish_by_year`. The release is marked incomplete before any data is
    written, and complete only after its manifest, which is returned. To recover from an interruption, rerun it.
    """
    table = published_table(spark, published)
    if not table.exists():
        raise FileNotFoundError(f"nothing has been published in {published}")
    measures = select_measures(request)
    storage.replace_text(
        spark, f"{folder}/release.json", json.dumps({"complete": False})
    )
    readings = _copy_readings(table, f"{folder}/readings")
    monthly = monthly_means(parse_dated_readings(readings, measures), measures)
    monthly = write_table(monthly, f"{folder}/monthly_means")
    points = monthly.groupBy(*LOCATION_COLUMNS).agg(
        *(avg(m.name).alias(m.name) for m in measures)
    )
    write_table(drop_null_coordinates(points), f"{folder}/map_points")

    manifest = write_table(
        _scan_data_files(spark, folder), f"{folder}/manifest", form="json"
    )
    totals = (
        manifest.agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
        .first()
        .asDict()
    )
    storage.replace_text(
        spark, f"{folder}/release.json", json.dumps({"complete": True, **totals})
    )
    return manifest


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the latest release in `folder` is complete."""
    marker_path = f"{folder}/release.json"
    return (
        storage.exists(spark, marker_path)
        and json.loads(storage.read_text(spark, marker_path))["complete"]
    )


def verify_release(spark: SparkSession, folder: str) -> DataFrame:
    """Verify a release, or a copy of one, against its manifest.

    Returns each `file` that has a `problem`: 'missing', 'altered' or 'extra'. Raises ValueError if the
    release is incomplete.
    """
    if not is_complete(spark, folder):
        raise ValueError(f"{folder} holds no complete release")
    manifest = read_table(spark, f"{folder}/manifest", _MANIFEST_DDL, "json")
    joined = _scan_data_files(spark, folder).join(
        manifest.selectExpr("file", "sha256 as promised"), "file", "full"
    )
    problem = (
        when(col("sha256").isNull(), "missing")
        .when(col("promised").isNull(), "extra")
        .when(col("sha256") != col("promised"), "altered")
    )
    return checkpoint(joined.select("file", problem.alias("problem")).dropna())


def _copy_readings(table: VersionedTable, path: str) -> DataFrame:
    """Copy each current file to a shard in columnar batches, which is several times faster than row by row.

    Tasks copy as a side effect of an empty write, which replaces the previous table and marks this one complete.
    """
    spark = table.spark
    files = list(table.files(table.folders()))
    root = storage.qualify_path(spark, path)
    run_id = uuid.uuid4().hex
    sources = list(
        zip(
            table.locations(files),
            (int(parse_partition_values(file)[0]) for file in files),
        )
    )

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            _copy_file(*sources[index], f"{root}/part-{index:05}-{run_id}.parquet")
        return iter(())

    file_indices = spark.range(
        len(sources), numPartitions=get_default_task_count(spark)
    )
    return write_table(file_indices.mapInArrow(copy_files, OBSERVATION_SCHEMA), path)


def _copy_file(source: str, year: int, target: str) -> None:
    """Copy a published file, adding `data_year` as a column since the source has it only in its partition path."""
    column_types = {
        **dict.fromkeys(RAW_COLUMNS, pa.utf8()),
        "data_year": pa.int32(),
        "landed_at": pa.timestamp("us"),
    }
    with (
        storage.open_in_task(source) as source_file,
        storage.open_atomic_write(*storage.resolve_arrow_path(target)) as target_file,
        pq.ParquetWriter(
            target_file, schema := pa.schema(column_types), store_schema=False
        ) as writer,
    ):
        for batch in pq.ParquetFile(source_file).iter_batches(
            _ROW_GROUP_ROWS, use_threads=False
        ):
            with_year = batch.append_column(
                "data_year", pa.repeat(pa.scalar(year, pa.int32()), len(batch))
            )
            writer.write_batch(with_year.select(schema.names).cast(schema))


def _scan_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a manifest entry for each data file on the executors. Non-Parquet files have null `records`."""
    root = storage.qualify_path(spark, folder)

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_build_manifest_entry(root, name) for name in batch[0].to_pylist()],
                _MANIFEST,
            )

    files = list_files(spark, root, "").select(
        substr("path", lit(len(root) + 2)).alias("file")
    )
    data_files = files.filter(~col("file").rlike(_NO_DATA))
    return data_files.repartition(get_default_task_count(spark), "file").mapInArrow(
        build_entries, _MANIFEST_DDL
    )


def _build_manifest_entry(root: str, relative_path: str) -> dict:
    with storage.open_in_task(f"{root}/{relative_path}") as file:
        digest = hashlib.file_digest(file, "sha256").hexdigest()
        entry = {"file": relative_path, "bytes": file.size(), "sha256": digest}
        try:
            return entry | {"records": pq.read_metadata(file).num_rows}
        except (pa.ArrowInvalid, OSError):
            return entry
