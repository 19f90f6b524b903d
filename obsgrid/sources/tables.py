"""Read and write Parquet tables and nested JSON records, and overwrite partitions."""

import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from obsgrid.schema import quote_identifier
from obsgrid.session import override_conf
from obsgrid.sources.storage import exists, resolve_hadoop_path, scratch_folder

# Entries an incomplete write can leave in a table folder: part files, temp files, partitions and Spark staging files.
_TABLE_ENTRY_PATTERN = re.compile(
    r"\.?part-|\.[0-9a-f]{32}\.draft|\w+=|_temporary|\.spark-staging-"
)

# Limits memory use, since each open file has buffers for all its columns.
_MAX_OPEN_FILES = 16

_WRITE_OPTIONS = {"parquet": {}, "json": {"ignoreNullFields": "false"}}
_READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named input table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(
    spark: SparkSession, path: str, schema: StructType | str, form: str = "parquet"
) -> DataFrame:
    """Read a stored table. The explicit schema preserves types and column order, and handles empty tables."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    reader = spark.read.format(form).schema(schema).options(**_READ_OPTIONS[form])
    return reader.load(path).selectExpr(*map(quote_identifier, schema.names))


def read_partitions(
    spark: SparkSession,
    base_path: str,
    folders: Sequence[str],
    schema: StructType | str,
) -> DataFrame:
    """Read the given partition folders of a Parquet table, specified relative to `base_path`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not folders:
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).option("basePath", base_path)
    return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).selectExpr(
        *map(quote_identifier, schema.names)
    )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet, as on the first run."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def concurrent_partition_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that lets each task write to several partitions concurrently.

    Spark would otherwise sort all of a task's rows by partition first, and spill several times their Parquet
    size. A task that exceeds the open file limit falls back to sorting only its remaining rows.
    """
    return override_conf(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), form: str = "parquet"
) -> DataFrame:
    """Write rows as Parquet or JSON Lines part files, overwriting any existing table.

    Returns the table read back from storage, so downstream steps do not recompute the rows. Raises
    `FileExistsError` if the path contains anything other than a table.
    """
    _require_empty_or_table_dir(rows.sparkSession, path)
    options = {"partitionOverwriteMode": "static", **_WRITE_OPTIONS[form]}
    rows.write.save(path, form, "overwrite", list(partition_by), **options)
    return read_table(rows.sparkSession, path, rows.schema, form)


def write_in_turns(
    batches: Sequence[DataFrame], path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like `write_table`, but with one job per batch. Only the last job writes the `_SUCCESS` marker."""
    spark = batches[0].sparkSession
    _require_empty_or_table_dir(spark, path)
    for batch_no, batch_df in enumerate(batches, 1):
        writer = batch_df.write.option("partitionOverwriteMode", "static")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", batch_no == len(batches)
        )
        writer.parquet(
            path, "overwrite" if batch_no == 1 else "append", list(partition_by)
        )
    return read_table(spark, path, batches[0].schema)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite.

    Spark commits the partitions one at a time, so use this only for results that a job retry recomputes.
    Data that must survive an interrupted job belongs in a `VersionedTable`.
    """
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, "overwrite", list(partition_by))


def gathered(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance rows so that small partitions produce one file each and large ones are split across tasks.

    The shuffle is worthwhile when every task holds rows from many partitions, as when partitioning by month.
    """
    return rows.hint("rebalance", *partition_by)


@contextmanager
def staged(rows: DataFrame, max_records_per_file: int = 0) -> Iterator[DataFrame]:
    """Materialize rows shared by several outputs in a temporary table that is deleted on exit.

    A `max_records_per_file` of 0 means no limit.
    """
    with scratch_folder(rows.sparkSession, "staged") as temp_dir:
        rows.write.option("maxRecordsPerFile", max_records_per_file).parquet(
            temp_dir, "append"
        )
        yield read_table(rows.sparkSession, temp_dir, rows.schema)


def _require_empty_or_table_dir(spark: SparkSession, path: str) -> None:
    if not _is_empty_or_table_dir(spark, path):
        raise FileExistsError(
            f"{path} holds other files than a table's, and is left as it is"
        )


def _is_empty_or_table_dir(spark: SparkSession, path: str) -> bool:
    if not exists(spark, path) or exists(spark, f"{path}/_SUCCESS"):
        return True
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return all(
        _TABLE_ENTRY_PATTERN.match(entry.getPath().getName())
        for entry in filesystem.listStatus(hadoop_path)
    )
