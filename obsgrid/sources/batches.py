"""Incremental tables, stored as plain Parquet in `<table>/batch=<number>` folders.

Each batch stores only the changed rows. The table's reducer, an ordinary group-by aggregation, merges all
batches into the current state. Any Parquet reader can do the same; for most tables it means keeping the latest
row per key. A batch is committed once Spark has written the `_SUCCESS` marker to its folder.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from obsgrid.sources.storage import exists, glob_paths
from obsgrid.sources.tables import empty_table, gathered, read_partitions, write_table

# Merges batch rows into the current state. Compacting earlier batches first must not change the result.
BatchReducer = Callable[[DataFrame], DataFrame]


def keep_latest_by(keys: Sequence[str]) -> BatchReducer:
    """Return a reducer that keeps the row with the highest `batch` for each key."""

    def keep_latest(df: DataFrame) -> DataFrame:
        latest = max_by(struct(*df.drop("batch", *keys).columns), "batch").alias("last")
        return df.groupBy(*keys).agg(latest).select(*keys, "last.*")

    return keep_latest


def list_batch_numbers(spark: SparkSession, table: str) -> list[int]:
    """Return the numbers of a table's committed batches in ascending order."""
    markers = glob_paths(spark, f"{table}/batch=*/_SUCCESS")
    return sorted(
        int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
    )


def has_batch(spark: SparkSession, table: str, batch_number: int) -> bool:
    """Return whether the given batch is committed."""
    return exists(spark, f"{table}/batch={batch_number}/_SUCCESS")


def write_batch(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    batch_number: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a batch idempotently: skip it if already committed, and overwrite it if incomplete."""
    if not has_batch(spark, table, batch_number):
        # Rebind to `spark`: a stream's session has adaptive query execution disabled, but `gathered` needs it.
        rebound = empty_table(spark, df.schema).union(df)
        write_table(
            gathered(rebound, *partition_by),
            f"{table}/batch={batch_number}",
            partition_by,
        )


def append_batch(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as the table's next batch."""
    spark = df.sparkSession
    write_batch(
        spark,
        df,
        table,
        max(list_batch_numbers(spark, table), default=-1) + 1,
        partition_by,
    )


def read_batches(spark: SparkSession, table: str, ddl: str) -> DataFrame:
    """Read the `ddl` columns and `batch` from all committed batches. The result is empty if there are none.

    Batches merged by `compact_batches` are read from its snapshot, under the number of the last merged batch.
    """

    def read(root: str, batch_numbers: list[int]) -> DataFrame:
        return read_partitions(
            spark,
            root,
            [f"batch={number}" for number in batch_numbers],
            f"{ddl}, batch long",
        )

    last_compacted = list_batch_numbers(spark, f"{table}/_compacted")[-1:]
    uncompacted = read(
        table,
        [
            n
            for n in list_batch_numbers(spark, table)
            if n > max(last_compacted, default=-1)
        ],
    )
    return (
        read(f"{table}/_compacted", last_compacted).union(uncompacted)
        if last_compacted
        else uncompacted
    )


def compact_batches(
    spark: SparkSession,
    table: str,
    reducer: BatchReducer,
    partition_by: Sequence[str] = (),
) -> int:
    """Merge all committed batches into `<table>/_compacted/batch=<last>` and return the batch count.

    Compaction keeps reads cheap as batches accumulate. It modifies no other files, so the job writing to the
    table can keep running. The snapshot contains only the current rows, for readers that cannot aggregate.
    """
    batch_numbers = list_batch_numbers(spark, table)
    if batch_numbers:
        # The first batches may be empty, in which case they have no file to infer the schema from.
        folders = (f"{table}/batch={number}" for number in reversed(batch_numbers))
        file_glob = "/".join([*(f"{name}=*" for name in partition_by), "*.parquet"])
        if non_empty_folder := next(
            (
                folder
                for folder in folders
                if glob_paths(spark, f"{folder}/{file_glob}")
            ),
            None,
        ):
            df = read_batches(
                spark, table, spark.read.parquet(non_empty_folder).schema.toDDL()
            )
            snapshot = reducer(df.filter(col("batch") <= batch_numbers[-1]))
            write_batch(
                spark, snapshot, f"{table}/_compacted", batch_numbers[-1], partition_by
            )
    return len(batch_numbers)
