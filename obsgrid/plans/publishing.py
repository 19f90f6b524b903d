"""Jobs that incrementally update tables as years are published, files are reissued and deliveries arrive.

Every job is idempotent: repeating it, or rerunning it after an interruption, produces the same table.
"""

import zlib
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, ifnull, lit

from obsgrid.functions.times import parse_timestamp
from obsgrid.operators import revisions
from obsgrid.operators.means import means_from_sums, monthly_sums
from obsgrid.operators.readings import parse_dated_readings, drop_header_rows
from obsgrid.schema import (
    RAW_COLUMNS,
    DEFAULT_MEASURES,
    LOCATION_COLUMNS,
    MEASURES,
    OBSERVATION_SCHEMA,
    Measure,
    build_measure_schema,
    require_columns,
)
from obsgrid.session import checkpoint, override_conf
from obsgrid.sources.batches import append_batch, read_batches
from obsgrid.sources.storage import glob_paths
from obsgrid.sources.tables import gathered, write_table
from obsgrid.sources.versions import VersionedTable, parse_partition_values

_PARTITIONS = ("data_year", "buckets", "bucket")


class TableLayout(NamedTuple):
    """Bucketing and file size settings for each year of published readings.

    Reissuing a file rewrites its bucket of stations, which holds up to about `bucket_bytes` of CSV text.
    A smaller year still gets up to `few_buckets` buckets, provided it has enough data for a row group in each.
    Reading a station scans its own rows plus about one extra row group per file in its bucket.
    Files smaller than `small_file_bytes` are compacted when their bucket is rewritten.
    """

    bucket_bytes: int = 2 << 30
    row_group_bytes: int = 8 << 20
    few_buckets: int = 8
    small_file_bytes: int = 512 << 10

    def buckets(self, year_bytes: int) -> int:
        """Return the number of buckets for a year of the given size."""
        min_buckets = -(-year_bytes // self.bucket_bytes)
        return max(
            min_buckets, min(self.few_buckets, year_bytes // self.row_group_bytes)
        )


def published_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table `<output>/readings`, partitioned as `data_year=<year>/buckets=<count>/bucket=<number>`.

    A station's bucket is the CRC-32 of its id modulo the year's bucket count. Files are sorted by station
    and date.
    """
    return VersionedTable(spark, f"{output}/readings", *_PARTITIONS)


def publish_by_year(
    rows: DataFrame, output: str, layout: TableLayout = TableLayout()
) -> None:
    """Publish raw readings, atomically overwriting only the year partitions present in the input.

    Each year's size in bytes is computed first to determine its bucket count.
    """
    table = published_table(rows.sparkSession, output)
    readings = _select_raw_readings(rows)
    bucketed = _assign_buckets(readings, _compute_bucket_counts(readings, layout))
    table.replace_partitions(_sort_and_write_buckets(table, bucketed, layout))


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by `publish_by_year`."""
    return published_table(spark, output).read(OBSERVATION_SCHEMA)


def read_station(spark: SparkSession, output: str, station: str) -> DataFrame:
    """Read a station's published readings, pruning to one bucket per year and the matching row groups."""
    table = published_table(spark, output)
    station_hash = zlib.crc32(station.encode())

    def is_station_bucket(folder: str) -> bool:
        _, num_buckets, bucket = map(int, parse_partition_values(folder))
        return station_hash % num_buckets == bucket

    folders = list(filter(is_station_bucket, table.folders()))
    return table.read(OBSERVATION_SCHEMA, folders).filter(col("station") == station)


def apply_editions(
    reissues: DataFrame, output: str, layout: TableLayout = TableLayout()
) -> None:
    """Replace published files with their latest editions, rewriting only the affected buckets.

    A published year keeps its bucket count. Large files are copied individually without the replaced
    rows, so only the editions and the small files compacted with them are shuffled. Reissued
    readings without a station go to `<output>/quarantine`.
    """
    write_table(
        drop_header_rows(reissues).filter(col("station").isNull()),
        f"{output}/quarantine",
    )
    table = published_table(reissues.sparkSession, output)
    editions = _select_raw_readings(revisions.get_latest_editions(reissues))
    bucket_counts = {
        int(year): int(buckets)
        for year, buckets, _ in map(parse_partition_values, table.folders())
    }
    new_year_rows = editions.filter(~col("data_year").isin(list(bucket_counts)))
    editions = _assign_buckets(
        editions, bucket_counts | _compute_bucket_counts(new_year_rows, layout)
    )
    affected_partitions = table.folders(touched_by=editions)
    file_sizes = table.files(affected_partitions)
    large_files = {
        file for file, size in file_sizes.items() if size >= layout.small_file_bytes
    }
    merged = revisions.replace_files(
        table.read(editions.schema, sorted(file_sizes.keys() - large_files)), editions
    )
    written = _sort_and_write_buckets(table, merged, layout)
    if large_files:
        unchanged_rows = revisions.drop_reissued_files(
            table.read(editions.schema, sorted(large_files)), editions
        )
        # A very high open cost stops Spark from packing files together, so each task sorts at most one file.
        with override_conf(table.spark, "spark.sql.files.openCostInBytes", 1 << 40):
            written += _write_presorted(table, unchanged_rows, layout)
    table.commit(written, affected_partitions)


def read_report_versions(
    spark: SparkSession, output: str, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> DataFrame:
    """Read the report versions from the batches in `<output>/reports`, which are partitioned by month."""
    ddl = (
        "station string, ts timestamp_ntz, report_type string, month string, has_original boolean, "
        f"landed_at timestamp_ntz, is_reissue boolean, {build_measure_schema(measures)}, lat double, lon double"
    )
    return read_batches(spark, f"{output}/reports", ddl)


def resolve_current_reports(versions: DataFrame) -> DataFrame:
    """Deduplicate the batches of `<output>/reports`, keeping the current version of each report."""
    return revisions.get_current_versions(versions.drop("batch"))


def upsert_readings(
    rows: DataFrame,
    output: str,
    is_reissue: bool,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
) -> DataFrame:
    """Upsert raw rows into `<output>/reports` as a new batch, and return the current reports.

    Readings without a station or a valid timestamp go to `<output>/quarantine`.
    """
    spark = rows.sparkSession
    _require_same_measures(
        spark, glob_paths(spark, f"{output}/reports/batch=*/month=*"), measures
    )
    has_null_key = col("station").isNull() | parse_timestamp(col("obs_date")).isNull()
    origin = "reissues" if is_reissue else "observations"
    write_table(
        drop_header_rows(rows).filter(has_null_key),
        f"{output}/quarantine/origin={origin}",
    )
    versions = revisions.to_report_versions(rows, is_reissue, measures)
    append_batch(resolve_current_reports(versions), f"{output}/reports", ["month"])
    return resolve_current_reports(read_report_versions(spark, output, measures))


def merge_delivery(
    rows: DataFrame,
    number: int,
    table: str,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
) -> None:
    """Merge one delivery of raw rows into the stored monthly means, unless it was already applied.

    The table stores the sum and count for each mean, so earlier deliveries are never reread. Only the
    affected month partitions are rewritten.
    """
    monthly_table = VersionedTable(rows.sparkSession, table, "month")
    change_id = f"delivery-{number}"
    if monthly_table.has(change_id):
        return
    keys = [*LOCATION_COLUMNS, "month"]
    delivery = monthly_sums(parse_dated_readings(rows, measures), measures).withColumn(
        "deliveries", lit(1)
    )
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in delivery.drop(*keys).schema
    ]
    delivery = checkpoint(delivery.withColumn("last_delivery", lit(number)))
    _require_same_measures(
        rows.sparkSession, monthly_table.locations(monthly_table.folders()), measures
    )
    affected_partitions = monthly_table.folders(touched_by=delivery)
    combined = monthly_table.read(delivery.schema, affected_partitions).unionByName(
        delivery
    )
    last_delivery = F.max("last_delivery").alias("last_delivery")
    merged = combined.groupBy(*keys).agg(
        *sum_exprs, last_delivery, *means_from_sums(measures)
    )
    monthly_table.commit(
        monthly_table.write(gathered(merged, "month")), affected_partitions, [change_id]
    )


def merge_yearly_deliveries(
    rows: DataFrame, table: str, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> None:
    """Merge raw rows as one delivery per calendar year of `landed_at`, oldest first."""
    for (year,) in sorted(rows.select(F.year("landed_at")).distinct().collect()):
        # Use a range predicate so that pushdown can skip the other years' row groups.
        year_start, year_end = (
            f"timestamp_ntz'{year:04}-{suffix}'"
            for suffix in ("01-01", "12-31 23:59:59.999999")
        )
        merge_delivery(
            rows.filter(f"landed_at between {year_start} and {year_end}"),
            year,
            table,
            measures,
        )


def read_monthly_means(
    spark: SparkSession, table: str, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> DataFrame:
    """Read the monthly means maintained by `merge_delivery`; empty before the first delivery."""
    ddl = f"lat double, lon double, month string, readings long, {build_measure_schema(measures)}"
    return VersionedTable(spark, table, "month").read(
        f"{ddl}, deliveries int, last_delivery int"
    )


def _require_same_measures(
    spark: SparkSession, folders: Sequence[str], measures: Sequence[Measure]
) -> None:
    """Raise ValueError if the table's measure columns differ from `measures`. Checks only the first folder."""
    for folder in folders[:1]:
        stored_measures = {measure.name for measure in MEASURES}.intersection(
            spark.read.parquet(folder).columns
        )
        if mismatched := stored_measures ^ {measure.name for measure in measures}:
            raise ValueError(
                f"{folder} was built with other columns: {', '.join(sorted(mismatched))}"
            )


def _select_raw_readings(rows: DataFrame) -> DataFrame:
    columns = [*RAW_COLUMNS, "data_year", "landed_at"]
    require_columns(rows, columns)
    return drop_header_rows(rows).selectExpr(*columns)


def _compute_bucket_counts(readings: DataFrame, layout: TableLayout) -> dict[int, int]:
    """Return the bucket count for each year, based on its size in bytes.

    Columns are measured in batches because Spark skips whole-stage codegen for scans of over 100 columns.
    """
    partial_sizes = (
        readings.selectExpr(
            "data_year",
            f"octet_length(concat_ws('', {', '.join(columns)})) + {len(columns)} n",
        )
        for columns in batched(RAW_COLUMNS, 32)
    )
    year_sizes = (
        reduce(DataFrame.union, partial_sizes).groupBy("data_year").sum("n").collect()
    )
    return {year: layout.buckets(size) for year, size in year_sizes}


def _assign_buckets(readings: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    counts_by_year = expr(
        f"map({', '.join(f'{year}, {count}' for year, count in counts.items())})"
    )
    num_buckets = counts_by_year.cast("map<int, int>")[col("data_year")]
    bucket = (crc32(ifnull("station", lit(""))) % num_buckets).cast("int")
    return readings.withColumns({"buckets": num_buckets, "bucket": bucket})


def _sort_and_write_buckets(
    table: VersionedTable, bucketed: DataFrame, layout: TableLayout
) -> list[str]:
    """Write each small bucket as one sorted file, and split large ones by size, even within a station."""
    return _write_presorted(table, gathered(bucketed, *_PARTITIONS), layout)


def _write_presorted(
    table: VersionedTable, bucketed: DataFrame, layout: TableLayout
) -> list[str]:
    sorted_rows = bucketed.sortWithinPartitions(*_PARTITIONS, "station", "obs_date")
    return table.write(sorted_rows, **{"parquet.block.size": layout.row_group_bytes})
