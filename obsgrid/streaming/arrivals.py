"""Streaming jobs for immutable archives and station files.

Unreadable input is quarantined in `<output>/quarantine/batch=<number>` and never fails the stream. A file that
overwrites an earlier one is not reprocessed, but `landing.read_arrivals` reports it; use the `cycle` job to
process such updates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from obsgrid.functions.fields import select_measures
from obsgrid.operators.heatmaps import (
    GRID_DEGREES,
    heatmap_grid,
    heatmap_points,
    with_heatmap_scale,
)
from obsgrid.operators.joins import broadcast_if_small, null_safe_join
from obsgrid.operators.means import mean_of_monthly_means, means_from_sums, monthly_sums
from obsgrid.operators.readings import (
    parse_dated_readings,
    required_raw_columns,
    parse_readings,
)
from obsgrid.plans.intake import ingest_lines
from obsgrid.schema import (
    DEFAULT_REQUEST,
    LOCATION_COLUMNS,
    Measure,
    build_measure_schema,
)
from obsgrid.session import checkpoint
from obsgrid.sources.archives import open_listed_archives, scan_members
from obsgrid.sources.batches import has_batch, read_batches, write_batch
from obsgrid.sources.station_files import read_listed_files, scan_files
from obsgrid.sources.tables import read_table_or_empty, replace_partitions
from obsgrid.streaming.landing import EVERY_MINUTE, Landing, Trigger, for_each_arrival
from obsgrid.streaming.summaries import current_months


def ingest_readings(
    archives: Landing,
    output_dir: str,
    requested_fields: str = DEFAULT_REQUEST,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Append readings from new archives to `<output_dir>/readings` exactly once, partitioned by year and batch.

    Each batch overwrites only its own partitions, so replays are idempotent.
    """
    measures = select_measures(requested_fields)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = scan_members(
            open_listed_archives(_filter_first_copies(batch_df)),
            required_raw_columns(measures),
        )
        with ingest_lines(
            lines_df, f"{output_dir}/quarantine/batch={batch_id}"
        ) as raw_df:
            lineage_columns = [
                "archive_path",
                "member",
                "line_no",
                "data_year",
                lit(batch_id).alias("batch"),
            ]
            readings_df = parse_readings(raw_df, measures, lineage_columns)
            replace_partitions(
                readings_df, f"{output_dir}/readings", ["data_year", "batch"]
            )

    return for_each_arrival(archives, output_dir, process_batch, trigger)


def read_ingested_readings(
    spark: SparkSession, output_dir: str, requested_fields: str = DEFAULT_REQUEST
) -> DataFrame:
    """Read the readings written by `ingest_readings`."""
    ddl = (
        "data_year int, archive_path string, member string, line_no long, station string, "
        f"ts timestamp_ntz, lat double, lon double, {build_measure_schema(select_measures(requested_fields))}"
    )
    return read_table_or_empty(spark, f"{output_dir}/readings", ddl)


def refresh_maps(
    archives: Landing,
    output_dir: str,
    requested_fields: str = DEFAULT_REQUEST,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Update `<output_dir>/monthly` and the scaled heatmap in `<output_dir>/layers` as archives arrive."""
    measures = select_measures(requested_fields)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = scan_members(
            open_listed_archives(_filter_first_copies(batch_df)),
            required_raw_columns(measures),
        )
        points_df = _update_monthly_and_get_points(
            lines_df, batch_id, output_dir, measures
        )
        replace_partitions(
            with_heatmap_scale(heatmap_points(points_df)),
            f"{output_dir}/layers",
            ["field"],
        )

    return for_each_arrival(archives, output_dir, process_batch, trigger)


def read_maps(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the heatmap layers written by `refresh_maps`."""
    ddl = "field string, x double, y double, value double, intensity double"
    return read_table_or_empty(spark, f"{output_dir}/layers", ddl)


def refresh_grid(
    files: Landing,
    output_dir: str,
    requested_fields: str = DEFAULT_REQUEST,
    degrees: float = GRID_DEGREES,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Update `<output_dir>/monthly` and the gridded heatmap in `<output_dir>/grid` as CSV files arrive."""
    measures = select_measures(requested_fields)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = scan_files(
            read_listed_files(_filter_first_copies(batch_df)),
            required_raw_columns(measures),
        )
        points_df = _update_monthly_and_get_points(
            lines_df, batch_id, output_dir, measures
        )
        replace_partitions(
            heatmap_grid(points_df, degrees), f"{output_dir}/grid", ["field"]
        )

    return for_each_arrival(files, output_dir, process_batch, trigger)


def read_grid(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the heatmap grid written by `refresh_grid`."""
    ddl = "field string, cell_row int, cell_col int, points long, value double"
    return read_table_or_empty(spark, f"{output_dir}/grid", ddl)


def _filter_first_copies(listing_df: DataFrame) -> DataFrame:
    return listing_df.filter(col("copy") == 1)


def _update_monthly_and_get_points(
    lines_df: DataFrame, batch_id: int, output_dir: str, measures: Sequence[Measure]
) -> DataFrame:
    """Upsert totals and means for the months affected by a batch, then return all map points."""
    spark = lines_df.sparkSession
    table_path = f"{output_dir}/monthly"
    keys = [*LOCATION_COLUMNS, "month"]
    if not has_batch(spark, table_path, batch_id):
        with ingest_lines(
            lines_df, f"{output_dir}/quarantine/batch={batch_id}"
        ) as raw_df:
            new_sums_df = checkpoint(
                monthly_sums(parse_dated_readings(raw_df, measures), measures)
            )
        stored_df = read_batches(
            spark, table_path, new_sums_df.schema.toNullable().toDDL()
        )
        previous_df = current_months(
            null_safe_join(
                stored_df, broadcast_if_small(new_sums_df.select(*keys)), keys, "semi"
            )
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in new_sums_df.drop(*keys).columns
        ]
        updated_df = (
            new_sums_df.unionByName(previous_df)
            .groupBy(*keys)
            .agg(*sum_exprs, *means_from_sums(measures))
        )
        write_batch(spark, updated_df, table_path, batch_id)
    monthly_df = read_batches(
        spark,
        table_path,
        f"lat double, lon double, month string, {build_measure_schema(measures)}",
    )
    return mean_of_monthly_means(current_months(monthly_df), measures)
