"""The end-to-end analysis as a streaming job, with support for republished archives.

Only the latest readable copy of each archive path is used. The job maintains these tables under `output_dir`:

- `readings`: each copy's raw readings per location, as nested records;
- `sums`: each copy's monthly totals per location;
- `series`: one nested monthly series per location, aggregated across copies;
- `layers`: a scaled heatmap layer per field;
- `copies`: each readable copy, with its ingestion batch (`taken_in`) and the batch of the copy it `replaced`;
- `quarantine/batch=<number>`: unreadable input and invalid dates.

The first two are versioned tables, so a copy is replaced atomically. They are partitioned by batch and by a hash
bucket of the archive path, so a replacement rewrites only the few archives in the same partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from obsgrid.functions.fields import select_measures
from obsgrid.operators import means
from obsgrid.operators.heatmaps import heatmap_points, with_heatmap_scale
from obsgrid.operators.joins import broadcast_if_small, null_safe_join
from obsgrid.operators.readings import parse_dated_readings, required_raw_columns
from obsgrid.plans.intake import ingest_lines
from obsgrid.schema import DEFAULT_REQUEST, LOCATION_COLUMNS, Measure
from obsgrid.session import checkpoint
from obsgrid.sources.archives import (
    UNREADABLE_ARCHIVE,
    open_listed_archives,
    scan_members,
)
from obsgrid.sources.batches import has_batch, keep_latest_by, read_batches, write_batch
from obsgrid.sources.tables import gathered, read_table, write_table
from obsgrid.sources.versions import VersionedTable
from obsgrid.streaming.landing import EVERY_MINUTE, Landing, Trigger, for_each_arrival

# Merge function for the `series` table. A null series is a tombstone for a location with no readings left.
merge_latest_series = keep_latest_by(LOCATION_COLUMNS)

_NUM_BUCKETS = 8
_PARTITION_COLUMNS = ("batch", "bucket")


def start_incremental_analysis(
    archives: Landing,
    output_dir: str,
    requested_fields: str = DEFAULT_REQUEST,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Start a stream that updates readings, series and layers as archives arrive or are replaced.

    Writes to each table are idempotent per batch, so replaying an interrupted batch completes it.
    """
    spark = archives.spark
    measures = select_measures(requested_fields)
    readings_table, sums_table = (
        VersionedTable(spark, f"{output_dir}/{name}", *_PARTITION_COLUMNS)
        for name in ("readings", "sums")
    )

    def process_batch(listing_df: DataFrame, batch_id: int) -> None:
        quarantine_path = f"{output_dir}/quarantine/batch={batch_id}"
        keys = ["archive_path"]
        lines_df = scan_members(
            open_listed_archives(listing_df), required_raw_columns(measures)
        )
        with ingest_lines(lines_df, quarantine_path) as raw_df:
            previous_copies_df = read_copies(spark, output_dir).filter(
                col("batch") < batch_id
            )
            new_copies_df = _get_readable_copies(
                listing_df, quarantine_path, previous_copies_df
            )
            outdated_df = new_copies_df.dropna(subset="replaced").selectExpr(
                "archive_path", "replaced as batch"
            )
            new_sums_df = means.monthly_sums(
                parse_dated_readings(raw_df, measures, keys),
                measures,
                [*keys, *LOCATION_COLUMNS],
            )
            new_sums_df = checkpoint(new_sums_df)
            # Refresh the series first, while the sums table still holds the outdated copies' locations.
            _refresh_series(
                f"{output_dir}/series",
                sums_table,
                new_sums_df,
                outdated_df,
                batch_id,
                measures,
            )
            _replace_outdated_rows(sums_table, new_sums_df, outdated_df, batch_id)
            _replace_outdated_rows(
                readings_table,
                means.nest_readings_by_location(raw_df, measures, keys),
                outdated_df,
                batch_id,
            )
        write_batch(
            spark,
            new_copies_df.selectExpr("*", f"{batch_id}L as taken_in"),
            f"{output_dir}/copies",
            batch_id,
        )
        points_df = means.mean_of_monthly_means(
            means.explode_monthly_series(
                read_series(spark, output_dir, requested_fields)
            ),
            measures,
        )
        write_table(
            with_heatmap_scale(heatmap_points(points_df)),
            f"{output_dir}/layers",
            ["field"],
        )

    return for_each_arrival(archives, output_dir, process_batch, trigger)


def read_readings(
    spark: SparkSession, output_dir: str, requested_fields: str = DEFAULT_REQUEST
) -> DataFrame:
    """Read the nested raw `readings` of the current copies, by archive and location."""
    ddl = f"archive_path string, part long, {means.histories_schema(select_measures(requested_fields))}"
    return VersionedTable(spark, f"{output_dir}/readings", *_PARTITION_COLUMNS).read(
        ddl
    )


def read_series(
    spark: SparkSession, output_dir: str, requested_fields: str = DEFAULT_REQUEST
) -> DataFrame:
    """Read the nested monthly `series` for each location with at least one dated reading."""
    measure_fields = ", ".join(
        f"{measure.name}: double" for measure in select_measures(requested_fields)
    )
    ddl = (
        f"lat double, lon double, series array<struct<month: string, {measure_fields}>>"
    )
    return merge_latest_series(read_batches(spark, f"{output_dir}/series", ddl)).dropna(
        subset="series"
    )


def read_copies(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the `archive_path` and `batch` of each readable copy, and the batch of the copy it `replaced`."""
    copies_df = read_batches(
        spark,
        f"{output_dir}/copies",
        "archive_path string, taken_in long, replaced long",
    )
    return copies_df.drop("batch").withColumnRenamed("taken_in", "batch")


def _get_readable_copies(
    listing_df: DataFrame, quarantine_path: str, previous_copies_df: DataFrame
) -> DataFrame:
    quarantine_df = read_table(
        listing_df.sparkSession, quarantine_path, "archive_path string, reason string"
    )
    incoming_df = listing_df.select(col("name").alias("archive_path"))
    readable_df = incoming_df.join(
        quarantine_df.filter(col("reason") == UNREADABLE_ARCHIVE),
        "archive_path",
        "left_anti",
    )
    latest_copies_df = previous_copies_df.groupBy("archive_path").agg(
        F.max("batch").alias("replaced")
    )
    return checkpoint(readable_df.join(latest_copies_df, "archive_path", "left"))


def _refresh_series(
    series_path: str,
    sums_table: VersionedTable,
    new_sums_df: DataFrame,
    outdated_df: DataFrame,
    batch_id: int,
    measures: Sequence[Measure],
) -> None:
    """Recompute and write the series for each location with added or removed readings."""
    if has_batch(sums_table.spark, series_path, batch_id):
        return
    stored_df = sums_table.read(new_sums_df.schema)
    outdated_paths_df = broadcast_if_small(outdated_df.select("archive_path"))
    removed_df, retained_df = (
        stored_df.join(outdated_paths_df, "archive_path", how)
        for how in ("semi", "anti")
    )
    affected_locations_df = checkpoint(
        new_sums_df.unionByName(removed_df).select(*LOCATION_COLUMNS).distinct()
    )
    current_sums_df = null_safe_join(
        retained_df, affected_locations_df, LOCATION_COLUMNS, "semi"
    ).unionByName(new_sums_df)
    monthly_df = current_sums_df.groupBy(*LOCATION_COLUMNS, "month").agg(
        *means.means_from_sums(measures)
    )
    series_df = null_safe_join(
        affected_locations_df,
        means.monthly_series(monthly_df, measures),
        LOCATION_COLUMNS,
        "left",
    )
    write_batch(sums_table.spark, series_df, series_path, batch_id)


def _replace_outdated_rows(
    table: VersionedTable, new_df: DataFrame, outdated_df: DataFrame, batch_id: int
) -> None:
    """Insert a batch's rows and delete those of the outdated copies in a single commit."""
    if table.has(f"batch-{batch_id}"):
        return
    bucket = pmod(F.hash("archive_path"), lit(_NUM_BUCKETS))
    new_df = new_df.withColumns({"batch": lit(batch_id).cast("long"), "bucket": bucket})
    affected_folders = table.folders(
        touched_by=outdated_df.withColumn("bucket", bucket)
    )
    retained_df = table.read(new_df.schema, affected_folders).join(
        outdated_df, ["archive_path", "batch"], "left_anti"
    )
    table.commit(
        table.write(gathered(new_df.unionByName(retained_df), *_PARTITION_COLUMNS)),
        affected_folders,
        [f"batch-{batch_id}"],
    )
