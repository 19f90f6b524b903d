"""End-to-end quality control: validate every temperature reading and build outputs from the valid ones."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    when,
)

from obsgrid.functions.geo import has_valid_coordinates
from obsgrid.functions.times import month_key
from obsgrid.operators import heatmaps, means, quality
from obsgrid.operators.readings import parse_readings
from obsgrid.schema import (
    RAW_COLUMNS,
    DEW_POINT,
    DRY_BULB,
    LOCATION_COLUMNS,
    WET_BULB,
    require_columns,
)
from obsgrid.session import checkpoint
from obsgrid.sources.tables import (
    staged,
    write_in_turns,
    write_table,
    concurrent_partition_writers,
)

# Number of fault records to broadcast per batch.
FAULTS_AT_ONCE = 2_000_000
# Small files let a row ID range be read in parallel while skipping files outside the range.
_STAGED_FILE_ROWS = 500_000

# Maps each quality check result for a usable reading (None if it passed) to its count column in the report.
_COUNTED = {
    quality.DUPLICATE: "duplicates",
    quality.IMPOSSIBLE: "impossible",
    quality.SPIKE: "spikes",
    quality.STUCK: "stuck",
    None: "kept",
}


def clean_temperatures(
    raw_df: DataFrame, output: str, faults_at_once: int = FAULTS_AT_ONCE
) -> DataFrame:
    """Check raw rows with `quality.find_temperature_faults`, publish the valid ones, and write a monthly `report`.

    Under `<output>/readings`, `part=kept` holds valid readings partitioned by year, and `part=quarantine` holds
    all other readings with their `reason`; both retain the raw columns. Once row counts are reconciled with the
    input, `series` and the map `layer` are built from the valid readings only. A rerun overwrites all outputs.
    """
    require_columns(raw_df, [*RAW_COLUMNS, "data_year", "landed_at"])
    parsed_df = parse_readings(
        raw_df,
        (DRY_BULB, WET_BULB, DEW_POINT),
        [*RAW_COLUMNS[1:], "data_year", "landed_at"],
    )
    unusable_reason = (
        when(col("ts").isNull(), "bad_date")
        .when(col("station").isNull(), "no_station")
        .when(
            ~coalesce(has_valid_coordinates(col("lat"), col("lon")), lit(False)),
            "unmapped",
        )
        .when(col("dry_bulb").isNull(), "no_temperature")
    )
    indexed_df = parsed_df.withColumns(
        {"unusable": unusable_reason, "row_id": monotonically_increasing_id()}
    )
    with staged(indexed_df, _STAGED_FILE_ROWS) as staged_df:
        faults_df = checkpoint(
            quality.find_temperature_faults(staged_df.filter(col("unusable").isNull()))
        )
        classified_dfs = [
            _classify_readings(staged_df.filter(in_range), faults_df.filter(in_range))
            for in_range in _split_row_id_ranges(faults_df, faults_at_once)
        ]
        with concurrent_partition_writers(raw_df.sparkSession):
            readings_df = write_in_turns(
                classified_dfs, f"{output}/readings", ["part", "data_year"]
            )

    input_count, header_count = raw_df.agg(
        count("*"), count_if(col("latitude") == "LATITUDE")
    ).first()
    if header_count + (written_count := readings_df.count()) != input_count:
        raise RuntimeError(
            f"{input_count} rows became {header_count} header rows and {written_count} stored readings"
        )

    readings_df = readings_df.withColumn("month", month_key(col("ts")))
    monthly_df = means.monthly_means(
        readings_df.filter(col("part") == "kept"), [DRY_BULB]
    )
    series_df = write_table(
        means.monthly_series(monthly_df, [DRY_BULB]), f"{output}/series"
    )
    points_df = means.mean_of_monthly_means(
        means.explode_monthly_series(series_df), [DRY_BULB]
    )
    write_table(
        heatmaps.with_heatmap_scale(heatmaps.heatmap_points(points_df)),
        f"{output}/layer",
    )
    return write_table(_build_monthly_report(readings_df), f"{output}/report")


def _split_row_id_ranges(faults: DataFrame, faults_at_once: int) -> list[Column]:
    """Return range predicates covering all row IDs, each with few enough faults to broadcast and avoid a shuffle."""
    num_ranges, boundaries = -(-faults.count() // faults_at_once), []
    if num_ranges > 1:
        quantiles = [i / num_ranges for i in range(1, num_ranges)]
        boundaries = faults.agg(
            percentile_approx("row_id", quantiles, 100 * num_ranges)
        ).first()[0]
    row_id = col("row_id")
    return [
        (row_id > low) & (row_id <= high)
        for low, high in pairwise([-1, *boundaries, 2**63 - 1])
    ]


def _classify_readings(readings: DataFrame, faults: DataFrame) -> DataFrame:
    reason = coalesce("unusable", "fault")
    partition_value = when(reason.isNull(), "kept").otherwise("quarantine")
    joined_df = readings.join(broadcast(faults), "row_id", "left")
    return joined_df.withColumns({"reason": reason, "part": partition_value}).drop(
        "row_id", "unusable", "fault"
    )


def _build_monthly_report(readings: DataFrame) -> DataFrame:
    reason = col("reason")
    return (
        readings.filter(reason.isNull() | reason.isin(*_COUNTED))
        .groupBy(*LOCATION_COLUMNS, "month")
        .agg(
            *(
                count_if(reason.eqNullSafe(fault)).alias(col_name)
                for fault, col_name in _COUNTED.items()
            ),
            avg("dry_bulb").alias("raw_mean"),
            avg(when(reason.isNull(), col("dry_bulb"))).alias("clean_mean"),
        )
    )
