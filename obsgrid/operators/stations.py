"""Station metadata, location history and lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from obsgrid.functions.cells import coerce_numeric, is_blank
from obsgrid.functions.geo import has_valid_coordinates
from obsgrid.operators.components import label_components
from obsgrid.operators.joins import broadcast_if_small
from obsgrid.operators.ordering import number_rows
from obsgrid.operators.readings import (
    drop_header_rows,
    filter_valid_coordinates,
    parse_station_readings,
    drop_null_coordinates,
)
from obsgrid.operators.series import runs
from obsgrid.schema import LOCATION_COLUMNS
from obsgrid.session import checkpoint


def station_coordinate_variants(raw_df: DataFrame) -> DataFrame:
    """Return the `readings` count and parsed location per station and pair of raw coordinate strings.

    Grouping happens before parsing, so each variant is parsed only once.
    """
    grouped = drop_header_rows(raw_df).groupBy("station", "latitude", "longitude")
    return grouped.agg(
        count("*").alias("readings"),
        coerce_numeric(col("latitude")).alias("lat"),
        coerce_numeric(col("longitude")).alias("lon"),
    )


def distinct_valid_locations(raw_df: DataFrame) -> DataFrame:
    """Return the distinct valid locations that have at least one reading."""
    return (
        filter_valid_coordinates(station_coordinate_variants(raw_df))
        .select(*LOCATION_COLUMNS)
        .distinct()
    )


def station_catalog(raw_df: DataFrame) -> DataFrame:
    """Return each station's period of record and its latest known name, elevation and location."""
    elevation = coerce_numeric(col("elevation")).alias("elevation")
    metadata_variants = (
        parse_station_readings(raw_df, (), ["station_name", elevation])
        .groupBy("station", "station_name", "elevation", *LOCATION_COLUMNS)
        .agg(
            count("*").alias("readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    name = when(~is_blank(col("station_name")), col("station_name"))
    location = when(
        has_valid_coordinates(col("lat"), col("lon")), struct(*LOCATION_COLUMNS)
    )

    def latest_non_null(value: Column) -> Column:
        return F.max(when(value.isNotNull(), struct("last_ts", value.alias("value"))))[
            "value"
        ]

    return metadata_variants.groupBy("station").agg(
        F.sum("readings").alias("readings"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        count_distinct(location).alias("locations"),
        latest_non_null(name).alias("station_name"),
        latest_non_null(col("elevation")).alias("elevation"),
        latest_non_null(location)["lat"].alias("lat"),
        latest_non_null(location)["lon"].alias("lon"),
    )


def station_location_history(readings: DataFrame) -> DataFrame:
    """Build each station's location history (SCD Type 2), with periods numbered chronologically.

    Each period ends when the next begins. If reports for one timestamp disagree, the maximum location is used.
    """
    locations = (
        filter_valid_coordinates(readings)
        .groupBy("station", "ts")
        .agg(F.max(struct(*LOCATION_COLUMNS)).alias("at"))
    )
    periods = runs(
        locations.select("station", "ts", "at.*"), ["station"], LOCATION_COLUMNS
    )
    return number_rows(periods, ["station"], ["first_ts"]).select(
        "station",
        col("seq").cast("int"),
        *LOCATION_COLUMNS,
        col("first_ts").alias("valid_from"),
        col("next_ts").alias("valid_to"),
        col("points").alias("report_times"),
    )


def find_location_key_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find location keys shared by multiple stations or multiple raw coordinate variants."""
    grouped = drop_null_coordinates(station_coordinate_variants(raw_df)).groupBy(
        *LOCATION_COLUMNS
    )
    summary_df = grouped.agg(
        count_distinct("station").alias("stations"),
        count_distinct("latitude", "longitude").alias("spellings"),
        F.sum("readings").alias("readings"),
        F.min("station").alias("first_station"),
        F.max("station").alias("last_station"),
    )
    return summary_df.filter((col("stations") > 1) | (col("spellings") > 1))


def station_lineage(raw_df: DataFrame) -> DataFrame:
    """Group stations that ever shared a location, directly or transitively, into connected components.

    Each station is linked only to the minimum station ID at a location, which avoids all-pairs edges.
    """
    station_locations = checkpoint(
        filter_valid_coordinates(
            station_coordinate_variants(raw_df.filter(col("station").isNotNull()))
        )
    )
    representatives = station_locations.groupBy(*LOCATION_COLUMNS).agg(
        F.min("station").alias("host")
    )
    edges = station_locations.join(
        broadcast_if_small(representatives), list(LOCATION_COLUMNS)
    ).select("station", "host")
    components = label_components(
        station_locations.select(col("station").alias("node")).distinct(), edges
    )
    return components.select("node", "component", "members").toDF(
        "station", "lineage", "stations"
    )
