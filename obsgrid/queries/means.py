"""Queries for readings, histories and means per location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, size

from obsgrid.operators import means, readings
from obsgrid.operators.ordering import unnest
from obsgrid.plans import analysis
from obsgrid.queries import common
from obsgrid.queries.common import (
    DEFAULT_MEASURE_TEXT_EXPRS,
    WITH_MEANS,
    WITH_READINGS,
    unpivot_sql,
)
from obsgrid.schema import LOCATION_COLUMNS, MEASURES
from obsgrid.session import make_unique_path
from obsgrid.sources.tables import write_table


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop embedded CSV header rows and return each observation's station, date, location and report type."""
    observations_df = readings.drop_header_rows(common.observations(spark, data_dir))
    return observations_df.select(
        "station", "obs_date", "latitude", "longitude", "report_type", "data_year"
    )


DROP_HEADER_ROWS_SQL = f"""{WITH_READINGS}
SELECT station, obs_date, latitude, longitude, report_type, data_year FROM reading"""


def key_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's location, timestamp and raw strings for the default measures."""
    return readings.key_by_location(common.observations(spark, data_dir))


KEY_BY_LOCATION_SQL = (
    f"{WITH_READINGS} SELECT lat, lon, ts, {DEFAULT_MEASURE_TEXT_EXPRS} FROM reading"
)


def key_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the monthly means: each timestamped reading's location, month and parsed measures."""
    readings_df = common.dated(spark, data_dir)
    return readings_df.select(
        *LOCATION_COLUMNS, "month", "ts", "dry_bulb", "wet_bulb", "wind_speed"
    )


KEY_BY_MONTH_SQL = f"""{WITH_READINGS}
SELECT lat, lon, month, ts, dry_bulb, wet_bulb, wind_speed FROM dated"""


def location_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each location's sorted raw readings as nested records and return them flattened."""
    nested_df = means.nest_readings_by_location(common.observations(spark, data_dir))
    return unnest(
        write_table(nested_df, make_unique_path(spark, "histories")), "readings"
    )


LOCATION_READINGS_SQL = f"""{WITH_READINGS}
SELECT lat, lon,
       row_number() OVER (PARTITION BY lat, lon ORDER BY ts NULLS FIRST,
           hourlydrybulbtemperature NULLS FIRST, hourlywetbulbtemperature NULLS FIRST,
           hourlywindspeed NULLS FIRST) AS seq,
       ts, {DEFAULT_MEASURE_TEXT_EXPRS}
FROM reading"""


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperatures and wind speed per location and month."""
    return common.monthly(spark, data_dir)


MONTHLY_MEANS_SQL = f"{WITH_MEANS} SELECT * FROM monthly"


def monthly_means_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means of all sixteen hourly measures in long format."""
    readings_df = readings.parse_dated_readings(
        common.observations(spark, data_dir), MEASURES
    )
    return means.monthly_field_means(readings_df, MEASURES)


MONTHLY_MEANS_ALL_MEASURES_SQL = f"""{WITH_READINGS}
SELECT lat, lon, month, field, count(number) AS numbers, avg(number) AS value
FROM ({unpivot_sql("dated", MEASURES)}) GROUP BY ALL"""


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's monthly mean series, exploded to one row per month with a sequence number."""
    return means.explode_monthly_series(
        means.monthly_series(common.monthly(spark, data_dir))
    )


MONTHLY_SERIES_SQL = f"""{WITH_MEANS}
SELECT lat, lon, month, row_number() OVER (PARTITION BY lat, lon ORDER BY month) AS seq,
       dry_bulb, wet_bulb, wind_speed
FROM monthly"""


def result_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly series as sharded JSON Lines and summarise each written record."""
    series_df = means.monthly_series(common.monthly(spark, data_dir))
    return write_table(
        series_df, make_unique_path(spark, "series"), form="json"
    ).select(
        *LOCATION_COLUMNS,
        size("series").alias("months"),
        array_min("series.month").alias("first_month"),
        array_max("series.month").alias("last_month"),
    )


RESULT_SINK_SQL = f"""{WITH_MEANS}
SELECT lat, lon, CAST(count(*) AS INT) AS months, min(month) AS first_month,
       max(month) AS last_month
FROM monthly GROUP BY ALL"""


def result_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly series as JSON and read all shards back, preserving null means."""
    series_df = means.monthly_series(common.monthly(spark, data_dir))
    return means.explode_monthly_series(
        write_table(series_df, make_unique_path(spark, "series"), form="json")
    )


RESULT_SCAN_SQL = MONTHLY_SERIES_SQL


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each location's full history as one JSON line, regardless of size, and read it back flattened."""
    histories_df = analysis.store_histories(
        common.observations(spark, data_dir), make_unique_path(spark, "histories")
    )
    return unnest(histories_df, "readings")


HISTORY_SCAN_SQL = LOCATION_READINGS_SQL


def unpivot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the monthly means to one row per measure, preserving null means."""
    return means.unpivot_fields(
        common.monthly(spark, data_dir), [*LOCATION_COLUMNS, "month"]
    )


UNPIVOT_FIELDS_SQL = (
    f"{WITH_MEANS} SELECT lat, lon, month, field, value FROM field_means"
)


def mean_of_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of monthly means and the mean of all readings per location and measure."""
    return means.long_run_means(common.field_means(spark, data_dir))


MEAN_OF_MONTHS_SQL = f"""{WITH_MEANS},
plain AS (SELECT lat, lon, field, avg(number) AS reading_mean FROM numbers GROUP BY ALL)
SELECT p.*, reading_mean FROM points p JOIN plain q
ON p.lat IS NOT DISTINCT FROM q.lat AND p.lon IS NOT DISTINCT FROM q.lon AND p.field = q.field"""
