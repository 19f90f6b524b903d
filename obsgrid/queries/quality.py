"""Data quality queries for the readings."""

from pyspark.sql import DataFrame, SparkSession

from obsgrid.operators import neighbour_medians, quality
from obsgrid.operators.readings import filter_valid_coordinates
from obsgrid.plans import cleaning, loading
from obsgrid.queries import common
from obsgrid.queries.common import (
    HAS_VALID_COORDINATES,
    WITH_MEANS,
    WITH_READINGS,
    distance_km_sql,
    unpivot_sql,
    parse_number_sql,
)
from obsgrid.session import make_unique_path

_WITH_SERIES = f"""{WITH_READINGS},
series AS (
    SELECT station, ts, max(dry_bulb) AS dry_bulb FROM stationed WHERE dry_bulb IS NOT NULL
    GROUP BY ALL)"""
_STATION_TIME_WINDOW = "WINDOW in_time AS (PARTITION BY station ORDER BY ts)"


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature coverage per station and month, as an indicator of how reliable the means are."""
    return quality.monthly_coverage(common.stationed(spark, data_dir))


MONTHLY_COVERAGE_SQL = f"""{WITH_READINGS},
calendar AS (
    SELECT station, unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH))
           AS start
    FROM stationed GROUP BY station),
covered AS (
    SELECT station, date_trunc('month', ts) AS start, ts FROM stationed WHERE dry_bulb IS NOT NULL)
SELECT station, strftime(start, '%Y-%m') AS month,
       CAST(count(DISTINCT date_trunc('hour', ts)) AS INT) AS hours_covered,
       CAST(count(DISTINCT day(ts)) AS INT) AS days_covered,
       hours_covered / (24 * day(last_day(start))) AS coverage
FROM calendar LEFT JOIN covered USING (station, start) GROUP BY station, start"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than one day, per station and measure."""
    return quality.find_reporting_gaps(common.stationed(spark, data_dir))


REPORTING_GAPS_SQL = f"""{WITH_READINGS}
SELECT station, field, lag(ts) OVER (PARTITION BY station, field ORDER BY ts) AS gap_start,
       ts AS gap_end, date_diff('second', gap_start, ts) AS gap_seconds
FROM ({unpivot_sql("stationed")}) WHERE number IS NOT NULL QUALIFY gap_seconds > 86400"""


def impossible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine physically impossible readings and count the failures per station and validation rule."""
    observations_df = common.observations(spark, data_dir)
    return loading.validate_readings(
        observations_df, make_unique_path(spark, "validation")
    )


IMPOSSIBLE_READINGS_SQL = f"""{WITH_READINGS},
outcome AS (
    SELECT station,
           unnest(['dew_point', 'wet_bulb', 'humidity', 'wind_speed', 'wind_direction', 'gust'])
               AS rule_name,
           unnest([{parse_number_sql("hourlydewpointtemperature")} > dry_bulb,
                   wet_bulb > dry_bulb,
                   {parse_number_sql("hourlyrelativehumidity")} NOT BETWEEN 0 AND 100,
                   wind_speed < 0,
                   {parse_number_sql("hourlywinddirection")} NOT BETWEEN 0 AND 360,
                   {parse_number_sql("hourlywindgustspeed")} < wind_speed]) AS broken
    FROM reading)
SELECT station, rule_name, count(broken) AS checked, count(*) FILTER (broken) AS failed
FROM outcome GROUP BY ALL"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures that are far above or far below both the previous and the next reading."""
    return quality.find_temperature_spikes(common.stationed(spark, data_dir))


TEMPERATURE_SPIKES_SQL = f"""{_WITH_SERIES}
SELECT *, lag(dry_bulb) OVER in_time AS previous_value, lead(dry_bulb) OVER in_time AS next_value
FROM series {_STATION_TIME_WINDOW}
QUALIFY lag(ts) OVER in_time >= ts - INTERVAL 3 HOUR AND lead(ts) OVER in_time <= ts + INTERVAL 3 HOUR
    AND (dry_bulb - greatest(previous_value, next_value) > 20
         OR least(previous_value, next_value) - dry_bulb > 20)"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a station reports a constant temperature."""
    return quality.find_stuck_sensor_runs(common.stationed(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""{_WITH_SERIES},
steps AS (
    SELECT *, lag(dry_bulb) OVER in_time <> dry_bulb
              OR lag(ts) OVER in_time < ts - INTERVAL 24 HOUR AS breaks
    FROM series {_STATION_TIME_WINDOW}),
runs AS (SELECT *, count(*) FILTER (breaks) OVER in_time AS run FROM steps {_STATION_TIME_WINDOW})
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS points, dry_bulb
FROM runs GROUP BY station, run, dry_bulb HAVING count(*) >= 8"""


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly temperature with the median of neighbours within 50 km to detect miscalibration."""
    return neighbour_medians.compare_with_neighbours(
        filter_valid_coordinates(common.monthly(spark, data_dir))
    )


NEIGHBOUR_CHECK_SQL = f"""{WITH_MEANS},
valued AS (SELECT lat, lon, month, dry_bulb FROM monthly WHERE {HAS_VALID_COORDINATES} AND dry_bulb IS NOT NULL)
SELECT a.*, count(b.dry_bulb) AS neighbours, median(b.dry_bulb) AS neighbour_median,
       a.dry_bulb - median(b.dry_bulb) AS deviation
FROM valued a LEFT JOIN valued b
ON a.month = b.month AND (a.lat <> b.lat OR a.lon <> b.lon) AND {distance_km_sql("a", "b")} <= 50
GROUP BY a.lat, a.lon, a.month, a.dry_bulb"""


def daily_summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each station's reported daily summaries with its hourly readings."""
    return quality.reconcile_daily_summaries(common.observations(spark, data_dir))


DAILY_SUMMARY_RECONCILIATION_SQL = f"""{WITH_READINGS},
days AS (
    SELECT station, CAST(ts AS DATE) AS day, max(dry_bulb) AS hourly_max, min(dry_bulb) AS hourly_min,
           max({parse_number_sql("dailymaximumdrybulbtemperature")}) AS reported_max,
           min({parse_number_sql("dailyminimumdrybulbtemperature")}) AS reported_min
    FROM stationed GROUP BY ALL)
SELECT *, CASE WHEN hourly_max IS NULL THEN 'no_hourly'
               WHEN reported_max IS NULL AND reported_min IS NULL THEN 'no_summary'
               WHEN hourly_max > reported_max OR hourly_min < reported_min THEN 'conflict'
               ELSE 'consistent' END AS verdict
FROM days WHERE coalesce(hourly_max, reported_max, reported_min) IS NOT NULL"""


def clean_and_publish_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate temperatures, publish time series and a map from the valid ones, and count readings by status."""
    return cleaning.clean_temperatures(
        common.observations(spark, data_dir), make_unique_path(spark, "cleaned")
    )


CLEAN_AND_PUBLISH_TEMPERATURES_SQL = f"""{WITH_READINGS},
used AS (
    SELECT station, ts, month, lat, lon, landed_at, dry_bulb, wet_bulb,
           {parse_number_sql("hourlydewpointtemperature")} AS dew_point
    FROM stationed WHERE {HAS_VALID_COORDINATES} AND dry_bulb IS NOT NULL),
screened AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY station, ts ORDER BY landed_at DESC, dry_bulb DESC,
            wet_bulb DESC NULLS LAST, dew_point DESC NULLS LAST, lat DESC, lon DESC) > 1 THEN 'duplicate'
        WHEN dry_bulb NOT BETWEEN -130 AND 135 OR dry_bulb < wet_bulb OR dry_bulb < dew_point
            THEN 'impossible' END AS verdict
    FROM used),
steps AS (
    SELECT *, dry_bulb - lag(dry_bulb) OVER in_time AS rise, dry_bulb - lead(dry_bulb) OVER in_time AS fall,
           epoch(ts - lag(ts) OVER in_time) AS since, epoch(lead(ts) OVER in_time - ts) AS ahead
    FROM screened WHERE verdict IS NULL {_STATION_TIME_WINDOW}),
stretches AS (
    SELECT *, count(*) FILTER (rise <> 0 OR since > 86400) OVER in_time AS stretch FROM steps {_STATION_TIME_WINDOW}),
judged AS (
    SELECT lat, lon, month, dry_bulb, verdict FROM screened WHERE verdict IS NOT NULL
    UNION ALL
    SELECT lat, lon, month, dry_bulb, CASE
        WHEN since <= 10800 AND ahead <= 10800 AND (least(rise, fall) > 20 OR greatest(rise, fall) < -20)
            THEN 'spike'
        WHEN count(*) OVER (PARTITION BY station, stretch) >= 8 THEN 'stuck' ELSE 'kept' END
    FROM stretches)
SELECT lat, lon, month, count(*) FILTER (verdict = 'duplicate') AS duplicates,
       count(*) FILTER (verdict = 'impossible') AS impossible, count(*) FILTER (verdict = 'spike') AS spikes,
       count(*) FILTER (verdict = 'stuck') AS stuck, count(*) FILTER (verdict = 'kept') AS kept,
       avg(dry_bulb) AS raw_mean, avg(dry_bulb) FILTER (verdict = 'kept') AS clean_mean
FROM judged GROUP BY ALL"""
