"""Queries for wind, precipitation, weather codes and cloud ceilings."""

from pyspark.sql import DataFrame, SparkSession

from obsgrid.operators import weather
from obsgrid.queries import common
from obsgrid.queries.common import WITH_READINGS, parse_number_sql

_WITH_WIND = f"""{WITH_READINGS},
wind AS (SELECT *, {parse_number_sql("hourlywinddirection")} AS direction FROM dated)"""


def wind_vector_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wind vector per location and month, since directions cannot be averaged directly."""
    return weather.wind_vector_means(common.observations(spark, data_dir))


WIND_VECTOR_MEANS_SQL = f"""{_WITH_WIND},
vector AS (
    SELECT lat, lon, month, count(*) AS readings,
           avg(if(wind_speed = 0, 0, -wind_speed * sin(radians(direction)))) AS u,
           avg(if(wind_speed = 0, 0, -wind_speed * cos(radians(direction)))) AS v
    FROM wind WHERE wind_speed = 0 OR (wind_speed > 0 AND direction BETWEEN 0 AND 360) GROUP BY ALL)
SELECT *, sqrt(u * u + v * v) AS resultant_speed,
       CASE WHEN resultant_speed >= 1e-6
            THEN CAST(round(degrees(atan2(-u, -v)) + 360) AS INT) % 360 END AS from_direction
FROM vector"""


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind frequency distribution by direction sector and speed bin."""
    return weather.wind_rose(common.observations(spark, data_dir))


WIND_ROSE_SQL = f"""{_WITH_WIND},
petal AS (
    SELECT station,
           CASE WHEN wind_speed = 0 THEN 'calm'
                WHEN direction IS NULL OR direction NOT BETWEEN 0 AND 360 THEN 'unknown'
                WHEN direction < 22.5 THEN 'N' WHEN direction < 67.5 THEN 'NE'
                WHEN direction < 112.5 THEN 'E' WHEN direction < 157.5 THEN 'SE'
                WHEN direction < 202.5 THEN 'S' WHEN direction < 247.5 THEN 'SW'
                WHEN direction < 292.5 THEN 'W' WHEN direction < 337.5 THEN 'NW'
                ELSE 'N' END AS sector,
           CAST(least(floor(wind_speed / 5) * 5, 30) AS INT) AS speed_from, count(*) AS readings
    FROM wind WHERE station IS NOT NULL AND wind_speed >= 0 GROUP BY ALL)
SELECT *, readings / sum(readings) OVER (PARTITION BY station) AS share FROM petal"""


def monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate precipitation per station and month, counting each hour once and tracking trace amounts."""
    return weather.monthly_precipitation(common.observations(spark, data_dir))


MONTHLY_PRECIPITATION_SQL = f"""{WITH_READINGS},
report AS (
    SELECT *, trim(hourlyprecipitation, ' ') = 'T' AS trace,
           if(trace, 0, {parse_number_sql("hourlyprecipitation")}) AS amount
    FROM stationed),
hours AS (
    SELECT station, month, date_trunc('hour', ts), max(amount) AS amount, bool_or(trace) AS trace
    FROM report WHERE amount >= 0 GROUP BY ALL)
SELECT station, month, CAST(count(*) AS INT) AS hours, sum(amount) AS total,
       max(amount) AS max_hour, CAST(count(*) FILTER (amount > 0) AS INT) AS wet_hours,
       CAST(count(*) FILTER (amount = 0 AND trace) AS INT) AS trace_hours
FROM hours GROUP BY ALL"""


def weather_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each weather code (rain, snow, fog, etc.) per station and month."""
    return weather.weather_code_frequency(common.observations(spark, data_dir))


WEATHER_CODE_FREQUENCY_SQL = f"""{WITH_READINGS},
coded AS (
    SELECT station, month, ts,
           unnest(list_distinct([regexp_extract(piece, '[A-Z]+')
               FOR piece IN regexp_split_to_array(hourlypresentweathertype, '[| ]')
               IF regexp_full_match(piece, '[+-]?[A-Z][A-Z]+(:[0-9]+)?')])) AS code
    FROM stationed)
SELECT station, month, code, count(*) AS readings, CAST(count(DISTINCT day(ts)) AS INT) AS days
FROM coded GROUP BY ALL"""


def cloud_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse cloud ceilings from sky condition reports and aggregate them per station and month."""
    return weather.cloud_ceilings(common.observations(spark, data_dir))


CLOUD_CEILINGS_SQL = f"""{WITH_READINGS},
report AS (
    SELECT station, month, regexp_split_to_array(hourlyskyconditions, ' +') AS pieces
    FROM stationed WHERE trim(hourlyskyconditions, ' ') <> ''),
lowest AS (
    SELECT *, 100 * list_min([TRY_CAST(pieces[i + 1] AS INT) FOR i IN range(1, len(pieces))
        IF regexp_full_match(pieces[i], '(BKN|OVC|VV):[0-9][0-9]')
           AND regexp_full_match(pieces[i + 1], '[0-9][0-9]?[0-9]?')]) AS feet
    FROM report)
SELECT station, month, count(*) AS reports, count(feet) AS ceilings,
       count(*) FILTER (feet < 1000) AS low_ceilings, avg(feet) AS mean_ceiling_ft
FROM lowest GROUP BY ALL"""
