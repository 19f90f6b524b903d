"""Queries for hourly, daily, monthly and yearly climate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from obsgrid.operators import climate, distributions, series
from obsgrid.plans import products
from obsgrid.queries import common
from obsgrid.queries.common import (
    HAS_VALID_COORDINATES,
    DEFAULT_MEASURE_AVG_EXPRS,
    WITH_MEANS,
    WITH_READINGS,
    distance_km_sql,
)
from obsgrid.session import make_unique_path

_WITH_DAYS = f"""{WITH_READINGS},
days AS (
    SELECT station, month, CAST(ts AS DATE) AS day, min(dry_bulb) AS low, max(dry_bulb) AS high
    FROM stationed WHERE dry_bulb IS NOT NULL GROUP BY ALL)"""


def daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and mean of each measure per location and day."""
    return climate.daily_summaries(common.dated(spark, data_dir))


DAILY_SUMMARIES_SQL = f"""{WITH_MEANS}
SELECT lat, lon, CAST(ts AS DATE) AS day, field, count(*) AS numbers, min(number) AS min_value,
       max(number) AS max_value, avg(number) AS mean_value
FROM numbers WHERE number IS NOT NULL GROUP BY ALL"""


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperatures to hourly intervals, linearly interpolating short gaps."""
    return climate.resample_hourly(common.stationed(spark, data_dir))


HOURLY_RESAMPLE_SQL = f"""{WITH_READINGS},
observed AS (
    SELECT station, date_trunc('hour', ts) AS hour_start, avg(dry_bulb) AS dry_bulb
    FROM stationed WHERE dry_bulb IS NOT NULL GROUP BY ALL),
gap AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER in_time) AS span,
           lead(dry_bulb) OVER in_time - dry_bulb AS change
    FROM observed WINDOW in_time AS (PARTITION BY station ORDER BY hour_start))
SELECT *, false AS is_filled FROM observed
UNION ALL
SELECT station, hour_start + to_hours(step), dry_bulb + change * step / span, true
FROM gap, range(1, 6) steps(step) WHERE span <= 6 AND step < span"""


def rolling_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean, min and max temperature per station and timestamp."""
    return series.rolling_24h_stats(
        common.stationed(spark, data_dir), ["station"], "dry_bulb"
    )


ROLLING_DAY_MEANS_SQL = f"""{WITH_READINGS}
SELECT DISTINCT ON (station, ts) station, ts, count(*) OVER past AS numbers,
       avg(dry_bulb) OVER past AS mean_value, min(dry_bulb) OVER past AS min_value,
       max(dry_bulb) OVER past AS max_value
FROM stationed WHERE dry_bulb IS NOT NULL
WINDOW past AS (PARTITION BY station ORDER BY ts RANGE INTERVAL 86399 SECOND PRECEDING)"""


def day_weighted_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average by hour, then day, then month, so bursts of readings do not bias the monthly means."""
    return climate.day_weighted_monthly_means(common.dated(spark, data_dir))


DAY_WEIGHTED_MONTHLY_MEANS_SQL = f"""{WITH_MEANS},
hours AS (
    SELECT lat, lon, month, field, day(ts) AS day, hour(ts) AS hour, avg(number) AS value,
           sum(number) AS total, count(*) AS n
    FROM numbers WHERE number IS NOT NULL GROUP BY ALL),
days AS (
    SELECT lat, lon, month, field, day, count(*) AS hours, avg(value) AS value,
           sum(total) AS total, sum(n) AS n
    FROM hours GROUP BY ALL)
SELECT lat, lon, month, field, CAST(sum(hours) AS INT) AS hours, CAST(count(*) AS INT) AS days,
       avg(value) AS value, sum(total) / sum(n) AS reading_mean
FROM days GROUP BY ALL"""


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each measure per location, calendar month and hour of day."""
    return climate.diurnal_cycle(common.dated(spark, data_dir))


DIURNAL_CYCLE_SQL = f"""{WITH_READINGS}
SELECT lat, lon, CAST(month(ts) AS INT) AS month_of_year, CAST(hour(ts) AS INT) AS hour_of_day,
       count(*) AS readings, {DEFAULT_MEASURE_AVG_EXPRS}
FROM dated WHERE coalesce(dry_bulb, wet_bulb, wind_speed) IS NOT NULL GROUP BY ALL"""


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly mean's anomaly from its calendar-month normal and its year-over-year change."""
    return climate.monthly_anomalies(common.field_means(spark, data_dir))


MONTHLY_ANOMALIES_SQL = f"""{WITH_MEANS}
SELECT lat, lon, month, field, value, avg(value) OVER season AS normal,
       CAST(count(*) OVER season AS INT) AS years, if(years > 1, value - normal, NULL) AS anomaly,
       value - max(value) OVER (PARTITION BY lat, lon, field, month[6:]
           ORDER BY CAST(month[:4] AS INT) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS year_change
FROM field_means WHERE value IS NOT NULL
WINDOW season AS (PARTITION BY lat, lon, field, month[6:])"""


def monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 10th, 50th and 90th percentiles per location, month and measure."""
    return distributions.monthly_percentiles(common.dated(spark, data_dir))


MONTHLY_PERCENTILES_SQL = f"""{WITH_MEANS}
SELECT lat, lon, month, field, count(*) AS numbers, quantile_cont(number, 0.1) AS p10,
       quantile_cont(number, 0.5) AS p50, quantile_cont(number, 0.9) AS p90
FROM numbers WHERE number IS NOT NULL GROUP BY ALL"""


def clipped_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean temperatures after iteratively sigma-clipping until no outliers remain."""
    return distributions.sigma_clipped_monthly_means(common.dated(spark, data_dir))


CLIPPED_MONTHLY_MEANS_SQL = f"""{WITH_READINGS},
clipping AS (
    SELECT lat, lon, month, count(*) AS numbers, 0 AS passes, list(dry_bulb) AS remaining
    FROM dated WHERE dry_bulb IS NOT NULL GROUP BY lat, lon, month
    UNION ALL
    SELECT lat, lon, month, numbers, passes + 1,
           [v FOR v IN remaining IF abs(v - mean) <= reach] AS fewer
    FROM (SELECT *, list_avg(remaining) AS mean, 3 * list_stddev_pop(remaining) + 1e-9 AS reach
          FROM clipping)
    WHERE greatest(list_max(remaining) - mean, mean - list_min(remaining)) > reach)
SELECT lat, lon, month, len(remaining) AS kept, numbers - kept AS removed, passes AS rounds,
       list_avg(remaining) AS dry_bulb
FROM clipping QUALIFY passes = max(passes) OVER (PARTITION BY lat, lon, month)"""


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per station and month, with year-to-date totals."""
    return climate.degree_days(common.stationed(spark, data_dir))


DEGREE_DAYS_SQL = f"""{_WITH_DAYS},
months AS (
    SELECT station, month, CAST(count(*) AS INT) AS days,
           sum(greatest(65 - (high + low) / 2, 0)) AS heating,
           sum(greatest((high + low) / 2 - 65, 0)) AS cooling
    FROM days GROUP BY ALL)
SELECT *, sum(heating) OVER so_far AS heating_to_date, sum(cooling) OVER so_far AS cooling_to_date
FROM months WINDOW so_far AS (PARTITION BY station, month[:4] ORDER BY month)"""


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive frost days per station."""
    return climate.frost_spells(common.stationed(spark, data_dir))


FROST_SPELLS_SQL = f"""{_WITH_DAYS},
frost AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY station ORDER BY day) AS INT) AS spell
    FROM days WHERE low <= 32)
SELECT station, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS days,
       min(low) AS min_value
FROM frost GROUP BY station, spell HAVING count(*) >= 3"""


def fill_days_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily temperatures per location, imputing missing days from nearby locations."""
    observations_df = common.observations(spark, data_dir)
    return products.store_filled_days(
        observations_df, make_unique_path(spark, "filled")
    ).drop("is_filled")


FILL_DAYS_FROM_NEIGHBOURS_SQL = f"""{WITH_READINGS},
observed AS (
    SELECT lat, lon, CAST(ts AS DATE) AS day, avg(dry_bulb) AS dry_bulb
    FROM dated WHERE {HAS_VALID_COORDINATES} AND dry_bulb IS NOT NULL GROUP BY ALL),
spans AS (SELECT lat, lon, min(day) AS first_day, max(day) AS last_day FROM observed GROUP BY ALL),
near AS (
    SELECT a.*, b.lat AS donor_lat, b.lon AS donor_lon, {distance_km_sql("a", "b")} AS km
    FROM spans a, spans b WHERE km <= 250 AND (a.lat, a.lon) <> (b.lat, b.lon)),
offsets AS (
    SELECT near.*, avg(own.dry_bulb - donor.dry_bulb) AS shift
    FROM near JOIN observed own ON (own.lat, own.lon) = (near.lat, near.lon)
    JOIN observed donor ON (donor.lat, donor.lon, donor.day) = (donor_lat, donor_lon, own.day)
    GROUP BY ALL HAVING count(*) >= 3),
offers AS (
    SELECT offsets.lat, offsets.lon, day, dry_bulb + shift AS estimate, pow(greatest(km, 1), -2) AS weight
    FROM offsets JOIN observed donor ON (donor.lat, donor.lon) = (donor_lat, donor_lon)
    WHERE day BETWEEN first_day AND last_day)
SELECT lat, lon, day, sum(estimate * weight) / sum(weight) AS dry_bulb, count(*) AS donors
FROM offers ANTI JOIN observed USING (lat, lon, day) GROUP BY ALL
UNION ALL SELECT *, 0 FROM observed"""
