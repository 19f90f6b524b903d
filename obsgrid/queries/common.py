"""Input DataFrames shared across queries, and their equivalent SQL fragments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from obsgrid.operators import means, readings
from obsgrid.schema import DEFAULT_MEASURES, Measure
from obsgrid.sources.downloads import MirrorSource
from obsgrid.sources.tables import load_table


def index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the index pages, one per host and year."""
    return load_table(spark, data_dir, "index_pages")


def load_file_mirror(spark: SparkSession, data_dir: str) -> MirrorSource:
    """Load a mirror of the station files served by the remote hosts."""
    return MirrorSource(load_table(spark, data_dir, "station_files"))


def load_index_page_mirror(spark: SparkSession, data_dir: str) -> MirrorSource:
    """Load a mirror of the index pages served by the remote hosts."""
    return MirrorSource(
        index_pages(spark, data_dir).selectExpr("url", "binary(html) as content")
    )


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw observations for all stations."""
    return load_table(spark, data_dir, "observations")


def dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed readings with a valid timestamp."""
    return readings.parse_dated_readings(observations(spark, data_dir))


def stationed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed readings with a valid timestamp and a non-null station ID."""
    return readings.parse_station_readings(observations(spark, data_dir))


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly means per location in wide format (one column per measure)."""
    return means.monthly_means(dated(spark, data_dir))


def field_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly means per location in long format (one row per measure)."""
    return means.monthly_field_means(dated(spark, data_dir))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the monthly means per location and measure."""
    return means.mean_of_monthly_means(monthly(spark, data_dir))


NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"

HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
DEFAULT_MEASURE_AVG_EXPRS = "avg(dry_bulb) AS dry_bulb, avg(wet_bulb) AS wet_bulb, avg(wind_speed) AS wind_speed"
DEFAULT_MEASURE_TEXT_EXPRS = ", ".join(
    f"{measure.cell} AS {measure.name}_text" for measure in DEFAULT_MEASURES
)


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a finite double, or null if invalid."""
    cast_expr = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    is_number = f"regexp_full_match(trim({expr}, ' '), '{NUMBER_PATTERN}') AND isfinite({cast_expr})"
    return f"CASE WHEN {is_number} THEN {cast_expr} + 0 END"


def readings_sql(table: str) -> str:
    """Build SQL that drops header rows and adds parsed timestamp, month, location and measure columns."""
    measure_exprs = ", ".join(
        f"{parse_number_sql(m.cell)} AS {m.name}" for m in DEFAULT_MEASURES
    )
    return f"""
    SELECT *,
           CASE WHEN regexp_full_match(obs_date, '{TIMESTAMP_PATTERN}') AND obs_date NOT LIKE '0000%'
                THEN try_strptime(obs_date, '%Y-%m-%dT%H:%M:%S') END AS ts,
           strftime(ts, '%Y-%m') AS month,
           {parse_number_sql("latitude")} AS lat, {parse_number_sql("longitude")} AS lon, {measure_exprs}
    FROM {table} WHERE latitude IS DISTINCT FROM 'LATITUDE'"""


def unpivot_sql(relation: str, measures: Sequence[Measure] = DEFAULT_MEASURES) -> str:
    """Build SQL that unpivots readings to one row per measure, with `field`, raw `cell` and parsed `number`."""
    field_literals = ", ".join(f"'{measure.field}'" for measure in measures)
    raw_cols = ", ".join(measure.cell for measure in measures)
    unnest_query = f"SELECT *, unnest([{field_literals}]) AS field, unnest([{raw_cols}]) AS cell FROM {relation}"
    return f"SELECT *, {parse_number_sql('cell')} AS number FROM ({unnest_query})"


def grid_cell_sql(cell_degrees: str) -> str:
    """Build SQL that bins `lat` and `lon` into the grid indices `cell_row` and `cell_col`."""
    return f"""CAST(least(floor((lat + 90) / {cell_degrees}), 180 / {cell_degrees} - 1) AS INT) AS cell_row,
       CAST(least(floor((lon + 180) / {cell_degrees}), 360 / {cell_degrees} - 1) AS INT) AS cell_col"""


def distance_km_sql(left: str, right: str) -> str:
    """Build SQL for the haversine distance in km between the `lat` and `lon` of two relations."""
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({right}.lat - {left}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat))
        * pow(sin(radians({right}.lon - {left}.lon) / 2), 2))))"""


WITH_READINGS = f"""
WITH RECURSIVE reading AS ({readings_sql("observations")}),
dated AS (SELECT * FROM reading WHERE ts IS NOT NULL),
stationed AS (SELECT * FROM dated WHERE station IS NOT NULL)"""

WITH_MEANS = f"""{WITH_READINGS},
numbers AS ({unpivot_sql("dated")}),
monthly AS (SELECT lat, lon, month, count(*) AS readings, {DEFAULT_MEASURE_AVG_EXPRS} FROM dated GROUP BY ALL),
field_means AS (
    SELECT lat, lon, month, field, count(number) AS numbers, avg(number) AS value
    FROM numbers GROUP BY ALL),
points AS (
    SELECT lat, lon, field, count(value) AS months, avg(value) AS value
    FROM field_means GROUP BY ALL)"""
