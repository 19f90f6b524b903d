"""Queries for station metadata, locations and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from obsgrid.operators import nearest, sites, stations
from obsgrid.queries import common
from obsgrid.queries.common import (
    HAS_VALID_COORDINATES,
    WITH_READINGS,
    distance_km_sql,
    parse_number_sql,
)
from obsgrid.session import make_unique_path
from obsgrid.sources.tables import write_table

_WITH_LOCATIONS = f"{WITH_READINGS}, place AS (SELECT DISTINCT lat, lon FROM reading WHERE {HAS_VALID_COORDINATES})"


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station catalog, with each station's period of record and latest name and location."""
    catalog_df = stations.station_catalog(common.observations(spark, data_dir))
    return write_table(catalog_df, make_unique_path(spark, "catalog"))


STATION_CATALOG_SQL = f"""{WITH_READINGS},
facts AS (SELECT *, {parse_number_sql("elevation")} AS metres, {HAS_VALID_COORDINATES} AS mapped FROM stationed)
SELECT station, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT (lat, lon)) FILTER (mapped) AS locations,
       last(station_name ORDER BY ts, station_name)
           FILTER (trim(station_name, ' ') <> '') AS station_name,
       last(metres ORDER BY ts, metres) FILTER (metres IS NOT NULL) AS elevation,
       last(lat ORDER BY ts, lat, lon) FILTER (mapped) AS lat,
       last(lon ORDER BY ts, lat, lon) FILTER (mapped) AS lon
FROM facts GROUP BY station"""


def station_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each station's location history with validity intervals (SCD Type 2)."""
    history_df = stations.station_location_history(common.stationed(spark, data_dir))
    return write_table(history_df, make_unique_path(spark, "location-history"))


STATION_LOCATION_HISTORY_SQL = f"""{WITH_READINGS},
spot AS (SELECT station, ts, max([lat, lon]) AS spot FROM stationed WHERE {HAS_VALID_COORDINATES} GROUP BY ALL),
moves AS (
    SELECT *, spot IS DISTINCT FROM lag(spot) OVER (PARTITION BY station ORDER BY ts) AS moved
    FROM spot),
stays AS (
    SELECT *, CAST(count(*) FILTER (moved) OVER (PARTITION BY station ORDER BY ts) AS INT) AS seq
    FROM moves)
SELECT station, seq, spot[1] AS lat, spot[2] AS lon, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY station ORDER BY seq) AS valid_to, count(*) AS report_times
FROM stays GROUP BY station, seq, spot"""


def location_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (lat, lon) keys that map to multiple stations or multiple raw coordinate strings."""
    return stations.find_location_key_conflicts(common.observations(spark, data_dir))


LOCATION_KEY_CONFLICTS_SQL = f"""{WITH_READINGS}
SELECT lat, lon, count(DISTINCT station) AS stations,
       count(DISTINCT (latitude, longitude)) AS spellings, count(*) AS readings,
       min(station) AS first_station, max(station) AS last_station
FROM reading WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY lat, lon HAVING stations > 1 OR spellings > 1"""


def station_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station IDs into connected components, linking any two that ever shared a location."""
    return stations.station_lineage(common.observations(spark, data_dir))


STATION_LINEAGE_SQL = f"""{WITH_READINGS},
visit AS (SELECT DISTINCT station, lat, lon FROM reading WHERE station IS NOT NULL AND {HAS_VALID_COORDINATES}),
link AS MATERIALIZED (
    SELECT DISTINCT a.station, b.station AS other FROM visit a JOIN visit b USING (lat, lon)),
reach AS (
    SELECT * FROM link
    UNION SELECT reach.station, link.other FROM reach JOIN link ON reach.other = link.station)
SELECT station, min(other) AS lineage, count(*) OVER (PARTITION BY min(other)) AS stations
FROM reach GROUP BY station"""


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into sites by transitively linking those within 10 km of each other."""
    return sites.cluster_sites(
        stations.distinct_valid_locations(common.observations(spark, data_dir))
    )


SITE_CLUSTERS_SQL = f"""{_WITH_LOCATIONS},
link AS MATERIALIZED (
    SELECT [a.lat, a.lon] AS spot, [b.lat, b.lon] AS other FROM place a, place b
    WHERE {distance_km_sql("a", "b")} <= 10),
reach AS (
    (SELECT spot AS origin, spot FROM link GROUP BY spot HAVING spot = min(other))
    UNION SELECT origin, other FROM reach JOIN link USING (spot))
SELECT spot[1] AS lat, spot[2] AS lon, min(origin)[1] AS site_lat, min(origin)[2] AS site_lon,
       count(*) OVER (PARTITION BY min(origin)) AS locations
FROM reach GROUP BY spot"""


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's three nearest neighbours, for use as fallbacks when data is missing."""
    return nearest.find_nearest_locations(
        stations.distinct_valid_locations(common.observations(spark, data_dir))
    )


NEAREST_LOCATIONS_SQL = f"""{_WITH_LOCATIONS},
pair AS (
    SELECT a.*, b.lat AS neighbour_lat, b.lon AS neighbour_lon, {distance_km_sql("a", "b")} AS distance_km
    FROM place a, place b WHERE a.lat <> b.lat OR a.lon <> b.lon)
SELECT lat, lon,
       CAST(row_number() OVER (PARTITION BY lat, lon
           ORDER BY round(distance_km * 1000), neighbour_lat, neighbour_lon) AS INT) AS seq,
       neighbour_lat, neighbour_lon, distance_km
FROM pair QUALIFY seq <= 3"""
