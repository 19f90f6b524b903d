"""Queries that load, publish, update and export tables of readings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from obsgrid.operators import revisions
from obsgrid.operators.joins import null_safe_join
from obsgrid.operators.means import count_and_means
from obsgrid.operators.readings import drop_header_rows, parse_readings
from obsgrid.operators.revisions import FILE_KEY, REPORT_KEY
from obsgrid.plans import loading, publishing, release
from obsgrid.queries import common
from obsgrid.queries.common import (
    DEFAULT_MEASURE_AVG_EXPRS,
    WITH_READINGS,
    unpivot_sql,
    readings_sql,
)
from obsgrid.schema import RAW_COLUMNS, LOCATION_COLUMNS
from obsgrid.session import checkpoint, make_unique_path
from obsgrid.sources.tables import load_table, write_table

_WITH_REISSUES = f"{WITH_READINGS}, reissue AS ({readings_sql('reissues')})"
_WITH_LATEST_REISSUES = f"""{_WITH_REISSUES},
edition AS (
    SELECT * FROM reissue WHERE station IS NOT NULL
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY station, data_year)),
revised AS (
    SELECT * FROM reading ANTI JOIN edition USING (station, data_year)
    UNION ALL BY NAME SELECT * FROM edition)"""
_MEASURES_DESC_ORDER = (
    "dry_bulb DESC NULLS LAST, wet_bulb DESC NULLS LAST, wind_speed DESC NULLS LAST"
)


def typed_readings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw rows into a typed table partitioned by month, quarantining rows with invalid dates."""
    observations_df = common.observations(spark, data_dir)
    return loading.load_typed_readings(
        observations_df, make_unique_path(spark, "typed")
    )


TYPED_READINGS_LOAD_SQL = f"""{WITH_READINGS}
SELECT station, report_type, ts, month, lat, lon, dry_bulb, wet_bulb, wind_speed FROM dated"""


def publish_by_year(
    spark: SparkSession, data_dir: str, republished_year: int = 2002
) -> DataFrame:
    """Publish all years, overwrite one year's partition from the reissues, and summarise the table."""
    output_path = make_unique_path(spark, "published")
    reissues_df = load_table(spark, data_dir, "reissues")
    publishing.publish_by_year(common.observations(spark, data_dir), output_path)
    publishing.publish_by_year(
        reissues_df.filter(col("data_year") == republished_year), output_path
    )
    published_df = parse_readings(
        publishing.read_published(spark, output_path), keep=["data_year"]
    )
    return count_and_means(published_df, ["data_year", "station"])


PUBLISH_BY_YEAR_SQL = f"""{_WITH_REISSUES},
again AS (SELECT * FROM reissue WHERE data_year = 2002)
SELECT data_year, station, count(*) AS readings, {DEFAULT_MEASURE_AVG_EXPRS}
FROM (SELECT * FROM reading ANTI JOIN again USING (data_year) UNION ALL BY NAME SELECT * FROM again)
GROUP BY ALL"""


def replace_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings, apply the reissued files, and label each file as added, replaced or kept."""
    output_path = make_unique_path(spark, "reissued")
    reissues_df = load_table(spark, data_dir, "reissues")
    publishing.publish_by_year(common.observations(spark, data_dir), output_path)
    before_df = checkpoint(
        publishing.read_published(spark, output_path).groupBy(*FILE_KEY).count()
    )
    publishing.apply_editions(reissues_df, output_path)

    published_df = parse_readings(
        publishing.read_published(spark, output_path), keep=["data_year"]
    )
    after_df = count_and_means(published_df, FILE_KEY)
    reissued_keys_df = (
        drop_header_rows(reissues_df)
        .select(*FILE_KEY, lit(True).alias("reissued"))
        .distinct()
    )
    outcome = when(col("count").isNull(), "added").when(col("reissued"), "replaced")
    return null_safe_join(
        after_df.join(reissued_keys_df, FILE_KEY, "left"), before_df, FILE_KEY, "left"
    ).select(
        *FILE_KEY,
        outcome.otherwise("kept").alias("outcome"),
        coalesce("count", lit(0)).alias("readings_before"),
        *after_df.drop(*FILE_KEY).columns,
    )


REPLACE_REISSUED_FILES_SQL = f"""{_WITH_LATEST_REISSUES},
earlier AS (SELECT station, data_year, count(*) AS n FROM reading GROUP BY ALL),
later AS (SELECT station, data_year, count(*) AS readings, {DEFAULT_MEASURE_AVG_EXPRS} FROM revised GROUP BY ALL)
SELECT later.station, later.data_year,
       CASE WHEN n IS NULL THEN 'added' WHEN e.station IS NULL THEN 'kept' ELSE 'replaced' END
           AS outcome,
       coalesce(n, 0) AS readings_before, readings, dry_bulb, wet_bulb, wind_speed
FROM later
LEFT JOIN earlier
    ON later.station IS NOT DISTINCT FROM earlier.station AND later.data_year = earlier.data_year
LEFT JOIN (SELECT DISTINCT station, data_year FROM edition) e
    ON later.station = e.station AND later.data_year = e.data_year"""


def upsert_reissued_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per report key, upsert the reissues, and label each row as inserted, updated or kept."""
    output_path = make_unique_path(spark, "reports")
    reissues_df = load_table(spark, data_dir, "reissues")
    publishing.upsert_readings(
        common.observations(spark, data_dir), output_path, is_reissue=False
    )
    merged_df = publishing.upsert_readings(reissues_df, output_path, is_reissue=True)
    outcome = when(~col("has_original"), "inserted").when(col("is_reissue"), "updated")
    return merged_df.withColumn("outcome", outcome.otherwise("kept")).select(
        *REPORT_KEY, "landed_at", "dry_bulb", "wet_bulb", "wind_speed", "outcome"
    )


UPSERT_REISSUED_READINGS_SQL = f"""{_WITH_REISSUES},
version AS (SELECT *, false AS again FROM reading UNION ALL SELECT *, true FROM reissue)
SELECT station, ts, report_type, landed_at, dry_bulb, wet_bulb, wind_speed,
       CASE WHEN bool_and(again) OVER (PARTITION BY station, ts, report_type) THEN 'inserted'
            WHEN again THEN 'updated' ELSE 'kept' END AS outcome
FROM version WHERE station IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, ts, report_type
                           ORDER BY landed_at DESC, again DESC, {_MEASURES_DESC_ORDER}) = 1"""


def reissue_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly means and counts that change when reissued files replace the originals."""
    reissues_df = load_table(spark, data_dir, "reissues")
    return revisions.reissue_monthly_changes(
        common.observations(spark, data_dir), reissues_df
    )


REISSUE_MONTHLY_CHANGES_SQL = f"""{_WITH_LATEST_REISSUES},
sides AS (SELECT *, true AS old FROM reading UNION ALL BY NAME SELECT *, false AS old FROM revised)
SELECT lat, lon, month, field,
       count(number) FILTER (old) AS numbers_before, count(number) FILTER (NOT old) AS numbers_after,
       avg(number) FILTER (old) AS mean_before, avg(number) FILTER (NOT old) AS mean_after
FROM ({unpivot_sql("sides")}) WHERE ts IS NOT NULL GROUP BY lat, lon, month, field
HAVING numbers_before <> numbers_after OR abs(mean_before - mean_after) > 1e-9"""


def incremental_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly means table incrementally, merging one batch per ingestion year."""
    table_path = make_unique_path(spark, "monthly")
    publishing.merge_yearly_deliveries(common.observations(spark, data_dir), table_path)
    return publishing.read_monthly_means(spark, table_path)


INCREMENTAL_MONTHLY_MERGE_SQL = f"""{WITH_READINGS}
SELECT lat, lon, month, count(*) AS readings, {DEFAULT_MEASURE_AVG_EXPRS},
       CAST(count(DISTINCT year(landed_at)) AS INT) AS deliveries,
       CAST(max(year(landed_at)) AS INT) AS last_delivery
FROM dated GROUP BY ALL"""


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one report per station and timestamp so that duplicates do not bias the means."""
    deduplicated_df = revisions.deduplicate_readings(
        common.observations(spark, data_dir)
    )
    return write_table(deduplicated_df, make_unique_path(spark, "deduplicated")).drop(
        *LOCATION_COLUMNS
    )


DEDUPLICATE_READINGS_SQL = f"""{WITH_READINGS},
report AS (SELECT * REPLACE (trim(report_type, ' ') AS report_type) FROM stationed)
SELECT station, ts, report_type, dry_bulb, wet_bulb, wind_speed,
       count(*) OVER (PARTITION BY station, ts) - 1 AS dropped
FROM report WHERE coalesce(report_type, '') NOT IN ('SOD', 'SOM')
QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY
    CASE report_type WHEN 'FM-15' THEN 1 WHEN 'FM-16' THEN 2 WHEN 'FM-12' THEN 3 ELSE 4 END,
    landed_at DESC, {_MEASURES_DESC_ORDER}, report_type DESC NULLS LAST) = 1"""


def export_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as one CSV file per year and station, and return size statistics for each file."""
    observations_df = common.observations(spark, data_dir)
    return loading.export_station_files(
        observations_df, make_unique_path(spark, "export")
    )


EXPORT_STATION_FILES_SQL = f"""{WITH_READINGS},
line AS (
    SELECT data_year, station, [length(cell) FOR cell IN [{", ".join(RAW_COLUMNS)}] IF cell <> ''] AS sizes
    FROM reading WHERE trim(station, ' ') <> '')
SELECT data_year, station, count(*) AS readings, CAST(sum(len(sizes)) AS BIGINT) AS filled_cells,
       CAST(sum(list_sum(sizes)) AS BIGINT) AS cell_chars
FROM line GROUP BY ALL"""


def release_plain_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the readings before and after applying reissues, then summarise the output read as plain Parquet."""
    published_path = make_unique_path(spark, "published")
    release_dir = make_unique_path(spark, "release")
    publishing.publish_by_year(common.observations(spark, data_dir), published_path)
    release.release(spark, published_path, release_dir)
    publishing.apply_editions(load_table(spark, data_dir, "reissues"), published_path)
    release.release(spark, published_path, release_dir)

    datasets = {
        name: spark.read.parquet(f"{release_dir}/{name}") for name in release.DATASETS
    }
    datasets["readings"] = parse_readings(datasets["readings"])
    summary_dfs = (
        count_and_means(df, [lit(name).alias("dataset"), *LOCATION_COLUMNS])
        for name, df in datasets.items()
    )
    return reduce(DataFrame.union, summary_dfs).withColumnRenamed("readings", "records")


RELEASE_PLAIN_DATASET_SQL = f"""{_WITH_LATEST_REISSUES},
monthly AS (SELECT lat, lon, month, {DEFAULT_MEASURE_AVG_EXPRS} FROM revised WHERE ts IS NOT NULL GROUP BY ALL),
point AS (SELECT lat, lon, {DEFAULT_MEASURE_AVG_EXPRS} FROM monthly WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL)
SELECT dataset, lat, lon, count(*) AS records, {DEFAULT_MEASURE_AVG_EXPRS}
FROM (SELECT 'readings' AS dataset, lat, lon, dry_bulb, wet_bulb, wind_speed FROM revised
      UNION ALL BY NAME SELECT 'monthly_means' AS dataset, * FROM monthly
      UNION ALL BY NAME SELECT 'map_points' AS dataset, * FROM point)
GROUP BY ALL"""
