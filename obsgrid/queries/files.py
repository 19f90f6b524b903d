"""Queries for loading and analysing station files and their archives."""

from pyspark.sql import DataFrame, SparkSession

from obsgrid.operators import inventory
from obsgrid.operators.manifest import FIRST_YEAR, LAST_YEAR
from obsgrid.operators.means import explode_monthly_series
from obsgrid.operators.ordering import unnest
from obsgrid.plans import analysis, loading
from obsgrid.queries.common import index_pages, load_file_mirror, load_index_page_mirror
from obsgrid.session import make_unique_path
from obsgrid.sources.pieces import is_first_chunk
from obsgrid.sources.station_files import read_files
from obsgrid.sources.tables import load_table, table_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all station files with the fixed schema and return a load report covering every file and line."""
    files_df = read_files(spark, table_path(data_dir, "station_files"))
    return loading.load_files(files_df, make_unique_path(spark, "scan"))


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover files with reordered, missing or extra columns by matching on header names."""
    files_df = read_files(spark, table_path(data_dir, "station_files"))
    return loading.load_files_by_header(files_df, make_unique_path(spark, "recovery"))


def archive_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text lines from the CSV members of all readable archives."""
    archives_df = load_table(spark, data_dir, "year_archives")
    return loading.unpack_archives(archives_df, make_unique_path(spark, "unpacked"))


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed archive is readable, what it contains and how much of it is usable."""
    return inventory.audit_archives(load_table(spark, data_dir, "year_archives"))


def latest_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate station files across overlapping archives and write the latest copy of each."""
    archives_df = load_table(spark, data_dir, "year_archives")
    latest_df = loading.store_latest_members(
        archives_df, make_unique_path(spark, "latest")
    )
    return latest_df.filter(is_first_chunk()).select(
        "data_year",
        "member",
        "archive_path",
        "byte_count",
        "content_md5",
        "copies",
        "versions",
    )


def location_readings_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the readings job: load station files and write the raw readings for each location."""
    input_path = table_path(data_dir, "station_files")
    output_path = make_unique_path(spark, "readings")
    return unnest(
        analysis.store_histories_from_files(spark, input_path, output_path), "readings"
    )


def monthly_series_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the averages job: load station files and write the monthly mean series for each location."""
    input_path = table_path(data_dir, "station_files")
    output_path = make_unique_path(spark, "series")
    return explode_monthly_series(
        analysis.store_series_from_files(spark, input_path, output_path)
    )


def analyse_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis job: build readings, series and map layers from each year's archives."""
    input_path = table_path(data_dir, "year_archives")
    output_path = make_unique_path(spark, "analysis")
    layers_df = analysis.analyse_archives(spark, input_path, output_path)
    return layers_df.select(
        "data_year", "field", "x", "y", "value", "months", "intensity"
    )


def analyse_requested_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all analysis requests in one batch, each with its own archive and measures."""
    requests_df, archives_df = (
        load_table(spark, data_dir, table)
        for table in ("analysis_runs", "year_archives")
    )
    return analysis.analyse_requests(
        requests_df, archives_df, make_unique_path(spark, "requests")
    )


def acquire_and_analyse_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end backfill: download and publish all files, then average over the station network."""
    pages_df = index_pages(spark, data_dir)
    file_mirror = load_file_mirror(spark, data_dir)
    return analysis.backfill(pages_df, make_unique_path(spark, "backfill"), file_mirror)


def backfill_from_base_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover, publish and analyse the years available on the requested hosts, and report on every year."""
    return analysis.backfill_hosts(
        load_table(spark, data_dir, "fetch_runs"),
        range(FIRST_YEAR, LAST_YEAR + 1),
        make_unique_path(spark, "backfill"),
        load_file_mirror(spark, data_dir),
        listings=load_index_page_mirror(spark, data_dir),
    )
