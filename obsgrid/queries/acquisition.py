"""Queries for index pages, manifests, downloads and archiving. `station_files` mirrors the remote hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from obsgrid.functions import urls
from obsgrid.operators import inventory, manifest
from obsgrid.plans import acquisition
from obsgrid.queries.common import index_pages, load_file_mirror, load_index_page_mirror
from obsgrid.session import make_unique_path
from obsgrid.sources.archives import UnpackOptions, data_members, open_listed_archives
from obsgrid.sources.downloads import download
from obsgrid.sources.listing import list_files
from obsgrid.sources.pieces import is_first_chunk
from obsgrid.sources.tables import load_table, write_table

FILE_NAME_EXPR = """url_decode(regexp_replace(regexp_replace(replace(regexp_extract(url, '[^/]*$'),
    '%', '%25'), '%25([0-9A-Fa-f][0-9A-Fa-f])', '%\\1', 'g'), '[+]', '%2B', 'g'))"""
IS_SAFE_FILE_NAME = r"file_name NOT IN ('', '.', '..') AND NOT regexp_matches(file_name, '[/\\\x00-\x1f]')"

WITH_LINKS = rf"""
WITH anchors AS (
    SELECT url AS page_url, data_year, regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g'),
        '(?is)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1) AS targets
    FROM index_pages),
link AS (
    SELECT page_url, data_year, CAST(generate_subscripts(targets, 1) AS INT) AS seq,
           replace(unnest([if(t[1] IN ('"', ''''), t[2:-2], t) FOR t IN targets]), '&amp;', '&')
               AS href
    FROM anchors),
listed AS (SELECT *, page_url || href AS url FROM link WHERE contains(href, '.csv')),
named AS (SELECT *, {FILE_NAME_EXPR} AS file_name, {IS_SAFE_FILE_NAME} AS is_safe FROM listed)"""


def year_index_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index URL for each acquisition request and whether its year is in the valid range."""
    requests_df = manifest.with_year_index_urls(
        load_table(spark, data_dir, "fetch_runs")
    )
    return requests_df.select("run_id", "data_year", "index_url", "year_is_valid")


YEAR_INDEX_URLS_SQL = """
SELECT run_id, year AS data_year, rtrim(base_url, '/') || '/' || year || '/' AS index_url,
       year BETWEEN 1901 AND 2024 AS year_is_valid
FROM (SELECT *, coalesce(data_year, 2002) AS year FROM fetch_runs)"""


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the href of every anchor on each index page, numbered in document order."""
    return manifest.extract_links(index_pages(spark, data_dir)).drop("data_year")


EXTRACT_LINKS_SQL = f"{WITH_LINKS} SELECT page_url, seq, href FROM link"


def filter_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the links that point to station files."""
    return manifest.filter_station_links(extract_links(spark, data_dir))


FILTER_LINKS_SQL = f"{WITH_LINKS} SELECT page_url, seq, href FROM listed"


def file_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute URL of each station file link."""
    return manifest.extract_file_urls(index_pages(spark, data_dir)).select(
        "page_url", "seq", "url"
    )


FILE_URLS_SQL = f"{WITH_LINKS} SELECT page_url, seq, url FROM listed"


def url_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the local file name from each hosted file's URL and flag whether it is safe to use."""
    file_name = urls.url_file_name(col("url"))
    files_df = load_table(spark, data_dir, "station_files")
    return files_df.select(
        "url",
        file_name.alias("file_name"),
        urls.is_safe_name(file_name).alias("is_safe"),
    )


URL_FILE_NAME_SQL = f"SELECT url, {FILE_NAME_EXPR} AS file_name, {IS_SAFE_FILE_NAME} AS is_safe FROM station_files"


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest of listed files and their local names, partitioned by year."""
    manifest_df = manifest.build_file_manifest(index_pages(spark, data_dir))
    return write_table(manifest_df, make_unique_path(spark, "manifest"), ["data_year"])


FILE_MANIFEST_SQL = f"""{WITH_LINKS}
SELECT page_url, url, data_year, file_name, count(*) AS times_listed, is_safe
FROM named GROUP BY ALL"""


def sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample two files per year from the index pages of all hosts."""
    return manifest.sample_files(index_pages(spark, data_dir))


SAMPLE_FILES_SQL = f"""{WITH_LINKS}
SELECT data_year,
       CAST(row_number() OVER (PARTITION BY data_year
                               ORDER BY sha256('0:' || data_year || ':' || url)) AS INT) AS pick,
       url, count(*) OVER (PARTITION BY data_year) AS candidates
FROM (SELECT DISTINCT data_year, url FROM listed) QUALIFY pick <= 2"""


def fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every listed file and store its content or failure status."""
    urls_df = manifest.extract_file_urls(index_pages(spark, data_dir))
    downloads_df = download(
        urls_df, load_file_mirror(spark, data_dir), make_unique_path(spark, "downloads")
    )
    return downloads_df.select(
        "url", "file_name", "status", "byte_count", "content_md5"
    )


FETCH_MANIFEST_SQL = f"""{WITH_LINKS}
SELECT n.url, file_name,
       CASE WHEN NOT is_safe THEN 'unsafe_name'
            WHEN NOT regexp_matches(n.url, '^[Hh][Tt][Tt][Pp][Ss]?://') THEN 'bad_scheme'
            WHEN f.url IS NULL THEN 'not_found' WHEN content IS NULL THEN 'refused' ELSE 'ok' END AS status,
       if(status = 'ok', octet_length(content), NULL) AS byte_count,
       if(status = 'ok', md5(content), NULL) AS content_md5
FROM (SELECT DISTINCT url, file_name, is_safe FROM named) n
LEFT JOIN station_files f ON n.url = f.url"""


def acquire_year_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acquisition job for every request: list, sample, download, zip and publish."""
    return acquisition.acquire_requests(
        load_table(spark, data_dir, "fetch_runs"),
        make_unique_path(spark, "acquisition"),
        hosts=load_file_mirror(spark, data_dir),
        listings=load_index_page_mirror(spark, data_dir),
    )


def archive_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each year's files into size-limited zip archives and list the archive members."""
    files_df = load_table(spark, data_dir, "station_files")
    archive_dir = acquisition.pack_yearly_archives(
        files_df, make_unique_path(spark, "packed")
    )
    entries_df = open_listed_archives(
        list_files(spark, archive_dir, ".zip"), UnpackOptions(suffix="", digest="md5")
    )
    entries_df = acquisition.with_shard(
        data_members(entries_df).filter(is_first_chunk())
    )
    return entries_df.select(
        "data_year", "member", "shard", "byte_count", col("digest").alias("content_md5")
    )


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dead links, unlisted files, and files that are missing or stale in the archives."""
    files_df, archives_df = (
        load_table(spark, data_dir, table)
        for table in ("station_files", "year_archives")
    )
    return inventory.reconcile_inventory(
        index_pages(spark, data_dir), files_df, archives_df
    )
