"""Acquisition jobs: fetch index pages, download the listed files and publish them as zip archives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    format_string,
    lit,
    localtimestamp,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    rtrim,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from obsgrid.functions.urls import (
    extract_hrefs,
    safe_relative_path,
    safe_file_stem,
    file_url,
    index_url,
    is_data_link,
    is_safe_name,
    url_file_name,
)
from obsgrid.operators.inventory import (
    MAX_ARCHIVE_BYTES,
    assign_shards,
    deduplicate_file_names,
)
from obsgrid.operators.joins import broadcast_if_small
from obsgrid.operators.manifest import (
    DEFAULT_ARCHIVE_FOLDER,
    DEFAULT_FILE_COUNT,
    DEFAULT_YEAR,
    sample_indices,
    extract_file_urls,
    is_published_year,
    with_year_index_urls,
)
from obsgrid.session import checkpoint, get_default_task_count
from obsgrid.sources import packing
from obsgrid.sources.batches import append_batch, keep_latest_by, read_batches
from obsgrid.sources.downloads import (
    OK,
    UNREACHABLE,
    DownloadSource,
    NetworkSource,
    download,
    download_pages,
)
from obsgrid.sources.storage import make_folder, get_next_run_number
from obsgrid.sources.tables import write_table
from obsgrid.sources.versions import VersionedTable

_OUTCOME_SCHEMA = "url string, status string, byte_count long, content_md5 string, run int, attempt int"
_PACKED_SCHEMA = (
    "url string, data_year int, content binary, stored_at string, byte_count long"
)
_PAGE_RECORD_SCHEMA = (
    "url string, run int, files_listed long, files_archived long, is_complete boolean"
)


def acquire_year(
    spark: SparkSession,
    base_url: str,
    output: str,
    year: int = DEFAULT_YEAR,
    num_files: int = DEFAULT_FILE_COUNT,
    hosts: DownloadSource = NetworkSource(),
    seed: int = 0,
) -> DataFrame:
    """Sample `num_files` of a year's files and publish them as `<output>/archives/<year>.zip`."""
    request_df = spark.range(1).select(
        col("id").alias("run_id"),
        localtimestamp().alias("requested_at"),
        lit(base_url).alias("base_url"),
        lit(year).alias("data_year"),
        lit(num_files).alias("num_files"),
        lit(DEFAULT_ARCHIVE_FOLDER).alias("archive_output_dir"),
    )
    return acquire_requests(request_df, output, hosts, seed=seed)


def acquire_requests(
    requests_df: DataFrame,
    output: str,
    hosts: DownloadSource,
    listings: DownloadSource | None = None,
    seed: int = 0,
) -> DataFrame:
    """Process acquisition requests and report the status of each. An invalid request does not block the others.

    A request has `run_id`, `requested_at`, `base_url`, `data_year`, `num_files` and
    `archive_output_dir`. Its zip is published at `<output>/<archive_output_dir>/<year>.zip`, unless
    a later request targets the same path. Superseded zips, download results (including failures)
    and the report are stored in `<output>/_records`. Index pages are fetched from `listings` if given.
    """
    records_dir = f"{output}/_records"
    requests_df = with_year_index_urls(requests_df).fillna(
        {"num_files": DEFAULT_FILE_COUNT, "archive_output_dir": DEFAULT_ARCHIVE_FOLDER}
    )
    validation_error = when(~col("year_is_valid"), "bad_year").when(
        col("num_files") < 0, "bad_count"
    )
    requests_df = requests_df.withColumn("objection", validation_error)
    links_df = _fetch_index_links(
        requests_df, listings or hosts, f"{records_dir}/pages"
    )
    runs_df = checkpoint(_validate_requests(requests_df, links_df))
    valid_runs_df = runs_df.filter(col("status") == OK)

    sampled_df = checkpoint(_sample_run_files(valid_runs_df, links_df, seed))
    files_df = download(sampled_df, hosts, f"{records_dir}/files").filter(
        col("status") == OK
    )
    members_df = checkpoint(
        deduplicate_file_names(sampled_df.join(files_df, "url"), ["run_id"])
    )

    targets_df = checkpoint(_with_target_paths(valid_runs_df))
    _write_archives(
        members_df.join(targets_df, "run_id"), files_df, output, also=targets_df
    )

    archived_counts_df = members_df.groupBy("run_id").agg(
        count("*").alias("files_archived")
    )
    report_df = runs_df.join(archived_counts_df, "run_id", "left").join(
        targets_df, "run_id", "left"
    )
    report_df = report_df.fillna({"files_archived": 0, "published": False}).select(
        "run_id",
        "status",
        "index_url",
        "files_listed",
        "files_picked",
        "files_archived",
        "archive_path",
        "published",
    )
    return write_table(report_df, f"{records_dir}/runs")


def resume_downloads(
    urls_df: DataFrame,
    store_dir: str,
    hosts: DownloadSource,
    urls_per_step: int = 100_000,
) -> DataFrame:
    """Start or resume a bulk download, skipping URLs already downloaded to `store_dir`.

    Files are committed to `<store_dir>/files` in steps, so an interruption loses at most one step. Large files
    resume from their partial downloads in `<store_dir>/bodies`. Returns `<store_dir>/record`, with one row per
    URL: its latest `status`, the run that fetched it, and the number of runs that attempted it.
    """
    spark = urls_df.sparkSession
    make_folder(spark, f"{store_dir}/files")

    def read_outcomes() -> DataFrame:
        return spark.read.schema(_OUTCOME_SCHEMA).parquet(f"{store_dir}/files")

    is_fetched = col("status") == OK
    run_number = (read_outcomes().agg(F.max("run")).first()[0] or 0) + 1
    pending_df = checkpoint(
        urls_df.select("url").join(
            read_outcomes().filter(is_fetched), "url", "left_anti"
        )
    )
    num_steps = -(-pending_df.count() // urls_per_step)
    for step in range(num_steps):
        batch_df = pending_df.filter(pmod(xxhash64("url"), lit(num_steps)) == step)
        outcomes_path = f"{store_dir}/files/run={run_number}/step={step}"
        download(
            batch_df,
            hosts,
            outcomes_path,
            safe_names_only=False,
            spool=f"{store_dir}/bodies",
        )

    summary_df = (
        read_outcomes()
        .groupBy("url")
        .agg(
            max_by("status", struct("run", "attempt")).alias("status"),
            F.min(when(is_fetched, col("run"))).alias("fetched_in_run"),
            count_distinct("run").cast("int").alias("runs_tried"),
            F.max("byte_count").alias("byte_count"),
            F.max("content_md5").alias("content_md5"),
        )
    )
    return write_table(summary_df, f"{store_dir}/record")


def pack_yearly_archives(
    files_df: DataFrame, output: str, max_bytes: int = MAX_ARCHIVE_BYTES
) -> str:
    """Pack downloaded files into size-limited zips and return the directory that contains them.

    Zips are written as `data_year=<year>/<shard>.zip` in the versioned table `<output>/archives`.
    Repacking a year overwrites that year's entire partition. Files with unsafe names are
    listed in `<output>/rejected`.
    """
    archives_table = VersionedTable(
        files_df.sparkSession, f"{output}/archives", "data_year"
    )
    file_name = url_file_name(col("url")).alias("file_name")
    contents_df = files_df.to(StructType.fromDDL(_PACKED_SCHEMA))
    contents_df = contents_df.withColumn(
        "byte_count", coalesce("byte_count", octet_length("content"))
    )
    metadata_df = checkpoint(
        contents_df.dropna(subset="byte_count").select(
            "url", "data_year", file_name, "byte_count"
        )
    )
    is_safe = is_safe_name(col("file_name"))
    write_table(metadata_df.filter(~is_safe), f"{output}/rejected")

    deduplicated_df = deduplicate_file_names(metadata_df.filter(is_safe), ["data_year"])
    target = format_string("data_year=%d/%06d.zip", "data_year", "shard")
    sharded_df = assign_shards(deduplicated_df, ["data_year"], max_bytes).withColumn(
        "target", target
    )
    write_dir = archives_table.new_write()
    _write_archives(sharded_df, contents_df, write_dir)
    archives_table.replace_partitions(archives_table.written(write_dir))
    return archives_table.path


def with_shard(archives_df: DataFrame) -> DataFrame:
    """Add the `shard` number, parsed from the paths of archives written by `pack_yearly_archives`."""
    shard = regexp_extract("archive_path", r"/([0-9]{6,})\.zip\z", 1)
    return archives_df.withColumn("shard", shard.try_cast("int"))


def publish_years(
    pages_df: DataFrame, output: str, hosts: DownloadSource, years_per_step: int = 8
) -> str:
    """Download the files listed on each index page, publish one zip per page, and return the archive directory.

    Zips are written to `<output>/archives/data_year=<year>/page-<url>.zip`. A page is complete, and skipped by
    later runs, once its zip exists and its host has responded for every file, even if it refused the request.
    An interruption loses at most one step. Download results, including failures, are stored in `<output>/downloads`.
    """
    spark = pages_df.sparkSession
    archive_dir = make_folder(spark, f"{output}/archives")
    completed_df = read_published_pages(spark, output).filter("is_complete")
    pending_df = checkpoint(
        pages_df.filter(is_published_year(col("data_year"))).join(
            completed_df, "url", "left_anti"
        )
    )
    years = sorted(
        year for (year,) in pending_df.select("data_year").distinct().collect()
    )
    run_number = get_next_run_number(spark, f"{output}/downloads")
    for start in range(0, len(years), years_per_step):
        batch_df = pending_df.filter(
            col("data_year").isin(years[start : start + years_per_step])
        )
        outcomes_path = f"{output}/downloads/run={run_number}/from_year={years[start]}"
        outcomes_df = download(
            extract_file_urls(batch_df),
            hosts,
            outcomes_path,
            spool=f"{output}/downloads/_bodies",
        )
        append_batch(
            _pack_pages(batch_df, outcomes_df, archive_dir).withColumn(
                "run", lit(run_number)
            ),
            f"{output}/published",
        )
    return archive_dir


def publish_hosts(
    base_urls_df: DataFrame,
    years: range,
    output: str,
    hosts: DownloadSource,
    listings: DownloadSource | None = None,
) -> DataFrame:
    """Fetch the index page for each `base_url` and year, and publish an archive for each page that exists.

    Returns `base_url`, `data_year` and the page `url` for every combination. Pages are fetched from `listings`
    if given, and stored in `<output>/pages` along with any failures. Completed pages are not fetched again.
    """
    spark = base_urls_df.sparkSession
    normalized_df = (
        base_urls_df.select(rtrim("base_url", lit("/")).alias("base_url"))
        .dropna()
        .distinct()
    )
    requested_df = normalized_df.withColumn(
        "data_year", explode(expr(f"array({', '.join(map(str, years))})"))
    )
    requested_df = checkpoint(
        requested_df.withColumn("url", index_url(col("base_url"), col("data_year")))
    )
    pending_df = requested_df.join(
        read_published_pages(spark, output).filter("is_complete"), "url", "left_anti"
    )
    run_number = get_next_run_number(spark, f"{output}/pages")
    fetched_df = download_pages(
        pending_df, listings or hosts, f"{output}/pages/run={run_number}"
    )
    pages_df = fetched_df.filter(col("status") == OK).select(
        "url", _decode_html().alias("html")
    )
    publish_years(pages_df.join(requested_df.drop("base_url"), "url"), output, hosts)
    return requested_df


def read_published_pages(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest `files_listed`, `files_archived` and `is_complete` for each published page `url`."""
    return keep_latest_by(["url"])(
        read_batches(spark, f"{output}/published", _PAGE_RECORD_SCHEMA)
    )


def page_archive_path() -> Column:
    """Build a page's zip path, relative to the archive directory, from its `url` and `data_year`."""
    return format_string(
        "data_year=%d/page-%s.zip", "data_year", safe_file_stem(col("url"))
    )


def _pack_pages(
    pages_df: DataFrame, outcomes_df: DataFrame, archive_dir: str
) -> DataFrame:
    """Write one zip per page and return each page's file counts and completion flag."""
    pages_df = pages_df.withColumn("target", page_archive_path())
    urls_df = extract_file_urls(pages_df).select("target", "url").distinct()
    metadata_df = checkpoint(urls_df.join(outcomes_df.drop("content"), "url"))
    is_ok = col("status") == OK
    _write_archives(
        deduplicate_file_names(metadata_df.filter(is_ok), ["target"]),
        outcomes_df.filter(is_ok),
        archive_dir,
        also=pages_df,
    )
    counts_df = metadata_df.groupBy("target").agg(
        count("*").alias("files_listed"),
        count_distinct(when(is_ok, col("file_name"))).alias("files_archived"),
        bool_and(col("status") != UNREACHABLE).alias("is_complete"),
    )
    page_stats_df = (
        pages_df.select("url", "target")
        .join(counts_df, "target", "left")
        .drop("target")
    )
    return page_stats_df.fillna(
        {"files_listed": 0, "files_archived": 0, "is_complete": True}
    )


def _decode_html() -> Column:
    return make_valid_utf8(col("content").cast("string"))


def _fetch_index_links(
    requests_df: DataFrame, listings: DownloadSource, path: str
) -> DataFrame:
    """Fetch the `index_url` of each valid request and return its sorted, distinct file `links`."""
    index_urls_df = requests_df.filter(col("objection").isNull()).select(
        col("index_url").alias("url")
    )
    pages_df = download_pages(index_urls_df.dropna(), listings, path)
    links = sort_array(
        array_distinct(F.filter(extract_hrefs(_decode_html()), is_data_link))
    )
    return checkpoint(
        pages_df.filter(col("status") == OK)
        .select("url", links)
        .toDF("index_url", "links")
    )


def _validate_requests(requests_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add each request's `status` and file counts, plus the archive path for valid requests."""
    link_counts_df = links_df.select(
        "index_url", size("links").cast("long").alias("listed")
    )
    status = coalesce(
        "objection",
        when(col("listed").isNull(), "no_page")
        .when(col("listed") < col("num_files"), "too_few_files")
        .otherwise(OK),
    )
    is_ok = status == OK
    archive_dir = col("archive_output_dir")
    archive_name = format_string("%d.zip", "data_year")
    return requests_df.join(link_counts_df, "index_url", "left").withColumns(
        {
            "status": status,
            "files_listed": when(col("objection").isNull(), col("listed")),
            "files_picked": when(is_ok, col("num_files")).otherwise(0).cast("long"),
            "archive_path": when(is_ok, concat_ws("/", archive_dir, archive_name)),
            "place": when(is_ok, safe_relative_path(archive_dir, archive_name)),
        }
    )


def _sample_run_files(runs_df: DataFrame, links_df: DataFrame, seed: int) -> DataFrame:
    """Sample files for each run and return their `run_id` and `url`."""
    sample_key = concat_ws(":", lit(seed), "run_id", "index_url")
    indices = sample_indices(sample_key, col("files_listed"), col("num_files"))
    sampled_indices_df = runs_df.select(
        "run_id", "index_url", explode(indices).alias("at")
    )
    indexed_links_df = links_df.select(
        "index_url", posexplode("links").alias("at", "href")
    )
    url = file_url(col("index_url"), col("href")).alias("url")
    return sampled_indices_df.join(indexed_links_df, ["index_url", "at"]).select(
        "run_id", url
    )


def _with_target_paths(runs_df: DataFrame) -> DataFrame:
    """Return each run's `target` zip path, marking the latest run per `archive_path` as `published`."""
    latest_run_id = F.max(struct("requested_at", "run_id"))["run_id"].alias("run_id")
    latest_runs_df = (
        runs_df.groupBy("archive_path")
        .agg(latest_run_id)
        .select("run_id", lit(True).alias("published"))
    )
    superseded_path = format_string("_records/superseded/%d.zip", "run_id")
    target = (
        when(col("published"), col("place")).otherwise(superseded_path).alias("target")
    )
    return runs_df.join(latest_runs_df, "run_id", "left").select(
        "run_id", "published", target
    )


def _write_archives(
    members_df: DataFrame,
    files_df: DataFrame,
    archive_dir: str,
    also: DataFrame | None = None,
) -> None:
    """Write each member's file, joined on `url`, to its `target` zip. Targets in `also` get a zip even if empty.

    Archives larger than `packing.TASK_BYTES` are compressed in parallel by multiple tasks.
    """
    entries_df = broadcast_if_small(
        members_df.selectExpr("url", "target", "file_name as member", "byte_count")
    )
    contents_df = files_df.select("url", "content", "stored_at").join(entries_df, "url")
    if also is not None:
        contents_df = contents_df.unionByName(
            also.select("target"), allowMissingColumns=True
        )
    sizes_df = entries_df.groupBy("target").agg(F.sum("byte_count").alias("size"))
    large_targets_df = sizes_df.filter(col("size") > packing.TASK_BYTES)
    if large_bytes := large_targets_df.agg(F.sum("size")).first()[0]:
        large_targets_df = broadcast_if_small(large_targets_df)
        num_tasks = max(
            get_default_task_count(files_df.sparkSession),
            large_bytes // packing.TASK_BYTES,
        )
        packing.write_large_archives(
            contents_df.join(large_targets_df, "target", "left_semi"),
            archive_dir,
            num_tasks,
        )
        contents_df = contents_df.join(large_targets_df, "target", "left_anti")
    packing.write_archives(contents_df, archive_dir)
