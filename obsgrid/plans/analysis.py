"""Analysis jobs: build histories, monthly series and map layers from archives or individual files.

Every job writes tables under its `output` directory and returns its main result as stored there.
Rerunning a job overwrites its tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    substring_index,
    transform,
    when,
    xxhash64,
)

from obsgrid.functions.fields import field_label, requested_headers, select_measures
from obsgrid.operators import heatmaps, means
from obsgrid.operators.joins import broadcast_if_small
from obsgrid.operators.readings import (
    parse_dated_readings,
    required_raw_columns,
    translate_bad_date_errors,
    drop_null_coordinates,
)
from obsgrid.plans.acquisition import (
    page_archive_path,
    publish_hosts,
    publish_years,
    read_published_pages,
)
from obsgrid.plans.intake import ingest_lines
from obsgrid.schema import (
    DEFAULT_MEASURES,
    DEFAULT_REQUEST,
    LOCATION_COLUMNS,
    MEASURES,
    Measure,
)
from obsgrid.session import checkpoint, get_default_task_count
from obsgrid.sources.archives import (
    UNREADABLE_ARCHIVE,
    open_archives,
    read_members,
    scan_members,
)
from obsgrid.sources.downloads import DownloadSource
from obsgrid.sources.json_groups import read_json_groups, write_json_groups
from obsgrid.sources.station_files import read_files, scan_files
from obsgrid.sources.tables import read_table, write_table

# About 1-2 MB of JSON; limits how much of a line a task parses at once.
READINGS_PER_RANGE = 10_000

_RUNS_PER_BUCKET = 32
_POINTS_PER_BUCKET = 2_000


def analyse_archives(
    spark: SparkSession, path: str, output: str, request: str = DEFAULT_REQUEST
) -> DataFrame:
    """Run the full analysis per year, writing `readings`, `series`, `layers` and `quarantine`."""
    members_df = read_members(spark, path)
    _, layers_df = _analyse_members(
        members_df, output, select_measures(request), by=["data_year"]
    )
    return layers_df


def analyse_requests(
    requests_df: DataFrame, archives_df: DataFrame, output: str
) -> DataFrame:
    """Process a table of requests (`run_id`, `archive_path`, `required_fields`) in one pass.

    Each archive is analysed once, even if several runs reference it. Writes each run's status to `runs` and
    the points of successful runs to `layers`. Returns those points plus a status row for each failed run.
    """
    fields = transform(requested_headers(col("required_fields")), field_label)
    runs_df = checkpoint(
        requests_df.select("run_id", "archive_path", fields.alias("fields"))
    )
    requested_fields = {
        field for (field,) in runs_df.select(explode("fields")).distinct().collect()
    }
    measures = [
        measure for measure in MEASURES if measure.field in requested_fields
    ] or DEFAULT_MEASURES

    paths_df = broadcast_if_small(runs_df.select("archive_path").distinct())
    matched_archives_df = archives_df.select("archive_path", "content").join(
        paths_df, "archive_path", "left_semi"
    )
    group_keys = ["archive_path", *LOCATION_COLUMNS]
    lines_df = scan_members(
        open_archives(matched_archives_df), required_raw_columns(measures)
    )
    with ingest_lines(lines_df, f"{output}/quarantine") as raw_df:
        readings_df = drop_null_coordinates(
            parse_dated_readings(raw_df, measures, ["archive_path"])
        )
        monthly_df = means.monthly_means(readings_df, measures, group_keys)
        points_df = checkpoint(
            means.mean_of_monthly_means(monthly_df, measures, group_keys)
        )

    quarantine_df = requests_df.sparkSession.read.parquet(f"{output}/quarantine")
    unreadable_df = quarantine_df.filter(col("reason") == UNREADABLE_ARCHIVE)
    runs_df = write_table(
        _with_status(runs_df, matched_archives_df, unreadable_df, points_df),
        f"{output}/runs",
    )

    is_ok = col("status") == "ok"
    layers_df = _join_runs_to_points(
        runs_df.filter(is_ok).withColumn("field", explode("fields")), points_df
    )
    layers_df = layers_df.select(
        "run_id", "status", "field", *LOCATION_COLUMNS, "value"
    )
    failed_runs_df = runs_df.filter(~is_ok).select("run_id", "status")
    return write_table(layers_df, f"{output}/layers").unionByName(
        failed_runs_df, allowMissingColumns=True
    )


def store_histories_from_files(
    spark: SparkSession, path: str, output: str, request: str = DEFAULT_REQUEST
) -> DataFrame:
    """Write each location's raw readings to `readings`, as one JSON line per location."""
    lines_df = scan_files(
        read_files(spark, path), required_raw_columns(select_measures(request))
    )
    with ingest_lines(lines_df, f"{output}/quarantine") as raw_df:
        return store_histories(raw_df, output, request)


def store_histories(
    raw_df: DataFrame,
    output: str,
    request: str = DEFAULT_REQUEST,
    per_range: int = READINGS_PER_RANGE,
) -> DataFrame:
    """Write the readings in `raw_df` to `readings`, as one JSON line per location, and read them back."""
    histories_df = means.nest_readings_by_location(
        raw_df, select_measures(request), per_record=per_range
    )
    return write_json_groups(histories_df, "readings", f"{output}/readings")


def read_histories(
    spark: SparkSession, output: str, request: str = DEFAULT_REQUEST
) -> DataFrame:
    """Read the nested `readings` per location written by `store_histories`. Long histories span multiple rows."""
    return read_json_groups(
        spark, f"{output}/readings", means.histories_schema(select_measures(request))
    )


def store_series_from_files(
    spark: SparkSession,
    path: str,
    output: str,
    request: str = DEFAULT_REQUEST,
    strict: bool = False,
) -> DataFrame:
    """Write each location's monthly means to `series`, as one JSON line per location.

    If `strict`, an invalid date raises ValueError and leaves the existing series unchanged.
    """
    measures = select_measures(request)
    lines_df = scan_files(read_files(spark, path), required_raw_columns(measures))
    with ingest_lines(
        lines_df, f"{output}/quarantine"
    ) as raw_df, translate_bad_date_errors():
        monthly_df = means.monthly_means(
            parse_dated_readings(raw_df, measures, strict=strict), measures
        )
        return write_table(
            means.monthly_series(monthly_df, measures), f"{output}/series", form="json"
        )


def store_series(
    raw_df: DataFrame, output: str, request: str = DEFAULT_REQUEST
) -> None:
    """Compute monthly series from raw rows and write them to both `series/parquet` and `series/json`."""
    measures = select_measures(request)
    monthly_df = means.monthly_means(parse_dated_readings(raw_df, measures), measures)
    series_df = write_table(
        means.monthly_series(monthly_df, measures), f"{output}/series/parquet"
    )
    write_table(series_df, f"{output}/series/json", form="json")


def read_series(
    spark: SparkSession,
    path: str,
    form: str,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
) -> DataFrame:
    """Read the stored monthly series of the given measures, in 'parquet' or 'json' format."""
    means_ddl = ", ".join(f"{measure.name}: double" for measure in measures)
    schema_ddl = (
        f"lat double, lon double, series array<struct<month: string, {means_ddl}>>"
    )
    return read_table(spark, path, schema_ddl, form)


def store_layers_from_series(
    spark: SparkSession,
    path: str,
    output: str,
    request: str = DEFAULT_REQUEST,
    form: str = "json",
) -> DataFrame:
    """Build one titled layer per measure from stored monthly series and write it to `layers/field=<field>`."""
    measures = select_measures(request)
    monthly_df = means.explode_monthly_series(read_series(spark, path, form, measures))
    layers_df = heatmaps.build_field_layers(
        means.mean_of_monthly_means(monthly_df, measures)
    )
    return write_table(layers_df, f"{output}/layers", ["field"])


def backfill(
    pages_df: DataFrame,
    output: str,
    hosts: DownloadSource,
    request: str = DEFAULT_REQUEST,
) -> DataFrame:
    """Publish all listed files for every year, then aggregate the published zips into the `means` table."""
    measures = select_measures(request)
    members_df = read_members(
        pages_df.sparkSession, publish_years(pages_df, output, hosts)
    )
    year_cols = ["data_year"]
    with ingest_lines(
        scan_members(members_df, required_raw_columns(measures)), f"{output}/quarantine"
    ) as raw_df:
        readings_df = parse_dated_readings(raw_df, measures, year_cols)
        monthly_df = means.monthly_field_means(
            readings_df, measures, [*year_cols, *LOCATION_COLUMNS]
        )
        return write_table(
            means.network_means(monthly_df, year_cols), f"{output}/means"
        )


def backfill_hosts(
    base_urls_df: DataFrame,
    years: range,
    output: str,
    hosts: DownloadSource,
    request: str = DEFAULT_REQUEST,
    listings: DownloadSource | None = None,
) -> DataFrame:
    """Discover, publish and analyse the `years` available from each `base_url`, and write a summary `report`.

    Writes the outputs of `publish_hosts` and the same tables as `analyse_archives`, computed per archive.
    The report has one row per base URL and year: its status ('published' or 'no_page'), file counts, the number
    of `readings` with a valid date, and each measure's mean of monthly means, averaged across locations.
    """
    spark = base_urls_df.sparkSession
    measures = select_measures(request)
    requested_df = publish_hosts(base_urls_df, years, output, hosts, listings)
    members_df = read_members(spark, f"{output}/archives")
    members_df = members_df.withColumn(
        "archive_path", substring_index("archive_path", "/", -2)
    )
    series_df, _ = _analyse_members(
        members_df, output, measures, by=["data_year", "archive_path"]
    )

    avg_exprs = [avg(measure.name).alias(measure.name) for measure in measures]
    location_means_df = (
        means.explode_monthly_series(series_df)
        .groupBy("archive_path", *LOCATION_COLUMNS)
        .agg(*avg_exprs)
    )
    timestamps_schema = "archive_path string, readings array<struct<ts: timestamp_ntz>>"
    histories_df = read_table(spark, f"{output}/readings", timestamps_schema)
    dated_count = F.sum(size(array_compact("readings.ts"))).alias("readings")
    page_stats_df = requested_df.join(
        read_published_pages(spark, output), "url", "left"
    )
    page_stats_df = page_stats_df.withColumn("archive_path", page_archive_path())
    for df, agg_exprs in (
        (histories_df, [dated_count]),
        (location_means_df, avg_exprs),
    ):
        page_stats_df = page_stats_df.join(
            df.groupBy("archive_path").agg(*agg_exprs), "archive_path", "left"
        )
    is_published = col("files_listed").isNotNull()
    report_df = page_stats_df.select(
        "base_url",
        "data_year",
        when(is_published, "published").otherwise("no_page").alias("status"),
        "files_listed",
        "files_archived",
        when(is_published, coalesce("readings", lit(0))).alias("readings"),
        *(measure.name for measure in measures),
    )
    return write_table(report_df, f"{output}/report")


def _analyse_members(
    members_df: DataFrame, output: str, measures: Sequence[Measure], by: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Analyse each `by` group, write the results partitioned by year, and return the stored series and layers."""
    year_cols = ["data_year"]
    group_keys = [*by, *LOCATION_COLUMNS]
    with ingest_lines(
        scan_members(members_df, required_raw_columns(measures)), f"{output}/quarantine"
    ) as raw_df:
        write_table(
            means.nest_readings_by_location(raw_df, measures, by),
            f"{output}/readings",
            year_cols,
        )
        monthly_df = means.monthly_means(
            parse_dated_readings(raw_df, measures, by), measures, group_keys
        )
        series_df = write_table(
            means.monthly_series(monthly_df, measures, group_keys),
            f"{output}/series",
            year_cols,
        )
    points_df = means.mean_of_monthly_means(
        means.explode_monthly_series(series_df), measures, group_keys
    )
    scaled_df = heatmaps.with_heatmap_scale(
        heatmaps.heatmap_points(points_df), [*year_cols, "field"]
    )
    return series_df, write_table(scaled_df, f"{output}/layers", [*year_cols, "field"])


def _join_runs_to_points(runs_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Join each layer's points to every run that requests that layer.

    Both sides are salted to handle skew from frequently requested or large layers. Runs are hashed into `lot`
    buckets and points into `share` buckets, so each pair of buckets can be processed by a separate task.
    """
    join_keys = ["archive_path", "field"]
    num_tasks = get_default_task_count(runs_df.sparkSession)
    run_buckets_df = runs_df.groupBy(*join_keys).agg(
        ceil(count("*") / _RUNS_PER_BUCKET).alias("lots")
    )
    point_buckets_df = points_df.groupBy(*join_keys).agg(
        ceil(count("*") / _POINTS_PER_BUCKET).alias("shares")
    )
    bucket_counts_df = broadcast_if_small(
        run_buckets_df.join(point_buckets_df, join_keys)
    )

    def salt_and_replicate(
        df: DataFrame, hash_cols: Sequence[str], salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted_df = df.join(bucket_counts_df, join_keys).withColumn(
            salt_col, pmod(xxhash64(*hash_cols), f"{salt_col}s")
        )
        replicated_df = salted_df.withColumn(
            other_salt_col, explode(sequence(lit(0), col(f"{other_salt_col}s") - 1))
        )
        return replicated_df.drop("lots", "shares").repartition(
            num_tasks, *join_keys, "lot", "share"
        )

    salted_dfs = salt_and_replicate(
        points_df, LOCATION_COLUMNS, "share", "lot"
    ), salt_and_replicate(runs_df, ["run_id"], "lot", "share")
    return salted_dfs[0].join(
        salted_dfs[1].hint("shuffle_hash"), [*join_keys, "lot", "share"]
    )


def _with_status(
    runs_df: DataFrame,
    archives_df: DataFrame,
    unreadable_df: DataFrame,
    points_df: DataFrame,
) -> DataFrame:
    """Add each run's `status`, based on its `fields` and which of the three tables contain its `archive_path`."""
    flag_sources = {
        "is_known": archives_df,
        "is_unreadable": unreadable_df,
        "has_points": points_df,
    }
    for flag_name, source_df in flag_sources.items():
        flag_df = source_df.select(
            "archive_path", lit(True).alias(flag_name)
        ).distinct()
        runs_df = runs_df.join(broadcast_if_small(flag_df), "archive_path", "left")
    status = (
        when(col("is_known").isNull(), "no_archive")
        .when(col("is_unreadable"), "unreadable")
        .when(size("fields") == 0, "no_fields")
        .when(col("has_points").isNull(), "no_points")
        .otherwise("ok")
    )
    return runs_df.withColumn("status", status).drop(*flag_sources)
