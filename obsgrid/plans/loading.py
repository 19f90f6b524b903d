"""Load and export jobs that move data between files and raw, validated and typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    pmod,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
)

from obsgrid.functions.cells import coerce_numeric, is_blank
from obsgrid.functions.lines import cell_chars, filled_cells, to_quoted_csv_line
from obsgrid.functions.times import parse_timestamp
from obsgrid.functions.urls import safe_file_stem
from obsgrid.operators.inventory import get_latest_members
from obsgrid.operators.joins import broadcast_if_small
from obsgrid.operators.quality import check_rules, count_rule_violations
from obsgrid.operators.readings import (
    parse_dated_readings,
    drop_header_rows,
    required_raw_columns,
    translate_bad_date_errors,
)
from obsgrid.operators.revisions import FILE_KEY
from obsgrid.plans.intake import OVERLONG_LINE, rejection_reason
from obsgrid.schema import (
    RAW_COLUMNS,
    DEFAULT_MEASURES,
    LOCATION_COLUMNS,
    Measure,
    require_columns,
)
from obsgrid.sources import station_files
from obsgrid.sources.archives import UnpackOptions, data_members, open_archives
from obsgrid.sources.station_files import (
    HEADER_ROW,
    MALFORMED_LINE,
    READING,
    REJECTED_FILE_KINDS,
)
from obsgrid.sources.tables import (
    gathered,
    staged,
    write_table,
    concurrent_partition_writers,
)
from obsgrid.sources.versions import VersionedTable

# Limits the data that one task sorts and writes to a few hundred megabytes of CSV.
ROWS_PER_TASK = 500_000


def load_files(files: DataFrame, output: str) -> DataFrame:
    """Load station files using the fixed schema, and return each file's status and line counts.

    Under `<output>/lines`, `part=readings` holds the 125 raw columns with their `url`, and
    `part=quarantine` holds the rejected files and malformed lines with a `reason`.
    """
    lines = _store_lines(station_files.scan_files(files), output)
    kind = col("kind")
    rejected_kind = F.max(when(kind.isin(*REJECTED_FILE_KINDS), kind))
    return lines.groupBy("url").agg(
        coalesce(rejected_kind, lit("good")).alias("status"),
        count_if(kind == READING).alias("readings"),
        count_if(kind == HEADER_ROW).alias("header_rows"),
        count_if(kind == MALFORMED_LINE).alias("malformed_lines"),
        F.sum(filled_cells()).alias("filled_cells"),
        F.sum(cell_chars()).alias("cell_chars"),
    )


def load_files_by_header(
    files: DataFrame, output: str, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> DataFrame:
    """Load station files like `load_files`, but match columns by header name.

    Returns each file's layout, along with the mean of each measure as a sanity check.
    """
    lines = _store_lines(station_files.scan_files_by_header(files), output)
    reading_count = count_if(col("kind") == READING)
    return lines.groupBy("url", "layout", "missing_columns", "extra_columns").agg(
        when(col("layout") != "unusable", reading_count).alias("readings"),
        *(avg(coerce_numeric(col(m.cell))).alias(m.name) for m in measures),
    )


def unpack_archives(
    archives: DataFrame, output: str, options: UnpackOptions = UnpackOptions()
) -> DataFrame:
    """Write the lines of all data members to `<output>/lines`, and return them.

    `part=text` holds one complete line per row. `part=quarantine` has a row with an `error` for each
    unreadable archive, and for each line that is too long to fit in a row.
    """
    members = open_archives(archives.select("archive_path", "content"), options).drop(
        "entries"
    )
    error = coalesce("error", when(station_files.is_overlong(), OVERLONG_LINE))
    lines = station_files.extract_lines(members).withColumn("error", error)
    part = when(col("error").isNotNull(), "quarantine").when(
        col("line").isNotNull(), "text"
    )
    classified = lines.withColumn("part", part).dropna(subset="part")
    with concurrent_partition_writers(archives.sparkSession):
        stored = write_table(classified, f"{output}/lines", ["part"])
    return stored.filter(col("part") == "text").drop("part", "error")


def store_latest_members(archives: DataFrame, output: str) -> DataFrame:
    """Write the latest copy of each station file to the table `<output>/files`, partitioned by year."""
    unpacked = data_members(open_archives(archives, UnpackOptions(digest="md5")))
    with staged(unpacked.withColumnRenamed("digest", "content_md5")) as members:
        return write_table(
            get_latest_members(members), f"{output}/files", ["data_year"]
        )


def load_typed_readings(
    rows: DataFrame,
    output: str,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    strict: bool = False,
) -> DataFrame:
    """Write typed readings to `<output>/readings`, partitioned by month.

    Readings with an invalid date go to `<output>/quarantine` unchanged. If `strict`, the input is read only
    once, and the first invalid date raises ValueError, leaving the existing table intact.
    """
    require_columns(rows, [*required_raw_columns(measures), "report_type"])
    typed = parse_dated_readings(rows, measures, ["report_type"], strict).select(
        "station",
        "report_type",
        "ts",
        "month",
        *LOCATION_COLUMNS,
        *(m.name for m in measures),
    )
    with translate_bad_date_errors():
        stored = write_table(gathered(typed, "month"), f"{output}/readings", ["month"])
    bad_date_rows = drop_header_rows(rows).filter(
        parse_timestamp(col("obs_date")).isNull()
    )
    write_table(
        bad_date_rows.limit(0) if strict else bad_date_rows, f"{output}/quarantine"
    )
    return stored


def validate_readings(rows: DataFrame, output: str) -> DataFrame:
    """Validate readings against the physical plausibility rules, and count violations per station and rule.

    Under `<output>/readings`, `part=checked` holds the valid readings, and `part=quarantine` holds the
    invalid ones with their `broken_rules`.
    """
    part = when(col("broken_rules") == "", "checked").otherwise("quarantine")
    classified = check_rules(rows).withColumn("part", part)
    with concurrent_partition_writers(rows.sparkSession):
        return count_rule_violations(
            write_table(classified, f"{output}/readings", ["part"])
        )


def export_station_files(
    rows: DataFrame, output: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Write one `data_year=<year>/<station>.csv` per year and station, and return stats read back from each.

    The files are committed as a new version of `exported_files_table`, replacing the entire previous export.
    Readings without a station go to `<output>/quarantine`.
    """
    require_columns(rows, [*RAW_COLUMNS, "data_year"])
    readings = drop_header_rows(rows)
    is_station_blank = is_blank(col("station"))
    write_table(readings.filter(is_station_blank), f"{output}/quarantine")

    export_table = exported_files_table(rows.sparkSession, output)
    valid_readings = readings.filter(~is_station_blank)
    folder = export_table.new_write()
    target = format_string(
        "data_year=%d/%s.csv", "data_year", safe_file_stem(col("station"))
    ).alias("target")
    files = valid_readings.groupBy(*FILE_KEY).agg(
        target, ceil(count("*") / rows_per_task).alias("parts")
    )
    files = broadcast_if_small(files)
    joined = valid_readings.join(files, FILE_KEY)
    is_large = col("parts") > 1
    line = to_quoted_csv_line().alias("line")
    has_multiline = station_files.write_station_files(
        joined.filter(~is_large).select("target", line), folder
    )
    if not files.filter(is_large).isEmpty():
        part = pmod(xxhash64("obs_date", spark_partition_id()), "parts").alias("part")
        salted_lines = joined.filter(is_large).select("target", part, line)
        has_multiline |= station_files.write_large_station_files(salted_lines, folder)
    export_table.commit(export_table.written(folder), export_table.folders())
    return _build_export_report(
        station_files.compute_file_stats(rows.sparkSession, folder, has_multiline),
        files,
    )


def exported_files_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned table `<output>/files` written by `export_station_files`."""
    return VersionedTable(spark, f"{output}/files", "data_year")


def _build_export_report(counts: DataFrame, files: DataFrame) -> DataFrame:
    file_stats = counts.withColumn("target", substring_index("path", "/", -2))
    return file_stats.join(files, "target", "left").select(
        "data_year", "station", *counts.drop("path").columns
    )


def _store_lines(lines: DataFrame, output: str) -> DataFrame:
    is_rejected = rejection_reason().isNotNull()
    part = when(col("kind") == READING, "readings").when(is_rejected, "quarantine")
    classified = lines.withColumns(
        {
            "part": part.otherwise("headers"),
            "reason": rejection_reason(),
            "line": when(is_rejected, col("line")),
        }
    )
    with concurrent_partition_writers(lines.sparkSession):
        return write_table(classified, f"{output}/lines", ["part"])
