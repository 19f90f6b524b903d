"""Deduplicate readings, apply reissued files and compute the effect of corrections.

Deduplication uses aggregation instead of window ranking, so duplicates are combined before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    trim,
    when,
)

from obsgrid.operators.joins import broadcast_if_small, null_safe_join
from obsgrid.operators.means import aggregate_fields
from obsgrid.operators.readings import (
    parse_dated_readings,
    drop_header_rows,
    parse_station_readings,
)
from obsgrid.schema import DEFAULT_MEASURES, LOCATION_COLUMNS, Measure

# Keys identifying a station's yearly file and a single report within it.
FILE_KEY = ["station", "data_year"]
REPORT_KEY = ["station", "ts", "report_type"]

# Routine hourly, special and synoptic reports, highest priority first; then daily and monthly summaries.
PREFERRED_REPORTS = ("FM-15", "FM-16", "FM-12")
SUMMARY_REPORTS = ("SOD", "SOM")

_MEAN_TOLERANCE = 1e-9


def deduplicate_readings(
    raw_df: DataFrame, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> DataFrame:
    """Keep one report per station and timestamp, chosen by report type priority, then latest delivery."""
    report_type = trim("report_type")
    reports = raw_df.filter(~coalesce(report_type.isin(*SUMMARY_REPORTS), lit(False)))
    readings = parse_station_readings(
        reports, measures, ["landed_at", report_type.alias("report_type")]
    )
    priority = array_position(
        lit(list(reversed(PREFERRED_REPORTS))), col("report_type")
    )
    measure_cols = [measure.name for measure in measures]
    sort_key = struct(
        coalesce(priority, lit(0)),
        "landed_at",
        *measure_cols,
        "report_type",
        *LOCATION_COLUMNS,
    )
    deduplicated_df = readings.groupBy("station", "ts").agg(
        F.max(sort_key).alias("best"), (count("*") - 1).alias("dropped")
    )
    output_cols = [
        f"best.{name}" for name in ["report_type", *LOCATION_COLUMNS, *measure_cols]
    ]
    return deduplicated_df.select("station", "ts", *output_cols, "dropped")


def get_latest_editions(reissues: DataFrame) -> DataFrame:
    """Return the raw readings from the latest edition of each reissued file."""
    readings = drop_header_rows(reissues).filter(col("station").isNotNull())
    latest_keys = broadcast_if_small(
        readings.groupBy(*FILE_KEY).agg(F.max("landed_at").alias("landed_at"))
    )
    return readings.join(latest_keys, [*FILE_KEY, "landed_at"], "left_semi").selectExpr(
        *readings.columns
    )


def replace_files(existing_df: DataFrame, editions: DataFrame) -> DataFrame:
    """Replace each reissued file's readings with its new edition. Rows missing from the edition are removed."""
    return editions.unionByName(drop_reissued_files(existing_df, editions))


def drop_reissued_files(existing_df: DataFrame, editions: DataFrame) -> DataFrame:
    """Drop the readings of every file that appears in `editions`."""
    reissued_keys = broadcast_if_small(editions.select(*FILE_KEY).dropna().distinct())
    return null_safe_join(existing_df, reissued_keys, FILE_KEY, "left_anti")


def reissue_monthly_changes(
    observations: DataFrame,
    reissues: DataFrame,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
) -> DataFrame:
    """Return the monthly means and counts that change when the latest editions replace their files.

    Each reading is flagged as `before`, `after` or both, so a single aggregation computes both sides.
    """
    editions = get_latest_editions(reissues)
    reissued_keys = broadcast_if_small(
        editions.select(*FILE_KEY, lit(True).alias("replaced")).distinct()
    )
    old_df = parse_dated_readings(observations, measures, ["data_year"]).join(
        reissued_keys, FILE_KEY, "left"
    )
    old_df = old_df.withColumns(
        {"before": lit(True), "after": col("replaced").isNull()}
    )
    new_df = parse_dated_readings(editions, measures).withColumns(
        {"before": lit(False), "after": lit(True)}
    )

    def conditional_agg(flag_col: str, agg_func):
        return lambda value: agg_func(when(col(flag_col), value))

    comparison_df = aggregate_fields(
        old_df.select(*new_df.columns).union(new_df),
        [*LOCATION_COLUMNS, "month"],
        measures,
        numbers_before=conditional_agg("before", count),
        numbers_after=conditional_agg("after", count),
        mean_before=conditional_agg("before", avg),
        mean_after=conditional_agg("after", avg),
    )
    mean_changed = F.abs(col("mean_after") - col("mean_before")) > _MEAN_TOLERANCE
    return comparison_df.filter(
        (col("numbers_before") != col("numbers_after")) | mean_changed
    )


def to_report_versions(
    raw_df: DataFrame, is_reissue: bool, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> DataFrame:
    """Convert raw rows to report versions, in the schema that `get_current_versions` accepts and returns."""
    passthrough_cols = ["report_type", "landed_at", lit(is_reissue).alias("is_reissue")]
    return parse_station_readings(raw_df, measures, passthrough_cols).select(
        *REPORT_KEY,
        "month",
        (~col("is_reissue")).alias("has_original"),
        "landed_at",
        "is_reissue",
        *(measure.name for measure in measures),
        *LOCATION_COLUMNS,
    )


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest delivery of each report, breaking ties in favour of reissues, then the highest values.

    Can be applied incrementally: merging new versions into a previous result equals a full recompute.
    """
    sort_cols = versions.drop(*REPORT_KEY, "month", "has_original").columns
    latest_df = versions.groupBy(*REPORT_KEY, "month").agg(
        F.max("has_original").alias("has_original"),
        F.max(struct(*sort_cols)).alias("best"),
    )
    return latest_df.select(*REPORT_KEY, "month", "has_original", "best.*")
