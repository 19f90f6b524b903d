"""Quality control checks for missing data, invalid values, spikes and stuck sensors."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    day,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from obsgrid.functions.cells import coerce_numeric
from obsgrid.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    to_day,
    month_key,
    month_start,
    seconds_between,
)
from obsgrid.operators.means import aggregate_fields
from obsgrid.operators.readings import (
    drop_header_rows,
    parse_station_readings,
    filter_without_pushdown,
)
from obsgrid.operators.series import runs, with_adjacent_points
from obsgrid.schema import (
    DEFAULT_MEASURES,
    DEW_POINT,
    DRY_BULB,
    HUMIDITY,
    LOCATION_COLUMNS,
    WET_BULB,
    WIND_DIRECTION,
    WIND_GUST,
    WIND_SPEED,
    Measure,
)
from obsgrid.session import checkpoint, estimate_task_count

# Maps each rule name to a SQL predicate that is true when the rule is violated.
PHYSICAL_RULES = {
    "dew_point": "dew_point > dry_bulb",
    "wet_bulb": "wet_bulb > dry_bulb",
    "humidity": "humidity not between 0 and 100",
    "wind_speed": "wind_speed < 0",
    "wind_direction": "wind_direction not between 0 and 360",
    "gust": "wind_gust < wind_speed",
}
_RULE_MEASURES = (
    DEW_POINT,
    DRY_BULB,
    WET_BULB,
    HUMIDITY,
    WIND_DIRECTION,
    WIND_SPEED,
    WIND_GUST,
)

# Temperature fault types, in the order they are checked.
DUPLICATE = "duplicate"
IMPOSSIBLE = "impossible"
SPIKE = "spike"
STUCK = "stuck"
# Slightly wider than the record low and high air temperatures, in degrees Fahrenheit.
_VALID_TEMPERATURE_RANGE = (-130, 135)


def check_rules(raw_df: DataFrame) -> DataFrame:
    """Add a violation flag per rule and a comma-separated `broken_rules` column to the raw readings.

    The flag `breaks_<rule>` is null if any of the rule's inputs is missing or non-numeric.
    """
    numeric_cols = {
        measure.name: coerce_numeric(col(measure.cell)) for measure in _RULE_MEASURES
    }
    violation_flags = {
        f"breaks_{name}": expr(predicate) for name, predicate in PHYSICAL_RULES.items()
    }
    broken_rules = concat_ws(
        ",", *(when(col(f"breaks_{name}"), name) for name in PHYSICAL_RULES)
    )
    checked_df = (
        drop_header_rows(raw_df).withColumns(numeric_cols).withColumns(violation_flags)
    )
    return checked_df.drop(*numeric_cols).withColumn("broken_rules", broken_rules)


def count_rule_violations(checked_df: DataFrame) -> DataFrame:
    """Count the `checked` and `failed` readings per station and rule."""
    counts = [
        struct(
            lit(name).alias("rule_name"),
            count(f"breaks_{name}").alias("checked"),
            count_if(f"breaks_{name}").alias("failed"),
        )
        for name in PHYSICAL_RULES
    ]
    station_counts = checked_df.groupBy("station").agg(array(*counts).alias("rules"))
    return station_counts.select("station", inline("rules"))


def monthly_coverage(readings: DataFrame) -> DataFrame:
    """Compute the fraction of clock hours with a temperature reading, per station and month.

    Includes every month from the station's first reading to its last, even months with no data.
    """
    hour_bit = when(col("dry_bulb").isNotNull(), expr("shiftleft(1, hour(ts))"))
    daily_df = readings.groupBy("station", to_day(col("ts")).alias("day")).agg(
        bit_count(bit_or(hour_bit)).alias("hours")
    )
    monthly_df = daily_df.groupBy(
        "station", trunc("day", "month").alias("reported")
    ).agg(F.sum("hours").alias("hours"), count("hours").alias("days"))
    next_reported = lead("reported").over(
        Window.partitionBy("station").orderBy("reported")
    )
    calendar_df = monthly_df.withColumn(
        "until", coalesce(add_months(next_reported, -1), "reported")
    ).withColumn(
        "step", explode(sequence(lit(0), _months_between("reported", "until")))
    )
    month = month_key(add_months("reported", col("step")))

    def count_or_zero(count_col: str) -> Column:
        return coalesce(when(col("step") == 0, col(count_col)), lit(0)).cast("int")

    return calendar_df.withColumn("month", month).select(
        "station",
        "month",
        count_or_zero("hours").alias("hours_covered"),
        count_or_zero("days").alias("days_covered"),
        (
            count_or_zero("hours") / (24 * day(last_day(month_start(col("month")))))
        ).alias("coverage"),
    )


def find_reporting_gaps(
    readings: DataFrame, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> DataFrame:
    """Find gaps longer than 24 hours between consecutive non-null values, per station and measure.

    Such a gap cannot fall within one day, so only each day's first and last timestamps are compared.
    """
    daily_bounds = aggregate_fields(
        readings.withColumn("day", to_day(col("ts"))),
        ["station", "day"],
        measures,
        first_ts=lambda value: F.min(when(value.isNotNull(), col("ts"))),
        last_ts=lambda value: F.max(when(value.isNotNull(), col("ts"))),
    ).filter(col("first_ts").isNotNull())
    window = Window.partitionBy("station", "field").orderBy("day")
    gaps = daily_bounds.select(
        "station",
        "field",
        lag("last_ts").over(window).alias("gap_start"),
        col("first_ts").alias("gap_end"),
    ).withColumn("gap_seconds", seconds_between(col("gap_start"), col("gap_end")))
    return gaps.filter(col("gap_seconds") > SECONDS_PER_DAY)


def temperature_points(
    readings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build each station's temperature series from the maximum `dry_bulb` per timestamp.

    Repartitions before aggregating, since map-side aggregation would barely reduce the row count.
    """
    non_null_df = filter_without_pushdown(readings, col("dry_bulb").isNotNull())
    partitioned_df = non_null_df.repartition(
        num_partitions or estimate_task_count(readings), "station", "ts"
    )
    return partitioned_df.groupBy("station", "ts").agg(
        F.max("dry_bulb").alias("dry_bulb")
    )


def find_temperature_spikes(
    readings: DataFrame,
    threshold: float = 20.0,
    max_gap_seconds: int = 3 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Find temperatures more than `threshold` degrees above or below both neighbours within `max_gap_seconds`."""
    num_partitions = estimate_task_count(readings)
    return _detect_spikes(
        temperature_points(readings, num_partitions),
        threshold,
        max_gap_seconds,
        num_partitions,
    ).select(
        "station",
        "ts",
        "dry_bulb",
        col("previous.value").alias("previous_value"),
        col("next.value").alias("next_value"),
    )


def find_stuck_sensor_runs(readings: DataFrame, min_points: int = 8) -> DataFrame:
    """Find runs of constant temperature in which consecutive reports are at most a day apart."""
    num_partitions = estimate_task_count(readings)
    stuck_runs = runs(
        temperature_points(readings, num_partitions),
        ["station"],
        ["dry_bulb"],
        SECONDS_PER_DAY,
        min_points,
        num_partitions,
    )
    return stuck_runs.select("station", "first_ts", "last_ts", "points", "dry_bulb")


def find_temperature_faults(
    readings: DataFrame,
    spike_threshold: float = 20.0,
    max_gap_seconds: int = 3 * SECONDS_PER_HOUR,
    min_stuck_points: int = 8,
) -> DataFrame:
    """Return the `row_id` and first `fault` of each faulty reading.

    Every input row must have a station, timestamp and temperature. For each station and timestamp, all
    but the latest delivery are duplicates. A temperature is impossible if it is outside the valid range,
    or below the wet bulb or dew point. Spike and stuck sensor detection both run on the remaining readings.
    """
    keys = ["station", "ts"]
    dry_bulb = col("dry_bulb")
    num_partitions = estimate_task_count(readings)
    sort_key = struct(
        "landed_at", "dry_bulb", "wet_bulb", "dew_point", *LOCATION_COLUMNS, "row_id"
    )
    latest_df = readings.groupBy(*keys).agg(
        F.max(sort_key).alias("first"), count("*").alias("copies")
    )
    is_consistent = dry_bulb == greatest(dry_bulb, "wet_bulb", "dew_point")
    is_possible = dry_bulb.between(*_VALID_TEMPERATURE_RANGE) & is_consistent
    latest_df = latest_df.select(*keys, "copies", "first.*").withColumn(
        "is_possible", is_possible
    )
    latest_df = checkpoint(
        latest_df.select(*keys, "copies", "dry_bulb", "row_id", "is_possible")
    )

    duplicate_keys = latest_df.filter(col("copies") > 1).select(
        *keys, col("row_id").alias("winner")
    )
    duplicates = readings.join(duplicate_keys, keys).filter(
        col("row_id") != col("winner")
    )
    points = latest_df.filter("is_possible")
    faults_by_type = {
        DUPLICATE: duplicates,
        IMPOSSIBLE: latest_df.filter(~col("is_possible")),
        SPIKE: _detect_spikes(points, spike_threshold, max_gap_seconds, num_partitions),
        # A spike differs from both neighbours, so it can never also be part of a stuck run.
        STUCK: _filter_to_intervals(
            points,
            runs(
                points,
                ["station"],
                ["dry_bulb"],
                SECONDS_PER_DAY,
                min_stuck_points,
                num_partitions,
            ),
        ),
    }
    labelled_dfs = (
        df.select("row_id", lit(name).alias("fault"))
        for name, df in faults_by_type.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def reconcile_daily_summaries(raw_df: DataFrame) -> DataFrame:
    """Check that each station's hourly readings fall within its reported daily minimum and maximum."""
    summary_cols = [
        coerce_numeric(col("dailymaximumdrybulbtemperature")).alias("day_max"),
        coerce_numeric(col("dailyminimumdrybulbtemperature")).alias("day_min"),
    ]
    readings = parse_station_readings(raw_df, [DRY_BULB], summary_cols)
    daily_df = readings.groupBy("station", to_day(col("ts")).alias("day")).agg(
        F.max("dry_bulb").alias("hourly_max"),
        F.min("dry_bulb").alias("hourly_min"),
        F.max("day_max").alias("reported_max"),
        F.min("day_min").alias("reported_min"),
    )
    too_high = col("hourly_max") > col("reported_max")
    too_low = col("hourly_min") < col("reported_min")
    status = (
        when(col("hourly_max").isNull(), "no_hourly")
        .when(coalesce("reported_max", "reported_min").isNull(), "no_summary")
        .when(too_high | too_low, "conflict")
        .otherwise("consistent")
    )
    has_data = coalesce("hourly_max", "reported_max", "reported_min").isNotNull()
    return daily_df.filter(has_data).withColumn("verdict", status)


def _detect_spikes(
    points: DataFrame, threshold: float, max_gap_seconds: int, num_partitions: int
) -> DataFrame:
    adjacent_df = with_adjacent_points(
        points, ["station"], "dry_bulb", max_gap_seconds, num_partitions
    )
    prev_diff, next_diff = (
        col("dry_bulb") - col(f"{side}.value") for side in ("previous", "next")
    )
    return adjacent_df.filter(
        ((prev_diff > threshold) & (next_diff > threshold))
        | ((prev_diff < -threshold) & (next_diff < -threshold))
    )


def _filter_to_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the points within an interval of their station. The range join is binned by hour to limit fan-out."""

    def hour_bin(ts_col: str) -> Column:
        return floor(epoch_seconds(col(ts_col)) / SECONDS_PER_HOUR)

    binned_intervals = intervals.withColumn(
        "hour", explode(sequence(hour_bin("first_ts"), hour_bin("last_ts")))
    )
    joined_df = points.withColumn("hour", hour_bin("ts")).join(
        binned_intervals, ["station", "dry_bulb", "hour"]
    )
    return joined_df.filter(col("ts").between(col("first_ts"), col("last_ts")))


def _months_between(start_col: str, end_col: str) -> Column:
    return (
        (year(end_col) - year(start_col)) * 12 + F.month(end_col) - F.month(start_col)
    )
