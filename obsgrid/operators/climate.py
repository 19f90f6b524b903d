"""Hourly, daily, monthly and yearly climate aggregations.

Readings are aggregated to hours, days or months before any window function is applied, so window
partition sizes are bounded regardless of how often a station reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hour,
    lag,
    lit,
    month,
    row_number,
    sequence,
    substring,
    unix_date,
    when,
)

from obsgrid.functions.times import (
    SECONDS_PER_HOUR,
    add_seconds,
    to_day,
    hour_start,
    month_key,
    month_index,
    seconds_between,
)
from obsgrid.operators.means import aggregate_fields, count_and_means
from obsgrid.operators.readings import filter_without_pushdown
from obsgrid.operators.series import with_adjacent_points
from obsgrid.schema import DEFAULT_MEASURES, LOCATION_COLUMNS, Measure
from obsgrid.session import estimate_task_count

# Degrees Fahrenheit.
DEGREE_DAY_BASE = 65.0
FREEZING_POINT = 32.0


def daily_summaries(
    readings: DataFrame, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> DataFrame:
    """Compute the count, min, max and mean of each measure per location and day."""
    return aggregate_fields(
        readings.withColumn("day", to_day(col("ts"))),
        [*LOCATION_COLUMNS, "day"],
        measures,
        numbers=count,
        min_value=F.min,
        max_value=F.max,
        mean_value=avg,
    ).filter(col("numbers") > 0)


def daily_temperatures(
    readings: DataFrame, keys: Sequence[str] = ("station",)
) -> DataFrame:
    """Compute the `low`, `high` and `mean` temperature per key and `day`, omitting days without one."""
    daily = readings.groupBy(*keys, to_day(col("ts")).alias("day")).agg(
        F.min("dry_bulb").alias("low"),
        F.max("dry_bulb").alias("high"),
        avg("dry_bulb").alias("mean"),
    )
    return daily.filter(col("low").isNotNull())


def resample_hourly(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each station's temperature to hourly means, linearly interpolating short gaps."""
    by_hour = readings.groupBy("station", hour_start(col("ts")).alias("ts"))
    observed = by_hour.agg(avg("dry_bulb").alias("dry_bulb")).filter(
        col("dry_bulb").isNotNull()
    )
    hours_to_next = (
        seconds_between(col("ts"), col("next.ts")) / SECONDS_PER_HOUR
    ).cast("int")
    exploded = (
        with_adjacent_points(
            observed, ["station"], "dry_bulb", max_gap_hours * SECONDS_PER_HOUR
        )
        .withColumn("span", coalesce(hours_to_next, lit(1)))
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
    )
    is_filled = col("step") > 0
    delta = (col("next.value") - col("dry_bulb")) * col("step") / col("span")
    return exploded.select(
        "station",
        add_seconds(col("ts"), col("step") * SECONDS_PER_HOUR).alias("hour_start"),
        (col("dry_bulb") + when(is_filled, delta).otherwise(0.0)).alias("dry_bulb"),
        is_filled.alias("is_filled"),
    )


def day_weighted_monthly_means(
    readings: DataFrame, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> DataFrame:
    """Compute monthly means by averaging per hour, day and month, plus the unweighted `reading_mean`.

    Hourly aggregation barely reduces the row count, so readings are first repartitioned by location and day.
    """
    bucketed = readings.withColumns({"day": to_day(col("ts")), "hour": hour("ts")})
    bucketed = bucketed.repartition(
        estimate_task_count(readings), *LOCATION_COLUMNS, "day"
    )
    hourly = aggregate_fields(
        bucketed,
        [*LOCATION_COLUMNS, "day", "hour"],
        measures,
        numbers=count,
        total=F.sum,
    ).filter(col("numbers") > 0)
    daily = hourly.groupBy(*LOCATION_COLUMNS, "day", "field").agg(
        count("*").alias("hours"),
        avg(col("total") / col("numbers")).alias("value"),
        F.sum("numbers").alias("numbers"),
        F.sum("total").alias("total"),
    )
    return daily.groupBy(
        *LOCATION_COLUMNS, month_key(col("day")).alias("month"), "field"
    ).agg(
        F.sum("hours").cast("int").alias("hours"),
        count("*").cast("int").alias("days"),
        avg("value").alias("value"),
        (F.sum("total") / F.sum("numbers")).alias("reading_mean"),
    )


def diurnal_cycle(
    readings: DataFrame, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> DataFrame:
    """Compute the mean of each measure per location, calendar month and hour of day, across all years."""
    non_null = filter_without_pushdown(
        readings, coalesce(*(measure.name for measure in measures)).isNotNull()
    )
    time_keys = [month("ts").alias("month_of_year"), hour("ts").alias("hour_of_day")]
    return count_and_means(non_null, [*LOCATION_COLUMNS, *time_keys], measures)


def monthly_anomalies(field_means: DataFrame) -> DataFrame:
    """Compare each monthly mean with the location's normal for that calendar month and with the prior year.

    `anomaly` is null if there is only one year of data, which is too little to define a normal.
    """
    month_idx = month_index(col("month"))
    non_null = field_means.filter(col("value").isNotNull()).withColumn(
        "season", month_idx % 12
    )
    all_years = Window.partitionBy(*LOCATION_COLUMNS, "field", "season")
    by_year = all_years.orderBy("month")
    value = col("value")
    normal = avg("value").over(all_years)
    num_years = count("*").over(all_years)
    has_prior_year = month_idx - lag(month_idx).over(by_year) == 12
    return non_null.select(
        *LOCATION_COLUMNS,
        "month",
        "field",
        "value",
        normal.alias("normal"),
        num_years.cast("int").alias("years"),
        when(num_years > 1, value - normal).alias("anomaly"),
        when(has_prior_year, value - lag("value").over(by_year)).alias("year_change"),
    )


def degree_days(readings: DataFrame, base: float = DEGREE_DAY_BASE) -> DataFrame:
    """Compute heating and cooling degree days per station and month, with year-to-date totals."""
    degrees_above_base = (col("high") + col("low")) / 2 - base
    by_month = daily_temperatures(readings).groupBy(
        "station", month_key(col("day")).alias("month")
    )
    totals = by_month.agg(
        count("*").cast("int").alias("days"),
        F.sum(greatest(-degrees_above_base, lit(0.0))).alias("heating"),
        F.sum(greatest(degrees_above_base, lit(0.0))).alias("cooling"),
    )
    year_to_date = Window.partitionBy("station", substring("month", 1, 4)).orderBy(
        "month"
    )
    return totals.withColumns(
        {
            f"{kind}_to_date": F.sum(kind).over(year_to_date)
            for kind in ("heating", "cooling")
        }
    )


def frost_spells(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each station's runs of at least `min_days` consecutive days with a low at or below freezing."""
    frost_days = daily_temperatures(readings).filter(col("low") <= FREEZING_POINT)
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    spell_id = unix_date("day") - row_number().over(
        Window.partitionBy("station").orderBy("day")
    )
    by_spell = frost_days.withColumn("spell", spell_id).groupBy("station", "spell")
    summary = by_spell.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").cast("int").alias("days"),
        F.min("low").alias("min_value"),
    )
    return summary.filter(col("days") >= min_days).drop("spell")
