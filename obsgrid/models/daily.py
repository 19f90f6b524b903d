"""Seasonal cycle and next-day forecast models for daily mean temperature."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    date_diff,
    dayofyear,
    expr,
    hour,
    hypot,
    lit,
    sin,
    sqrt,
    when,
    year,
)

from obsgrid.functions.times import to_day
from obsgrid.models.regression import (
    FIRST_TEST_YEAR,
    clamp,
    feature_vector,
    fit_linear,
    fit_plane,
)
from obsgrid.operators.climate import daily_temperatures
from obsgrid.schema import LOCATION_COLUMNS
from obsgrid.session import checkpoint

_DAYS_PER_YEAR = 365.25
_MAX_DAILY_CHANGE = 40
_EVENING_HOUR = 18


def fit_seasonal_cycle(
    readings: DataFrame, min_days: int = 20, min_months: int = 4
) -> DataFrame:
    """Fit `level + cos_term * cos(w) + sin_term * sin(w)` to each location's daily means.

    `w` is the day of the year as an angle. Locations with fewer than `min_days` days or `min_months`
    distinct calendar months are excluded because the fit would be poorly constrained.
    """
    angle = 2 * math.pi * dayofyear("day") / _DAYS_PER_YEAR
    daily_df = daily_temperatures(readings, LOCATION_COLUMNS).select(
        *LOCATION_COLUMNS,
        "day",
        "mean",
        cos(angle).alias("cos"),
        sin(angle).alias("sin")
    )
    daily_df = checkpoint(daily_df)
    month_count = bit_count(bit_or(expr("shiftleft(1, month(day))")))
    fits = daily_df.groupBy(*LOCATION_COLUMNS).agg(
        count("*").cast("int").alias("days"),
        month_count.alias("months"),
        fit_plane("mean", "cos", "sin").alias("fit"),
    )
    coefficients = (
        fits.filter((col("days") >= min_days) & (col("months") >= min_months))
        .select(*LOCATION_COLUMNS, "days", "fit.*")
        .withColumnsRenamed({"first": "cos_term", "second": "sin_term"})
    )
    # Sum residuals in a second pass: deriving small ones from the variances causes catastrophic cancellation.
    fitted = col("level") + col("cos_term") * col("cos") + col("sin_term") * col("sin")
    return (
        daily_df.join(coefficients, list(LOCATION_COLUMNS))
        .groupBy(*coefficients.columns)
        .agg(
            hypot("cos_term", "sin_term").alias("amplitude"),
            sqrt(avg((col("mean") - fitted) ** 2)).alias("rmse"),
        )
    )


def forecast_next_day(
    readings: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Forecast each station-day in the test years from the previous three days.

    A single linear model for all stations predicts the day-over-day change. Its features are lagged
    temperature differences, the last two evenings' deviations from their daily means, and the season.
    """
    evening_temp = when(hour("ts") >= _EVENING_HOUR, col("dry_bulb"))
    daily_df = (
        readings.groupBy("station", to_day(col("ts")).alias("day"))
        .agg(avg("dry_bulb").alias("actual"), avg(evening_temp).alias("evening"))
        .filter(col("actual").isNotNull())
    )
    station_window = Window.partitionBy("station").orderBy("day")

    def lag(column: str, offset: int) -> Column:
        return F.lag(column, offset).over(station_window)

    def clamp_change(change: Column) -> Column:
        return clamp(change, -_MAX_DAILY_CHANGE, _MAX_DAILY_CHANGE)

    angle = 2 * math.pi * dayofyear("day") / _DAYS_PER_YEAR
    features = feature_vector(
        clamp_change(lag("actual", 2) - lag("actual", 1)),
        clamp_change(lag("actual", 3) - lag("actual", 1)),
        clamp_change(lag("evening", 1) - lag("actual", 1)),
        clamp_change(lag("evening", 2) - lag("actual", 2)),
        cos(angle),
        sin(angle),
    )
    features_df = daily_df.withColumns(
        {"previous_day": lag("actual", 1), "since": lag("day", 3), "features": features}
    )
    features_df = checkpoint(features_df.filter(date_diff("day", "since") == 3))
    is_test = year("day") >= first_test_year
    change = clamp_change(col("actual") - col("previous_day"))
    train_df = features_df.filter(~is_test).select("features", change.alias("label"))
    if train_df.isEmpty():
        scored = features_df.filter(is_test).withColumn("prediction", lit(0.0))
    else:
        scored = fit_linear(train_df).transform(features_df.filter(is_test))
    forecast = col("previous_day") + F.round("prediction", 3)
    return scored.select(
        "station", "day", "actual", "previous_day", forecast.alias("forecast")
    )
