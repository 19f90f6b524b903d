"""Aggregations for wind, precipitation, weather codes and cloud ceilings, where a simple mean is misleading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    count_if,
    degrees,
    explode,
    expr,
    floor,
    hypot,
    least,
    lit,
    radians,
    sin,
    when,
)

from obsgrid.functions.cells import is_blank
from obsgrid.functions.times import hour_start, month_key
from obsgrid.functions.weather import ceiling_feet, is_trace, weather_codes, wind_sector
from obsgrid.operators.readings import (
    parse_dated_readings,
    parse_station_readings,
    filter_without_pushdown,
)
from obsgrid.schema import (
    LOCATION_COLUMNS,
    PRECIPITATION,
    PRESENT_WEATHER,
    SKY,
    WIND_DIRECTION,
    WIND_SPEED,
)

# Below this resultant speed the wind vectors cancel out, and the direction would be floating-point noise.
_MIN_RESULTANT_MPH = 1e-6
_SPEED_CLASS_MPH = 5
_TOP_SPEED_CLASS_MPH = 30
_LOW_CEILING_FEET = 1_000


def wind_vector_means(raw_df: DataFrame) -> DataFrame:
    """Compute the mean wind vector per location and month: eastward `u`, northward `v`, speed and direction."""
    speed = col("wind_speed")
    direction = col("wind_direction")
    readings_df = parse_dated_readings(raw_df, [WIND_DIRECTION, WIND_SPEED])
    valid_df = filter_without_pushdown(
        readings_df, (speed == 0) | ((speed > 0) & direction.between(0, 360))
    )
    angle = radians(when(speed > 0, direction).otherwise(0.0))
    means_df = valid_df.groupBy(*LOCATION_COLUMNS, "month").agg(
        count("*").alias("readings"),
        avg(-speed * sin(angle)).alias("u"),
        avg(-speed * cos(angle)).alias("v"),
    )
    bearing = floor(degrees(atan2(-col("u"), -col("v"))) + 360.5).cast("int") % 360
    return means_df.withColumn("resultant_speed", hypot("u", "v")).withColumn(
        "from_direction", when(col("resultant_speed") >= _MIN_RESULTANT_MPH, bearing)
    )


def wind_rose(raw_df: DataFrame) -> DataFrame:
    """Compute the fraction of each station's wind readings in each compass sector and speed class."""
    speed = col("wind_speed")
    readings_df = filter_without_pushdown(
        parse_station_readings(raw_df, [WIND_DIRECTION, WIND_SPEED]), speed >= 0
    )
    speed_class = floor(least(speed, lit(_TOP_SPEED_CLASS_MPH)) / _SPEED_CLASS_MPH)
    bin_counts_df = readings_df.groupBy(
        "station",
        wind_sector(speed, col("wind_direction")).alias("sector"),
        (speed_class * _SPEED_CLASS_MPH).cast("int").alias("speed_from"),
    ).agg(count("*").alias("readings"))
    station_total = F.sum("readings").over(Window.partitionBy("station"))
    return bin_counts_df.withColumn("share", col("readings") / station_total)


def monthly_precipitation(raw_df: DataFrame) -> DataFrame:
    """Aggregate precipitation per station and month. Reports within an hour overlap, so use the hourly maximum."""
    trace = is_trace(col(PRECIPITATION.cell)).alias("trace")
    amount = when(col("trace"), 0.0).when(
        col("precipitation") >= 0, col("precipitation")
    )
    hourly_df = (
        parse_station_readings(
            raw_df.filter(col(PRECIPITATION.cell).isNotNull()), [PRECIPITATION], [trace]
        )
        .groupBy("station", hour_start(col("ts")).alias("hour"))
        .agg(F.max(amount).alias("amount"), F.max("trace").alias("trace"))
        .filter(col("amount").isNotNull())
    )
    return hourly_df.groupBy("station", month_key(col("hour")).alias("month")).agg(
        count("*").cast("int").alias("hours"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("max_hour"),
        count_if(col("amount") > 0).cast("int").alias("wet_hours"),
        count_if((col("amount") == 0) & col("trace")).cast("int").alias("trace_hours"),
    )


def weather_code_frequency(raw_df: DataFrame) -> DataFrame:
    """Count the readings and distinct days with each weather code, per station and month."""
    weather_col = col(PRESENT_WEATHER.cell)
    reports_df = parse_station_readings(
        raw_df.filter(weather_col.isNotNull()), (), [weather_col]
    )
    day_bit = expr("shiftleft(1L, day(ts))")
    return (
        reports_df.withColumn("code", explode(weather_codes(weather_col)))
        .groupBy("station", "month", "code")
        .agg(count("*").alias("readings"), bit_count(bit_or(day_bit)).alias("days"))
    )


def cloud_ceilings(raw_df: DataFrame) -> DataFrame:
    """Compute cloud ceiling counts and the mean ceiling height per station and month."""
    sky_col = col(SKY.cell)
    reports_df = parse_station_readings(
        raw_df.filter(~is_blank(sky_col)), (), [ceiling_feet(sky_col).alias("feet")]
    )
    return reports_df.groupBy("station", "month").agg(
        count("*").alias("reports"),
        count("feet").alias("ceilings"),
        count_if(col("feet") < _LOW_CEILING_FEET).alias("low_ceilings"),
        avg("feet").alias("mean_ceiling_ft"),
    )
