"""Parse raw string columns into typed readings. All transformations also support streaming DataFrames."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, raise_error, when

from obsgrid.functions.cells import coerce_numeric, prevent_filter_pushdown
from obsgrid.functions.geo import has_valid_coordinates
from obsgrid.functions.times import month_key, parse_timestamp
from obsgrid.schema import DEFAULT_MEASURES, IDENTITY_COLUMNS, Measure

PassthroughColumns = Sequence[str | Column]


def required_raw_columns(measures: Sequence[Measure]) -> list[str]:
    """Return the raw columns needed to parse readings of the given measures."""
    return [*IDENTITY_COLUMNS, *(measure.cell for measure in measures)]


def drop_header_rows(raw_df: DataFrame) -> DataFrame:
    """Drop repeated header rows. Rows with a null latitude are kept."""
    return raw_df.filter(~col("latitude").eqNullSafe("LATITUDE"))


def parse_readings(
    raw_df: DataFrame,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    keep: PassthroughColumns = (),
) -> DataFrame:
    """Parse raw rows into `station`, `ts`, `lat`, `lon`, a numeric column per measure, and the `keep` columns.

    Unparseable values become null. Flagged values such as '45s' are nulled too, not repaired.
    """
    return drop_header_rows(raw_df).select(
        "station",
        parse_timestamp(col("obs_date")).alias("ts"),
        coerce_numeric(col("latitude")).alias("lat"),
        coerce_numeric(col("longitude")).alias("lon"),
        *(
            coerce_numeric(col(measure.cell)).alias(measure.name)
            for measure in measures
        ),
        *keep,
    )


def key_by_location(
    raw_df: DataFrame,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the `keep` columns, `lat`, `lon`, `ts` and each measure's raw value as `<name>_text`."""
    text_cols = [
        col(measure.cell).alias(f"{measure.name}_text") for measure in measures
    ]
    readings = parse_readings(
        raw_df, (), [*keep, *(measure.cell for measure in measures)]
    )
    return readings.select(*keep, "lat", "lon", "ts", *text_cols)


def parse_dated_readings(
    raw_df: DataFrame,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    keep: PassthroughColumns = (),
    strict: bool = False,
) -> DataFrame:
    """Parse readings, drop those without a valid timestamp and add a `month` column.

    If `strict`, a missing or invalid timestamp fails the job or stream instead, with an error naming the
    station and raw date. The check is part of the query plan, so it needs no extra pass over the data.
    """
    has_timestamp = col("ts").isNotNull()
    if strict:
        error_message = format_string(
            "station %s reports the bad date '%s'", "station", "_date_cell"
        )
        has_timestamp = when(has_timestamp, True).otherwise(raise_error(error_message))
        keep = [*keep, col("obs_date").alias("_date_cell")]
    readings = filter_without_pushdown(
        parse_readings(raw_df, measures, keep), has_timestamp
    ).drop("_date_cell")
    return readings.withColumn("month", month_key(col("ts")))


@contextmanager
def translate_bad_date_errors() -> Iterator[None]:
    """Re-raise a strict-mode parsing failure as a ValueError containing only the error message."""
    try:
        yield
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise ValueError(error.getMessageParameters()["errorMessage"]) from error


def parse_station_readings(
    raw_df: DataFrame,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    keep: PassthroughColumns = (),
) -> DataFrame:
    """Parse the readings that have both a station and a valid timestamp."""
    return parse_dated_readings(
        raw_df.filter(col("station").isNotNull()), measures, keep
    )


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows whose `lat` and `lon` are non-null and in range."""
    return filter_without_pushdown(df, has_valid_coordinates(col("lat"), col("lon")))


def drop_null_coordinates(df: DataFrame) -> DataFrame:
    """Drop rows with a null `lat` or `lon`. Out-of-range values are kept."""
    return filter_without_pushdown(df, col("lat").isNotNull() & col("lon").isNotNull())


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed values without predicate pushdown, which would only parse them twice."""
    return (
        df.withColumn("_holds", prevent_filter_pushdown(condition))
        .filter("_holds")
        .drop("_holds")
    )
