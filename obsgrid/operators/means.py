"""Core aggregations: reading histories and monthly means per location.

Means use built-in aggregates, so each task partially aggregates to sums and counts before the
shuffle. This avoids skew even when one location has a third of all readings.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from obsgrid.functions.cells import nan_to_null
from obsgrid.operators.ordering import ITEMS_PER_RECORD, sort_and_nest
from obsgrid.operators.readings import key_by_location
from obsgrid.schema import DEFAULT_MEASURES, LOCATION_COLUMNS, Measure


def nest_readings_by_location(
    df: DataFrame,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    extra_keys: Sequence[str] = (),
    per_record: int = ITEMS_PER_RECORD,
) -> DataFrame:
    """Nest each location's raw readings into records, ordered by timestamp and then by raw text."""
    return sort_and_nest(
        key_by_location(df, measures, extra_keys),
        [*extra_keys, *LOCATION_COLUMNS],
        "readings",
        per_record,
    )


def histories_schema(measures: Sequence[Measure] = DEFAULT_MEASURES) -> str:
    """Return the DDL schema for the location and `readings` columns of `nest_readings_by_location`."""
    text_fields = ", ".join(f"{measure.name}_text: string" for measure in measures)
    return f"lat double, lon double, readings array<struct<seq: long, ts: timestamp_ntz, {text_fields}>>"


def count_and_means(
    readings: DataFrame,
    keys: Sequence[str | Column],
    measures: Sequence[Measure] = DEFAULT_MEASURES,
) -> DataFrame:
    """Count `readings` and average each measure per key, ignoring nulls separately for each measure."""
    return readings.groupBy(*keys).agg(
        count("*").alias("readings"), *(avg(m.name).alias(m.name) for m in measures)
    )


def monthly_means(
    readings: DataFrame,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    keys: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Average each measure per location and month, weighting all dated readings equally."""
    return count_and_means(readings, [*keys, "month"], measures)


def monthly_sums(
    readings: DataFrame,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    keys: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Compute partial aggregates for monthly means: `readings`, `<name>_total` and `<name>_numbers`."""
    agg_exprs = [count("*").alias("readings")]
    for name in (measure.name for measure in measures):
        agg_exprs += [
            F.sum(name).alias(f"{name}_total"),
            count(name).alias(f"{name}_numbers"),
        ]
    return readings.groupBy(*keys, "month").agg(*agg_exprs)


def means_from_sums(measures: Sequence[Measure] = DEFAULT_MEASURES) -> list[Column]:
    """Return aggregate expressions that compute each measure's mean from `monthly_sums` rows."""
    names = [measure.name for measure in measures]
    return [
        try_divide(F.sum(f"{name}_total"), F.sum(f"{name}_numbers")).alias(name)
        for name in names
    ]


def monthly_series(
    monthly_df: DataFrame,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    keys: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Collect monthly means into one chronological `series` array per location.

    The array size is bounded by the number of calendar months.
    """
    item = struct("month", *(measure.name for measure in measures))
    return monthly_df.groupBy(*keys).agg(sort_array(collect_list(item)).alias("series"))


def explode_monthly_series(series_df: DataFrame) -> DataFrame:
    """Flatten each `series` into one row per month, with a 1-based `seq`."""
    keys = series_df.drop("series").columns
    exploded_df = series_df.select(*keys, posexplode("series").alias("at", "item"))
    flat_df = exploded_df.select(
        *keys, (col("at").cast("long") + 1).alias("seq"), "item.*"
    )
    return flat_df.select(*keys, "month", *flat_df.drop(*keys, "month").columns)


def mean_of_monthly_means(
    monthly_df: DataFrame,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    keys: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Compute the `value` shown on maps and its count of `months`, per location and `field`.

    The value is the unweighted mean of the monthly means, so each month counts equally regardless
    of its number of readings. Null and NaN monthly means are ignored.
    """
    cleaned_df = monthly_df.withColumns(
        {m.name: nan_to_null(col(m.name)) for m in measures}
    )
    return aggregate_fields(cleaned_df, keys, measures, months=count, value=avg)


def monthly_field_means(
    readings: DataFrame,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    keys: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Compute monthly means in long format: a non-null count (`numbers`) and mean (`value`) per `field`."""
    return aggregate_fields(
        readings, [*keys, "month"], measures, numbers=count, value=avg
    )


def long_run_means(
    field_means: DataFrame, keys: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Compute the mean of monthly means (`value`) and the mean of all readings (`reading_mean`)."""
    return field_means.groupBy(*keys, "field").agg(
        count("value").alias("months"),
        avg("value").alias("value"),
        weighted_mean(col("value"), col("numbers")).alias("reading_mean"),
    )


def network_means(field_means: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean per month and field across all locations with a monthly mean."""
    return field_means.groupBy(*extra_keys, "month", "field").agg(
        F.sum("numbers").alias("numbers"),
        count("value").alias("locations"),
        avg("value").alias("value"),
    )


def unpivot_fields(
    wide_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure] = DEFAULT_MEASURES,
) -> DataFrame:
    """Unpivot the measure columns into `field` and `value` rows, keeping nulls."""
    value_cols = [col(measure.name).alias(measure.field) for measure in measures]
    return wide_df.unpivot(list(keys), value_cols, "field", "value")


def aggregate_fields(
    wide_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    **aggregations: Callable[[Column], Column],
) -> DataFrame:
    """Apply the named aggregations to each measure, returning one row per key and `field`.

    Aggregates before unpivoting, so the input rows are never exploded.
    """
    fields = [
        struct(
            lit(measure.field).alias("field"),
            *(
                agg_func(col(measure.name)).alias(name)
                for name, agg_func in aggregations.items()
            ),
        )
        for measure in measures
    ]
    aggregated_df = wide_df.groupBy(*keys).agg(array(*fields).alias("fields"))
    return aggregated_df.select(*keys, inline("fields"))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of the non-null values."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
