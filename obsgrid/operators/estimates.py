"""Approximate aggregations with known error, based on sketches and sampling.

Random values are hashes of a seed and a row's key, so they are deterministic across retries and reruns.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    percentile,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    stddev,
    substring,
    when,
    xxhash64,
)

from obsgrid.functions.times import hour_start
from obsgrid.operators.means import aggregate_fields, monthly_means, weighted_mean
from obsgrid.schema import DEFAULT_MEASURES, DRY_BULB, MEASURES, Measure

COLOUR_PERCENTILES = (2, 25, 50, 75, 98)

# Rank error of about 0.15 percent at 99 percent confidence.
_QUANTILE_SKETCH_SIZE = 2_000
# Standard error of about 0.8 percent.
_DISTINCT_SKETCH_BITS = 14
# There are few groups, so each is salted into this many buckets to parallelise the first merge.
_MERGE_BUCKETS = 64


def colour_breaks(
    readings: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Compute approximate percentiles of each measure per `data_year` using mergeable KLL sketches."""
    partial_sketches = aggregate_fields(
        readings.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS),
        ["data_year", "lane"],
        measures,
        numbers=count,
        sketch=lambda value: kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE),
    )
    grouped = partial_sketches.filter(col("numbers") > 0).groupBy("data_year", "field")
    sketches = grouped.agg(
        F.sum("numbers").alias("numbers"),
        kll_merge_agg_double("sketch").alias("sketch"),
    )
    ranks = lit([percent / 100 for percent in COLOUR_PERCENTILES])
    breaks = map_from_arrays(
        lit(list(COLOUR_PERCENTILES)), kll_sketch_get_quantile_double("sketch", ranks)
    )
    exploded = sketches.select("*", explode(breaks).alias("percentile", "value"))
    return exploded.select("data_year", "field", "percentile", "numbers", "value")


def network_coverage(readings: DataFrame) -> DataFrame:
    """Estimate the distinct stations and station-hours with a temperature per month, per year and overall.

    HyperLogLog sketches are built once per month, then unioned for the yearly and overall estimates.
    """
    distinct_keys = {
        "stations": xxhash64("station"),
        "station_hours": xxhash64("station", hour_start(col("ts"))),
    }
    by_month = readings.filter(col("dry_bulb").isNotNull()).groupBy("month")
    sketches = by_month.agg(
        count("*").alias("readings"),
        *(
            hll_sketch_agg(key, _DISTINCT_SKETCH_BITS).alias(name)
            for name, key in distinct_keys.items()
        ),
    )
    periods = array("month", substring("month", 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )


def sampled_monthly_means(
    readings: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate network-wide monthly means from a random sample, with the sampled and total counts.

    `id_cols` must uniquely identify each row, so that duplicate readings are sampled independently.
    """
    flagged = readings.withColumn("drawn", _hash_to_uniform(seed, *id_cols) < fraction)
    return aggregate_fields(
        flagged,
        ["month"],
        measures,
        numbers=count,
        sampled=lambda value: count(when(col("drawn"), value)),
        estimate=lambda value: avg(when(col("drawn"), value)),
    ).filter(col("numbers") > 0)


def bootstrap_station_error(
    readings: DataFrame, num_resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Bootstrap the standard error and 95% confidence interval of each month's mean across stations.

    Uses the Poisson bootstrap, so each station's weight in a resample is drawn independently of
    the other stations. Resample 0 is the original sample.
    """
    station_means = monthly_means(readings, [DRY_BULB], ["station"]).filter(
        col("dry_bulb").isNotNull()
    )
    is_original = col("resample") == 0
    weight = when(is_original, 1).otherwise(_uniform_to_poisson(col("lot")))
    means = (
        station_means.withColumn(
            "resample", explode(sequence(lit(0), lit(num_resamples)))
        )
        .withColumn("lot", _hash_to_uniform(seed, "station", "resample"))
        .withColumn("times_drawn", weight)
        .groupBy("month", "resample")
        .agg(
            count("*").alias("stations"),
            weighted_mean(col("dry_bulb"), col("times_drawn")).alias("mean"),
        )
    )
    resampled_mean = when(~is_original, col("mean"))
    interval = sort_array(percentile(resampled_mean, [0.025, 0.975]))
    return means.groupBy("month").agg(
        F.max("stations").alias("stations"),
        F.max(when(is_original, col("mean"))).alias("value"),
        stddev(resampled_mean).alias("standard_error"),
        interval[0].alias("low"),
        interval[1].alias("high"),
    )


def _hash_to_uniform(seed: int, *id_cols: str) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *id_cols), 11) / 2.0**53


def _uniform_to_poisson(uniform: Column) -> Column:
    """Convert a uniform sample to a Poisson(1) sample using the inverse CDF."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    return sum((uniform >= probability).cast("int") for probability in cdf)
