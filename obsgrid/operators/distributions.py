"""Exact, outlier-robust statistics: percentiles and sigma-clipped means.

Both are computed from histograms, which hold each distinct `value` and its count in `copies`. Sensor
values are quantised, so a histogram is usually far smaller than its input, but nothing here relies on that.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from obsgrid.operators.joins import broadcast_if_small, null_safe_join
from obsgrid.operators.means import unpivot_fields, weighted_mean
from obsgrid.operators.ordering import with_running_totals
from obsgrid.schema import DEFAULT_MEASURES, LOCATION_COLUMNS, Measure
from obsgrid.session import checkpoint_to_parquet, checkpoint

SummaryFunction = Callable[[DataFrame], DataFrame]

VALUES_PER_TASK = 50_000

# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_CLIP_TOLERANCE = 1e-9


def histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences (`copies`) of each distinct non-null `value` per group."""
    non_null = df.filter(col("value").isNotNull())
    return non_null.groupBy(*keys, "value").agg(count("*").alias("copies"))


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute each group's value count `numbers` and exact, linearly interpolated percentiles `p<percent>`."""

    def compute_local(histogram_df: DataFrame) -> DataFrame:
        quantiles = F.percentile(
            "value", [percent / 100 for percent in percents], col("copies")
        )
        percentile_cols = (
            quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)
        )
        return histogram_df.groupBy(*keys).agg(
            F.sum("copies").alias("numbers"), *percentile_cols
        )

    compute_distributed = partial(
        _compute_percentiles_distributed, keys=keys, percents=percents
    )
    return _summarise_by_group_size(
        df, keys, values_per_task, compute_local, compute_distributed
    )


def monthly_percentiles(
    readings: DataFrame, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of each measure per location and month."""
    values = unpivot_fields(readings, [*LOCATION_COLUMNS, "month"], measures)
    return percentiles(values, [*LOCATION_COLUMNS, "month", "field"], (10, 50, 90))


def sigma_clipped_means(
    df: DataFrame,
    keys: Sequence[str],
    deviations: float = 3.0,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute each group's `mean` after iteratively removing outliers until none remain.

    An outlier lies more than `deviations` standard deviations from the mean of the remaining values.
    `kept` and `removed` count values; `rounds` counts the iterations that removed at least one.
    """
    local_fn, distributed_fn = (
        partial(clip_fn, keys=keys, deviations=deviations)
        for clip_fn in (_sigma_clip_local, _sigma_clip_distributed)
    )
    return _summarise_by_group_size(df, keys, values_per_task, local_fn, distributed_fn)


def sigma_clipped_monthly_means(readings: DataFrame) -> DataFrame:
    """Compute the sigma-clipped mean temperature per location and month."""
    values = readings.withColumnRenamed("dry_bulb", "value")
    return sigma_clipped_means(values, [*LOCATION_COLUMNS, "month"]).withColumnRenamed(
        "mean", "dry_bulb"
    )


def _summarise_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    values_per_task: int,
    local_fn: SummaryFunction,
    distributed_fn: SummaryFunction,
) -> DataFrame:
    """Apply single-task `local_fn` to histograms of up to `values_per_task` bins, and `distributed_fn` to the rest."""
    histogram_df = checkpoint(histogram(df, keys))
    large_keys = (
        histogram_df.groupBy(*keys)
        .count()
        .filter(col("count") > values_per_task)
        .drop("count")
    )
    large_keys = broadcast_if_small(large_keys)
    if large_keys.isEmpty():
        return local_fn(histogram_df)
    small_groups, large_groups = (
        null_safe_join(histogram_df, large_keys, keys, how) for how in ("anti", "semi")
    )
    return local_fn(small_groups).unionByName(distributed_fn(large_groups))


def _compute_percentiles_distributed(
    histogram_df: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    ranked = with_running_totals(histogram_df, keys, ["value"], "copies")

    def value_at(rank: Column) -> Column:
        return F.max(when(col("before") <= rank, col("value")))

    def percentile(percent: int) -> Column:
        rank = (col("total") - 1) * percent / 100
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        return (lower + (upper - lower) * F.max(rank - floor(rank))).alias(
            f"p{percent}"
        )

    return ranked.groupBy(*keys).agg(
        F.sum("copies").alias("numbers"), *map(percentile, percents)
    )


def _sigma_clip_local(
    histogram_df: DataFrame, keys: Sequence[str], deviations: float
) -> DataFrame:
    @arrow_udf("kept long, removed long, rounds int, mean double")
    def clip_groups(value_lists: pa.Array, count_lists: pa.Array) -> pa.Array:
        group_ids = value_lists.value_parent_indices().to_numpy()
        values = value_lists.flatten().to_numpy()
        counts = count_lists.flatten().to_numpy()
        total_counts = np.bincount(group_ids, counts)
        iterations = np.zeros(len(value_lists), np.int32)
        while True:
            kept_counts = np.bincount(group_ids, counts, len(iterations))
            mean = (
                np.bincount(group_ids, values * counts, len(iterations)) / kept_counts
            )
            abs_deviation = np.abs(values - mean[group_ids])
            stddev = np.sqrt(
                np.bincount(group_ids, abs_deviation**2 * counts, len(iterations))
                / kept_counts
            )
            is_outlier = (
                abs_deviation > deviations * stddev[group_ids] + _CLIP_TOLERANCE
            )
            if not is_outlier.any():
                columns = [
                    kept_counts.astype(np.int64),
                    (total_counts - kept_counts).astype(np.int64),
                    iterations,
                    mean,
                ]
                return pa.StructArray.from_arrays(
                    columns, ["kept", "removed", "rounds", "mean"]
                )
            iterations[np.unique(group_ids[is_outlier])] += 1
            group_ids = group_ids[~is_outlier]
            values = values[~is_outlier]
            counts = counts[~is_outlier]

    bins = sort_array(collect_list(struct("value", "copies"))).alias("bars")
    clipped = clip_groups("bars.value", "bars.copies").alias("clipped")
    return (
        histogram_df.groupBy(*keys)
        .agg(bins)
        .select(*keys, clipped)
        .select(*keys, "clipped.*")
    )


def _sigma_clip_distributed(
    histogram_df: DataFrame, keys: Sequence[str], deviations: float
) -> DataFrame:
    inlier_value = when(col("removed_in").isNull(), col("value"))
    counts = col("copies")
    abs_deviation = F.abs(inlier_value - col("mean"))
    state = histogram_df.withColumn("removed_in", lit(None).cast("int"))
    iteration = 0
    while iteration == 0 or not state.filter(col("removed_in") == iteration).isEmpty():
        iteration += 1
        means = state.groupBy(*keys).agg(
            weighted_mean(inlier_value, counts).alias("mean")
        )
        with_means = null_safe_join(state, broadcast_if_small(means), keys)
        threshold = (
            deviations * sqrt(weighted_mean(abs_deviation**2, counts)) + _CLIP_TOLERANCE
        )
        thresholds = with_means.groupBy(*keys).agg(threshold.alias("limit"))
        with_thresholds = null_safe_join(
            with_means, broadcast_if_small(thresholds), keys
        )
        removed_in = coalesce(
            "removed_in", when(abs_deviation > col("limit"), iteration)
        )
        state = checkpoint_to_parquet(
            with_thresholds.withColumn("removed_in", removed_in).drop("mean", "limit")
        )
    kept_count = F.sum(when(inlier_value.isNotNull(), counts))
    return state.groupBy(*keys).agg(
        kept_count.alias("kept"),
        (F.sum(counts) - kept_count).alias("removed"),
        coalesce(F.max("removed_in"), lit(0)).alias("rounds"),
        weighted_mean(inlier_value, counts).alias("mean"),
    )
