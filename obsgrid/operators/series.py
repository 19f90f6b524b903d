"""Time series window operations that avoid processing a whole series in a single task.

`points` inputs must have at most one row per key and `ts`. Timestamps have second precision, so a
time block holds a bounded number of points, and windows are partitioned by key and block. Block
boundaries are handled by replicating rows into adjacent blocks or merging partial results afterwards.
Blocks are distributed over `num_partitions` partitions, or the session's shuffle partitions by default.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from obsgrid.functions.times import SECONDS_PER_DAY, epoch_seconds, seconds_between

_BLOCK_SECONDS = 7 * SECONDS_PER_DAY


def with_adjacent_points(
    points: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_gap_seconds: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `previous` and `next` structs with the adjacent points' `ts` and `value`, if within `max_gap_seconds`."""
    ts_seconds = epoch_seconds(col("ts"))
    blocks = sequence(
        _block(ts_seconds - max_gap_seconds), _block(ts_seconds + max_gap_seconds)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("ts")
    point = struct("ts", col(value_col).alias("value"))

    def null_if_beyond_max_gap(name: str) -> Column:
        gap_seconds = F.abs(seconds_between(col("ts"), col(f"{name}.ts")))
        return when(gap_seconds <= max_gap_seconds, col(name))

    return (
        _with_time_blocks(points, keys, explode(blocks), num_partitions)
        .withColumns(
            {
                "previous": lag(point).over(block_window),
                "next": lead(point).over(block_window),
            }
        )
        .filter(col("_block") == _block(ts_seconds))
        .withColumns(
            {name: null_if_beyond_max_gap(name) for name in ("previous", "next")}
        )
        .drop("_block")
    )


def runs(
    points: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    max_gap_seconds: int | None = None,
    min_points: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive points with equal, non-null `value_cols` (gaps and islands).

    Each run has `first_ts`, `last_ts`, a `points` count, and `next_ts`, the timestamp of the following point.
    """

    def continues_run(window: WindowSpec, start_col: str, end_col: str) -> Column:
        is_same_run = lag(struct(*value_cols)).over(window) == struct(*value_cols)
        if max_gap_seconds is not None:
            is_same_run &= (
                seconds_between(lag(end_col).over(window), col(start_col))
                <= max_gap_seconds
            )
        return coalesce(is_same_run, lit(False))

    block_window = Window.partitionBy(*keys, "_block").orderBy("ts")
    partial_runs = (
        _with_time_blocks(
            points, keys, _block(epoch_seconds(col("ts"))), num_partitions
        )
        .withColumns(
            {
                "_starts": ~continues_run(block_window, "ts", "ts"),
                "_next": lead("ts").over(block_window),
            }
        )
        .withColumn("_piece", count_if("_starts").over(block_window))
        .groupBy(*keys, "_block", "_piece", *value_cols)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("points"),
            max_by("_next", "ts").alias("_next"),
        )
    )

    # Only a block's first and last partial runs can extend across its boundaries. These share one
    # window partition per key (null `_lane`), while interior runs stay partitioned by block.
    is_first_in_block = col("_piece") == 1
    is_boundary = is_first_in_block | col("_next").isNull()
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first_ts")
    candidate_runs = partial_runs.filter(is_boundary | (col("points") >= min_points))
    candidate_runs = candidate_runs.withColumn(
        "_lane", when(~is_boundary, col("_block"))
    )
    return (
        (
            candidate_runs.repartition(num_partitions, *keys, "_lane")
            if num_partitions
            else candidate_runs
        )
        .withColumns(
            {
                "_starts": ~(
                    is_first_in_block
                    & continues_run(merge_window, "first_ts", "last_ts")
                ),
                "_next": coalesce("_next", lead("first_ts").over(merge_window)),
            }
        )
        .withColumn("_run", count_if("_starts").over(merge_window))
        .groupBy(*keys, "_lane", "_run", *value_cols)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("points").alias("points"),
            max_by("_next", "last_ts").alias("next_ts"),
        )
        .filter(col("points") >= min_points)
        .drop("_lane", "_run")
    )


def rolling_24h_stats(
    readings: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the trailing 24-hour count, mean, minimum and maximum at each timestamp with a value.

    The window is split into today up to the current time of day and yesterday after it. Both are expanding
    frames that update in constant time per row, whereas Spark would recompute a sliding frame for every row.
    """
    points = (
        readings.filter(col(value_col).isNotNull())
        .groupBy(*keys, "ts")
        .agg(
            count(value_col).alias("numbers"),
            F.sum(value_col).alias("total"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
    )
    ts_seconds = epoch_seconds(col("ts"))
    replicated_df = points.withColumn("_age", explode(lit([0, 1]))).withColumns(
        {
            "_day": floor(ts_seconds / SECONDS_PER_DAY) + col("_age"),
            "_clock": pmod(ts_seconds, lit(SECONDS_PER_DAY)),
        }
    )
    expanding_window = Window.partitionBy(*keys, "_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    today_window = expanding_window.orderBy("_clock")
    yesterday_window = expanding_window.orderBy(desc("_clock"), "_age")

    def partial_aggs(agg_func, column: str) -> list[Column]:
        return [
            agg_func(when(col("_age") == age, col(column))).over(window)
            for age, window in enumerate((today_window, yesterday_window))
        ]

    def rolling_sum(column: str) -> Column:
        today_sum, yesterday_sum = partial_aggs(F.sum, column)
        return today_sum + coalesce(yesterday_sum, lit(0))

    stats_df = replicated_df.select(
        *keys,
        "ts",
        "_age",
        rolling_sum("numbers").alias("numbers"),
        try_divide(rolling_sum("total"), rolling_sum("numbers")).alias("mean_value"),
        least(*partial_aggs(F.min, "low")).alias("min_value"),
        greatest(*partial_aggs(F.max, "high")).alias("max_value"),
    )
    return stats_df.filter(col("_age") == 0).drop("_age")


def merge_periods(
    periods: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Merge periods (`first_ts`, `last_ts`, `readings`) that overlap or are at most `max_gap_seconds` apart.

    All periods of a key share one window partition, so pre-aggregate readings into periods, such as days.
    """
    window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    prev_max_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn(
            "_starts", seconds_between(prev_max_end, col("first_ts")) > max_gap_seconds
        )
        .withColumn("_period", count_if("_starts").over(window))
        .groupBy(*keys, "_period")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
        )
        .drop("_period")
    )


def _with_time_blocks(
    points: DataFrame, keys: Sequence[str], block_id: Column, num_partitions: int | None
) -> DataFrame:
    block_df = points.withColumn("_block", block_id)
    return (
        block_df.repartition(num_partitions, *keys, "_block")
        if num_partitions
        else block_df
    )


def _block(ts_seconds: Column) -> Column:
    return floor(ts_seconds / _BLOCK_SECONDS)
