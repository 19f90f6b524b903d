"""Skew-tolerant row numbering, running totals and nesting within groups.

A window function processes each group in a single task. These operators instead range-partition
the rows into ranges of roughly equal size, so a large group can span several partitions. Offsets
between ranges are computed from just one summary row per group and range.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    expr,
    floor,
    from_json,
    get,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from obsgrid.operators.joins import broadcast_if_small, null_safe_join
from obsgrid.session import checkpoint, get_default_task_count

ITEMS_PER_RECORD = 100_000
# Minimum rows per range; smaller ranges are not worth the task overhead.
LEAST_RANGE_ROWS = 25_000

# Rows sampled per range to estimate boundaries, and the maximum string length kept in a boundary.
_SAMPLE_PER_RANGE = 50
_BORDER_CHARS = 200


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `seq`, a 1-based row number within each group, ascending by `order_by` with nulls first."""
    sorted_df = _sort_within_ranges(df, keys, order_by)
    range_stats = sorted_df.groupBy("_range", *keys).agg(
        F.min("_place").alias("_first"), count("*").alias("_size")
    )
    offset = _range_offset(keys) - col("_first") + 1
    offsets_df = broadcast_if_small(
        range_stats.select("_range", *keys, offset.alias("_shift"))
    )
    seq = col("_place") + col("_shift")
    return null_safe_join(sorted_df, offsets_df, ["_range", *keys]).select(
        *df.columns, seq.alias("seq")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add `before`, the sum of `weight` over the group's preceding rows, and `total`, the group's sum."""
    sorted_df = _sort_within_ranges(df, keys, order_by)
    range_stats = sorted_df.groupBy("_range", *keys).agg(F.sum(weight).alias("_size"))
    offsets_df = range_stats.select(
        "_range",
        *keys,
        _range_offset(keys).alias("_start"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("total"),
    )
    range_window = Window.partitionBy("_range", *keys).orderBy("_place")
    cumulative_df = sorted_df.withColumn(
        "_before", F.sum(weight).over(range_window) - col(weight)
    )
    before = (col("_start") + col("_before")).alias("before")
    return null_safe_join(cumulative_df, offsets_df, ["_range", *keys]).select(
        *df.columns, before, "total"
    )


def nest(
    numbered_df: DataFrame,
    keys: Sequence[str],
    array_col: str,
    per_record: int = ITEMS_PER_RECORD,
) -> DataFrame:
    """Collect each group's numbered rows into the array column `array_col`, ordered by `seq`.

    Each group produces one record with `part` 0. A group with more than `per_record` rows
    continues in parts 1, 2 and so on.
    """
    item = struct("seq", *numbered_df.drop("seq", *keys).columns)
    part = floor((col("seq") - 1) / per_record).alias("part")
    return numbered_df.groupBy(*keys, part).agg(
        sort_array(collect_list(item)).alias(array_col)
    )


def sort_and_nest(
    df: DataFrame,
    keys: Sequence[str],
    array_col: str,
    per_record: int = ITEMS_PER_RECORD,
    least_range: int = LEAST_RANGE_ROWS,
) -> DataFrame:
    """Number each group's rows by their non-key columns and nest them, shuffling them once and without Python UDFs.

    Rows are numbered and nested within their range. A group that spans several ranges starts a new `part` in
    each, and its `seq` values are then offset by the group's item count in the preceding ranges.
    """
    order_by = df.drop(*keys).columns
    range_keys = ["_range", *keys]
    seq = (
        row_number()
        .over(Window.partitionBy(*range_keys).orderBy(*order_by))
        .cast("long")
    )
    boundaries = _sample_range_boundaries(df, keys, least_range)
    records = nest(
        _partition_by_range(df, keys, boundaries).withColumn("seq", seq),
        range_keys,
        array_col,
        per_record,
    )
    if all(boundary.keys() <= set(keys) for boundary in boundaries):
        return records.drop("_range")

    records = checkpoint(records.withColumn("_record", monotonically_increasing_id()))
    group_window = Window.partitionBy(*keys).orderBy("_range")
    offsets_df = records.withColumn("_size", size(array_col)).select(
        "_record",
        (rank().over(group_window) - 1).alias("_parts"),
        F.sum("_size")
        .over(group_window.rangeBetween(Window.unboundedPreceding, -1))
        .alias("_items"),
    )
    joined_df = records.join(
        broadcast_if_small(offsets_df.filter(col("_parts") > 0)), "_record", "left"
    )
    renumbered_items = transform(
        array_col, lambda item: item.withField("seq", item["seq"] + col("_items"))
    )
    items = when(col("_items").isNull(), col(array_col)).otherwise(renumbered_items)
    return joined_df.select(
        *keys, expr("part + ifnull(_parts, 0) as part"), items.alias(array_col)
    )


def unnest(records: DataFrame, array_col: str) -> DataFrame:
    """Explode `array_col` into one row per item. This is the inverse of `nest`."""
    return records.select(*records.drop(array_col, "part").columns, inline(array_col))


def _sort_within_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID `_range` and a consecutive `_place` within it.

    The input partition ID breaks ties, so that even identical rows can be split between ranges. Range boundaries
    come from a sample, so the result is checkpointed to keep them stable.
    """
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *keys, *order_by, "_origin"
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return checkpoint(
        partitioned_df.sortWithinPartitions(*keys, *order_by)
        .drop("_origin")
        .withColumns(position_cols)
    )


def _place(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build the range-partitioning sort key. It ends with the input partition ID so identical rows can be split."""
    return struct(
        *keys, *df.drop(*keys).columns, spark_partition_id().alias("_origin")
    ).alias("_place")


def _sample_range_boundaries(
    df: DataFrame, keys: Sequence[str], least_range: int
) -> list[dict]:
    """Estimate range boundaries as sampled quantiles of the sort key.

    There are fewer boundaries than tasks, and they serve only to balance the load. The first boundary in a group
    is truncated to the group keys, aligning it with the group's start, so only groups larger than a range are split.
    """
    num_rows = df.count()
    if (
        num_ranges := min(
            get_default_task_count(df.sparkSession), num_rows // least_range
        )
    ) < 2:
        return []
    truncated_cols = {
        column: left(column, lit(_BORDER_CHARS))
        for column, dtype in df.dtypes
        if dtype == "string"
    }
    sample_df = df.sample(
        min(1.0, _SAMPLE_PER_RANGE * num_ranges / num_rows), seed=0
    ).withColumns(truncated_cols)
    sorted_df = sample_df.select(_place(df, keys)).agg(
        sort_array(collect_list("_place")).alias("places")
    )
    indices = sequence(lit(1), lit(num_ranges - 1))
    quantile_array = transform(
        indices, lambda i: get("places", (i / num_ranges * size("places")).cast("int"))
    )
    quantiles = json.loads(
        sorted_df.select(to_json(array_compact(quantile_array))).first()[0]
    )
    groups = [{key: quantile.get(key) for key in keys} for quantile in quantiles]
    return [
        q if group == previous else group
        for q, group, previous in zip(quantiles, groups, [None, *groups])
    ]


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], boundaries: list[dict]
) -> DataFrame:
    """Repartition by `_range`, the number of boundaries at or below the row's sort key, found by binary search.

    `_range` is computed as a column before the shuffle, so later windows and aggregations on it need no extra shuffle.
    """
    keyed_df = df.select("*", _place(df, keys), lit(0).alias("_range"))
    boundary_array = from_json(
        lit(json.dumps(boundaries)), ArrayType(keyed_df.schema["_place"].dataType)
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_range = col("_range") + (1 << bit)
        meets_boundary = get(boundary_array, candidate_range - 1) <= col("_place")
        keyed_df = keyed_df.withColumn(
            "_range", when(meets_boundary, candidate_range).otherwise(col("_range"))
        )
    return keyed_df.drop("_place").repartitionById(len(boundaries) + 1, "_range")


def _range_offset(keys: Sequence[str]) -> Column:
    return F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range")) - col(
        "_size"
    )
