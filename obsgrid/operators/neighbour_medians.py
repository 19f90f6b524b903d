"""Compute the exact median of each location's neighbours without materialising every neighbour pair.

Each location is a centre (query point) in one spatial tile, and a candidate in every tile within the radius.

1. Dense tiles are subdivided. Candidates within the radius of every centre of a child tile form a shared sorted
   list of values, which can be trimmed equally at both ends without changing any centre's median. This leaves
   about twice as many candidates as there are boundary candidates, which may be in range of only some centres.
2. Each tile's candidates are sorted by value and split into blocks. Counting a centre's neighbours per block
   identifies the blocks that contain its middle values, and only those are scanned.

A location counts as one of its own candidates throughout, and is excluded from the middle values at the end.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from obsgrid.functions.geo import arc_to_chord_km
from obsgrid.operators import boxes
from obsgrid.operators.boxes import AXES, TOLERANCE_KM
from obsgrid.operators.joins import broadcast_if_small
from obsgrid.operators.ordering import nest, number_rows
from obsgrid.operators.spatial import (
    CUBE_COLUMNS,
    with_cube,
    explode_cubes_in_radius,
    with_position,
)
from obsgrid.schema import LOCATION_COLUMNS
from obsgrid.session import checkpoint_to_parquet, checkpoint, get_default_task_count

# Number of middle values needed to compute a leave-one-out median.
_MIDDLE_VALUES = 3


def compare_with_neighbours(
    monthly_df: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Compare each monthly `dry_bulb` with the median of the other locations within `radius_km`.

    Rows without a `dry_bulb` or valid coordinates are dropped.
    """
    values_df = monthly_df.select(
        *LOCATION_COLUMNS, "month", col("dry_bulb").alias("value")
    )
    medians_df = with_neighbour_medians(
        values_df.dropna(subset="value"), radius_km, on=["month"]
    )
    deviation = col("value") - col("neighbour_median")
    return medians_df.withColumn("deviation", deviation).withColumnRenamed(
        "value", "dry_bulb"
    )


def with_neighbour_medians(
    df: DataFrame, radius_km: float, on: Sequence[str] = (), block_size: int = 512
) -> DataFrame:
    """Add the count of `neighbours` with matching `on` columns, and the `neighbour_median` of their `value`.

    `df` must have one row per valid location and combination of `on` values.
    """
    tile_keys = [*on, "side", *CUBE_COLUMNS]
    side_km = 2.0 * radius_km
    positions = checkpoint(with_position(df)).withColumn("side", lit(side_km))
    centres = with_cube(positions, side_km).withColumn("dropped", lit(0).cast("long"))
    candidates = explode_cubes_in_radius(positions, radius_km, side_km).select(
        *tile_keys, *AXES, "value"
    )

    leaf_tiles = []
    while True:
        block_counts = _count_blocks_per_tile(
            centres, candidates, tile_keys, block_size
        )
        is_dense = (least("home_parts", "parts") > 1) & (side_km > TOLERANCE_KM)
        dense_tiles = block_counts.where(is_dense)
        sparse_tiles = block_counts.where(~is_dense)
        leaf_tiles.append(
            (
                centres.join(sparse_tiles, tile_keys),
                candidates.join(sparse_tiles, tile_keys),
            )
        )
        if dense_tiles.isEmpty():
            break
        side_km /= 4
        centres, candidates = _subdivide_tiles(
            centres.join(dense_tiles, tile_keys, "semi"),
            candidates,
            tile_keys,
            side_km,
            radius_km,
        )
    centres, candidates = (
        reduce(DataFrame.unionByName, level_dfs) for level_dfs in zip(*leaf_tiles)
    )

    middle_df = _find_middle_values(
        centres, candidates, tile_keys, arc_to_chord_km(radius_km) ** 2, block_size
    )
    middle = col("middle")
    own_value = col("value")
    neighbour_middle = (
        when(own_value <= middle[0], F.slice(middle, 2, 2))
        .when(own_value >= element_at(middle, -1), F.slice(middle, 1, size(middle) - 1))
        .otherwise(array(middle[0], element_at(middle, -1)))
    )
    median = (
        get(neighbour_middle, 0) / 2 + try_element_at(neighbour_middle, lit(-1)) / 2
    )
    grouped = middle_df.groupBy(*LOCATION_COLUMNS, *on, "value", "neighbours")
    grouped = grouped.agg(sort_array(collect_list("middle")).alias("middle"))
    return grouped.withColumn("neighbour_median", median).drop("middle")


def _count_blocks_per_tile(
    centres: DataFrame, candidates: DataFrame, tile_keys: list[str], block_size: int
) -> DataFrame:
    """Count the blocks of centres (`home_parts`) and of candidates (`parts`) in each tile."""
    num_blocks = ceil(count("*") / block_size)
    centre_counts = centres.groupBy(*tile_keys).agg(num_blocks.alias("home_parts"))
    return broadcast_if_small(
        centre_counts.join(
            candidates.groupBy(*tile_keys).agg(num_blocks.alias("parts")), tile_keys
        )
    )


def _subdivide_tiles(
    centres: DataFrame,
    candidates: DataFrame,
    tile_keys: list[str],
    side_km: float,
    radius_km: float,
) -> tuple[DataFrame, DataFrame]:
    """Reassign the centres to smaller tiles of `side_km`, and return them with each tile's pruned candidates."""
    parent = struct(*tile_keys)
    chord_km = arc_to_chord_km(radius_km)
    centres = checkpoint(
        with_cube(
            centres.withColumns({"parent": parent, "side": lit(side_km)}), side_km
        )
    )
    bounds = broadcast_if_small(
        centres.groupBy("parent", *tile_keys).agg(boxes.bounding_box().alias("box"))
    )
    replicas = candidates.select(parent.alias("parent"), *AXES, "value").join(
        bounds, "parent"
    )
    replicas = replicas.where(boxes.km_to_box(col("box")) <= chord_km + TOLERANCE_KM)
    is_shared = boxes.km_to_far_corner(col("box")) <= chord_km - TOLERANCE_KM
    replicas = checkpoint(
        replicas.select(*tile_keys, *AXES, "value", is_shared.alias("is_shared"))
    )

    num_shared = count_if("is_shared")
    num_boundary = count_if(~col("is_shared"))
    trim_count = greatest(
        floor((num_shared - num_boundary - _MIDDLE_VALUES) / 2), lit(0)
    )
    trim_stats = broadcast_if_small(
        replicas.groupBy(*tile_keys).agg(
            trim_count.alias("spare"), num_shared.alias("shared")
        )
    )
    ranked_df = number_rows(replicas.where("is_shared"), tile_keys, ["value"]).join(
        trim_stats, tile_keys
    )
    trimmed_df = ranked_df.where(
        col("seq").between(col("spare") + 1, col("shared") - col("spare"))
    )
    pruned_df = (
        trimmed_df.select(replicas.columns)
        .union(replicas.where(~col("is_shared")))
        .drop("is_shared")
    )
    centres = centres.join(trim_stats, tile_keys).withColumn(
        "dropped", col("dropped") + 2 * col("spare")
    )
    return checkpoint_to_parquet(
        centres.drop("parent", "spare", "shared")
    ), checkpoint_to_parquet(pruned_df)


def _find_middle_values(
    centres: DataFrame,
    candidates: DataFrame,
    tile_keys: list[str],
    max_chord_sq: float,
    block_size: int,
) -> DataFrame:
    """Return one row per centre and `middle` value of its in-radius candidates, with its count of `neighbours`."""
    numbered_df = number_rows(candidates.drop("parts"), tile_keys, ["value"])
    blocks = checkpoint(
        nest(numbered_df, [*tile_keys, "home_parts"], "members", block_size)
    )
    blocks = blocks.withColumn("home_part", _explode_indices("home_parts")).drop(
        "home_parts"
    )

    centre_window = Window.partitionBy(*tile_keys, "centre.lat", "centre.lon")
    total = F.sum("count").over(centre_window)
    block_offset = F.sum("count").over(centre_window.orderBy("part")) - col("count")
    middle_indices = sequence(
        floor(total / 2) - 1 - block_offset, ceil(total / 2) - block_offset
    )
    middle_blocks = (
        _count_neighbours_by_block(centres, blocks, tile_keys, max_chord_sq)
        .withColumns(
            {"neighbours": total + col("centre.dropped") - 1, "places": middle_indices}
        )
        .withColumn(
            "places",
            F.filter("places", lambda index: index.between(0, col("count") - 1)),
        )
        .where(size("places") > 0)
    )

    def is_within_radius(member: Column) -> Column:
        dx, dy, dz = (col(f"centre.{axis}") - member[axis] for axis in AXES)
        return dx * dx + dy * dy + dz * dz <= max_chord_sq

    return (
        _join_block_members(middle_blocks, blocks, tile_keys)
        .withColumn("values", F.filter("members", is_within_radius)["value"])
        .withColumn("place", explode(col("places").cast("array<int>")))
        .select(
            *tile_keys, "centre.*", "neighbours", get("values", "place").alias("middle")
        )
    )


def _count_neighbours_by_block(
    centres: DataFrame, blocks: DataFrame, tile_keys: list[str], max_chord_sq: float
) -> DataFrame:
    """Count the candidates within the radius of each `centre`, per block (`part`) of its tile."""

    def count_within_radius(centres: np.ndarray, members: np.ndarray) -> np.ndarray:
        dx, dy, dz = centres.reshape(3, -1, 1) - members.reshape(3, 1, -1)
        return (dx * dx + dy * dy + dz * dz <= max_chord_sq).sum(axis=1)

    @pandas_udf("array<long>")
    def count_udf(centres: pd.Series, members: pd.Series) -> pd.Series:
        return pd.Series(map(count_within_radius, centres, members))

    def flatten_positions(block_col: str) -> Column:
        return concat(*(f"{block_col}.{axis}" for axis in AXES))

    hash_bucket = pmod(xxhash64(*LOCATION_COLUMNS), "home_parts").alias("home_part")
    centre = struct(*LOCATION_COLUMNS, *AXES, "value", "dropped")
    centre_blocks = centres.groupBy(*tile_keys, "parts", hash_bucket).agg(
        collect_list(centre).alias("centre")
    )
    return (
        _join_block_members(
            centre_blocks.withColumn("part", _explode_indices("parts")),
            blocks,
            tile_keys,
        )
        .withColumn(
            "count",
            count_udf(flatten_positions("centre"), flatten_positions("members")),
        )
        .select(*tile_keys, "part", "home_part", inline(arrays_zip("centre", "count")))
    )


def _join_block_members(
    df: DataFrame, blocks: DataFrame, tile_keys: list[str]
) -> DataFrame:
    """Join on tile, candidate block and centre block, so even a single tile is spread evenly across tasks."""
    join_keys = [*tile_keys, "part", "home_part"]
    return df.repartition(get_default_task_count(df.sparkSession), *join_keys).join(
        blocks.hint("merge"), join_keys
    )


def _explode_indices(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))
