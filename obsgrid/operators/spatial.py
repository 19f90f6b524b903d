"""Spatial joins and neighbour search on a 3D grid index.

Earth-centred Cartesian space is divided into cubes, and locations are matched by equi-joins on the
cubes within the search radius. Chord distance never exceeds great-circle distance, so no neighbour
is missed, even across a pole or the date line.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from obsgrid.functions.geo import EARTH_RADIUS_KM, distance_km, to_cartesian_km
from obsgrid.operators.boxes import AXES
from obsgrid.operators.joins import broadcast_if_small
from obsgrid.session import get_default_task_count

CUBE_COLUMNS = ("cube_x", "cube_y", "cube_z")

# Side length of the root cube, which contains the whole Earth.
ROOT_SIDE_KM = 16_384.0

# Called with a block of rows and an iterator over batches of their candidate neighbours.
NeighbourhoodFunction = Callable[
    [pa.StructArray, Iterator[pa.StructArray]], pa.RecordBatch
]

_BLOCK_KEY = (*CUBE_COLUMNS, "block")


def great_circle_km(left: Column, right: Column) -> Column:
    """Return the great-circle distance between two structs of `lat` and `lon`."""
    return distance_km(left["lat"], left["lon"], right["lat"], right["lon"])


def with_position(df: DataFrame) -> DataFrame:
    """Add the `AXES` columns: each row's Cartesian position relative to a corner of the root cube."""
    position = to_cartesian_km(col("lat"), col("lon"))
    return df.withColumns(
        {axis: km + ROOT_SIDE_KM / 2 for axis, km in zip(AXES, position)}
    )


def with_cube(positions: DataFrame, side_km: Column | float) -> DataFrame:
    """Add the `CUBE_COLUMNS` of the cube containing each row, in a grid with side length `side_km`."""
    return positions.withColumns(
        {
            cube_col: floor(col(axis) / side_km)
            for cube_col, axis in zip(CUBE_COLUMNS, AXES)
        }
    )


def explode_cubes_in_radius(
    positions: DataFrame, radius_km: Column | float, side_km: Column | float
) -> DataFrame:
    """Explode each row into one row per cube within `radius_km` along every axis, adding `CUBE_COLUMNS`."""
    for cube_col, axis in zip(CUBE_COLUMNS, AXES):
        min_index, max_index = (
            floor((col(axis) + sign * radius_km) / side_km) for sign in (-1, 1)
        )
        positions = positions.withColumn(
            cube_col, explode(sequence(min_index, max_index))
        )
    return positions


def join_within_radius(
    df: DataFrame, neighbours: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each row to all `neighbours` within `radius_km` that match on the `on` columns.

    Neighbour columns are prefixed with `neighbour_`, and `km` holds the distance. Pre-aggregate
    `neighbours` to one row per small cube so that the radius bounds the number of matches per row.
    """
    join_keys = [*on, *CUBE_COLUMNS]
    side_km = 2 * radius_km
    probes = explode_cubes_in_radius(with_position(df), radius_km, side_km).drop(*AXES)
    targets = with_cube(with_position(neighbours), side_km).drop(*AXES)
    targets = targets.withColumnsRenamed(
        {name: f"neighbour_{name}" for name in targets.drop(*join_keys).columns}
    )
    distance = distance_km(
        col("lat"), col("lon"), col("neighbour_lat"), col("neighbour_lon")
    )
    return (
        probes.join(targets, join_keys)
        .drop(*CUBE_COLUMNS)
        .withColumn("km", distance)
        .filter(col("km") <= radius_km)
    )


def map_neighbourhoods(
    df: DataFrame,
    neighbours: DataFrame,
    radius_km: float,
    rows_per_block: int,
    func: NeighbourhoodFunction,
    schema: str,
) -> DataFrame:
    """Apply `func` to each block of nearby rows and all `neighbours` that may be within `radius_km` of them.

    Both inputs must have the `AXES` columns. Pairs are never materialized as rows: each row of `df` is
    shuffled once, and each neighbour once per block in range. To limit skew, cubes are salted into blocks
    of up to about `rows_per_block` rows. Blocks with no candidate neighbours produce no output.
    """
    side_km = 2 * radius_km
    num_partitions = get_default_task_count(df.sparkSession)
    indexed_df = with_cube(df, side_km)
    block_counts = broadcast_if_small(
        indexed_df.groupBy(*CUBE_COLUMNS).agg(
            ceil(count("*") / rows_per_block).alias("blocks")
        )
    )
    salt = pmod(xxhash64(*df.columns), "blocks").alias("block")
    all_salts = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    salted_df = indexed_df.join(block_counts, list(CUBE_COLUMNS)).select(
        *CUBE_COLUMNS, salt, struct(*df.columns).alias("row")
    )
    candidates = explode_cubes_in_radius(neighbours, radius_km, side_km).join(
        block_counts, list(CUBE_COLUMNS)
    )
    candidates = candidates.select(
        *CUBE_COLUMNS, all_salts, struct(*neighbours.columns).alias("other")
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, slices in groupby(
            chain.from_iterable(map(_pieces, batches)), itemgetter(0)
        ):
            block = None
            for is_neighbour, group in groupby(slices, itemgetter(1)):
                arrays = map(itemgetter(2), group)
                if not is_neighbour:
                    block = pa.concat_arrays(list(arrays))
                elif block is not None:
                    yield func(block, arrays)

    return (
        salted_df.unionByName(candidates, allowMissingColumns=True)
        .withColumn("is_other", col("row").isNull().cast("long"))
        .repartitionById(
            num_partitions,
            pmod(F.hash(*CUBE_COLUMNS) + col("block"), lit(num_partitions)).cast("int"),
        )
        .sortWithinPartitions(*_BLOCK_KEY, "is_other")
        .mapInArrow(process_partition, schema)
    )


def pairwise_distances_km(
    points: pa.StructArray, neighbours: pa.StructArray
) -> np.ndarray:
    """Compute the great-circle distance matrix between `points` and `neighbours` from their `AXES` fields."""
    squared_chords = sum(
        (points.field(axis).to_numpy()[:, None] - neighbours.field(axis).to_numpy())
        ** 2
        for axis in AXES
    )
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.minimum(np.sqrt(squared_chords) / (2 * EARTH_RADIUS_KM), 1))
    )


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[list[int], int, pa.StructArray]]:
    """Split a sorted batch into slices wherever the block key or `is_other` changes."""
    keys = np.column_stack(
        [batch[name].to_numpy() for name in (*_BLOCK_KEY, "is_other")]
    )
    boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    for start, stop in pairwise([0, *boundaries, len(batch)]):
        *block_key, is_neighbour = keys[start].tolist()
        yield block_key, is_neighbour, batch["other" if is_neighbour else "row"][
            start:stop
        ]
