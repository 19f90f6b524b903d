"""Group locations into sites using single-linkage clustering with a distance threshold."""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct

from obsgrid.functions.geo import arc_to_chord_km
from obsgrid.operators import boxes
from obsgrid.operators.components import label_components
from obsgrid.operators.spatial import (
    CUBE_COLUMNS,
    great_circle_km,
    join_within_radius,
    with_cube,
    with_position,
)
from obsgrid.schema import LOCATION_COLUMNS
from obsgrid.session import checkpoint, get_default_task_count

_EDGE_COLUMNS = ["node", "other_node"]
# Two cubes are compared by brute force if they form at most this many location pairs.
_MAX_DIRECT_COMPARISONS = 20_000


def cluster_sites(locations: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Assign each distinct valid location to a site, returning the site's minimum location and location count.

    Cubes are small enough that all locations in one are within the radius of each other. The graph
    therefore has one node per cube, and even a dense cluster adds only a bounded number of edges.
    """
    side_km = 0.999 * arc_to_chord_km(radius_km) / math.sqrt(3)
    members = checkpoint(_with_cube_key(with_position(locations), side_km))
    cubes = checkpoint(_summarise_cubes(members))

    # Every location is within the radius of its cube's minimum location, so the minimums of linked cubes are within 3 radii.
    nodes = cubes.select("summary.least.*", "summary")
    neighbours = join_within_radius(nodes, nodes, 3 * radius_km)
    pairs = neighbours.select(
        "summary.least", "neighbour_summary.least", "summary", "neighbour_summary"
    )
    pairs = pairs.toDF(*_EDGE_COLUMNS, "one", "other").filter(
        col("node") < col("other_node")
    )
    edges = reduce(
        DataFrame.union, _find_cube_links(pairs, members, side_km, radius_km)
    )

    location_nodes = members.join(cubes, "cube").select(
        *LOCATION_COLUMNS, col("summary.least").alias("node")
    )
    return label_components(location_nodes, edges).select(
        *LOCATION_COLUMNS,
        col("component.lat").alias("site_lat"),
        col("component.lon").alias("site_lon"),
        col("members").alias("locations"),
    )


def _find_cube_links(
    pairs: DataFrame, members: DataFrame, side_km: float, radius_km: float
) -> Iterator[DataFrame]:
    """Yield the edges between nodes whose cubes contain a pair of locations within the radius.

    A cube pair is pruned if its bounding boxes are too far apart, and accepted if its minimum locations are
    within the radius. Unresolved pairs too dense to compare directly are subdivided into pairs of smaller cubes.
    """
    left, right = col("one"), col("other")
    boxes_within_radius = (
        boxes.km_between_boxes(left["box"], right["box"])
        <= arc_to_chord_km(radius_km) + boxes.TOLERANCE_KM
    )
    while True:
        pairs = checkpoint(pairs.filter(boxes_within_radius))
        confirmed_edges = (
            pairs.filter(great_circle_km(left["least"], right["least"]) <= radius_km)
            .select(*_EDGE_COLUMNS)
            .distinct()
        )
        unresolved_pairs = checkpoint(
            pairs.join(confirmed_edges, _EDGE_COLUMNS, "left_anti")
        )
        needs_split = (left["held"] * right["held"] > _MAX_DIRECT_COMPARISONS) & (
            side_km > boxes.TOLERANCE_KM
        )
        yield confirmed_edges.union(
            _filter_pairs_within_radius(
                unresolved_pairs.filter(~needs_split), members, radius_km
            )
        )
        dense_pairs = unresolved_pairs.filter(needs_split)
        if dense_pairs.isEmpty():
            return

        cubes_to_split = dense_pairs.select(
            explode(array(left["cube"], right["cube"])).alias("cube")
        ).distinct()
        side_km /= 4
        parent_members = members.join(
            checkpoint(cubes_to_split), "cube", "left_semi"
        ).withColumn("parent", col("cube"))
        members = checkpoint(_with_cube_key(parent_members, side_km))
        child_cubes = checkpoint(_summarise_cubes(members, "parent").drop("cube"))
        pairs = dense_pairs
        for endpoint in ("one", "other"):
            partitioned_pairs = _repartition_pairs(pairs).withColumn(
                "parent", col(endpoint)["cube"]
            )
            pairs = (
                partitioned_pairs.join(child_cubes, "parent")
                .withColumn(endpoint, col("summary"))
                .drop("parent", "summary")
            )


def _filter_pairs_within_radius(
    pairs: DataFrame, members: DataFrame, radius_km: float
) -> DataFrame:
    left_df = (
        _repartition_pairs(pairs)
        .withColumn("cube", col("one.cube"))
        .join(members, "cube")
    )
    right_df = members.select(
        col("cube").alias("far_cube"), struct(*LOCATION_COLUMNS).alias("far")
    )
    is_within_radius = (
        great_circle_km(struct(*LOCATION_COLUMNS), col("far")) <= radius_km
    )
    join_condition = (col("other.cube") == col("far_cube")) & is_within_radius
    return left_df.join(right_df, join_condition, "left_semi").select(*_EDGE_COLUMNS)


def _repartition_pairs(pairs: DataFrame) -> DataFrame:
    """Repartition for parallelism: there are few pairs, but each fans out to many rows in the next join."""
    return pairs.repartition(get_default_task_count(pairs.sparkSession))


def _with_cube_key(positions: DataFrame, side_km: float) -> DataFrame:
    return (
        with_cube(positions, side_km)
        .withColumn("cube", struct(*CUBE_COLUMNS))
        .drop(*CUBE_COLUMNS)
    )


def _summarise_cubes(members: DataFrame, *extra_keys: str) -> DataFrame:
    min_location = F.min(struct(*LOCATION_COLUMNS))
    bbox = boxes.bounding_box()
    agg_exprs = count("*").alias("held"), min_location.alias("least"), bbox.alias("box")
    return members.groupBy("cube", *extra_keys).agg(
        struct("cube", *agg_exprs).alias("summary")
    )
