"""Point-in-polygon join between map points and land polygons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from obsgrid.functions.cells import nan_to_null
from obsgrid.operators.readings import filter_valid_coordinates
from obsgrid.schema import DEFAULT_MEASURES, Measure

_BAND_DEGREES = 0.5
_TILE_DEGREES = 10.0


def outline_edges(shapes: DataFrame) -> DataFrame:
    """Explode each `ring` into edges from (`x1`, `y1`) to (`x2`, `y2`), skipping null or NaN vertices."""
    ring = F.filter(
        "ring", lambda vertex: nan_to_null(vertex.lon + vertex.lat).isNotNull()
    )

    def build_edge(start: Column, index: Column) -> Column:
        end = col("ring")[(index + 1) % size("ring")]
        return struct(
            start.lon.alias("x1"),
            start.lat.alias("y1"),
            end.lon.alias("x2"),
            end.lat.alias("y2"),
        )

    return shapes.withColumn("ring", ring).select(
        "shape_id", inline(transform("ring", build_edge))
    )


def assign_to_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Left join each point with valid coordinates to every `shape_id` that contains it.

    Containment uses the even-odd rule (ray casting) in the lon-lat plane and includes the boundary.
    Only the edges at the point's latitude are needed, so polygons are split into thin strips that
    are equi-joined to the points on latitude band and longitude tile.
    """
    bands = sequence(
        _latitude_band(least("y1", "y2")), _latitude_band(greatest("y1", "y2"))
    )
    tiles = sequence(
        _longitude_tile(F.min(least("x1", "x2"))),
        _longitude_tile(F.max(greatest("x1", "x2"))),
    )
    strips = (
        outline_edges(shapes)
        .withColumn("band", explode(bands))
        .groupBy("shape_id", "band")
        .agg(
            collect_list(struct("x1", "y1", "x2", "y2")).alias("edges"),
            tiles.alias("tiles"),
        )
        .select("shape_id", "band", "edges", explode("tiles").alias("tile"))
    )
    x, y = col("lon"), col("lat")

    def cross_product(edge: Column) -> Column:
        return (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (x - edge.x1)

    def is_on_edge(edge: Column) -> Column:
        return (
            (cross_product(edge) == 0)
            & x.between(least(edge.x1, edge.x2), greatest(edge.x1, edge.x2))
            & y.between(least(edge.y1, edge.y2), greatest(edge.y1, edge.y2))
        )

    def crosses_east_ray(edge: Column) -> Column:
        return ((edge.y1 > y) != (edge.y2 > y)) & (
            (cross_product(edge) > 0) == (edge.y2 > edge.y1)
        )

    in_strip = (_latitude_band(y) == col("band")) & (_longitude_tile(x) == col("tile"))
    is_inside = (size(F.filter("edges", crosses_east_ray)) % 2 == 1) | exists(
        "edges", is_on_edge
    )
    return (
        filter_valid_coordinates(points)
        .join(strips, in_strip & is_inside, "left")
        .drop("band", "tile", "edges")
    )


def land_means(
    points: DataFrame, shapes: DataFrame, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> DataFrame:
    """Average point values per shape and field, including empty groups.

    Points outside every shape are grouped under a null `shape_id`.
    """
    assigned_points = assign_to_shapes(points.filter(col("value").isNotNull()), shapes)
    null_shape = shapes.sparkSession.range(1).select(lit(None).alias("shape_id"))
    fields = explode(lit([measure.field for measure in measures]))
    expected_groups = (
        shapes.select("shape_id").union(null_shape).withColumn("field", fields)
    )
    return (
        assigned_points.unionByName(expected_groups, allowMissingColumns=True)
        .groupBy("shape_id", "field")
        .agg(count("value").alias("points"), avg("value").alias("value"))
    )


def _latitude_band(lat: Column) -> Column:
    return floor(greatest(least(lat, lit(90.0)), lit(-90.0)) / _BAND_DEGREES)


def _longitude_tile(lon: Column) -> Column:
    return floor(greatest(least(lon, lit(180.0)), lit(-180.0)) / _TILE_DEGREES)
