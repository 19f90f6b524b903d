"""Rasterize map layers as circular point markers drawn over land outlines.

The world map is a `zoom` by `zoom` grid of fixed-size tiles. Points are averaged per pixel before
markers are drawn, so the drawing cost is bounded by the canvas size regardless of the point count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from obsgrid.functions.geo import has_valid_coordinates
from obsgrid.operators.land import outline_edges
from obsgrid.session import get_default_task_count
from obsgrid.sources.images import HEIGHT, OUTLINE, NUM_SHADES, WIDTH


def marker_pixels(
    layers: DataFrame, keys: list[str], zoom: int = 1, radius: int = 6
) -> DataFrame:
    """Return the `shade` of each pixel (`px`, `py`) covered by a marker, using the nearest one on overlap.

    `layers` must have `x`, `y` and `intensity` columns. The `keys` columns identify each layer.
    """
    valid_df = layers.filter(
        has_valid_coordinates(col("y"), col("x")) & col("intensity").isNotNull()
    )
    centres = valid_df.groupBy(*keys, *_project_to_pixel(col("x"), col("y"), zoom)).agg(
        F.round(avg("intensity") * (NUM_SHADES - 1)).cast("int").alias("shade")
    )
    offsets = explode(sequence(lit(-radius), lit(radius)))
    squared_distance = col("dx") * col("dx") + col("dy") * col("dy")
    px = pmod(col("px") + col("dx"), lit(WIDTH * zoom))
    py = col("py") + col("dy")
    return (
        centres.repartition(get_default_task_count(layers.sparkSession), *keys, "py")
        .withColumn("dx", offsets)
        .withColumn("dy", offsets)
        .filter((squared_distance <= radius**2) & py.between(0, HEIGHT * zoom - 1))
        .groupBy(*keys, px.alias("px"), py.alias("py"))
        .agg(
            (F.min(squared_distance * NUM_SHADES + col("shade")) % NUM_SHADES).alias(
                "shade"
            )
        )
    )


def rasterize_outlines(shapes: DataFrame, zoom: int = 1) -> DataFrame:
    """Return the pixels (`px`, `py`) that the outlines pass through, with `shade` set to `OUTLINE`."""
    dx = col("x2") - col("x1")
    dy = col("y2") - col("y1")
    num_steps = floor(greatest(F.abs(dx), F.abs(dy)) * WIDTH * zoom / 360) + 1
    fraction = col("step") / num_steps
    return (
        outline_edges(shapes)
        .filter(
            has_valid_coordinates(col("y1"), col("x1"))
            & has_valid_coordinates(col("y2"), col("x2"))
        )
        .withColumn("step", explode(sequence(lit(0), num_steps)))
        .select(
            *_project_to_pixel(
                col("x1") + fraction * dx, col("y1") + fraction * dy, zoom
            )
        )
        .distinct()
        .withColumn("shade", lit(OUTLINE))
    )


def _project_to_pixel(lon: Column, lat: Column, zoom: int) -> list[Column]:
    """Project coordinates to `px` and `py`, with the origin at the north-west corner."""

    def to_pixel_index(fraction: Column, tile_size: int) -> Column:
        return least(
            (fraction * tile_size * zoom).cast("int"), lit(tile_size * zoom - 1)
        )

    return [
        to_pixel_index((lon + 180) / 360, WIDTH).alias("px"),
        to_pixel_index((90 - lat) / 180, HEIGHT).alias("py"),
    ]
