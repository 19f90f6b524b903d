"""Map data: point layers, colour scales and grids.

Most functions take `points`: one row per location and `field`, with `lat`, `lon` and `value`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    coalesce,
    col,
    cos,
    count,
    degrees,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    radians,
    row_number,
    sequence,
    when,
)

from obsgrid.functions.fields import layer_title
from obsgrid.functions.geo import EARTH_RADIUS_KM, distance_km, grid_cell
from obsgrid.operators.joins import broadcast_if_small, null_safe_join
from obsgrid.operators.means import weighted_mean
from obsgrid.operators.ordering import number_rows
from obsgrid.operators.readings import filter_valid_coordinates, drop_null_coordinates
from obsgrid.schema import LOCATION_COLUMNS
from obsgrid.session import checkpoint

GRID_DEGREES = 10.0
PYRAMID_DEGREES = (0.25, 1.0, 5.0, 10.0, 30.0)


def build_field_layers(points: DataFrame) -> DataFrame:
    """Build one titled layer per field, with its points numbered by `seq` in location order."""
    numbered = number_rows(
        points.select("field", *LOCATION_COLUMNS, "value"), ["field"], LOCATION_COLUMNS
    )
    title = layer_title(col("field")).alias("title")
    return numbered.select("field", *LOCATION_COLUMNS, "seq", title, "value")


def heatmap_points(points: DataFrame) -> DataFrame:
    """Drop points with null coordinates, and rename `lon` to `x` and `lat` to `y`."""
    return drop_null_coordinates(points).withColumnsRenamed({"lon": "x", "lat": "y"})


def with_heatmap_scale(
    points: DataFrame, layer_keys: Sequence[str] = ("field",)
) -> DataFrame:
    """Add each layer's `vmin` and `vmax`, and the value min-max scaled to [0, 1] as `intensity`.

    A constant layer has intensity 0. The bounds are aggregated and joined back, because a
    window would put a whole layer into one partition.
    """
    points = checkpoint(points)
    bounds = points.groupBy(*layer_keys).agg(
        F.min("value").alias("vmin"), F.max("value").alias("vmax")
    )
    offset = col("value") - col("vmin")
    value_range = col("vmax") - col("vmin")
    intensity = when(value_range > 0, offset / value_range).when(
        offset.isNotNull(), 0.0
    )
    return null_safe_join(points, broadcast_if_small(bounds), layer_keys).withColumn(
        "intensity", intensity
    )


def with_grid_cells(df: DataFrame, cell_degrees: float = GRID_DEGREES) -> DataFrame:
    """Keep the rows with valid coordinates and add their `cell_row` and `cell_col`."""
    return filter_valid_coordinates(df).withColumns(
        grid_cell(col("lat"), col("lon"), lit(cell_degrees))
    )


def heatmap_grid(
    points: DataFrame,
    cell_degrees: float = GRID_DEGREES,
    layer_keys: Sequence[str] = ("field",),
) -> DataFrame:
    """Compute the non-null value count (`points`) and mean for each occupied cell of a global grid."""
    by_cell = with_grid_cells(points, cell_degrees).groupBy(
        *layer_keys, "cell_row", "cell_col"
    )
    return by_cell.agg(count("value").alias("points"), avg("value").alias("value"))


def heatmap_pyramid(
    points: DataFrame, cell_sizes: Sequence[float] = PYRAMID_DEGREES
) -> DataFrame:
    """Build grids at several zoom levels in one pass. Each level averages the points, not finer cells."""
    valid_points = filter_valid_coordinates(points).filter(col("value").isNotNull())
    exploded = valid_points.withColumn(
        "cell_degrees", explode(lit([float(size) for size in cell_sizes]))
    )
    cells = exploded.withColumns(grid_cell(col("lat"), col("lon"), col("cell_degrees")))
    return cells.groupBy("field", "cell_degrees", "cell_row", "cell_col").agg(
        count("*").alias("points"),
        avg("value").alias("value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def explode_cells_in_radius(
    df: DataFrame, radius_km: float, cell_degrees: float = 1.0
) -> DataFrame:
    """Explode each row with valid coordinates into the grid cells centred within `radius_km` of it.

    `km` is the distance to the cell centre. Cells are derived from the row's own coordinates, so no
    join is needed and the radius alone bounds the fan-out. `cell_degrees` must divide 180.
    """
    lat, lon = col("lat"), col("lon")
    height = round(180 / cell_degrees)
    width = round(360 / cell_degrees)
    radius_degrees = math.degrees(radius_km / EARTH_RADIUS_KM)
    first_row = greatest(floor((lat - radius_degrees + 90) / cell_degrees), lit(0))
    last_row = least(floor((lat + radius_degrees + 90) / cell_degrees), lit(height - 1))
    sin_lon_delta = least(
        math.sin(math.radians(radius_degrees)) / cos(radians(lat)), lit(1.0)
    )
    lon_delta = degrees(asin(sin_lon_delta))
    west = floor((lon - lon_delta + 180) / cell_degrees)
    east = floor((lon + lon_delta + 180) / cell_degrees)
    reaches_pole = F.abs(lat) + radius_degrees >= 90
    col_indices = when(reaches_pole, sequence(lit(0), lit(width - 1)))
    col_indices = col_indices.otherwise(sequence(west, east))

    centre_lat = (col("cell_row") + 0.5) * cell_degrees - 90
    centre_lon = (col("cell_col") + 0.5) * cell_degrees - 180
    return (
        filter_valid_coordinates(df)
        .withColumn("cell_col", explode(col_indices.cast("array<int>")))
        .withColumn("cell_col", pmod("cell_col", lit(width)))
        .withColumn(
            "cell_row", explode(sequence(first_row, last_row).cast("array<int>"))
        )
        .withColumn("km", distance_km(lat, lon, centre_lat, centre_lon))
        .filter(col("km") <= radius_km)
    )


def interpolate_heatmap(points: DataFrame, radius_km: float = 250.0) -> DataFrame:
    """Interpolate a one-degree grid by inverse squared distance weighting of the points within `radius_km`.

    Distances are clamped to at least 1 km, so that a point at a cell's centre has finite weight.
    """
    point_cells = explode_cells_in_radius(
        points.filter(col("value").isNotNull()), radius_km
    )
    weight = 1 / greatest(col("km"), lit(1.0)) ** 2
    return point_cells.groupBy("field", "cell_row", "cell_col").agg(
        count("*").alias("points"), weighted_mean(col("value"), weight).alias("value")
    )


def fill_grid_gaps(monthly_points: DataFrame, num_steps: int = 5) -> DataFrame:
    """Aggregate each month's values to a one-degree grid, then iteratively fill adjacent empty cells.

    In each step an empty cell takes the mean of its non-empty neighbours; `fill_round` is that step,
    or 0 for observed cells. The grid wraps at the date line but not at the poles. A month has
    at most 64,800 cells, so a single shuffle by month is enough for all steps.
    """
    observed = heatmap_grid(
        monthly_points.filter(col("value").isNotNull()), 1.0, ["month"]
    )
    grid = observed.withColumn("fill_round", lit(0)).repartition("month")
    offsets = expr(
        "cast(array((0, 0), (1, 0), (-1, 0), (0, 1), (0, -1)) as array<struct<up: int, east: int>>)"
    )
    is_same_cell = (col("up") == 0) & (col("east") == 0)
    for step in range(1, num_steps + 1):
        # Only the most recently filled cells can still have empty neighbours.
        is_frontier = col("fill_round") == step - 1
        candidates = grid.select(
            "*", inline(when(is_frontier, offsets).otherwise(F.slice(offsets, 1, 1)))
        )
        candidates = candidates.withColumns(
            {
                "cell_row": col("cell_row") + col("up"),
                "cell_col": pmod(col("cell_col") + col("east"), lit(360)),
                "fill_round": when(is_same_cell, col("fill_round")).otherwise(step),
            }
        )
        grid = (
            candidates.filter(col("cell_row").between(0, 179))
            .groupBy("month", "cell_row", "cell_col")
            .agg(
                F.min("fill_round").alias("fill_round"),
                coalesce(F.max(when(is_same_cell, col("value"))), avg("value")).alias(
                    "value"
                ),
            )
        )
    return grid.select("month", "cell_row", "cell_col", "fill_round", "value")


def area_weighted_series(
    field_means: DataFrame, cell_degrees: float = GRID_DEGREES
) -> DataFrame:
    """Compute global and hemispheric monthly means, weighting each grid cell by its area."""
    cells = heatmap_grid(
        field_means.filter(col("value").isNotNull()), cell_degrees, ["month", "field"]
    )
    centre_lat = (col("cell_row") + 0.5) * cell_degrees - 90
    regions = array(lit("global"), when(centre_lat < 0, "south").otherwise("north"))
    return (
        cells.withColumn("region", explode(regions))
        .groupBy("region", "month", "field")
        .agg(
            count("*").cast("int").alias("cells"),
            weighted_mean(col("value"), cos(radians(centre_lat))).alias("value"),
        )
    )


def top_locations(field_means: DataFrame, n: int = 10) -> DataFrame:
    """Return the top and bottom `n` locations by value per month and field, excluding invalid coordinates.

    Values are compared at six decimals, so that summation order cannot affect tie-breaking. Spark
    applies the limit within each partition before the shuffle.
    """
    candidates = filter_valid_coordinates(field_means).filter(col("value").isNotNull())
    rounded = F.round("value", 6)
    exploded = candidates.withColumn("extreme", explode(lit(["highest", "lowest"])))
    exploded = exploded.withColumn(
        "merit", when(col("extreme") == "lowest", rounded).otherwise(-rounded)
    )
    rank_window = Window.partitionBy("month", "field", "extreme").orderBy(
        "merit", *LOCATION_COLUMNS
    )
    ranked = exploded.withColumn("seq", row_number().over(rank_window)).filter(
        col("seq") <= n
    )
    return ranked.select(
        "month", "field", "extreme", "seq", *LOCATION_COLUMNS, "numbers", "value"
    )
