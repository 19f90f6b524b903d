"""Queries for map layers, grids and interpolated surfaces."""

from pyspark.sql import DataFrame, SparkSession

from obsgrid.operators import heatmaps, land
from obsgrid.plans import analysis, products, tiles
from obsgrid.queries import common
from obsgrid.queries.common import (
    HAS_VALID_COORDINATES,
    WITH_MEANS,
    grid_cell_sql,
    distance_km_sql,
)
from obsgrid.session import make_unique_path
from obsgrid.sources.tables import load_table

_SCALE_COLUMNS = ["x", "y", "value", "vmin", "vmax", "intensity"]
_SCALE_EXPRS = """lon AS x, lat AS y, value,
       min(value) OVER (PARTITION BY field) AS vmin, max(value) OVER (PARTITION BY field) AS vmax,
       CASE WHEN vmax > vmin THEN (value - vmin) / (vmax - vmin) ELSE value - vmin END AS intensity"""
_HAS_COORDINATES = "lat IS NOT NULL AND lon IS NOT NULL"
_WITH_VALID_POINTS = f"{WITH_MEANS}, valued AS (SELECT * FROM points WHERE {HAS_VALID_COORDINATES} AND months > 0)"


def field_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one map layer per measure, with a title and sequentially numbered points."""
    return heatmaps.build_field_layers(common.points(spark, data_dir))


FIELD_LAYERS_SQL = f"""{WITH_MEANS}
SELECT field, lat, lon,
       row_number() OVER (PARTITION BY field ORDER BY lat NULLS FIRST, lon NULLS FIRST) AS seq,
       field || ' Heatmap' AS title, value
FROM points"""


def field_layers_from_stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the map job: write the monthly series, then build the layers from that output alone."""
    output_path = make_unique_path(spark, "layers")
    analysis.store_series(common.observations(spark, data_dir), output_path)
    return analysis.store_layers_from_series(
        spark, f"{output_path}/series/json", output_path
    )


FIELD_LAYERS_FROM_STORED_SERIES_SQL = FIELD_LAYERS_SQL


def heatmap_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's points with non-null coordinates, using longitude as x and latitude as y."""
    return heatmaps.heatmap_points(common.points(spark, data_dir)).select(
        "field", "x", "y", "value"
    )


HEATMAP_POINTS_SQL = f"""{WITH_MEANS}
SELECT field, lon AS x, lat AS y, value FROM points WHERE {_HAS_COORDINATES}"""


def heatmap_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max normalise the point values of each measure for a linear colour scale."""
    return heatmaps.with_heatmap_scale(heatmap_points(spark, data_dir))


HEATMAP_SCALE_SQL = (
    f"{WITH_MEANS} SELECT field, {_SCALE_EXPRS} FROM points WHERE {_HAS_COORDINATES}"
)


def heatmap_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a PNG world map for each measure, with markers drawn over land outlines."""
    layers_df = heatmap_scale(spark, data_dir)
    shapes_df = load_table(spark, data_dir, "land_shapes")
    return products.render_maps(layers_df, make_unique_path(spark, "maps"), shapes_df)


def monthly_heatmap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one layer per measure and month, with a colour scale shared across months."""
    observations_df = common.observations(spark, data_dir)
    frames_df = products.store_monthly_frames(
        observations_df, make_unique_path(spark, "frames")
    )
    return frames_df.select("field", "month", *_SCALE_COLUMNS)


MONTHLY_HEATMAP_FRAMES_SQL = f"""{WITH_MEANS}
SELECT field, month, {_SCALE_EXPRS} FROM field_means WHERE {_HAS_COORDINATES}"""


def heatmap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each measure onto a sparse global grid of 10-degree cells."""
    return heatmaps.heatmap_grid(common.points(spark, data_dir))


HEATMAP_GRID_SQL = f"""{WITH_MEANS}
SELECT field, {grid_cell_sql("10")}, count(value) AS points, avg(value) AS value
FROM points WHERE {HAS_VALID_COORDINATES} GROUP BY ALL"""


def heatmap_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each measure onto grids at five zoom levels."""
    return heatmaps.heatmap_pyramid(common.points(spark, data_dir))


HEATMAP_PYRAMID_SQL = f"""{_WITH_VALID_POINTS}
SELECT field, cell_degrees, {grid_cell_sql("cell_degrees")}, count(*) AS points, avg(value) AS value,
       min(value) AS min_value, max(value) AS max_value
FROM valued, (SELECT unnest(CAST([0.25, 1, 5, 10, 30] AS DOUBLE[])) AS cell_degrees) GROUP BY ALL"""


def interpolated_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate a one-degree grid around the map points using inverse distance weighting."""
    return heatmaps.interpolate_heatmap(common.points(spark, data_dir))


INTERPOLATED_HEATMAP_SQL = f"""{_WITH_VALID_POINTS},
centre AS (
    SELECT CAST(r AS INT) AS cell_row, CAST(c AS INT) AS cell_col,
           CAST(r - 89.5 AS DOUBLE) AS lat, CAST(c - 179.5 AS DOUBLE) AS lon
    FROM range(180) a(r), range(360) b(c)),
reached AS (
    SELECT field, cell_row, cell_col, value, {distance_km_sql("valued", "centre")} AS km
    FROM valued JOIN centre ON centre.lat BETWEEN valued.lat - 3 AND valued.lat + 3)
SELECT field, cell_row, cell_col, count(*) AS points,
       sum(value / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS value
FROM reached WHERE km <= 250 GROUP BY ALL"""


def heatmap_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each month's one-degree temperature grid, up to five cells from an observed cell."""
    return heatmaps.fill_grid_gaps(
        common.monthly(spark, data_dir).withColumnRenamed("dry_bulb", "value")
    )


_GAP_FILL_CTES = "".join(
    f""",
grid_{step} AS MATERIALIZED (
    SELECT * FROM grid_{step - 1}
    UNION ALL
    SELECT month, cell_row, cell_col, {step}, avg(value)
    FROM (SELECT month, cell_row + up AS cell_row, (cell_col + east) % 360 AS cell_col, value
          FROM grid_{step - 1}, (VALUES (1, 0), (-1, 0), (0, 1), (0, 359)) moves(up, east))
    ANTI JOIN grid_{step - 1} USING (month, cell_row, cell_col)
    WHERE cell_row BETWEEN 0 AND 179 GROUP BY month, cell_row, cell_col)"""
    for step in range(1, 6)
)
HEATMAP_GAP_FILL_SQL = f"""{WITH_MEANS},
grid_0 AS MATERIALIZED (
    SELECT month, {grid_cell_sql("1")}, 0 AS fill_round, avg(dry_bulb) AS value
    FROM monthly WHERE {HAS_VALID_COORDINATES} AND dry_bulb IS NOT NULL GROUP BY ALL){_GAP_FILL_CTES}
SELECT * FROM grid_5"""


def kriged_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each measure and its standard error on a global two-degree grid using kriging."""
    observations_df = common.observations(spark, data_dir)
    return products.store_kriged_maps(
        observations_df, make_unique_path(spark, "kriging")
    )


def land_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each measure over the map points in each land polygon, and separately over points at sea."""
    return land.land_means(
        common.points(spark, data_dir), load_table(spark, data_dir, "land_shapes")
    )


LAND_MEANS_SQL = f"""{_WITH_VALID_POINTS},
outline AS (
    SELECT shape_id, [v FOR v IN ring IF v.lon IS NOT NULL AND v.lat IS NOT NULL] AS ring
    FROM land_shapes),
edge AS (SELECT shape_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM outline),
inside AS (
    SELECT shape_id, lat, lon FROM (SELECT DISTINCT lat, lon FROM valued)
    JOIN edge ON lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    GROUP BY ALL
    HAVING count(*) FILTER ((a.lat > lat) <> (b.lat > lat)
               AND lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)) % 2 = 1
        OR bool_or((b.lon - a.lon) * (lat - a.lat) = (b.lat - a.lat) * (lon - a.lon)
               AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon))),
member AS (
    SELECT shape_id, field, value FROM valued LEFT JOIN inside USING (lat, lon)
    UNION ALL
    SELECT shape_id, unnest(['DryBulbTemperature', 'WetBulbTemperature', 'WindSpeed']), NULL
    FROM (SELECT shape_id FROM land_shapes UNION ALL SELECT NULL))
SELECT shape_id, field, count(value) AS points, avg(value) AS value FROM member GROUP BY ALL"""


def area_weighted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global and hemispheric monthly means, area-weighted so dense station networks do not dominate."""
    return heatmaps.area_weighted_series(common.field_means(spark, data_dir))


AREA_WEIGHTED_SERIES_SQL = f"""{WITH_MEANS},
cell AS (
    SELECT month, field, {grid_cell_sql("10")}, avg(value) AS value
    FROM field_means WHERE {HAS_VALID_COORDINATES} AND numbers > 0 GROUP BY ALL),
weighted AS (
    SELECT *, cos(radians(cell_row * 10 - 85)) AS weight,
           unnest(['global', if(cell_row <= 8, 'south', 'north')]) AS region
    FROM cell)
SELECT region, month, field, CAST(count(*) AS INT) AS cells,
       sum(value * weight) / sum(weight) AS value
FROM weighted GROUP BY ALL"""


def monthly_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten locations by value for each month and measure."""
    return heatmaps.top_locations(common.field_means(spark, data_dir))


MONTHLY_TOP_LOCATIONS_SQL = f"""{WITH_MEANS}
SELECT month, field, extreme,
       CAST(row_number() OVER (PARTITION BY month, field, extreme
                               ORDER BY direction * round(value, 6), lat, lon) AS INT) AS seq,
       lat, lon, numbers, value
FROM field_means, (VALUES ('highest', -1), ('lowest', 1)) extremes(extreme, direction)
WHERE {HAS_VALID_COORDINATES} AND value IS NOT NULL QUALIFY seq <= 10"""


def trend_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal Sen's slope per year and Mann-Kendall z-score for each location and measure."""
    return products.store_trend_maps(
        common.observations(spark, data_dir), make_unique_path(spark, "trends")
    )


TREND_MAPS_SQL = f"""{WITH_MEANS},
mean AS (
    SELECT field, lat, lon, CAST(month[:4] AS INT) AS year, month[6:] AS season, value
    FROM field_means WHERE {HAS_VALID_COORDINATES} AND value IS NOT NULL),
slopes AS (
    SELECT field, lat, lon, (b.value - a.value) / (b.year - a.year) AS slope
    FROM mean a JOIN mean b USING (field, lat, lon, season) WHERE a.year < b.year),
spread AS (
    SELECT field, lat, lon, sqrt(sum(n * (n - 1) * (2 * n + 5) / 18)) AS deviation
    FROM (SELECT field, lat, lon, season, count(*) AS n FROM mean GROUP BY ALL) GROUP BY ALL)
SELECT field, lat, lon, count(*) AS pairs, median(slope) AS trend_per_year,
       count(*) FILTER (slope > 1e-9) AS rising, count(*) FILTER (slope < -1e-9) AS falling,
       (rising - falling) / any_value(deviation) AS z_score
FROM slopes JOIN spread USING (field, lat, lon) GROUP BY field, lat, lon"""


def publish_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish image tiles for each measure at seven zoom levels, then read back per-tile pixel statistics."""
    output_path = make_unique_path(spark, "tiles")
    tiles.publish_tiles(common.observations(spark, data_dir), output_path)
    return tiles.read_tiles(spark, output_path)


PUBLISH_MAP_TILES_SQL = f"""{WITH_MEANS},
levelled AS (
    SELECT *, min(value) OVER layer AS lowest, nullif(max(value) OVER layer - lowest, 0) AS span,
           CAST(least(coalesce(floor(256 * (value - lowest) / span + 1e-6), 0), 255) AS INT) AS level
    FROM points WHERE {HAS_VALID_COORDINATES} AND value IS NOT NULL WINDOW layer AS (PARTITION BY field)),
centre AS (
    SELECT field, level, zoom, 256 << zoom AS h,
           CAST(least(floor(h * (lon + 180) / 180), 2 * h - 1) AS INT) AS px,
           CAST(least(floor(h * (90 - lat) / 180), h - 1) AS INT) AS py
    FROM levelled, range(7) zooms(zoom)),
pixel AS (
    SELECT field, zoom, (px + dx + 2 * h) % (2 * h) AS x, py + dy AS y, max(level) AS level
    FROM centre, range(-8, 9) across(dx), range(-8, 9) down(dy)
    WHERE dx * dx + dy * dy <= 72.25 AND py + dy BETWEEN 0 AND h - 1 GROUP BY ALL)
SELECT field, CAST(zoom AS INT) AS zoom, CAST(x // 256 AS INT) AS tile_x, CAST(y // 256 AS INT) AS tile_y,
       CAST(count(*) AS INT) AS painted,
       CAST(sum((level + 1) * (256 * (y % 256) + x % 256 + 1)) AS BIGINT) AS pixel_sum
FROM pixel GROUP BY ALL"""
