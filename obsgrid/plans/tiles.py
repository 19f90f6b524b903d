"""Render maps as zoomable image tiles, for station networks that are too dense for a single image.

At zoom z the world is 2**z tiles high and twice as wide, in an equirectangular projection. Each point is
drawn as a circular marker in one of 256 colour levels. Where markers overlap, the highest level is shown.
"""

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    hypot,
    least,
    lit,
    sequence,
    split,
    struct,
    substring_index,
    to_json,
)

from obsgrid.functions.fields import layer_title, select_measures
from obsgrid.operators.heatmaps import with_heatmap_scale
from obsgrid.operators.means import mean_of_monthly_means, monthly_means
from obsgrid.operators.readings import parse_dated_readings, filter_valid_coordinates
from obsgrid.schema import DEFAULT_REQUEST
from obsgrid.session import get_default_task_count
from obsgrid.sources.images import build_colour_scale, read_rgba, write_rgba
from obsgrid.sources.listing import list_files
from obsgrid.sources.storage import open_in_task, write_bytes, write_files
from obsgrid.sources.versions import VersionedTable

ZOOMS = range(7)
SIDE, LEVELS, RADIUS = 256, 256, 8.5

_MARKER_RADIUS_PX = int(RADIUS)
_MARKER_OFFSETS = np.arange(-_MARKER_RADIUS_PX, _MARKER_RADIUS_PX + 1)
_DISC_ROWS, _DISC_COLUMNS = np.nonzero(
    np.hypot(_MARKER_OFFSETS[:, None], _MARKER_OFFSETS) <= RADIUS
)
# Packed RGBA values indexed by level + 1; index 0 is transparent.
_RGBA_PALETTE = np.frombuffer(
    bytes(4) + b"".join(bytes([*rgb, 255]) for rgb in build_colour_scale(LEVELS)),
    np.uint32,
)


def publish_tiles(
    rows: DataFrame, output: str, request: str = DEFAULT_REQUEST, zooms: range = ZOOMS
) -> str:
    """Render each requested measure's mean of monthly means from raw rows, and return the new tile folder.

    The folder holds `<field>/<zoom>/<tile_x>/<tile_y>.png` for each non-empty tile, and each field's title,
    value range and colours in `<field>/legend.json`. It is a version of `<output>/tiles`, whose `current.json`
    points to it only once it is complete, so a viewer never sees a stale or partially written tile.
    """
    measures = select_measures(request)
    table = VersionedTable(rows.sparkSession, f"{output}/tiles")
    monthly = monthly_means(
        filter_valid_coordinates(parse_dated_readings(rows, measures)), measures
    )
    points = with_heatmap_scale(
        mean_of_monthly_means(monthly, measures).dropna(subset="value")
    )
    # The epsilon stops floating-point error from pushing a value on a level boundary into the level below.
    level = least(floor(LEVELS * col("intensity") + 1e-6), lit(LEVELS - 1))
    target = format_string(
        "%s/%d/%d/%d.png", "field", "zoom", "tile_x", "tile_y"
    ).alias("target")
    markers = tile_markers(points.withColumn("level", level), zooms)
    write_files(
        markers.select(target, "row", "column", "level"),
        folder := table.new_write(),
        [],
        _render_tile,
    )

    colours = lit([f"#{bytes(rgb).hex()}" for rgb in build_colour_scale(LEVELS)]).alias(
        "colours"
    )
    legend = to_json(
        struct(layer_title(col("field")).alias("title"), "lowest", "highest", colours)
    )
    value_ranges = (
        points.select("field", "vmin", "vmax")
        .distinct()
        .toDF("field", "lowest", "highest")
    )
    legends = value_ranges.select(
        format_string("%s/legend.json", "field"), legend.cast("binary")
    )
    write_files(legends.toDF("target", "legend"), folder, [], write_bytes)
    table.commit(table.written(folder), table.folders())
    return folder


def tile_markers(points: DataFrame, zooms: range) -> DataFrame:
    """Return the `row` and `column` of each marker's centre in every tile it overlaps, with its maximum `level`.

    Centres on the same pixel are aggregated before the shuffle, so the row count per tile is bounded by the
    tile size regardless of point density. Markers wrap around the date line, but not across the poles.
    """

    def to_pixel(degrees: Column, span_degrees: int) -> Column:
        height = col("height")
        return least(floor(height * degrees / 180), height * (span_degrees // 180) - 1)

    def explode_overlapping_tiles(centre_col: str) -> Column:
        return explode(
            sequence(
                *(
                    floor((col(centre_col) + offset) / SIDE)
                    for offset in (-_MARKER_RADIUS_PX, _MARKER_RADIUS_PX)
                )
            )
        )

    zoomed = points.withColumn("zoom", explode(lit(list(zooms))))
    zoomed = zoomed.withColumn("height", expr(f"shiftleft({SIDE}L, zoom)"))
    centres = zoomed.withColumns(
        {"px": to_pixel(col("lon") + 180, 360), "py": to_pixel(90 - col("lat"), 180)}
    )
    candidate_tiles = centres.withColumn(
        "x", explode_overlapping_tiles("px")
    ).withColumn("tile_y", explode_overlapping_tiles("py"))
    grouped = candidate_tiles.filter(
        f"tile_y >= 0 and tile_y * {SIDE} < height"
    ).groupBy(
        "field",
        "zoom",
        expr(f"pmod(x, 2 * height div {SIDE}) as tile_x"),
        "tile_y",
        (col("py") - col("tile_y") * SIDE).alias("row"),
        (col("px") - col("x") * SIDE).alias("column"),
    )
    distances_to_tile = (
        greatest(-col(name), col(name) - (SIDE - 1), lit(0))
        for name in ("row", "column")
    )
    return grouped.agg(F.max("level").alias("level")).filter(
        hypot(*distances_to_tile) <= RADIUS
    )


def read_tiles(spark: SparkSession, output: str) -> DataFrame:
    """Read each current tile image, and return its `painted` pixel count and a checksum.

    The checksum `pixel_sum` is the sum over painted pixels of (level + 1) times the 1-based row-major index.
    """

    def append_tile_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            painted_counts, checksums = zip(
                *map(_compute_tile_stats, batch["path"].to_pylist())
            )
            yield batch.append_column(
                "painted", pa.array(painted_counts)
            ).append_column("pixel_sum", pa.array(checksums))

    files = (
        list_files(spark, f"{output}/tiles", ".png")
        .select("path")
        .repartition(get_default_task_count(spark), "path")
    )
    path_parts = split(substring_index("path", "/", -4), "[/.]")
    tile_coords = (
        path_parts[i].cast("int").alias(name)
        for i, name in enumerate(["zoom", "tile_x", "tile_y"], 1)
    )
    tile_stats = files.mapInArrow(
        append_tile_stats, "path string, painted long, pixel_sum long"
    )
    return tile_stats.select(
        path_parts[0].alias("field"),
        *tile_coords,
        col("painted").cast("int"),
        "pixel_sum",
    )


def _render_tile(file: BinaryIO, markers: Iterator[tuple]) -> None:
    rows, columns, levels = np.array(list(markers), np.int16).T[:, :, None]
    # Pad the canvas to fit markers that only partly overlap the tile.
    canvas = np.zeros((SIDE + 4 * _MARKER_RADIUS_PX,) * 2, np.int16)
    margin = 2 * _MARKER_RADIUS_PX
    np.maximum.at(
        canvas,
        (
            rows + _MARKER_RADIUS_PX + _DISC_ROWS,
            columns + _MARKER_RADIUS_PX + _DISC_COLUMNS,
        ),
        levels + 1,
    )
    write_rgba(file, _RGBA_PALETTE.take(canvas[margin:-margin, margin:-margin]))


def _compute_tile_stats(path: str) -> tuple[int, int]:
    with open_in_task(path) as file:
        pixels = read_rgba(file).ravel()
    painted_indices = np.flatnonzero(pixels)
    palette_order = np.argsort(_RGBA_PALETTE)
    palette_indices = palette_order[
        np.searchsorted(_RGBA_PALETTE, pixels[painted_indices], sorter=palette_order)
    ]
    return len(painted_indices), int(palette_indices @ (painted_indices + 1))
