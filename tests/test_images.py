"""Decode rendered map images and compare them pixel by pixel with a reference raster."""

import struct
import zlib

import numpy as np
import pytest

from obsgrid.plans.products import render_maps
from obsgrid.queries.maps import HEATMAP_SCALE_SQL, heatmap_images
from obsgrid.sources.images import BACKGROUND, HEIGHT, OUTLINE, NUM_SHADES, WIDTH
from tests.builders import table
from tests.compare import assert_matches_sql

# Two overlapping markers on the outline, and one that wraps around the corner of the map.
POINTS = [(0.0, 0.0, 0.0), (2.0, 0.0, 1.0), (180.0, 90.0, 0.25)]


def decode(path) -> tuple[np.ndarray, dict[bytes, bytes]]:
    content, offset, chunks = path.read_bytes(), 8, {}
    assert content[:offset] == b"\x89PNG\r\n\x1a\n"
    while offset < len(content):
        (size,) = struct.unpack_from(">I", content, offset)
        chunk_type, body, checksum = struct.unpack_from(
            f">4s{size}sI", content, offset + 4
        )
        assert checksum == zlib.crc32(chunk_type + body)
        chunks[chunk_type], offset = body, offset + size + 12
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
    return scanlines.reshape(HEIGHT, WIDTH + 1)[:, 1:], chunks


@pytest.mark.parametrize("zoom", [1, 2])
def test_markers_are_drawn_over_the_outline(spark, tmp_path, zoom):
    rows = [
        ("Wind", x, y, intensity, intensity)
        for x, y, intensity in [*POINTS, (9.0, 9.0, None)]
    ]
    layers_df = spark.createDataFrame(rows, ["field", "x", "y", "value", "intensity"])
    equator = (1, "line", [{"lon": -90, "lat": 0}, {"lon": 90, "lat": 0}])
    render_maps(
        layers_df,
        str(tmp_path),
        spark.createDataFrame(table("land_shapes", [equator])),
        zoom,
    )

    height, width = HEIGHT * zoom, WIDTH * zoom
    expected = np.full((height, width), BACKGROUND)
    min_dist_sq = np.full((height, width), 37)
    expected[height // 2, width // 4 : 3 * width // 4 + 1] = OUTLINE
    py, px = np.indices((height, width))
    for x, y, intensity in POINTS:
        dx = abs(px - min(round((x + 180) * width / 360), width - 1))
        dist_sq = (
            np.minimum(dx, width - dx) ** 2 + (py - round((90 - y) * height / 180)) ** 2
        )
        expected[dist_sq < min_dist_sq] = round(intensity * (NUM_SHADES - 1))
        min_dist_sq = np.minimum(min_dist_sq, dist_sq)

    paths = [
        [tmp_path / f"images/Wind_heatmap_{r}_{c}.png" for c in range(zoom)]
        for r in range(zoom)
    ]
    np.testing.assert_array_equal(
        np.block([[decode(p)[0] for p in row] for row in paths]), expected
    )
    assert decode(paths[0][0])[1][b"tEXt"] == b"Title\0Wind Heatmap (0.0 to 1.0)"


def test_renders_one_image_per_measure(spark, data_dir):
    images_df = (
        heatmap_images(spark, data_dir)
        .filter("marker_pixels > 0")
        .select("field", "vmin", "vmax")
    )
    assert_matches_sql(
        images_df,
        f"SELECT DISTINCT field, vmin, vmax FROM ({HEATMAP_SCALE_SQL})",
        data_dir,
    )
