"""Test that tiles are valid PNGs in the z/x/y layout and that republishing replaces the previous tiles."""

import json
import struct
import zlib
from pathlib import Path

from obsgrid.plans import tiles
from tests.builders import row
from tests.compare import assert_rows


def test_markers_span_tiles_and_date_line_and_rerun_removes_stale_tiles(
    spark, raw, tmp_path
):
    rows = [
        row(lat=0, lon=180, dry_bulb=1),
        row(lat=90, lon=-90, dry_bulb=3),
        row(lat=91, dry_bulb=99),
    ]
    output_dir = tiles.publish_tiles(raw(rows), str(tmp_path), "DryBulb", range(1, 2))
    tiles_df = tiles.read_tiles(spark, str(tmp_path)).select(
        "tile_x", "tile_y", "painted"
    )
    # A circular marker covers 225 pixels: four quadrants of 48, four half-axes of 8 and the centre.
    assert_rows(
        tiles_df, [(3, 1, 65), (3, 0, 56), (0, 1, 56), (0, 0, 48 + 56), (1, 0, 65)]
    )

    layer_dir = Path(output_dir.removeprefix("file:"), "DryBulbTemperature")
    legend = json.loads((layer_dir / "legend.json").read_text())
    colours = legend.pop("colours")
    assert legend == {"title": "DryBulbTemperature Heatmap", "lowest": 1, "highest": 3}
    assert len(set(colours)) == 256 and (colours[0], colours[-1]) == (
        "#440154",
        "#fde725",
    )
    image = (layer_dir / "1/1/0.png").read_bytes()
    assert image[:16] == b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR" and image.endswith(
        b"IEND\xaeB`\x82"
    )
    assert struct.unpack(">IIBB", image[16:26]) == (256, 256, 8, 6)
    top_row = zlib.decompress(image[image.index(b"IDAT") + 4 :])[1 : 1 + 4 * 256]
    assert top_row == bytes.fromhex("fde725ff") * 9 + bytes(4 * 247)

    tiles.publish_tiles(raw([row(wind_speed=5)]), str(tmp_path), zooms=range(1))
    assert_rows(
        tiles.read_tiles(spark, str(tmp_path)).drop("pixel_sum"),
        [("WindSpeed", 0, 0, 0, 225)],
    )
