"""Encode pixels as PNG images: full maps with a fixed size and palette, and RGBA tiles."""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from obsgrid.sources.storage import write_files

WIDTH, HEIGHT = 1_440, 720

# Palette indices: the shades of the colour scale from low to high, followed by two fixed colours.
NUM_SHADES = 254
OUTLINE, BACKGROUND = 254, 255

# Evenly spaced stops of the viridis colour scale, from dark violet to yellow.
_COLOUR_STOPS = (
    (68, 1, 84),
    (59, 82, 139),
    (33, 145, 140),
    (94, 201, 98),
    (253, 231, 37),
)
_BLACK, _WHITE = (0, 0, 0), (255, 255, 255)
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def write_images(pixels: DataFrame, titles: DataFrame, folder: str) -> None:
    """Write one image per `target` in `titles`, with its `title` as metadata.

    `pixels` has the columns `target`, `px`, `py` and `shade`. For duplicate pixels the lowest palette
    index wins, so markers are drawn over outlines.
    """
    offset = col("py") % HEIGHT * WIDTH + col("px") % WIDTH
    indexed_pixels = pixels.select("target", offset.alias("offset"), "shade")
    rows = indexed_pixels.unionByName(
        titles.select("target", "title"), allowMissingColumns=True
    )
    write_files(rows, folder, [], _write_png)


def build_colour_scale(num_shades: int) -> np.ndarray:
    """Return `num_shades` distinct colours from low to high, as RGB rows."""
    positions = np.linspace(0, len(_COLOUR_STOPS) - 1, num_shades)
    channels = [
        np.interp(positions, range(len(channel)), channel)
        for channel in zip(*_COLOUR_STOPS)
    ]
    colours = np.column_stack(channels).round().astype(np.uint8)
    # Rounding makes adjacent colours equal where the gradient is flattest, so increment the blue channel there.
    colours[1:, 2] += (colours[1:] == colours[:-1]).all(axis=1)
    return colours


def write_rgba(file: BinaryIO, pixels: np.ndarray) -> None:
    """Write a 2D array of 32-bit RGBA pixels as a PNG."""
    height, width = pixels.shape
    scanlines = np.pad(pixels.view(np.uint8), ((0, 0), (1, 0)))
    header = struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    _write_chunks(
        file, {b"IHDR": header, b"IDAT": zlib.compress(scanlines), b"IEND": b""}
    )


def read_rgba(file: BinaryIO) -> np.ndarray:
    """Read the pixels of a PNG written by `write_rgba`."""
    chunks = {}
    file.read(len(_PNG_SIGNATURE))
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack(">I4s", file.read(8))
        chunks[chunk_type] = file.read(length + 4)[:length]
    _, height = struct.unpack_from(">II", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    return scanlines[:, 1:].copy().view(np.uint32)


def _write_png(file: BinaryIO, rows: Iterator[tuple]) -> None:
    canvas = bytearray([BACKGROUND]) * (WIDTH * HEIGHT)
    image_title = ""
    for offset, shade, title in rows:
        if title is None:
            canvas[offset] = min(canvas[offset], shade)
        else:
            image_title = title
    scanlines = b"".join(
        b"\0" + canvas[start : start + WIDTH] for start in range(0, len(canvas), WIDTH)
    )
    chunks = {
        # Indexed colour: each pixel is an 8-bit palette index.
        b"IHDR": struct.pack(">IIBBBBB", WIDTH, HEIGHT, 8, 3, 0, 0, 0),
        b"PLTE": build_colour_scale(NUM_SHADES).tobytes() + bytes(_BLACK + _WHITE),
        b"tEXt": b"Title\0" + image_title.encode("latin-1", "replace"),
        b"IDAT": zlib.compress(scanlines),
        b"IEND": b"",
    }
    _write_chunks(file, chunks)


def _write_chunks(file: BinaryIO, chunks: dict[bytes, bytes]) -> None:
    file.write(_PNG_SIGNATURE)
    for chunk_type, data in chunks.items():
        file.write(
            struct.pack(
                f">I4s{len(data)}sI",
                len(data),
                chunk_type,
                data,
                zlib.crc32(chunk_type + data),
            )
        )
