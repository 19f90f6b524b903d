"""Geospatial helpers for coordinates, distances and grid cells."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, ceil, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(lat: Column, lon: Column) -> Column:
    """Return whether latitude and longitude are in range, or null if one is missing."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def distance_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance between two points with the haversine formula."""
    lat_term = sin(radians(other_lat - lat) / 2)
    lon_term = sin(radians(other_lon - lon) / 2)
    haversine = lat_term**2 + cos(radians(lat)) * cos(radians(other_lat)) * lon_term**2
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the chord length between the same two points."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / EARTH_RADIUS_KM / 2)


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance. Inverse of `arc_to_chord_km`."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0)))


def to_cartesian_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred x, y, z, which avoids special cases at the poles and date line."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return (
        xy_radius * cos(radians(lon)),
        xy_radius * sin(radians(lon)),
        EARTH_RADIUS_KM * sin(radians(lat)),
    )


def grid_cell(lat: Column, lon: Column, cell_degrees: Column) -> dict[str, Column]:
    """Return `cell_row` and `cell_col` for valid coordinates, indexed from the south-west corner.

    Latitude 90 and longitude 180 fall in the last cell.
    """

    def to_cell_index(offset: Column, extent: int) -> Column:
        return least(
            floor(offset / cell_degrees), ceil(extent / cell_degrees) - 1
        ).cast("int")

    return {
        "cell_row": to_cell_index(lat + 90, 180),
        "cell_col": to_cell_index(lon + 180, 360),
    }
