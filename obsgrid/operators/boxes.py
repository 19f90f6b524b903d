"""Axis-aligned bounding boxes, used to accept or prune whole groups of points in a spatial search.

All distances are Euclidean (chord) distances through the Earth.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt, struct

AXES = ("x_km", "y_km", "z_km")

# Well above the floating-point error of a position, and well below any meaningful distance.
TOLERANCE_KM = 1e-9


def bounding_box() -> Column:
    """Return an aggregate of the `low` and `high` bounds of the rows' positions on each axis."""
    return struct(
        *(struct(F.min(a).alias("low"), F.max(a).alias("high")).alias(a) for a in AXES)
    )


def longest_side(box: Column) -> Column:
    """Return the length of the box's longest side."""
    return greatest(*(box[axis]["high"] - box[axis]["low"] for axis in AXES))


def km_to_box(box: Column) -> Column:
    """Return the distance from the row's position to the nearest point of the box."""
    return _vector_norm(greatest(*_axis_offsets(box, axis), lit(0.0)) for axis in AXES)


def km_to_far_corner(box: Column) -> Column:
    """Return the distance from the row's position to the farthest corner of the box."""
    return _vector_norm(least(*_axis_offsets(box, axis)) for axis in AXES)


def km_between_boxes(left: Column, right: Column) -> Column:
    """Return the minimum distance between two boxes."""
    return _vector_norm(
        greatest(
            left[axis]["low"] - right[axis]["high"],
            right[axis]["low"] - left[axis]["high"],
            lit(0.0),
        )
        for axis in AXES
    )


def _axis_offsets(box: Column, axis: str) -> tuple[Column, Column]:
    """Return the row's signed distances below `low` and above `high`; positive means outside the box."""
    return box[axis]["low"] - col(axis), col(axis) - box[axis]["high"]


def _vector_norm(vector: Iterable[Column]) -> Column:
    x, y, z = vector
    return sqrt(x * x + y * y + z * z)
