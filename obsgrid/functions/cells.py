"""Numeric parsing of raw text cells."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    isnan,
    lit,
    regexp_extract,
    trim,
    when,
)

# Plain decimal notation. A bare cast would also accept '12d', '0x1p3', 'NaN' and 'inf'.
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Sentinel codes that stations report instead of a number: trace, missing, no data, variable.
CODES = ("T", "M", "*", "VRB")


def coerce_numeric(cell: Column) -> Column:
    """Parse a cell as a finite number, ignoring surrounding spaces. Return null for any other text."""
    value = cell.try_cast("double")
    is_number = cell.rlike(rf"^ *+{_NUMBER_PATTERN} *+\z") & (F.abs(value) < math.inf)
    # Adding zero normalizes -0 to 0.
    return when(is_number, value + 0.0)


def parse_flagged_number(cell: Column) -> Column:
    """Parse a number flagged as suspect ('45s') or variable ('2.50V'). Return null for other cells."""
    number_text = regexp_extract(cell, rf"^ *+({_NUMBER_PATTERN})[sV] *+\z", 1)
    return when(cell.contains("s") | cell.contains("V"), coerce_numeric(number_text))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that it does not propagate into means."""
    return when(~isnan(value), value)


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse it instead of recomputing it.

    Spark pushes a filter below a projection by inlining its expressions, but not below a generator.
    """
    return explode(array(value))


def is_blank(cell: Column) -> Column:
    """Return whether a cell is null, empty or only spaces."""
    return coalesce(trim(cell) == "", lit(True))
