"""Decoders for measures that stations report as codes rather than numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    floor,
    get,
    lit,
    regexp_extract_all,
    trim,
    when,
)

COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

# Matches one complete token of a report like '-RA:02 BR:1 |RA |': intensity, letters, numeric code.
_WEATHER_CODE_PATTERN = r"(?<![^| ])[+-]?([A-Z]{2,}+)(?::[0-9]++)?(?![^| ])"

# Matches a broken, overcast or obscured layer in a report like 'SCT:04 25 OVC:08 70' and captures its height.
_CEILING_LAYER_PATTERN = r"(?<![^ ])(?:BKN|OVC|VV):[0-9]{2} ++([0-9]{1,3})(?![^ ])"


def weather_codes(cell: Column) -> Column:
    """Extract the distinct letter codes from a present-weather report, without their intensities."""
    return array_distinct(regexp_extract_all(cell, lit(_WEATHER_CODE_PATTERN), 1))


def ceiling_feet(cell: Column) -> Column:
    """Return the height of the lowest ceiling layer in a sky report, or null if there is none."""
    heights = regexp_extract_all(cell, lit(_CEILING_LAYER_PATTERN), 1).cast(
        "array<int>"
    )
    return array_min(heights) * 100


def is_trace(cell: Column) -> Column:
    """Return whether a precipitation cell reports a trace amount, too small to measure."""
    return trim(cell).eqNullSafe("T")


def wind_sector(speed: Column, direction: Column) -> Column:
    """Classify wind as 'calm', the compass point it comes from, or 'unknown' without a valid direction."""
    sector_index = floor((direction + 22.5) / 45).cast("int") % len(COMPASS_POINTS)
    return (
        when(speed == 0, "calm")
        .when(direction.between(0, 360), get(lit(list(COMPASS_POINTS)), sector_index))
        .otherwise("unknown")
    )
