"""Report timestamp helpers. All use local wall-clock time and are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, substring, when

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def parse_timestamp(cell: Column) -> Column:
    """Parse a cell such as '2002-01-31T23:59:00'. Return null unless it is a valid date and time."""
    return when(cell.rlike(_TIMESTAMP_PATTERN), cell).try_cast("timestamp_ntz")


def to_day(ts: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return ts.cast("date")


def month_key(ts: Column) -> Column:
    """Format a timestamp or date as 'YYYY-MM', which sorts chronologically."""
    return substring(to_day(ts).cast("string"), 1, 7)


def month_start(month: Column) -> Column:
    """Return the first day of a 'YYYY-MM' month."""
    return month.cast("date")


def month_index(month: Column) -> Column:
    """Convert a 'YYYY-MM' month to an integer index, so that consecutive months differ by one."""
    return (
        substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int") - 1
    )


def seconds_between(start_ts: Column, end_ts: Column) -> Column:
    """Return the wall-clock seconds between two timestamps, treating every day as 86,400 seconds."""
    return (end_ts - start_ts).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(expr(_EPOCH), ts)


def add_seconds(ts: Column, seconds: Column) -> Column:
    """Add wall-clock seconds to a timestamp."""
    return ts + seconds.cast("interval second")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_seconds(
        expr(_EPOCH), floor(epoch_seconds(ts) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
