"""Validation of scanned lines before analysis: pass readings downstream and quarantine invalid records."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from obsgrid.functions.times import parse_timestamp
from obsgrid.schema import RAW_COLUMNS
from obsgrid.sources.archives import UNREADABLE_ARCHIVE
from obsgrid.sources.station_files import (
    MALFORMED_LINE,
    READING,
    REJECTED_FILE_KINDS,
    is_overlong,
)
from obsgrid.sources.tables import staged, write_table

BAD_DATE = "bad_date"
OVERLONG_LINE = "overlong_line"


def rejection_reason() -> Column:
    """Return the reason a scanned line, or the file or archive it represents, is rejected; otherwise null."""
    kind = col("kind")
    is_rejected = kind.isin(UNREADABLE_ARCHIVE, *REJECTED_FILE_KINDS, MALFORMED_LINE)
    return when((kind == MALFORMED_LINE) & is_overlong(), OVERLONG_LINE).when(
        is_rejected, kind
    )


@contextmanager
def ingest_lines(lines_df: DataFrame, quarantine_path: str) -> Iterator[DataFrame]:
    """Parse scanned lines once, write invalid records to `quarantine_path`, and yield the readings.

    Readings with an invalid date are quarantined but also yielded, since raw histories retain them.
    The yielded DataFrame is only valid inside the `with` block.
    """
    is_reading = col("kind") == READING
    has_bad_date = is_reading & parse_timestamp(col("obs_date")).isNull()
    classified_df = lines_df.withColumn(
        "reason", coalesce(rejection_reason(), when(has_bad_date, BAD_DATE))
    )
    has_reason = col("reason").isNotNull()
    with staged(
        classified_df.withColumn("line", when(has_reason, col("line")))
    ) as staged_df:
        raw_cols = set(RAW_COLUMNS).intersection(staged_df.columns)
        write_table(
            staged_df.filter(has_reason).drop("kind", "entries", *raw_cols),
            quarantine_path,
        )
        yield staged_df.filter(is_reading)
