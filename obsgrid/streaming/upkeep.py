"""Batch job that compacts the streaming jobs' output tables. Schedule it alongside those jobs."""

from pyspark.sql import SparkSession

from obsgrid.plans.publishing import resolve_current_reports
from obsgrid.sources.batches import compact_batches, keep_latest_by
from obsgrid.streaming import cycle, summaries

# Maps each batch-appended table to its merge function and the partition columns within a batch.
_COMPACTABLE_TABLES = {
    "monthly": (summaries.current_months, ()),
    "station_monthly": (summaries.current_station_months, ()),
    "latest": (summaries.current_conditions, ()),
    "windows": (summaries.current_windows, ()),
    "sessions": (summaries.current_sessions, ()),
    "reports": (resolve_current_reports, ["month"]),
    "series": (cycle.merge_latest_series, ()),
    "copies": (keep_latest_by(["archive_path", "taken_in"]), ()),
}


def compact_results(spark: SparkSession, output_dir: str) -> dict[str, int]:
    """Compact the batch-appended tables under `output_dir` and return the batch count of each non-empty one."""
    batch_counts = {
        name: compact_batches(spark, f"{output_dir}/{name}", *args)
        for name, args in _COMPACTABLE_TABLES.items()
    }
    return {name: count for name, count in batch_counts.items() if count}
