"""Test that high-cardinality aggregations (nearly one key per reading) scale partitions with row count."""

import re
from datetime import datetime, timedelta

import pytest

from obsgrid import session
from obsgrid.operators import climate, quality
from obsgrid.operators.readings import parse_station_readings
from tests.builders import row
from tests.compare import assert_rows

START, HOURS = datetime(2002, 1, 1), 370
ROWS = [row(when=START + timedelta(hours=hour), dry_bulb=30) for hour in range(HOURS)]


@pytest.fixture
def tasks(spark, monkeypatch) -> int:
    monkeypatch.setattr(session, "GROUPED_ROWS_PER_TASK", 10)
    return max(37, spark.sparkContext.defaultParallelism)


def get_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each hash shuffle in the plan, in execution order."""
    return [
        int(count) for count in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)
    ][::-1]


def test_hourly_aggregation_runs_after_repartitioning(raw, tasks, capsys):
    means_df = climate.day_weighted_monthly_means(parse_station_readings(raw(ROWS)))
    means_df.explain()
    plan = capsys.readouterr().out
    assert (
        get_shuffle_partition_counts(plan)[:-1] == [tasks]
        and "Aggregate" not in plan.rpartition("Exchange")[2]
    )
    assert_rows(means_df.select("hours", "days", "value"), [(HOURS, 16, 30)])


def test_stuck_sensor_detection_sizes_every_shuffle_by_row_count(raw, tasks, capsys):
    stuck_runs_df = quality.find_stuck_sensor_runs(parse_station_readings(raw(ROWS)))
    stuck_runs_df.explain()
    plan = capsys.readouterr().out
    assert (
        set(get_shuffle_partition_counts(plan)) == {tasks}
        and "Aggregate" not in plan.rpartition("Exchange")[2]
    )
    assert_rows(
        stuck_runs_df, [("A", START, START + timedelta(hours=HOURS - 1), HOURS, 30)]
    )
