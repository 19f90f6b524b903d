"""Test the pipeline from raw rows to heatmap data against a hand-computed example."""

import math

import pytest
from pyspark.sql.functions import coalesce, col, lit, size

from obsgrid.operators import heatmaps, means
from obsgrid.operators.ordering import unnest
from obsgrid.operators.readings import parse_dated_readings
from obsgrid.queries import means as mean_queries
from tests.builders import WORKED_EXAMPLE, WORKED_MONTHLY_MEANS, header_row, row
from tests.compare import assert_rows

DRY = "DryBulbTemperature"
WET = "WetBulbTemperature"
WIND = "WindSpeed"


@pytest.fixture
def monthly(raw):
    return means.monthly_means(
        parse_dated_readings(raw([*WORKED_EXAMPLE, header_row(), row(when="never")]))
    )


@pytest.fixture
def points(monthly):
    return means.mean_of_monthly_means(monthly)


def test_monthly_means(monthly):
    assert_rows(monthly, WORKED_MONTHLY_MEANS)


def test_monthly_means_are_independent_of_row_order_and_partitioning(raw):
    shuffled_df = raw(WORKED_EXAMPLE[::-1]).repartition(5)
    assert_rows(
        means.monthly_means(parse_dated_readings(shuffled_df)), WORKED_MONTHLY_MEANS
    )


def test_long_run_means_weight_months_equally(raw):
    monthly = means.monthly_field_means(parse_dated_readings(raw(WORKED_EXAMPLE[:4])))
    expected = [(DRY, 2, 41, 38), (WET, 1, 29, 29), (WIND, 2, 10, 7.5)]
    assert_rows(means.long_run_means(monthly).drop("lat", "lon"), expected)


def test_nan_monthly_means_are_ignored(monthly, points):
    with_nan_df = monthly.withColumn("wet_bulb", coalesce("wet_bulb", lit(math.nan)))
    assert_rows(means.mean_of_monthly_means(with_nan_df), points.collect())


def test_heatmap_colour_scale(points):
    scaled_df = heatmaps.with_heatmap_scale(heatmaps.heatmap_points(points))
    intensities = {DRY: [56 / 92.5, 1, 0], WET: [0, None, None], WIND: [0.25, 0, 1]}
    expected = [
        (field, x, intensity)
        for field in intensities
        for x, intensity in zip([-74.25, 151, 180], intensities[field])
    ]
    assert_rows(scaled_df.select("field", "x", "intensity"), expected)


def test_max_coordinates_map_to_last_grid_cell(points):
    grid_df = heatmaps.heatmap_grid(points).filter(col("field") == WET).drop("field")
    assert_rows(grid_df, [(13, 10, 1, 29), (5, 33, 0, None), (17, 35, 0, None)])


def test_nesting_splits_long_history_into_multiple_records(raw):
    raw_df = raw([row(dry_bulb=f"{value:02d}") for value in range(25)])
    nested_df = means.nest_readings_by_location(raw_df, per_record=10)
    assert_rows(nested_df.select("part", size("readings")), [(0, 10), (1, 10), (2, 5)])
    flattened_df = unnest(nested_df, "readings").select("seq", "dry_bulb_text")
    assert_rows(flattened_df, [(value + 1, f"{value:02d}") for value in range(25)])


def test_monthly_means_read_six_columns_and_shuffle_once(spark, sample_dir, capsys):
    mean_queries.monthly_means(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    (read_schema,) = [
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    ]
    assert read_schema.count(":string") == 6
    assert plan.count(") Exchange") == 1
    assert "partial_avg" in plan and "Python" not in plan
