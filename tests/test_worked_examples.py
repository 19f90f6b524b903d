"""Boundary-case tests that run queries on small synthetic inputs and compare against hand-computed results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from obsgrid.queries import (
    acquisition,
    cells,
    climate,
    maps,
    quality,
    stations,
    tables,
    weather,
)
from tests.builders import header_row, row, write_data_dir
from tests.compare import assert_rows

DRY, WIND = "DryBulbTemperature", "WindSpeed"
DEFAULT_LOCATION = 40.5, -74.25
LATER = datetime(2004, 1, 1)
DEGREES_PER_KM = math.degrees(1 / 6371)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given observation rows and any additional tables."""
    return lambda query, rows, **extra_tables: query(
        spark, write_data_dir(tmp_path, observations=rows, **extra_tables)
    )


def at(day=1, hour=0, minute=0, month=1, year=2002):
    return datetime(year, month, day, hour, minute)


def make_temperature_rows(*points, **overrides):
    return [
        row(when=timestamp, dry_bulb=value, **overrides) for timestamp, value in points
    ]


def places(*points, **overrides):
    return [
        row(lat=lat, lon=lon, dry_bulb=value, **overrides) for lat, lon, value in points
    ]


def only(df, field=DRY):
    return df.filter(col("field") == field).drop("field")


def test_daily_summaries_split_days_at_midnight(run):
    rows = make_temperature_rows(
        (at(1), 10), (at(1), 10), (at(1, 23, 59), 40), (at(2), 5), (at(3), "M")
    )
    expected = [
        (*DEFAULT_LOCATION, date(2002, 1, 1), DRY, 3, 10, 40, 20),
        (*DEFAULT_LOCATION, date(2002, 1, 2), DRY, 1, 5, 5, 5),
    ]
    assert_rows(run(climate.daily_summaries, rows), expected)


def test_hourly_resample_interpolates_gaps_up_to_six_hours(run):
    rows = make_temperature_rows(
        (at(1, 0, 5), 8), (at(1, 0, 51), 12), (at(1, 6), 22), (at(1, 13), 0)
    )
    expected = [("A", at(1, hour), 10 + 2 * hour, 0 < hour < 6) for hour in range(7)]
    assert_rows(
        run(climate.hourly_resample, rows), [*expected, ("A", at(1, 13), 0, False)]
    )


def test_day_weighted_means_weight_each_hour_equally(run):
    rows = make_temperature_rows(
        (at(1), 0), (at(1, 0, 10), 0), (at(1, 0, 20), 0), (at(1, 1), 20), (at(2), 30)
    )
    assert_rows(
        run(climate.day_weighted_monthly_means, rows),
        [(*DEFAULT_LOCATION, "2002-01", DRY, 3, 2, 20, 10)],
    )


def test_diurnal_cycle_aggregates_across_years_and_truncates_to_hour(run):
    rows = make_temperature_rows(
        (at(1, 0, 51), 10), (at(9, year=2003), 20), (at(2), "M"), (at(1, 5), "M")
    )
    assert_rows(
        run(climate.diurnal_cycle, [*rows, row(wind_speed=4)]),
        [(*DEFAULT_LOCATION, 1, 0, 3, 15, None, 4)],
    )


def test_year_over_year_change_requires_consecutive_years(run):
    rows = make_temperature_rows(
        (at(year=2000), 10), (at(year=2001), 16), (at(year=2003), 34), (at(month=2), 5)
    )
    expected = [
        ("2000-01", 10, 20, 3, -10, None),
        ("2001-01", 16, 20, 3, -4, 6),
        ("2003-01", 34, 20, 3, 14, None),
        ("2002-02", 5, 5, 1, None, None),
    ]
    assert_rows(only(run(climate.monthly_anomalies, rows)).drop("lat", "lon"), expected)


def test_degree_days_use_daily_midpoint_and_reset_totals_yearly(run):
    rows = make_temperature_rows(
        (at(1), 50), (at(1, 1), 51), (at(1, 2), 61), (at(2), 70), (at(month=3), 64)
    )
    expected = [
        ("2002-01", 2, 9.5, 5, 9.5, 5),
        ("2002-03", 1, 1, 0, 10.5, 5),
        ("2003-01", 1, 0, 0, 0, 0),
    ]
    result_df = run(
        climate.degree_days, [*rows, *make_temperature_rows((at(year=2003), 65))]
    )
    assert_rows(result_df.drop("station"), expected)


def test_frost_spells_include_32_degrees_and_end_on_missing_day(run):
    rows = make_temperature_rows(
        (at(31, month=12, year=2001), 32), (at(1), 20), (at(1, 9), 50), (at(2), 32)
    )
    rows += make_temperature_rows((at(4), 0), (at(5), 0), (at(6), 32.1))
    assert_rows(
        run(climate.frost_spells, rows),
        [("A", date(2001, 12, 31), date(2002, 1, 2), 3, 20)],
    )


def test_missing_day_is_imputed_from_neighbours_with_three_overlapping_days(run):
    def make_daily_rows(offset_km, temps_by_day):
        return make_temperature_rows(
            *((at(day), value) for day, value in temps_by_day.items()),
            lat=offset_km * DEGREES_PER_KM,
            lon=0,
        )

    rows = make_daily_rows(0, {1: 10, 2: 11, 4: 12, 6: 13})
    rows += make_daily_rows(100, {1: 20, 2: 21, 3: 30, 4: 22, 7: 0}) + make_daily_rows(
        -200, {1: 5, 2: 6, 3: 25, 6: 8}
    )
    rows += make_daily_rows(10, {1: 0, 2: 0, 3: 99, 5: 99}) + make_daily_rows(
        251, {1: 0, 2: 0, 3: 99, 4: 0}
    )
    filled_df = run(climate.fill_days_from_neighbours, rows).filter("lat = 0")
    filled_df = filled_df.select(F.day("day"), "dry_bulb", "donors")
    assert_rows(
        filled_df,
        [(1, 10, 0), (2, 11, 0), (3, (4 * 20 + 30) / 5, 2), (4, 12, 0), (6, 13, 0)],
    )


def test_wind_vector_mean_of_350_and_10_degrees_is_north(run):
    winds = [(6, 350), (6, 10), (0, "VRB"), (9, "VRB"), (9, 361), (-1, 90)]
    expected_speed = 4 * math.cos(math.radians(10))
    result_df = run(
        weather.wind_vector_means,
        [row(wind_speed=s, wind_direction=d) for s, d in winds],
    )
    assert_rows(
        result_df,
        [(*DEFAULT_LOCATION, "2002-01", 3, 0, -expected_speed, expected_speed, 0)],
    )


def test_wind_rose_sectors_include_lower_bound_and_exclude_upper_bound(run):
    winds = [(5, 337.5), (9.9, 360), (99, 22.5), (0, 90), (4, "VRB"), (-1, 90)]
    expected = [
        ("N", 5, 2, 0.4),
        ("NE", 30, 1, 0.2),
        ("calm", 0, 1, 0.2),
        ("unknown", 0, 1, 0.2),
    ]
    result_df = run(
        weather.wind_rose, [row(wind_speed=s, wind_direction=d) for s, d in winds]
    )
    assert_rows(result_df.drop("station"), expected)


def test_monthly_precipitation_counts_each_hour_once(run):
    reports = [
        (0, 0.25),
        (0, 0.5),
        (0, "T"),
        (1, " T "),
        (1, 0),
        (2, 0),
        (3, -1),
        (4, "0.1s"),
        (5, 1),
    ]
    result_df = run(
        weather.monthly_precipitation,
        [row(when=at(1, h), precipitation=p) for h, p in reports],
    )
    assert_rows(result_df, [("A", "2002-01", 4, 1.5, 1, 2, 1)])


def test_weather_codes_are_counted_once_per_reading(run):
    reports = [(1, "-RA:02 BR:1 |RA |"), (1, "+RA"), (2, "RA|TSRA ra R FG: SN:x")]
    rows = [row(when=at(day), hourlypresentweathertype=codes) for day, codes in reports]
    result_df = run(weather.weather_code_frequency, rows)
    assert_rows(
        result_df.drop("station", "month"), [("RA", 3, 2), ("BR", 1, 1), ("TSRA", 1, 1)]
    )


def test_cloud_ceilings_ignore_flagged_heights(run):
    sky_conditions = [
        "SCT:04 5 OVC:08 70  BKN:07 10",
        "VV:09 2",
        "OVC:08 25s",
        "BKN:07 1000",
        " ",
    ]
    result_df = run(
        weather.cloud_ceilings,
        [row(hourlyskyconditions=condition) for condition in sky_conditions],
    )
    assert_rows(result_df, [("A", "2002-01", 4, 2, 1, 600)])


def test_monthly_coverage_includes_months_without_data(run):
    rows = make_temperature_rows(
        (at(1), 1), (at(1, 0, 59), 1), (at(1, 1), 1), (at(31), 1), (at(month=3), "M")
    )
    expected = [("2002-01", 3, 2, 3 / 744), ("2002-02", 0, 0, 0), ("2002-03", 0, 0, 0)]
    assert_rows(run(quality.monthly_coverage, rows).drop("station"), expected)


def test_reporting_gap_must_exceed_24_hours(run):
    gap_end = at(3) + timedelta(seconds=1)
    rows = make_temperature_rows((at(1), 1), (at(2), 1), (at(2, 12), "M"), (gap_end, 1))
    assert_rows(run(quality.reporting_gaps, rows), [("A", DRY, at(2), gap_end, 86_401)])


def test_temperature_spike_must_exceed_20_degrees_within_three_hours(run):
    temps_by_hour = {0: 50, 3: 71, 6: 50, 7: 70, 8: 50, 12: 0, 13: 50}
    rows = make_temperature_rows(
        *((at(1, hour), value) for hour, value in temps_by_hour.items()), (at(1, 3), 40)
    )
    assert_rows(run(quality.temperature_spikes, rows), [("A", at(1, 3), 71, 50, 50)])


def test_reconciliation_requires_hourly_values_within_daily_summary_range(run):
    def make_summary_row(day, max_temp, min_temp):
        return row(
            when=at(day, 23),
            dailymaximumdrybulbtemperature=max_temp,
            dailyminimumdrybulbtemperature=min_temp,
        )

    rows = make_temperature_rows((at(1), 30), (at(1, 9), 40), (at(2), 41), (at(3), 5))
    rows += [
        make_summary_row(1, 40, 30),
        make_summary_row(2, 40, None),
        make_summary_row(4, None, 1),
    ]
    expected = [
        (40, 30, 40, 30, "consistent"),
        (41, 41, 40, None, "conflict"),
        (5, 5, None, None, "no_summary"),
        (None, None, None, 1, "no_hourly"),
    ]
    assert_rows(
        run(quality.daily_summary_reconciliation, rows).drop("station", "day"), expected
    )


def test_neighbour_check_uses_50_km_radius_and_excludes_self(run):
    rows = places(
        (0, 0, 10),
        (49.9 * DEGREES_PER_KM, 0, 20),
        (-49.9 * DEGREES_PER_KM, 0, 50),
        (100 * DEGREES_PER_KM, 0, 7),
    )
    expected = [(10, 2, 35, -25), (20, 1, 10, 10), (50, 1, 10, 40), (7, 0, None, None)]
    assert_rows(
        run(quality.neighbour_check, rows).drop("lat", "lon", "month"), expected
    )


def test_temperatures_are_classified_by_first_matching_quality_rule(run):
    rows = make_temperature_rows(*((at(day), 40) for day in range(1, 9)))
    rows += make_temperature_rows((at(8, 1), 61), (at(8, 2), 40), (at(4, 1), 136))
    rows += [
        row(when=at(1), dry_bulb=99, landed_at=at(2)),
        row(when=at(9), dry_bulb=40, dew_point=41),
    ]
    result_df = run(
        quality.clean_and_publish_temperatures,
        [*rows, row(None, dry_bulb=1), header_row()],
    )
    assert_rows(
        result_df, [(*DEFAULT_LOCATION, "2002-01", 1, 2, 1, 8, 1, 696 / 13, 40)]
    )


def test_column_profile_classifies_values_as_blank_numeric_or_other(run):
    rows = [
        row(dry_bulb=raw_value)
        for raw_value in (None, "  ", " -1e1 ", "7", "45s", "NaN")
    ] + [header_row()]
    result_df = run(cells.column_profile, rows).filter(
        "column_name in ('hourlydrybulbtemperature', 'rem')"
    )
    assert_rows(
        result_df.drop("column_name"),
        [(2002, 2, 2, 2, -10, 7, 6), (2002, 6, 0, 0, None, None, 0)],
    )


def test_discarded_cell_audit_reports_mean_with_and_without_flagged_values(run):
    rows = [
        row(dry_bulb=raw_value)
        for raw_value in ("", "10", " 40s", "70V", "T", "VRB", "5S", "5ss")
    ]
    assert_rows(
        only(run(cells.discarded_cell_audit, rows)), [("A", 1, 1, 2, 2, 2, 10, 40)]
    )


def test_heatmap_pyramid_averages_points_rather_than_finer_cells(run):
    result_df = run(
        maps.heatmap_pyramid, places((90, 180, 10), (89.9, 179.9, 20), (81, 171, 60))
    )
    expected = [
        (1, 179, 359, 2, 15, 10, 20),
        (1, 171, 351, 1, 60, 60, 60),
        (10, 17, 35, 3, 30, 10, 60),
    ]
    assert_rows(only(result_df).filter("cell_degrees in (1, 10)"), expected)


def test_heatmap_gap_fill_extends_five_cells_and_wraps_at_antimeridian(run):
    result_df = run(maps.heatmap_gap_fill, places((90, 179.5, 10), (90, -178.5, 30)))
    expected = [
        (0, 1, 20),
        *((359 - n, n, 10) for n in range(6)),
        *((1 + n, n, 30) for n in range(6)),
    ]
    assert_rows(
        result_df.filter("cell_row in (0, 179)").drop("month", "cell_row"), expected
    )


def test_interpolated_heatmap_weights_points_by_inverse_squared_distance(run):
    rows = places(
        (0.5, 0.5, 10),
        (0.5 + 2 * DEGREES_PER_KM, 0.5, 60),
        (0.5 + 251 * DEGREES_PER_KM, 0.5, 99),
    )
    result_df = run(maps.interpolated_heatmap, rows).filter(
        "cell_row = 90 and cell_col = 180"
    )
    assert_rows(only(result_df), [(90, 180, 2, (10 + 60 / 4) / 1.25)])


def test_land_means_include_boundary_points_and_allow_overlapping_polygons(run):
    def make_square(shape_id, low, high):
        corners = (low, low), (high, low), (high, high), (low, high), (low, low)
        return shape_id, "land", [{"lon": lon, "lat": lat} for lon, lat in corners]

    shapes = [make_square(1, 0, 10), make_square(2, 10, 20), make_square(3, 30, 40)]
    result_df = run(
        maps.land_means,
        places((5, 5, 10), (10, 10, 30), (5, 15, 7)),
        land_shapes=shapes,
    )
    assert_rows(only(result_df), [(1, 2, 20), (2, 1, 30), (3, 0, None), (None, 1, 7)])


def test_grid_cells_are_weighted_by_area_not_station_count(run):
    north_weight = math.cos(math.radians(5))
    south_weight = math.cos(math.radians(65))
    result_df = run(
        maps.area_weighted_series, places((0, 0, 10), (9, 9, 30), (-61, 0, 50))
    )
    global_mean = (20 * north_weight + 50 * south_weight) / (
        north_weight + south_weight
    )
    expected = [("north", 1, 20), ("south", 1, 50), ("global", 2, global_mean)]
    assert_rows(only(result_df).drop("month"), expected)


def test_top_locations_limit_to_ten_and_break_near_ties_by_lowest_latitude(run):
    result_df = run(
        maps.monthly_top_locations,
        places(*((n, 0, n) for n in range(10)), (10, 0, 9.0000001)),
    )
    expected = [("lowest", rank, lat) for rank, lat in enumerate(range(10), 1)]
    expected += [
        ("highest", rank, lat)
        for rank, lat in enumerate([9, 10, 8, 7, 6, 5, 4, 3, 2, 1], 1)
    ]
    assert_rows(result_df.select("extreme", "seq", "lat"), expected)


def test_heatmap_frames_share_one_colour_scale_across_months(run):
    rows = make_temperature_rows(
        *((at(month=month), value) for month, value in enumerate([10, 20, 50, "M"], 1))
    )
    result_df = only(
        run(maps.monthly_heatmap_frames, [*rows, row(lat=None, dry_bulb=99)])
    )
    expected = [
        (f"2002-0{month}", -74.25, 10, 50, intensity)
        for month, intensity in enumerate([0, 0.25, 1, None], 1)
    ]
    assert_rows(result_df.select("month", "x", "vmin", "vmax", "intensity"), expected)


def test_station_catalog_uses_latest_valid_value_per_attribute(run):
    rows = [
        row("01", at(1), 1, 1, station_name="OLD", elevation=5),
        row("01", at(2), 2, 2, station_name=" NEW", elevation="M"),
        row("01", at(3), 91, 0, station_name=" "),
        row("1", at(1), None),
    ]
    expected = [
        ("01", 3, at(1), at(3), 2, " NEW", 5, 2, 2),
        ("1", 1, at(1), at(1), 0, *[None] * 4),
    ]
    assert_rows(run(stations.station_catalog, rows), expected)


def test_location_key_conflicts_detect_format_variants_and_colocated_stations(run):
    rows = [row(None, lat=lat) for lat in ("40.5", "40.50", " 40.5")]
    rows += [row("b", lat=1), row("B", lat=1), row("C", lat=2), row("C", lat=2)]
    expected = [
        (*DEFAULT_LOCATION, 0, 3, 3, None, None),
        (1, -74.25, 2, 1, 2, "B", "b"),
    ]
    assert_rows(run(stations.location_key_conflicts, rows), expected)


def test_site_clusters_merge_nearby_locations_transitively(run):
    rows = [row(lat=km * DEGREES_PER_KM, lon=0) for km in (0, 9.99, 19.98, 29.99)]
    rows += [row(lat=5, lon=lon) for lon in (179.99, -179.99)]
    expected = (
        [(0, 0, 3)] * 3 + [(29.99 * DEGREES_PER_KM, 0, 1)] + [(5, -179.99, 2)] * 2
    )
    assert_rows(run(stations.site_clusters, rows).drop("lat", "lon"), expected)


def test_deduplication_keeps_highest_priority_report_type_and_preserves_nulls(run):
    rows = [
        row(report_type="FM-15 ", dry_bulb=1),
        row(report_type="FM-15", wind_speed=9),
        row(report_type="FM-16", dry_bulb=9, landed_at=LATER),
        row(report_type="SOD  ", dry_bulb=9),
    ]
    assert_rows(
        run(tables.deduplicate_readings, rows), [("A", at(), "FM-15", 1, None, None, 2)]
    )


def test_monthly_changes_apply_only_latest_reissue(run):
    rows = make_temperature_rows((at(), 10), (at(month=2), 5), (at(month=3), 7)) + [
        row("B", dry_bulb=30)
    ]
    reissues = make_temperature_rows(
        (at(), 20), (at(month=3), 7), landed_at=LATER
    ) + make_temperature_rows((at(), 99))
    expected = [
        (*DEFAULT_LOCATION, "2002-01", DRY, 2, 2, 20, 25),
        (*DEFAULT_LOCATION, "2002-02", DRY, 1, 0, 5, None),
    ]
    assert_rows(run(tables.reissue_monthly_changes, rows, reissues=reissues), expected)


def test_file_manifest_url_decodes_names_and_counts_duplicate_links(run):
    links = ["a.csv.gz", "a.csv.gz", "A.CSV", "b+%20%zz.csv", "..%2Fc.csv"]
    page = (
        "https://host.example/2002/",
        2002,
        "".join(f'<a href="{link}">' for link in links),
    )
    result_df = run(acquisition.file_manifest, [], index_pages=[page]).drop(
        "page_url", "url", "data_year"
    )
    assert_rows(
        result_df,
        [("a.csv.gz", 2, True), ("b+ %zz.csv", 1, True), ("../c.csv", 1, False)],
    )
