"""Validate models against NumPy where an exact solution exists, and on held-out accuracy otherwise."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from obsgrid.models import daily, homogenization, hourly, kriging, zones
from obsgrid.operators.readings import filter_valid_coordinates, parse_station_readings
from obsgrid.plans import products
from obsgrid.queries import common, maps, models
from obsgrid.queries.common import (
    HAS_VALID_COORDINATES,
    WITH_MEANS,
    WITH_READINGS,
    parse_number_sql,
)
from obsgrid.session import checkpoint
from tests.builders import row
from tests.compare import assert_matches_sql, assert_rows, run_sql

WITH_HUMIDITY = f"""{WITH_READINGS},
humid AS (
    SELECT *, {parse_number_sql("hourlydewpointtemperature")} AS dew_point,
           if(trim(hourlyprecipitation, ' ') = 'T', true, {parse_number_sql("hourlyprecipitation")} > 0)
               AS is_wet
    FROM dated WHERE dry_bulb IS NOT NULL AND dew_point IS NOT NULL)"""


def test_wet_bulb_imputation_beats_midpoint_baseline(spark, sample_dir):
    result_df = models.wet_bulb_imputation(spark, sample_dir)
    sql = f"""{WITH_HUMIDITY}
        SELECT station, ts, dry_bulb, dew_point, wet_bulb, year(ts) >= 2003 AS held_out FROM humid"""
    assert_matches_sql(result_df.drop("estimate"), sql, sample_dir)
    scored_pdf = result_df.toArrow().to_pandas()
    assert np.isfinite(scored_pdf.estimate).all()
    test_pdf = scored_pdf[scored_pdf.held_out]
    baseline_mae = (
        ((test_pdf.dry_bulb + test_pdf.dew_point) / 2 - test_pdf.wet_bulb).abs().mean()
    )
    assert (test_pdf.estimate - test_pdf.wet_bulb).abs().mean() <= 0.6 * baseline_mae


def test_precipitation_classifier_meets_auc_and_brier_score_thresholds(
    spark, sample_dir
):
    result_df = models.precipitation_classifier(spark, sample_dir)
    sql = (
        f"{WITH_HUMIDITY} SELECT station, ts, is_wet FROM humid WHERE year(ts) >= 2003"
    )
    assert_matches_sql(result_df.drop("probability"), sql, sample_dir)
    scored_pdf = result_df.toArrow().to_pandas()
    assert scored_pdf.probability.between(0, 1).all()
    test_pdf = scored_pdf.dropna(subset="is_wet")
    is_wet = test_pdf.is_wet.astype(bool)
    roc_auc = (test_pdf.probability.rank()[is_wet].mean() - (is_wet.sum() + 1) / 2) / (
        ~is_wet
    ).sum()
    assert roc_auc >= 0.88
    assert ((test_pdf.probability - is_wet) ** 2).mean() <= 0.8 * is_wet.var()


def test_forecast_beats_persistence_baseline(spark, sample_dir):
    result_df = models.next_day_forecast(spark, sample_dir)
    sql = f"""{WITH_READINGS},
        days AS (SELECT station, CAST(ts AS DATE) AS day, avg(dry_bulb) AS actual
                 FROM stationed WHERE dry_bulb IS NOT NULL GROUP BY ALL)
        SELECT *, lag(actual) OVER in_time AS previous_day FROM days
        WINDOW in_time AS (PARTITION BY station ORDER BY day)
        QUALIFY lag(day, 3) OVER in_time = day - 3 AND year(day) >= 2003"""
    assert_matches_sql(result_df.drop("forecast"), sql, sample_dir)
    test_pdf = result_df.toArrow().to_pandas()
    error, baseline_error = (
        (test_pdf[column] - test_pdf.actual).abs()
        for column in ("forecast", "previous_day")
    )
    assert error.mean(skipna=False) <= 0.93 * baseline_error.mean()


def test_forecast_has_no_target_leakage(raw):
    def run_forecast(last_value):
        values = [*np.random.default_rng(7).integers(30, 60, 59), last_value]
        days = pd.date_range("2002-11-10 20:00", periods=60)
        raw_df = raw(
            [row(when=day, dry_bulb=value) for day, value in zip(days, values)]
        )
        return daily.forecast_next_day(parse_station_readings(raw_df)).drop("actual")

    assert_rows(run_forecast(0), run_forecast(99).collect())


def test_models_handle_empty_or_minimal_training_data(raw, tmp_path):
    fields = {"dew_point": 40, "wet_bulb": 45, "precipitation": "T"}
    test_rows = [
        row(when=datetime(2003, 1, day), dry_bulb=50 + day, **fields)
        for day in (1, 2, 3, 4)
    ]
    assert_rows(
        daily.forecast_next_day(parse_station_readings(raw(test_rows))).select(
            "forecast"
        ),
        [(53,)],
    )
    for train_rows, estimate, probability in (
        ([], None, None),
        ([row(dry_bulb=50, **fields)], 46, 1),
    ):
        raw_df = raw([test_rows[0], *train_rows])
        imputed_df = hourly.impute_wet_bulb(raw_df, f"{tmp_path}/wet_bulb")
        assert_rows(imputed_df.where("held_out").select("estimate"), [(estimate,)])
        classified_df = hourly.classify_precipitation(
            raw_df, f"{tmp_path}/precipitation"
        )
        assert_rows(classified_df.select("probability"), [(probability,)])


def test_climate_zones_explain_most_variance_and_are_reproducible(
    spark, data_dir, tmp_path
):
    monthly_df = filter_valid_coordinates(common.monthly(spark, data_dir))
    result_df = zones.fit_climate_zones(monthly_df, f"{tmp_path}/first")
    sql = f"""{WITH_MEANS}
        SELECT lat, lon, avg(dry_bulb) AS mean_temperature,
               max(dry_bulb) - min(dry_bulb) AS temperature_range, avg(wind_speed) AS mean_wind
        FROM monthly WHERE {HAS_VALID_COORDINATES} GROUP BY ALL HAVING mean_temperature + mean_wind IS NOT NULL"""
    assert_matches_sql(result_df.drop("zone"), sql, data_dir)

    zones_pdf = result_df.toArrow().to_pandas()
    features = zones_pdf[list(zones.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    squared_residuals = (scaled - scaled.groupby(zones_pdf.zone).transform("mean")) ** 2
    assert (
        zones_pdf.zone.between(0, 7).all()
        and squared_residuals.to_numpy().mean() <= 0.4
    )
    assert_rows(
        zones.assign_zones(result_df.drop("zone"), f"{tmp_path}/first"),
        result_df.collect(),
    )
    assert_rows(
        zones.fit_climate_zones(monthly_df.repartition(3), f"{tmp_path}/again"),
        result_df.collect(),
    )


def test_seasonal_cycle_fit_matches_numpy_least_squares(spark, data_dir):
    sql = f"""{WITH_READINGS} SELECT lat, lon, date_trunc('day', ts) AS day, avg(dry_bulb) AS value
        FROM dated WHERE {HAS_VALID_COORDINATES} AND dry_bulb IS NOT NULL GROUP BY ALL"""
    expected = []
    for location, days in run_sql(sql, data_dir).to_pandas().groupby(["lat", "lon"]):
        if len(days) >= 20 and days.day.dt.month.nunique() >= 4:
            angle = 2 * np.pi * days.day.dt.dayofyear / 365.25
            design_matrix = np.column_stack(
                [np.ones(len(days)), np.cos(angle), np.sin(angle)]
            )
            coeffs, (rss,), *_ = np.linalg.lstsq(design_matrix, days.value)
            expected.append(
                (
                    *location,
                    len(days),
                    *coeffs,
                    np.hypot(*coeffs[1:]),
                    (rss / len(days)) ** 0.5,
                )
            )
    assert expected
    assert_rows(models.seasonal_cycle_fit(spark, data_dir), expected, tolerance=1e-7)


def test_anomaly_patterns_match_leading_singular_vectors(spark, data_dir, tmp_path):
    sql = f"""{WITH_MEANS}
        SELECT lat, lon, month, dry_bulb - avg(dry_bulb) OVER (PARTITION BY lat, lon, month[6:]) AS a
        FROM monthly WHERE {HAS_VALID_COORDINATES} AND dry_bulb IS NOT NULL"""
    anomalies_pdf = run_sql(sql, data_dir).to_pandas()
    matrix = anomalies_pdf.pivot(
        index=["lat", "lon"], columns="month", values="a"
    ).fillna(0)
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    loadings, scores = [], []
    for pattern, (value, vector) in enumerate(
        zip(singular_values[:3], vectors), start=1
    ):
        sign_normalized = vector * np.sign(vector[np.abs(vector).round(9).argmax()])
        variance_ratio = value**2 / (singular_values**2).sum()
        loadings += [
            (pattern, *entry, variance_ratio)
            for entry in zip(matrix.columns, sign_normalized)
        ]
        scores += [
            (*location, score, pattern)
            for location, score in (matrix @ sign_normalized).items()
        ]
    loadings_df = products.store_anomaly_patterns(
        common.observations(spark, data_dir), str(tmp_path)
    )
    assert_rows(loadings_df, loadings, tolerance=1e-7)
    assert_rows(spark.read.parquet(f"{tmp_path}/scores"), scores, tolerance=1e-6)


def test_homogenization_removes_station_shifts_and_preserves_regional_shift(raw):
    rng = np.random.default_rng(8)
    months = pd.date_range("1995-01-01", periods=96, freq="MS")
    month_index = np.arange(96)
    signal = (
        50
        + 20 * np.sin(month_index * np.pi / 6)
        + rng.normal(0, 3, 96)
        + 5 * (month_index >= 48)
    )
    shifts = {"S0": {30: 3.0, 70: -2.0}, "S1": {55: -4.0}}
    rows = [
        row("LONELY", month, 0, 0, dry_bulb=50 + 9 * (i > 40))
        for i, month in enumerate(months)
    ]
    for n in range(9):
        values = signal + n + rng.normal(0, 0.3, 96)
        values += sum(
            size * (month_index >= i) for i, size in shifts.get(f"S{n}", {}).items()
        )
        location = 60 + n // 3 * 0.5, [179.3, 180, -179.3][n % 3]
        rows += [
            row(f"S{n}", month, *location, dry_bulb=value)
            for month, value in zip(months, values)
        ]

    series_pdf = (
        homogenization.homogenize_series(parse_station_readings(raw(rows)))
        .toArrow()
        .to_pandas()
    )
    detected = (
        series_pdf.dropna(subset="shift")
        .set_index(["station", "month"])["shift"]
        .to_dict()
    )
    expected = {
        (s, f"{months[i]:%Y-%m}"): size for s in shifts for i, size in shifts[s].items()
    }
    assert detected == pytest.approx(expected, abs=0.4)
    adjusted_pdf = series_pdf[series_pdf.station == "S0"].sort_values("month")
    assert (
        (adjusted_pdf.adjusted - signal).std()
        < 0.4
        < (adjusted_pdf.dry_bulb - signal).std()
    )
    assert adjusted_pdf.adjustment.iloc[-1] == 0
    assert (series_pdf[series_pdf.station == "LONELY"].witnesses == 0).all()


def test_shift_is_detected_when_longest_neighbour_series_does_not_overlap(raw):
    rng = np.random.default_rng(3)
    months = pd.date_range("1980-01-01", periods=240, freq="MS")
    signal = rng.normal(50, 5, 240)

    def make_rows(station, start, stop, offset):
        values = signal + offset + rng.normal(0, 0.3, 240)
        return [
            row(station, months[i], 45, 7, dry_bulb=values[i])
            for i in range(start, stop)
        ]

    rows = make_rows("OLD", 0, 180, 0) + make_rows(
        "MOVED", 190, 240, 4.0 * (np.arange(240) >= 215)
    )
    rows += [
        r for n in range(20) for r in make_rows(f"N{n}", 190 + n, 240 - n // 2, 2 * n)
    ]
    series_df = homogenization.homogenize_series(parse_station_readings(raw(rows)))
    detected_df = series_df.dropna(subset="shift").select("station", "month", "shift")
    assert_rows(detected_df, [("MOVED", f"{months[215]:%Y-%m}", 4)], tolerance=0.4)


def test_shift_detection_ignores_drift_and_is_robust_to_outliers(raw):
    rng = np.random.default_rng(5)
    days = pd.date_range("2001-01-01", "2001-12-31")
    day_index = np.arange(365)
    signal = rng.normal(50, 8, 365)
    biases = {
        "DRIFT": day_index / 90,
        "MOVED": 5 * (days.month >= 6) + 150 * np.isin(day_index, [40, 41, 100]),
    }
    rows = []
    for station in [*biases, "A", "B", "C"]:
        values = signal + rng.normal(0, 1, 365) + biases.get(station, 0)
        rows += [
            row(station, day, 45, 7, dry_bulb=value) for day, value in zip(days, values)
        ]
    series_df = homogenization.homogenize_series(parse_station_readings(raw(rows)))
    detected_df = series_df.dropna(subset="shift").select("station", "month", "shift")
    assert_rows(detected_df, [("MOVED", "2001-06", 5)], tolerance=0.5)


def test_shift_in_reference_gap_is_adjusted_only_if_short_series_can_date_it(raw):
    rng = np.random.default_rng(6)
    days = pd.date_range("2001-01-01", "2002-06-30", freq="3D")
    signal = rng.normal(50, 8, len(days))
    month_number = (days.year - 2001) * 12 + days.month

    def make_rows(station, lon, months, bias=0):
        values = signal + rng.normal(0, 1, len(days)) + bias
        mask = np.isin(month_number, months)
        return [
            row(station, day, 45, lon, dry_bulb=value)
            for day, value in zip(days[mask], values[mask])
        ]

    # Both stations shift in August, while their reference stations have no data from July to November.
    rows = make_rows("SHORT", 7, [7, 8, 9, 10])
    for station, lon in {"DATED": 7, "UNDATED": 100}.items():
        rows += make_rows(station, lon, range(1, 19), 6 * (month_number >= 8))
        rows += [
            r
            for n in range(3)
            for r in make_rows(f"{lon}-{n}", lon, [*range(1, 7), *range(12, 19)])
        ]
    series_df = homogenization.homogenize_series(parse_station_readings(raw(rows)))
    detected_df = series_df.dropna(subset="shift").select("station", "month", "shift")
    assert_rows(detected_df, [("DATED", "2001-08", 6)], tolerance=0.5)


def test_homogenization_does_not_checkpoint_station_reference_pairs(raw, monkeypatch):
    months = pd.date_range("2001-01-01", periods=8, freq="MS")
    row_counts = []
    rows = [
        row(
            f"S{n}",
            month,
            45 + n % 3,
            7 + n % 4,
            dry_bulb=n + 6 * (n == 0 and month.month > 4),
        )
        for n in range(24)
        for month in months
    ]

    def checkpoint_and_count(df):
        row_counts.append((checkpointed_df := checkpoint(df)).count())
        return checkpointed_df

    monkeypatch.setattr(homogenization, "checkpoint", checkpoint_and_count)
    series_df = homogenization.homogenize_series(parse_station_readings(raw(rows)))
    assert_rows(
        series_df.dropna(subset="shift").select("station", "month", "shift"),
        [("S0", "2001-05", 6)],
    )
    assert max(row_counts) <= len(rows)


def test_homogenization_preserves_every_station_month(spark, data_dir):
    sql = f"""{WITH_READINGS} SELECT station, month, avg(dry_bulb) AS dry_bulb
        FROM stationed WHERE dry_bulb IS NOT NULL GROUP BY ALL"""
    series_df = models.homogenized_series(spark, data_dir)
    unadjusted_df = series_df.selectExpr(
        "station", "month", "adjusted - adjustment AS dry_bulb"
    )
    assert_matches_sql(unadjusted_df, sql, data_dir)


def test_kriging_predicts_held_out_cells_with_calibrated_uncertainty(spark):
    rng = np.random.default_rng(9)
    cells = [
        (cell_row, cell_col)
        for cell_row in range(60, 70)
        for cell_col in range(90, 105)
    ]
    locations = np.vstack(
        [np.array(cells) * 2 - [89, 179], rng.uniform([30, 0], [50, 30], (350, 2))]
    )
    lat, lon = np.radians(locations.T)
    position = 6371 * np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    distance_km = np.linalg.norm(position[:, None] - position[None], axis=2)
    residual = np.linalg.cholesky(
        9 * np.exp(-distance_km / 500) + 0.25 * np.eye(500)
    ) @ rng.normal(size=500)
    points_pdf = pd.DataFrame(locations, columns=["lat", "lon"])
    points_pdf = points_pdf.assign(field="F", elevation=rng.uniform(0, 2000, 500))
    points_pdf["value"] = (
        90 - 0.8 * points_pdf.lat - 0.012 * points_pdf.elevation + residual
    )
    test_pdf = points_pdf[: len(cells)]

    model = kriging.fit_kriging(spark.createDataFrame(points_pdf[len(cells) :]))
    params = model.parameters.first()
    assert params.per_metre == pytest.approx(-0.012, rel=0.1)
    grid_pdf = (
        kriging.predict_kriging_grid(model)
        .toArrow()
        .to_pandas()
        .set_index(["cell_row", "cell_col"])
    )
    predicted_pdf = grid_pdf.loc[cells].reset_index()
    error = (
        predicted_pdf.value
        + params.per_metre * (test_pdf.elevation - predicted_pdf.elevation)
        - test_pdf.value
    )
    assert error.std() < 0.6 * residual.std()
    assert 0.7 < (error / predicted_pdf.uncertainty).std() < 1.4
    assert grid_pdf.uncertainty[0, 0] > 1.5 * predicted_pdf.uncertainty.median()


def test_kriged_heatmap_has_value_and_uncertainty_for_every_cell(spark, data_dir):
    grid_pdf = maps.kriged_heatmap(spark, data_dir).toArrow().to_pandas()
    assert (
        len(grid_pdf)
        == len(grid_pdf.drop_duplicates(["field", "cell_row", "cell_col"]))
        == 3 * 90 * 180
    )
    assert np.isfinite(grid_pdf.value).all() and (grid_pdf.uncertainty > 0).all()
