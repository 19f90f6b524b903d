"""Queries for statistical estimates and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from obsgrid.models import daily, homogenization, hourly, zones
from obsgrid.operators import estimates
from obsgrid.operators.readings import (
    parse_dated_readings,
    filter_valid_coordinates,
    parse_readings,
)
from obsgrid.plans import products
from obsgrid.queries import common
from obsgrid.schema import MEASURES
from obsgrid.session import make_unique_path
from obsgrid.sources.tables import write_table


def approx_colour_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per measure and year, for use as outlier-robust colour breaks."""
    readings_df = parse_readings(
        common.observations(spark, data_dir), MEASURES, ["data_year"]
    )
    return estimates.colour_breaks(readings_df)


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stations and station-hours per month, per year and overall."""
    return estimates.network_coverage(common.stationed(spark, data_dir))


def sampled_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide monthly means from a reproducible 10% sample of the readings."""
    row_id_columns = ["_metadata.file_name", "_metadata.row_index"]
    readings_df = parse_dated_readings(
        common.observations(spark, data_dir), keep=row_id_columns
    )
    return estimates.sampled_monthly_means(
        readings_df, ["station", "ts", "file_name", "row_index"]
    )


def station_sampling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling error of each network-wide monthly temperature by bootstrapping stations."""
    return estimates.bootstrap_station_error(common.stationed(spark, data_dir))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into eight climate zones by temperature, seasonal range and wind speed."""
    return zones.fit_climate_zones(
        filter_valid_coordinates(common.monthly(spark, data_dir)),
        make_unique_path(spark, "zones"),
    )


def wet_bulb_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute wet-bulb temperature from other measures for stations that do not report it."""
    return hourly.impute_wet_bulb(
        common.observations(spark, data_dir), make_unique_path(spark, "wet-bulb")
    )


def precipitation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of precipitation for stations without a gauge."""
    observations_df = common.observations(spark, data_dir)
    return hourly.classify_precipitation(
        observations_df, make_unique_path(spark, "precipitation")
    )


def seasonal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each location's annual temperature cycle, giving a mean that is not biased by missing seasons."""
    return daily.fit_seasonal_cycle(
        filter_valid_coordinates(common.dated(spark, data_dir))
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's next-day mean temperature, using the last year as the test set."""
    return daily.forecast_next_day(common.stationed(spark, data_dir))


def anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the three leading modes of covariation in temperature anomalies."""
    observations_df = common.observations(spark, data_dir)
    return products.store_anomaly_patterns(
        observations_df, make_unique_path(spark, "patterns")
    )


def homogenized_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly temperatures per station, adjusted for breakpoints detected against its neighbours."""
    homogenized_df = homogenization.homogenize_series(common.stationed(spark, data_dir))
    return write_table(homogenized_df, make_unique_path(spark, "homogenized"))
