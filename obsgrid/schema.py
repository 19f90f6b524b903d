"""Station file schema and hourly measure definitions."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

# The 125 header names of a station CSV file, in file order.
HEADER = tuple("""
    STATION DATE LATITUDE LONGITUDE ELEVATION NAME REPORT_TYPE SOURCE

    HourlyAltimeterSetting HourlyDewPointTemperature HourlyDryBulbTemperature HourlyPrecipitation
    HourlyPresentWeatherType HourlyPressureChange HourlyPressureTendency HourlyRelativeHumidity
    HourlySkyConditions HourlySeaLevelPressure HourlyStationPressure HourlyVisibility
    HourlyWetBulbTemperature HourlyWindDirection HourlyWindGustSpeed HourlyWindSpeed

    Sunrise Sunset

    DailyAverageDewPointTemperature DailyAverageDryBulbTemperature DailyAverageRelativeHumidity
    DailyAverageSeaLevelPressure DailyAverageStationPressure DailyAverageWetBulbTemperature
    DailyAverageWindSpeed DailyCoolingDegreeDays DailyDepartureFromNormalAverageTemperature
    DailyHeatingDegreeDays DailyMaximumDryBulbTemperature DailyMinimumDryBulbTemperature
    DailyPeakWindDirection DailyPeakWindSpeed DailyPrecipitation DailySnowDepth DailySnowfall
    DailySustainedWindDirection DailySustainedWindSpeed DailyWeather

    MonthlyAverageRH MonthlyDaysWithGT001Precip MonthlyDaysWithGT010Precip MonthlyDaysWithGT32Temp
    MonthlyDaysWithGT90Temp MonthlyDaysWithLT0Temp MonthlyDaysWithLT32Temp
    MonthlyDepartureFromNormalAverageTemperature MonthlyDepartureFromNormalCoolingDegreeDays
    MonthlyDepartureFromNormalHeatingDegreeDays MonthlyDepartureFromNormalMaximumTemperature
    MonthlyDepartureFromNormalMinimumTemperature MonthlyDepartureFromNormalPrecipitation
    MonthlyDewpointTemperature MonthlyGreatestPrecip MonthlyGreatestPrecipDate
    MonthlyGreatestSnowDepth MonthlyGreatestSnowDepthDate MonthlyGreatestSnowfall
    MonthlyGreatestSnowfallDate MonthlyMaxSeaLevelPressureValue MonthlyMaxSeaLevelPressureValueDate
    MonthlyMaxSeaLevelPressureValueTime MonthlyMaximumTemperature MonthlyMeanTemperature
    MonthlyMinSeaLevelPressureValue MonthlyMinSeaLevelPressureValueDate
    MonthlyMinSeaLevelPressureValueTime MonthlyMinimumTemperature MonthlySeaLevelPressure
    MonthlyStationPressure MonthlyTotalLiquidPrecipitation MonthlyTotalSnowfall MonthlyWetBulb

    AWND CDSD CLDD DSNW HDSD HTDD DYTS DYHF NormalsCoolingDegreeDay NormalsHeatingDegreeDay

    ShortDurationEndDate005 ShortDurationEndDate010 ShortDurationEndDate015 ShortDurationEndDate020
    ShortDurationEndDate030 ShortDurationEndDate045 ShortDurationEndDate060 ShortDurationEndDate080
    ShortDurationEndDate100 ShortDurationEndDate120 ShortDurationEndDate150 ShortDurationEndDate180
    ShortDurationPrecipitationValue005 ShortDurationPrecipitationValue010
    ShortDurationPrecipitationValue015 ShortDurationPrecipitationValue020
    ShortDurationPrecipitationValue030 ShortDurationPrecipitationValue045
    ShortDurationPrecipitationValue060 ShortDurationPrecipitationValue080
    ShortDurationPrecipitationValue100 ShortDurationPrecipitationValue120
    ShortDurationPrecipitationValue150 ShortDurationPrecipitationValue180

    REM BackupDirection BackupDistance BackupDistanceUnit BackupElements BackupElevation
    BackupEquipment BackupLatitude BackupLongitude BackupName WindEquipmentChangeDate
    """.split())

# Column names are the lowercased header names, except for three that clash with SQL keywords.
_COLUMN_RENAMES = {"DATE": "obs_date", "NAME": "station_name", "SOURCE": "source_code"}
RAW_COLUMNS = tuple(_COLUMN_RENAMES.get(name, name.lower()) for name in HEADER)

# Raw columns that identify a reading's station, timestamp and location.
IDENTITY_COLUMNS = ("station", "obs_date", "latitude", "longitude")
LOCATION_COLUMNS = ("lat", "lon")


class Measure(NamedTuple):
    """An hourly measure, defined by its CSV header name and its numeric output column name."""

    header: str
    name: str

    @property
    def cell(self) -> str:
        """The name of the raw string column."""
        return self.header.lower()

    @property
    def field(self) -> str:
        """The label used in long-format tables and map layers."""
        return self.header.removeprefix("Hourly")


ALTIMETER = Measure("HourlyAltimeterSetting", "altimeter")
DEW_POINT = Measure("HourlyDewPointTemperature", "dew_point")
DRY_BULB = Measure("HourlyDryBulbTemperature", "dry_bulb")
PRECIPITATION = Measure("HourlyPrecipitation", "precipitation")
PRESENT_WEATHER = Measure("HourlyPresentWeatherType", "present_weather")
PRESSURE_CHANGE = Measure("HourlyPressureChange", "pressure_change")
PRESSURE_TENDENCY = Measure("HourlyPressureTendency", "pressure_tendency")
HUMIDITY = Measure("HourlyRelativeHumidity", "humidity")
SKY = Measure("HourlySkyConditions", "sky")
SEA_LEVEL_PRESSURE = Measure("HourlySeaLevelPressure", "sea_level_pressure")
STATION_PRESSURE = Measure("HourlyStationPressure", "station_pressure")
VISIBILITY = Measure("HourlyVisibility", "visibility")
WET_BULB = Measure("HourlyWetBulbTemperature", "wet_bulb")
WIND_DIRECTION = Measure("HourlyWindDirection", "wind_direction")
WIND_GUST = Measure("HourlyWindGustSpeed", "wind_gust")
WIND_SPEED = Measure("HourlyWindSpeed", "wind_speed")

MEASURES = (
    ALTIMETER,
    DEW_POINT,
    DRY_BULB,
    PRECIPITATION,
    PRESENT_WEATHER,
    PRESSURE_CHANGE,
    PRESSURE_TENDENCY,
    HUMIDITY,
    SKY,
    SEA_LEVEL_PRESSURE,
    STATION_PRESSURE,
    VISIBILITY,
    WET_BULB,
    WIND_DIRECTION,
    WIND_GUST,
    WIND_SPEED,
)

# The field request used when a job does not specify one, and the measures it selects.
DEFAULT_REQUEST = "WindSpeed, BulbTemperature"
DEFAULT_MEASURES = (DRY_BULB, WET_BULB, WIND_SPEED)


def build_string_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema that declares every given column as a string."""
    return ", ".join(f"{column} string" for column in columns)


def build_measure_schema(measures: Iterable[Measure]) -> str:
    """Return a DDL schema with one double column per measure."""
    return ", ".join(f"{measure.name} double" for measure in measures)


OBSERVATION_SCHEMA = (
    f"{build_string_schema(RAW_COLUMNS)}, data_year int, landed_at timestamp_ntz"
)


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing the missing columns if `df` lacks any of `columns`."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise ValueError(f"input lacks the columns {', '.join(missing_columns)}")
