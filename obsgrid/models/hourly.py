"""Models that estimate wet-bulb temperature and precipitation from a station's other measurements.

Both models are trained on the years before `first_test_year`, saved under `model_dir`, and
reloaded from there for scoring.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, when, year

from obsgrid.functions.weather import is_trace
from obsgrid.models.regression import FIRST_TEST_YEAR, clamp, feature_vector, fit_linear
from obsgrid.operators.readings import parse_dated_readings
from obsgrid.schema import (
    ALTIMETER,
    DEW_POINT,
    DRY_BULB,
    HUMIDITY,
    PRECIPITATION,
    SEA_LEVEL_PRESSURE,
    WET_BULB,
    WIND_SPEED,
)
from obsgrid.session import checkpoint

_WET_BULB_MODEL = "wet_bulb.model"
_PRECIPITATION_MODEL = "precipitation.model"
_STANDARD_PRESSURE_INHG = 29.92


def impute_wet_bulb(
    raw_df: DataFrame, model_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Add a wet-bulb `estimate` to every reading that has a temperature and a dew point."""
    readings = (
        parse_dated_readings(raw_df, [DRY_BULB, DEW_POINT, WET_BULB])
        .select("station", "ts", "dry_bulb", "dew_point", "wet_bulb")
        .withColumn("held_out", year("ts") >= first_test_year)
    )
    readings = checkpoint(readings).dropna(subset=["dry_bulb", "dew_point"])
    labelled_df = readings.filter(~col("held_out") & col("wet_bulb").isNotNull())
    if labelled_df.isEmpty():
        return readings.withColumn("estimate", lit(None).cast("double"))
    wet_bulb_depression = clamp(col("dry_bulb") - col("wet_bulb"), -150, 150)
    train_df = labelled_df.select(
        _wet_bulb_features().alias("features"), wet_bulb_depression.alias("label")
    )
    fit_linear(train_df, trim=2.0).write().overwrite().save(
        f"{model_dir}/{_WET_BULB_MODEL}"
    )
    return estimate_wet_bulb(readings, model_dir)


def estimate_wet_bulb(readings: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's `estimate` to readings with `dry_bulb` and `dew_point`."""
    model = LinearRegressionModel.load(f"{model_dir}/{_WET_BULB_MODEL}")
    scored = model.transform(readings.withColumn("features", _wet_bulb_features()))
    estimate = col("dry_bulb") - F.round("prediction", 3)
    return scored.select(*readings.columns, estimate.alias("estimate"))


def classify_precipitation(
    raw_df: DataFrame, model_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return the precipitation `probability` and the `is_wet` label for each reading in the test years."""
    measures = [
        DRY_BULB,
        DEW_POINT,
        HUMIDITY,
        SEA_LEVEL_PRESSURE,
        ALTIMETER,
        WIND_SPEED,
    ]
    trace = is_trace(col(PRECIPITATION.cell)).alias("trace")
    is_wet = when(col("trace"), True).otherwise(col("precipitation") > 0)
    readings = parse_dated_readings(raw_df, [*measures, PRECIPITATION], [trace]).select(
        "station", "ts", is_wet.alias("is_wet"), *(measure.name for measure in measures)
    )
    readings = checkpoint(readings).dropna(subset=["dry_bulb", "dew_point"])
    is_test = year("ts") >= first_test_year
    labelled_df = readings.filter(~is_test & col("is_wet").isNotNull())
    if labelled_df.isEmpty():
        scored = readings.filter(is_test).withColumn(
            "probability", lit(None).cast("double")
        )
    else:
        label = col("is_wet").cast("double").alias("label")
        train_df = labelled_df.select(
            _precipitation_features().alias("features"), label
        )
        classifier = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-5)
        classifier.fit(train_df).write().overwrite().save(
            f"{model_dir}/{_PRECIPITATION_MODEL}"
        )
        scored = estimate_precipitation(readings.filter(is_test), model_dir)
    return scored.select("station", "ts", "is_wet", "probability")


def estimate_precipitation(readings: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's `probability` to typed readings."""
    model = LogisticRegressionModel.load(f"{model_dir}/{_PRECIPITATION_MODEL}")
    scored = model.transform(readings.withColumn("features", _precipitation_features()))
    probability = F.round(vector_to_array(col("probability"))[1], 4)
    return scored.select(*readings.columns, probability.alias("probability"))


def _wet_bulb_features() -> Column:
    """Build features for wet-bulb depression, a fraction of the dew-point spread that grows with temperature."""
    scaled_temp = clamp(col("dry_bulb"), -60, 130) / 50
    spread = clamp(col("dry_bulb") - col("dew_point"), -100, 150)
    capped_spread = clamp(spread, 0, 50)
    return feature_vector(
        scaled_temp,
        spread,
        capped_spread,
        capped_spread * scaled_temp,
        capped_spread * capped_spread / 50,
    )


def _precipitation_features() -> Column:
    """Build features for the conditions associated with precipitation: near-saturation, low pressure and wind."""
    spread = clamp(col("dry_bulb") - col("dew_point"), 0, 30)
    humidity = when(col("humidity").between(0, 100), col("humidity") - 75)
    pressure = coalesce(
        *(
            when(col(name).between(27, 32), col(name) - _STANDARD_PRESSURE_INHG)
            for name in ("sea_level_pressure", "altimeter")
        )
    )
    return feature_vector(
        spread,
        sqrt(spread),
        clamp(col("dry_bulb"), -60, 130),
        humidity,
        pressure,
        pressure.isNull(),
        clamp(col("wind_speed"), 0, 50) - 8,
    )
