"""Climate zones: k-means clustering of locations by mean temperature, seasonal range and wind speed."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from obsgrid.models.regression import feature_vector
from obsgrid.schema import LOCATION_COLUMNS
from obsgrid.session import checkpoint

FEATURES = ("mean_temperature", "temperature_range", "mean_wind")

_ZONES_MODEL = "zones.model"
_LOCATIONS_PER_TASK = 50_000
_MIN_TASKS = 8


def climate_features(monthly_means: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each location that has monthly means of both temperature and wind speed."""
    features = monthly_means.groupBy(*LOCATION_COLUMNS).agg(
        avg("dry_bulb"), F.max("dry_bulb") - F.min("dry_bulb"), avg("wind_speed")
    )
    return features.toDF(*LOCATION_COLUMNS, *FEATURES).dropna(subset=FEATURES)


def fit_climate_zones(
    monthly_means: DataFrame, model_dir: str, num_zones: int = 8, seed: int = 0
) -> DataFrame:
    """Fit the scaler and k-means pipeline, save it under `model_dir`, and assign each location a `zone`."""
    locations = checkpoint(climate_features(monthly_means))
    num_locations = locations.count()
    if num_locations == 0:
        return locations.withColumn("zone", lit(0))
    # Initial centroids are sampled by row position, so partitioning and order must depend only on the data.
    num_partitions = max(_MIN_TASKS, num_locations // _LOCATIONS_PER_TASK)
    training_df = locations.repartition(
        num_partitions, *LOCATION_COLUMNS
    ).sortWithinPartitions(*LOCATION_COLUMNS)
    stages = [
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=num_zones, seed=seed, tol=0.01, predictionCol="zone"),
    ]
    Pipeline(stages=stages).fit(
        _with_feature_vector(training_df)
    ).write().overwrite().save(f"{model_dir}/{_ZONES_MODEL}")
    return assign_zones(locations, model_dir)


def assign_zones(locations: DataFrame, model_dir: str) -> DataFrame:
    """Add the `zone` predicted from `FEATURES` by the saved model. Also works for unseen locations."""
    predictions = PipelineModel.load(f"{model_dir}/{_ZONES_MODEL}").transform(
        _with_feature_vector(locations)
    )
    return predictions.select(*locations.columns, "zone")


def _with_feature_vector(locations: DataFrame) -> DataFrame:
    # Round away floating-point noise in the means, which depends on summation order.
    return locations.withColumn(
        "unscaled", feature_vector(*(F.round(f, 6) for f in FEATURES))
    )
