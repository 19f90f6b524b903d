"""Principal component analysis of monthly temperature anomalies across locations."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    split,
    struct,
    transform,
    try_element_at,
)

from obsgrid.functions.times import month_index
from obsgrid.schema import LOCATION_COLUMNS
from obsgrid.session import checkpoint

_MIN_SINGULAR_VALUE = 1e-3
_LOADINGS_SCHEMA = "pattern int, month string, loading double, variance_share double"


class AnomalyPatterns(NamedTuple):
    """The `loading` per pattern and month, and the `score` per pattern and location."""

    loadings: DataFrame
    scores: DataFrame


def compute_anomaly_patterns(
    monthly: DataFrame, n_components: int = 3
) -> AnomalyPatterns:
    """Compute the leading singular vectors of the location-by-month matrix of temperature anomalies.

    Location rows stay distributed. Only the month-by-month Gram matrix, whose size depends solely
    on the number of months, is decomposed on the driver.
    """
    season_window = Window.partitionBy(
        *LOCATION_COLUMNS, month_index(col("month")) % 12
    )
    anomaly = col("dry_bulb") - avg("dry_bulb").over(season_window)
    valid_df = monthly.filter(col("dry_bulb").isNotNull())
    anomalies = checkpoint(
        valid_df.select(*LOCATION_COLUMNS, "month", anomaly.alias("anomaly"))
    )
    squares_by_month = dict(
        anomalies.groupBy("month").agg(F.sum(col("anomaly") ** 2)).collect()
    )
    months = sorted(squares_by_month)
    total_squares = sum(squares_by_month.values())

    rows = []
    if total_squares >= _MIN_SINGULAR_VALUE**2:
        vectors, variance_ratios = _compute_principal_axes(
            anomalies, months, min(n_components, len(months))
        )
        for pattern, (vector, variance_ratio) in enumerate(
            zip(vectors, variance_ratios.tolist()), start=1
        ):
            if variance_ratio * total_squares >= _MIN_SINGULAR_VALUE**2:
                sign_normalised = vector * np.sign(
                    vector[np.abs(vector).round(9).argmax()]
                )
                rows += [
                    (pattern, *entry, variance_ratio)
                    for entry in zip(months, sign_normalised.tolist())
                ]
    loadings = monthly.sparkSession.createDataFrame(rows, _LOADINGS_SCHEMA)
    scores = (
        anomalies.join(broadcast(loadings), "month")
        .groupBy("pattern", *LOCATION_COLUMNS)
        .agg(F.sum(col("anomaly") * col("loading")).alias("score"))
    )
    return AnomalyPatterns(loadings, scores)


def _compute_principal_axes(
    anomalies: DataFrame, months: list[str], n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the right singular vectors and their explained variance ratios.

    PCA centres each month's column. Adding a negated copy of every row zeroes the means, making that a no-op.
    """
    by_month = map_from_entries(collect_list(struct("month", "anomaly")))
    row = transform(
        split(lit(",".join(months)), ","),
        lambda month: col("sign")
        * coalesce(try_element_at("by_month", month), lit(0.0)),
    )
    mirrored = (
        anomalies.groupBy(*LOCATION_COLUMNS)
        .agg(by_month.alias("by_month"))
        .withColumn("sign", explode(lit([1.0, -1.0])))
        .select(array_to_vector(row).alias("row"))
    )
    model = PCA(k=n_components, inputCol="row").fit(checkpoint(mirrored))
    return model.pc.toArray().T, model.explainedVariance.toArray()
