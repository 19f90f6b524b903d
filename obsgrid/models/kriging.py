"""Regression kriging of each measure onto a global grid, with per-cell uncertainty.

A measure is modelled as a trend, linear in elevation and the cosine of latitude, plus a residual whose
correlation decays exponentially with distance. Residuals are first averaged per spatial cube into support
points. Every location contributes, but the number of variogram pairs and the size of each cell's linear
system are bounded by the number of cubes on the globe, not by the number of locations.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    explode,
    flatten,
    greatest,
    lit,
    pandas_udf,
    radians,
    sequence,
    sin,
    sort_array,
    sqrt,
)

from obsgrid.models.regression import fit_plane
from obsgrid.operators.heatmaps import explode_cells_in_radius
from obsgrid.operators.means import weighted_mean
from obsgrid.operators.readings import filter_valid_coordinates
from obsgrid.operators.spatial import (
    AXES,
    CUBE_COLUMNS,
    join_within_radius,
    with_cube,
    with_position,
)
from obsgrid.session import checkpoint, get_default_task_count

_SUPPORT_KM = 100.0
_LAG_KM = 100.0
_LONGEST_LAG_KM = 1_500.0
_CANDIDATE_RANGES_KM = np.geomspace(50, 5_000, 41)
_CANDIDATE_CORRELATED_SHARES = np.linspace(0, 0.99, 100)


class KrigingModel(NamedTuple):
    """A fitted model with one row of `parameters` per field, and the `supports` with their mean residuals.

    The parameters describe the trend (`level`, `per_metre`, `pole_to_equator`, `mean_elevation`) and the
    variogram (`nugget`, `sill`, `range_km`).
    """

    parameters: DataFrame
    supports: DataFrame


def fit_kriging(points: DataFrame) -> KrigingModel:
    """Fit the trend and variogram to map points with a nullable `elevation`."""
    points = checkpoint(
        filter_valid_coordinates(points).where(col("value").isNotNull())
    )
    mean_elevations = (
        points.groupBy("field")
        .agg(avg("elevation").alias("mean_elevation"))
        .fillna(0.0)
    )
    points = _join_field_table(points, mean_elevations).withColumns(
        {
            "elevation": coalesce("elevation", "mean_elevation"),
            "cosine": cos(radians("lat")),
        }
    )
    fits = points.groupBy("field", "mean_elevation").agg(
        fit_plane("value", "elevation", "cosine").alias("fit")
    )
    trends = fits.select("field", "mean_elevation", "fit.*")
    trends = checkpoint(
        trends.withColumnsRenamed({"first": "per_metre", "second": "pole_to_equator"})
    )

    residuals = _join_field_table(points.drop("mean_elevation"), trends).withColumn(
        "residual", col("value") - _trend(col("lat"))
    )
    mean_lon = F.degrees(atan2(avg(sin(radians("lon"))), avg(cos(radians("lon")))))
    by_cube = with_cube(with_position(residuals), _SUPPORT_KM).groupBy(
        "field", *CUBE_COLUMNS
    )
    supports = by_cube.agg(
        mean_lon.alias("lon"),
        *(avg(name).alias(name) for name in ("lat", "elevation", "residual")),
    )
    supports = checkpoint(supports.drop(*CUBE_COLUMNS))
    return KrigingModel(
        checkpoint(trends.join(_fit_field_variograms(supports), "field")), supports
    )


def predict_kriging_grid(
    model: KrigingModel, degrees: float = 2.0, radius_km: float = 600.0
) -> DataFrame:
    """Predict `value` and its standard error, `uncertainty`, at the centre of every cell.

    Both apply to a station at the cell's `elevation`, which is interpolated from the `supports` within
    `radius_km`. Cells with no supports fall back to the trend, with the full residual variance.
    """

    @pandas_udf("residual double, explained double")
    def solve(supports: pd.Series, sill: pd.Series, nugget: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_krige_cell, supports, sill, nugget))

    cell_supports = _join_field_table(
        explode_cells_in_radius(with_position(model.supports), radius_km, degrees),
        model.parameters,
    )
    support = array(
        *(col(name) / col("range_km") for name in (*AXES, "km")), "residual"
    )
    cell_keys = ["field", "cell_row", "cell_col"]
    idw_weight = 1 / greatest(col("km"), lit(1.0)) ** 2
    kriged = (
        cell_supports.repartition(
            get_default_task_count(cell_supports.sparkSession), *cell_keys
        )
        .groupBy(*cell_keys, "sill", "nugget")
        .agg(
            count("*").cast("int").alias("supports"),
            weighted_mean(col("elevation"), idw_weight).alias("elevation"),
            flatten(sort_array(collect_list(support))).alias("system"),
        )
        .select(
            *cell_keys,
            "supports",
            "elevation",
            solve("system", "sill", "nugget").alias("kriged"),
        )
        .select(*cell_keys, "supports", "elevation", "kriged.*")
    )

    def explode_indexes(extent: int) -> Column:
        return explode(sequence(lit(0), lit(round(extent / degrees) - 1)))

    grid = model.parameters.withColumn("cell_row", explode_indexes(180)).withColumn(
        "cell_col", explode_indexes(360)
    )
    cells = grid.join(kriged, cell_keys, "left").fillna(
        0, ["supports", "residual", "explained"]
    )
    centre_lat = (col("cell_row") + 0.5) * degrees - 90
    variance = greatest(col("nugget") + col("sill") - col("explained"), lit(0.0))
    return cells.withColumn(
        "elevation", coalesce("elevation", "mean_elevation")
    ).select(
        *cell_keys,
        "supports",
        "elevation",
        (_trend(centre_lat) + col("residual")).alias("value"),
        sqrt(variance).alias("uncertainty"),
    )


def _join_field_table(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Broadcast join a lookup table with one row per field (at most 16 rows)."""
    return df.join(broadcast(lookup_df), "field")


def _trend(lat: Column) -> Column:
    latitude_term = col("pole_to_equator") * cos(radians(lat))
    return col("level") + col("per_metre") * col("elevation") + latitude_term


def _fit_field_variograms(supports: DataFrame) -> DataFrame:
    """Fit each field's variogram to the semivariances of its supports, binned by distance."""
    pairs = join_within_radius(supports, supports, _LONGEST_LAG_KM, on=["field"])
    lags = pairs.groupBy("field", ceil(col("km") / _LAG_KM).alias("lag")).agg(
        count("*").alias("pairs"),
        avg("km").alias("km"),
        avg((col("residual") - col("neighbour_residual")) ** 2 / 2).alias(
            "semivariance"
        ),
        avg(col("residual") ** 2).alias("variance"),
    )
    schema = "field string, nugget double, sill double, range_km double"
    return lags.groupBy("field").applyInPandas(_fit_variogram, schema)


def _fit_variogram(lags: pd.DataFrame) -> pd.DataFrame:
    """Split the residual variance into `nugget` and `sill` using a weighted least squares grid search.

    The variance comes from lag 0, which pairs each support with itself. Short lags get the most weight.
    """
    variance = lags.loc[lags["lag"] == 0, "variance"].iloc[0]
    nonzero_lags = lags[lags["lag"] > 0].sort_values("lag")
    correlation = np.exp(-nonzero_lags["km"].to_numpy() / _CANDIDATE_RANGES_KM[:, None])
    modelled = variance * (
        1 - _CANDIDATE_CORRELATED_SHARES[:, None, None] * correlation
    )
    weights = (nonzero_lags["pairs"] / nonzero_lags["lag"] ** 2).to_numpy()
    loss = (modelled - nonzero_lags["semivariance"].to_numpy()) ** 2 @ weights
    best_share_idx, best_range_idx = np.unravel_index(loss.argmin(), loss.shape)
    sill = variance * _CANDIDATE_CORRELATED_SHARES[best_share_idx]
    params = {
        "nugget": variance - sill,
        "sill": sill,
        "range_km": _CANDIDATE_RANGES_KM[best_range_idx],
    }
    return lags[["field"]].head(1).assign(**params)


def _krige_cell(system: np.ndarray, sill: float, nugget: float) -> dict:
    """Run simple kriging for one cell from its supports' x, y, z, distance (all in range units) and residual."""
    if not sill > 0:
        return {"residual": 0.0, "explained": 0.0}
    supports = system.reshape(-1, 5)
    position = supports[:, :3]
    cell_distance = supports[:, 3]
    residual = supports[:, 4]
    support_cov = sill * np.exp(
        -np.linalg.norm(position[:, None] - position[None, :], axis=2)
    )
    cell_cov = sill * np.exp(-cell_distance)
    weights = np.linalg.solve(support_cov + nugget * np.eye(len(supports)), cell_cov)
    return {"residual": weights @ residual, "explained": weights @ cell_cov}
