"""Least-squares regression helpers and the train/test split by year."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    lit,
    struct,
    var_pop,
    when,
)

# Models are trained on earlier years and tested on this year and later ones.
FIRST_TEST_YEAR = 2003

# Minimal regularisation, so that constant or collinear features still have a solution.
_RIDGE_PENALTY = 1e-6
_DEGENERACY_TOLERANCE = 1e-12


def feature_vector(*features: Column) -> Column:
    """Assemble numeric columns into an ML vector. Nulls become 0, so centre the features first."""
    return array_to_vector(
        array(*(coalesce(f.cast("double"), lit(0.0)) for f in features))
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high] so that outliers cannot distort a fit. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def fit_linear(
    training_df: DataFrame, trim: float | None = None
) -> LinearRegressionModel:
    """Regress `label` on `features` using the normal equations, which need a single aggregation.

    If `trim` is set, refit without the rows whose absolute residual exceeds `trim` times the
    root mean squared error.
    """
    regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    model = regression.fit(training_df)
    if trim is None:
        return model
    max_residual = trim * model.summary.rootMeanSquaredError + _RIDGE_PENALTY
    inliers = model.transform(training_df).filter(
        F.abs(col("label") - col("prediction")) <= max_residual
    )
    return regression.fit(inliers.drop("prediction"))


def fit_plane(target_col: str, x1_col: str, x2_col: str) -> Column:
    """Return an aggregate that fits a least-squares plane: intercept `level`, slopes `first` and `second`.

    If the predictors are collinear or either is constant, only the first non-constant one gets a slope.
    """
    var_x1 = var_pop(x1_col)
    var_x2 = var_pop(x2_col)
    cov_x1_x2 = covar_pop(x1_col, x2_col)
    cov_x1_y = covar_pop(x1_col, target_col)
    cov_x2_y = covar_pop(x2_col, target_col)
    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    x1_varies = var_x1 > _DEGENERACY_TOLERANCE
    x2_varies = var_x2 > _DEGENERACY_TOLERANCE
    is_full_rank = (
        x1_varies & x2_varies & (determinant > _DEGENERACY_TOLERANCE * var_x1 * var_x2)
    )
    slope_x1 = (
        when(is_full_rank, (cov_x1_y * var_x2 - cov_x2_y * cov_x1_x2) / determinant)
        .when(x1_varies, cov_x1_y / var_x1)
        .otherwise(0.0)
    )
    slope_x2 = (
        when(is_full_rank, (cov_x2_y * var_x1 - cov_x1_y * cov_x1_x2) / determinant)
        .when(~x1_varies & x2_varies, cov_x2_y / var_x2)
        .otherwise(0.0)
    )
    intercept = avg(target_col) - slope_x1 * avg(x1_col) - slope_x2 * avg(x2_col)
    return struct(
        intercept.alias("level"), slope_x1.alias("first"), slope_x2.alias("second")
    )
