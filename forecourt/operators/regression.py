"""Per-group least squares regression, using moments that Spark aggregates before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, var_pop, when


def fit_two_predictor_regression(
    df: DataFrame,
    keys: Sequence[str],
    target: Column,
    predictors: Mapping[str, Column],
    max_correlation: float = 0.9999,
) -> DataFrame:
    """Regress `target` on two predictors in each group.

    Returns the row count (`rows`), the `intercept` and a slope named after each predictor. All
    three coefficients are null if a predictor is constant or the two are nearly collinear.
    """
    (x_name, x), (z_name, z) = predictors.items()
    observations = df.select(*keys, target.alias("_y"), x.alias("_x"), z.alias("_z"))
    var_x = var_pop("_x")
    var_z = var_pop("_z")
    cov_xz = covar_pop("_x", "_z")
    cov_xy = covar_pop("_x", "_y")
    cov_zy = covar_pop("_z", "_y")
    is_solvable = (
        (F.min("_x") < F.max("_x"))
        & (F.min("_z") < F.max("_z"))
        & (cov_xz * cov_xz <= max_correlation**2 * var_x * var_z)
    )
    determinant = when(is_solvable, var_x * var_z - cov_xz * cov_xz)
    x_slope = (cov_xy * var_z - cov_zy * cov_xz) / determinant
    z_slope = (cov_zy * var_x - cov_xy * cov_xz) / determinant
    return observations.groupBy(*keys).agg(
        count("*").alias("rows"),
        (avg("_y") - x_slope * avg("_x") - z_slope * avg("_z")).alias("intercept"),
        x_slope.alias(x_name),
        z_slope.alias(z_name),
    )
