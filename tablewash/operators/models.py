"""Multivariate models for imputation and outlier detection, complementing the univariate median rule."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.columns import column, columns
from tablewash.functions.numbers import is_finite
from tablewash.operators.group_lookup import with_scalar_columns
from tablewash.operators.outliers import null_median_outliers
from tablewash.settings import OUTLIER_FACTOR

# A correlation matrix with an eigenvalue below this is singular up to rounding error.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _Moments:
    mean: np.ndarray
    covariance: np.ndarray


def impute_by_regression(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    keep: Sequence[str],
    factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Replace missing values and outliers in `target` with a least-squares prediction from `predictors`.

    Returns:
        The `keep` columns, `target` and `method`: 'observed', 'model', or 'mean' when a predictor
        is also missing or invalid, or the fit has no unique solution.
    """
    cleaned_df = _null_invalid_values(df, [*predictors, target], keep, factor)
    prediction = F.lit(None).cast("double")
    moments = _compute_moments(cleaned_df, [*predictors, target])
    if moments and _is_invertible(moments.covariance[:-1, :-1]):
        coefficients = np.linalg.solve(
            moments.covariance[:-1, :-1], moments.covariance[:-1, -1]
        )
        prediction = _centred_weighted_sum(
            predictors, moments.mean[:-1], coefficients
        ) + float(moments.mean[-1])
    observed = column(target)
    method = (
        F.when(observed.isNotNull(), "observed")
        .when(prediction.isNotNull(), "model")
        .otherwise("mean")
    )
    return with_scalar_columns(
        cleaned_df, cleaned_df.agg(F.avg(observed).alias("_mean"))
    ).select(
        *columns(keep),
        F.coalesce(observed, prediction, "_mean").alias(target),
        method.alias("method")
    )


def detect_multivariate_outliers(
    df: DataFrame,
    names: Sequence[str],
    keep: Sequence[str],
    cutoff: float,
    factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Score each row by its squared Mahalanobis distance and flag outliers.

    Returns:
        The `keep` columns, `score` and `is_outlier`, which is true above `cutoff`. The score is null
        for rows with a value that fails the median rule, and for all rows if the covariance matrix
        is not invertible.
    """
    cleaned_df = _null_invalid_values(df, names, keep, factor)
    score = F.lit(None).cast("double")
    moments = _compute_moments(cleaned_df, names)
    if moments and _is_invertible(moments.covariance):
        whitening_matrix = np.linalg.inv(np.linalg.cholesky(moments.covariance))
        components = [
            _centred_weighted_sum(names, moments.mean, weights)
            for weights in whitening_matrix
        ]
        score = sum(component * component for component in components)
    scored_df = cleaned_df.select(*columns(keep), score.alias("score"))
    return scored_df.withColumn(
        "is_outlier", F.coalesce(F.col("score") > cutoff, F.lit(False))
    )


def _null_invalid_values(
    df: DataFrame, names: Sequence[str], keep: Sequence[str], factor: float
) -> DataFrame:
    numeric_df = df.select(
        *columns(keep), *(column(name).cast("double").alias(name) for name in names)
    )
    masked_df = null_median_outliers(numeric_df, names, factor)
    return masked_df.withColumns(
        {name: F.when(is_finite(column(name)), column(name)) for name in names}
    )


def _compute_moments(df: DataFrame, names: Sequence[str]) -> _Moments | None:
    """Return the means and sample covariance of the complete rows, or None if there are fewer than two."""
    cols = columns(names)
    means_expr = F.array(*(F.avg(col) for col in cols))
    covariances_expr = F.array(
        *(F.covar_samp(a, b) for a, b in combinations_with_replacement(cols, 2))
    )
    n_rows, means, upper_triangle = (
        df.select(*cols)
        .dropna()
        .agg(F.count("*"), means_expr, covariances_expr)
        .first()
    )
    if n_rows < 2:
        return None
    covariance = np.zeros((len(names), len(names)))
    covariance[np.triu_indices(len(names))] = upper_triangle
    return _Moments(np.array(means), covariance + np.triu(covariance, 1).T)


def _is_invertible(covariance: np.ndarray) -> bool:
    """Check invertibility using the correlation matrix, so the result is independent of the measures' units."""
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and (stddevs > 0).all()):
        return False
    return bool(
        np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        > _SINGULARITY_TOLERANCE
    )


def _centred_weighted_sum(
    names: Sequence[str], means: np.ndarray, weights: np.ndarray
) -> Column:
    terms = zip(names, means.tolist(), weights.tolist(), strict=True)
    return sum((column(name) - mean) * weight for name, mean, weight in terms)
