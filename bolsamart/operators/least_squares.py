"""Per-group linear regression, computed from a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, var_pop, when

# Relative variation below this is rounding noise: the feature is constant or collinear.
NUMERICAL_TOLERANCE = 1e-12


def _covariance_column_name(row: int, column: int) -> str:
    return f"_covariance_{row}_{column}"


def _eliminate(moments: DataFrame, pivot: int, width: int) -> DataFrame:
    """Apply one Gauss-Jordan step to the normal equations. A redundant feature gets slope 0."""
    variance = col(_covariance_column_name(pivot, pivot))
    is_informative = variance > col(f"_noise_{pivot}")
    updates = {}
    for column in range(pivot + 1, width + 1):
        scaled = when(
            is_informative, col(_covariance_column_name(pivot, column)) / variance
        ).otherwise(0.0)
        for row in range(width):
            reduced = (
                col(_covariance_column_name(row, column))
                - col(_covariance_column_name(row, pivot)) * scaled
            )
            updates[_covariance_column_name(row, column)] = (
                scaled if row == pivot else reduced
            )
    return moments.withColumns(updates)


def fit(
    df: DataFrame, group: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Fit ordinary least squares per group, returning `observations`, `intercept` and `slopes`.

    With collinear features the slopes are not unique, but the fitted values are still exact.
    """
    variables = [*features, target]
    width = len(features)
    covariances = (
        covar_pop(variables[row], variables[column]).alias(
            _covariance_column_name(row, column)
        )
        for row, column in product(range(width), range(width + 1))
    )
    noise_floors = (
        (
            NUMERICAL_TOLERANCE * var_pop(name) + (NUMERICAL_TOLERANCE * avg(name)) ** 2
        ).alias(f"_noise_{i}")
        for i, name in enumerate(features)
    )
    moments = df.groupBy(*group).agg(
        count("*").alias("observations"),
        array(*map(avg, variables)).alias("_means"),
        *covariances,
        *noise_floors,
    )
    for pivot in range(width):
        moments = _eliminate(moments, pivot, width)
    means = col("_means")
    slopes = [col(_covariance_column_name(row, width)) for row in range(width)]
    intercept = means[width] - sum(slope * means[i] for i, slope in enumerate(slopes))
    return moments.select(
        *group,
        "observations",
        intercept.alias("intercept"),
        array(*slopes).alias("slopes"),
    )


def prediction(features: Sequence[str]) -> Column:
    """Return the fitted value for a row that has been joined to its group's `fit` result."""
    terms = (col("slopes")[i] * col(name) for i, name in enumerate(features))
    return sum(terms, col("intercept"))
