"""Ordinary least squares with standard errors, computed in a single pass over the data."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, covar_pop

from fareweather import datasets
from fareweather.functions.numbers import variance
from fareweather.functions.weather import RAINY, SNOWY
from fareweather.operators.trips import filter_card_trips_with_tip
from fareweather.sources import inputs

# Features are considered collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def weather_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress card tip percentage on distance, temperature, wind speed, rain and snow."""
    trips = filter_card_trips_with_tip(
        datasets.read_trips_with_weather(spark, data_dir),
        inputs.read_payment_types(spark, data_dir),
    ).filter("temperature IS NOT NULL AND wind_speed IS NOT NULL")
    features = {
        "distance_km": col("distance_km"),
        "temperature": col("temperature"),
        "wind_speed": col("wind_speed"),
        "rainy": col("weather_category") == RAINY,
        "snowy": col("weather_category") == SNOWY,
    }
    summary = fit_least_squares(trips, col("tip_percentage"), features)
    return summary.withColumnRenamed("num_rows", "num_trips")


def fit_least_squares(
    df: DataFrame, response: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Fit OLS and return ``coefficient``, ``standard_error`` and ``num_rows`` for each ``term``.

    The intercept comes first. Coefficients and standard errors are null if the solution is not
    unique or there are no residual degrees of freedom. Spark aggregates centred moments, which are
    numerically stable over many rows, and only the small covariance matrix is solved on the driver.
    """
    variables = [*features.values(), response]
    names = [f"x{i}" for i in range(len(variables))]
    index_pairs = list(combinations_with_replacement(range(len(names)), 2))
    num_rows, means, moments = (
        df.select([variable.cast("double") for variable in variables])
        .toDF(*names)
        .agg(
            count("*"),
            array(*map(avg, names)),
            array(
                *(_population_covariance(names[i], names[j]) for i, j in index_pairs)
            ),
        )
        .first()
    )
    covariance = np.empty((len(names), len(names)))
    for (i, j), moment in zip(index_pairs, moments, strict=True):
        covariance[i, j] = covariance[j, i] = moment
    nulls = [None] * len(names)
    coefficients, std_errors = _solve_normal_equations(
        num_rows, np.array(means), covariance
    ) or (nulls, nulls)
    summary = {
        "term": ["intercept", *features],
        "coefficient": pa.array(coefficients, pa.float64()),
        "standard_error": pa.array(std_errors, pa.float64()),
        "num_rows": [num_rows] * len(names),
    }
    return df.sparkSession.createDataFrame(pa.table(summary))


def _population_covariance(col1: str, col2: str) -> Column:
    return variance(col1) if col1 == col2 else covar_pop(col1, col2)


def _solve_normal_equations(
    num_rows: int, means: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Compute coefficients and standard errors from moments. The last variable is the response."""
    degrees_of_freedom = num_rows - len(means)
    if degrees_of_freedom <= 0 or not np.isfinite(covariance).all():
        return None
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    if not stddevs.all():
        return None
    scale = np.outer(stddevs, stddevs)
    correlation = covariance[:-1, :-1] / scale
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    inverse_covariance = np.linalg.inv(correlation) / scale
    feature_means = means[:-1]
    slopes = inverse_covariance @ covariance[:-1, -1]
    residual_variance = max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)
    variance_factors = np.r_[
        1 + feature_means @ inverse_covariance @ feature_means,
        np.diag(inverse_covariance),
    ]
    return np.r_[means[-1] - slopes @ feature_means, slopes], np.sqrt(
        variance_factors * residual_variance / degrees_of_freedom
    )
