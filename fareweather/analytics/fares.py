"""Tariff estimation from metered fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, covar_pop, when

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.numbers import variance

# Distance and duration are treated as collinear when 1 - r^2 does not exceed this tolerance.
_COLLINEARITY_TOLERANCE = 1e-6


def monthly_tariff(
    spark: SparkSession,
    data_dir: str,
    *,
    standard_km: float = 5.0,
    standard_minutes: float = 15.0,
) -> DataFrame:
    """Estimate each month's tariff: a base fare, and rates per kilometre and per minute.

    Coefficients are fitted by least squares on trips with a positive fare, and are null if the
    solution is not unique. Unlike the mean fare, ``standard_fare`` prices the same reference trip
    every month, so it distinguishes tariff increases from longer trips.
    """
    fare = "fare_amount"
    km = "distance_km"
    minutes = "trip_duration_minutes"
    variance_product = variance(km) * variance(minutes)
    covariance = covar_pop(km, minutes)
    determinant = variance_product - covariance * covariance
    divisor = when(
        determinant > _COLLINEARITY_TOLERANCE * variance_product, determinant
    )
    per_km, per_minute = (
        (
            covar_pop(fare, feature) * variance(other)
            - covar_pop(fare, other) * covariance
        )
        / divisor
        for feature, other in ((km, minutes), (minutes, km))
    )
    base_fare = avg(fare) - per_km * avg(km) - per_minute * avg(minutes)
    return (
        datasets.read_valid_trips(spark, data_dir)
        .filter(col(fare) > 0)
        .groupBy(clock.month_start("pickup_datetime").alias("pickup_month"))
        .agg(
            count("*").alias("num_trips"),
            base_fare.alias("base_fare"),
            per_km.alias("per_km"),
            per_minute.alias("per_minute"),
            (base_fare + standard_km * per_km + standard_minutes * per_minute).alias(
                "standard_fare"
            ),
        )
        .withColumn("pickup_month", clock.format_month("pickup_month"))
    )
