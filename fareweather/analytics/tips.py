"""Tip and payment type reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.numbers import total, variance
from fareweather.functions.weather import fill_unknown
from fareweather.operators.trips import with_payment_name
from fareweather.sources import inputs


def tips_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tip frequency and size by distance bucket."""
    return (
        datasets.read_valid_trips(spark, data_dir)
        .groupBy("distance_bucket")
        .agg(
            count("*").alias("num_trips"),
            count_if(col("tip_percentage") > 0).alias("tipped_trips"),
            avg("tip_amount").alias("avg_tip_amount"),
            avg("tip_percentage").alias("avg_tip_percentage"),
            avg("fare_amount").alias("avg_fare_amount"),
        )
    )


def distance_tip_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlation and linear regression of tip percentage on distance.

    Returns one row for all trips and one for card trips. Cash tips are not recorded, so the card
    row is the one that reflects actual tipping behaviour.
    """

    def fit_regression(trip_set: str, condition: Column) -> Column:
        tip = when(condition, col("tip_percentage"))
        km = when(condition, col("distance_km"))
        covariance = covar_pop(tip, km)
        slope = try_divide(covariance, variance(km))
        return struct(
            lit(trip_set).alias("trip_set"),
            count(tip).alias("num_trips"),
            try_divide(covariance, sqrt(variance(tip) * variance(km))).alias(
                "correlation"
            ),
            slope.alias("slope"),
            (avg(tip) - slope * avg(km)).alias("intercept"),
        )

    trips = datasets.read_valid_trips(spark, data_dir).filter(
        "tip_percentage IS NOT NULL"
    )
    regressions = array(
        fit_regression("all", lit(True)),
        fit_regression("card", col("payment_type") == inputs.CARD),
    )
    return (
        with_payment_name(trips, inputs.read_payment_types(spark, data_dir))
        .agg(regressions.alias("lines"))
        .select(inline("lines"))
    )


def weather_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip statistics by observed weather category and payment type."""
    trips = datasets.read_trips_with_weather(spark, data_dir).filter(
        "tip_percentage IS NOT NULL"
    )
    return (
        with_payment_name(trips, inputs.read_payment_types(spark, data_dir))
        .groupBy(fill_unknown("weather_category"), "payment_type")
        .agg(
            count("*").alias("num_trips"),
            (count_if(col("tip_percentage") > 0) / count("*")).alias("tipped_share"),
            avg("tip_percentage").alias("avg_tip_percentage"),
            stddev_samp("tip_percentage").alias("stddev_tip_percentage"),
        )
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trip share and revenue per payment code, including unmapped codes."""
    monthly = (
        datasets.read_valid_trips(spark, data_dir)
        .groupBy(clock.month_start("pickup_datetime").alias("month"), "payment_type")
        .agg(
            count("*").alias("num_trips"),
            F.sum("fare_amount").alias("fare_total"),
            total("tip_amount").alias("tip_total"),
        )
    )
    month_trips = F.sum("num_trips").over(Window.partitionBy("month"))
    return with_payment_name(
        monthly, inputs.read_payment_types(spark, data_dir)
    ).select(
        clock.format_month("month").alias("pickup_month"),
        "payment_code",
        "payment_type",
        "num_trips",
        (col("num_trips") / month_trips).alias("trip_share"),
        "fare_total",
        "tip_total",
    )
