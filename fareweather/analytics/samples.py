"""Trip sampling, sampling bias reports and sample weighting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt, when

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.numbers import total
from fareweather.operators import sampling
from fareweather.operators.sampling import (
    LOAD_FRACTION,
    SEED,
    STAGING_FRACTION,
    HeadSample,
)
from fareweather.operators.trips import filter_valid_trips
from fareweather.sources import inputs
from fareweather.sources.tables import TRIP_BASE_COLUMNS, TRIP_RECORD

_STRATIFICATION_COLUMNS = ("pickup_hour", "pickup_day_of_week")


def trip_stable_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = LOAD_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample raw records deterministically, regardless of file splits, order or appended data."""
    records = inputs.read_trips(spark, data_dir).select(TRIP_RECORD.names)
    return sampling.deterministic_sample(records, fraction, seed)


def trip_stratified_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = STAGING_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Draw a random sample stratified by hour and weekday, without the staging sample's date bias."""
    trips = datasets.read_valid_trips(spark, data_dir).select(
        *_STRATIFICATION_COLUMNS, *TRIP_BASE_COLUMNS.names
    )
    return sampling.stratified_sample(trips, fraction, seed)


def sampled_hourly_estimates(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = LOAD_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Estimate trips and fares by hour of day from the load sample, with fare standard errors.

    Uses the Horvitz-Thompson estimator: each sampled trip has a weight of ``1 / fraction``.
    """
    weight = 1 / fraction
    records = inputs.read_trips(spark, data_dir, with_origin=True)
    sampled_trips = filter_valid_trips(
        records.filter(sampling.is_sampled(fraction, seed))
    )
    all_hours = spark.range(24, numPartitions=1).selectExpr("int(id) AS pickup_hour")
    fare = col("fare_amount")
    return (
        sampled_trips.select("pickup_hour", fare)
        .unionByName(all_hours, allowMissingColumns=True)
        .groupBy("pickup_hour")
        .agg(
            count(fare).alias("sampled_trips"),
            F.round(weight * count(fare)).cast("bigint").alias("estimated_trips"),
            (weight * total(fare)).alias("estimated_fare_total"),
            sqrt(weight * (weight - 1) * total(fare * fare)).alias(
                "fare_standard_error"
            ),
        )
    )


def sample_ratio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staging sample's daily sampling rate, which shows its bias towards early dates."""
    is_sampled = col("sampled")
    is_original = ~col("sampled")

    def avg_fare_if(condition: Column) -> Column:
        return avg(when(condition, col("fare_amount")))

    return (
        _union_staging_and_sampled_trips(spark, data_dir)
        .groupBy(clock.utc_date("pickup_datetime").alias("pickup_date"))
        .agg(
            count_if(is_original).alias("original_trips"),
            count_if(is_sampled).alias("sampled_trips"),
            (100 * count_if(is_sampled) / count_if(is_original)).alias(
                "sampled_percent"
            ),
            avg_fare_if(is_original).alias("original_avg_fare"),
            avg_fare_if(is_sampled).alias("sampled_avg_fare"),
        )
    )


def sample_raking_weights(
    spark: SparkSession, data_dir: str, *, num_iterations: int = 20
) -> DataFrame:
    """Compute raking weights that match the staging sample to its quarter's marginal totals.

    Spark counts the sample and the population by hour, weekday and distance bucket. Iterative
    proportional fitting then runs on the driver, as that table has at most 24 x 7 x 3 cells.
    """
    margin_columns = [*_STRATIFICATION_COLUMNS, "distance_bucket"]
    cells = (
        _union_staging_and_sampled_trips(spark, data_dir)
        .groupBy(margin_columns)
        .agg(
            count_if("sampled").alias("sampled_trips"),
            count_if(~col("sampled")).alias("trips"),
        )
        .toArrow()
    )
    sample_counts = cells["sampled_trips"].to_numpy()
    population_counts = cells["trips"].to_numpy()
    codes_by_margin = [
        np.unique(cells[name].to_numpy(), return_inverse=True)[1]
        for name in margin_columns
    ]
    weights = np.ones(len(cells))
    for _ in range(num_iterations):
        for codes in codes_by_margin:
            target = np.bincount(codes, population_counts)
            current = np.bincount(codes, weights * sample_counts)
            weights *= target[codes] / np.where(current > 0, current, 1)[codes]
    weighted_cells = cells.drop_columns("trips").append_column("weight", [weights])
    return spark.createDataFrame(weighted_cells).filter("sampled_trips > 0")


def _union_staging_and_sampled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all staging-period trips (``sampled`` false) with their sample (``sampled`` true)."""
    sample_config = HeadSample()
    trips = (
        datasets.read_valid_trips(spark, data_dir)
        .filter(sample_config.period.holds("pickup_datetime"))
        .select(
            "pickup_datetime",
            "dropoff_datetime",
            "distance_km",
            "distance_bucket",
            "fare_amount",
            *_STRATIFICATION_COLUMNS,
        )
    )
    return trips.withColumn("sampled", lit(False)).union(
        sampling.head_sample(trips, sample_config).withColumn("sampled", lit(True))
    )
