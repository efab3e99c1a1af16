"""Trip duration reports: histograms and percentiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    percentile_approx,
    try_divide,
)

from fareweather import datasets
from fareweather.functions.trips import MAX_MINUTES
from fareweather.operators.quantiles import duration_histogram, duration_quantile


def duration_distribution(
    spark: SparkSession, data_dir: str, *, bin_minutes: int = 5
) -> DataFrame:
    """Count trips per duration bin, including empty bins, with share and cumulative share."""
    bins = spark.range(0, MAX_MINUTES, bin_minutes, 1).selectExpr(
        "id AS bin", "0L AS trips"
    )
    duration_bin = floor(col("trip_duration_minutes") / bin_minutes) * bin_minutes
    counts = (
        bins.union(
            datasets.read_valid_trips(spark, data_dir).select(duration_bin, lit(1))
        )
        .groupBy(col("bin").cast("int").alias("bin_start"))
        .agg(F.sum("trips").alias("num_trips"))
    )
    # Unpartitioned windows are safe here: the input has one row per bin.
    total_trips = F.sum("num_trips").over(Window.partitionBy())
    cumulative_trips = F.sum("num_trips").over(Window.orderBy("bin_start"))
    return counts.withColumns(
        {
            "trip_share": try_divide("num_trips", total_trips),
            "cumulative_share": try_divide(cumulative_trips, total_trips),
        }
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles per distance bucket, plus an 'all' rollup row."""
    percentiles = (25, 50, 75, 95, 99)
    histogram = duration_histogram(
        datasets.read_valid_trips(spark, data_dir), ["distance_bucket"]
    )
    rollup_bucket = explode(array("distance_bucket", lit("all")))
    summary = (
        histogram.withColumn("distance_bucket", rollup_bucket)
        .groupBy("distance_bucket")
        .agg(
            F.sum("trips").alias("num_trips"),
            (F.sum(col("minutes") * col("trips")) / F.sum("trips")).alias(
                "avg_minutes"
            ),
            duration_quantile([p / 100 for p in percentiles]).alias("quantiles"),
        )
    )
    return _expand_quantile_columns(summary, percentiles)


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.002
) -> DataFrame:
    """Estimate p50, p90 and p99 durations per pickup zone, within ``rank_error`` of the true rank.

    Runs in a single pass with one mergeable quantile sketch per zone, whose size grows very slowly
    with the trip count.
    """
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "trip_duration_minutes",
        [p / 100 for p in percentiles],
        math.ceil(1 / rank_error),
    )
    summary = (
        datasets.read_valid_trips(spark, data_dir)
        .groupBy("pickup_location_id")
        .agg(count("*").alias("num_trips"), estimates.alias("quantiles"))
    )
    return _expand_quantile_columns(summary, percentiles)


def _expand_quantile_columns(
    summary: DataFrame, percentiles: tuple[int, ...]
) -> DataFrame:
    columns = {f"p{p}": col("quantiles")[i] for i, p in enumerate(percentiles)}
    return summary.withColumns(columns).drop("quantiles")
