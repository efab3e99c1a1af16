"""Completeness, late-arrival and distribution drift checks for the monthly trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    log1p,
    months_between,
    sqrt,
    trunc,
    try_divide,
    when,
)

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.clock import FEED_PERIOD, Period
from fareweather.functions.numbers import clamp, total
from fareweather.functions.trips import file_month
from fareweather.operators import series
from fareweather.sources import inputs

MONITORED_MEASURES = (
    "fare_amount",
    "distance_km",
    "trip_duration_minutes",
    "tip_percentage",
)

# Measures are counted in logarithmic bins, each about 40% wider than the last, up to a cap.
_BINS_PER_UNIT = 3
_LAST_BIN_START = 1000.0

_NOISE_DEVIATIONS = 3


def trip_file_coverage(
    spark: SparkSession, data_dir: str, *, period: Period = FEED_PERIOD
) -> DataFrame:
    """Report the status of every expected or delivered month, to identify files to fetch again.

    A month is 'missing' with no file, 'repeated' with several, 'partial' if an expected day has no
    pickups, else 'complete'. Files outside ``period`` or with no month in their name are 'outside'.
    """
    day = col("day")
    daily_counts = (
        inputs.read_trips(spark, data_dir)
        .groupBy("source_file", clock.utc_date("pickup_datetime").alias("day"))
        .agg(count("*").alias("rows"))
        .withColumn("file_month", file_month())
    )
    calendar = series.generate_hours(spark, period).select(
        clock.month_start("hour_start").alias("file_month"),
        clock.utc_date("hour_start").alias("expected_day"),
    )
    is_expected = (trunc(day, "month") == col("file_month")) & (day >= period.start)
    covered_days = count_distinct(when(is_expected & (day < period.end), day))
    expected_days = count_distinct("expected_day")
    num_files = count_distinct("source_file")
    status = (
        when(expected_days == 0, "outside")
        .when(num_files == 0, "missing")
        .when(num_files > 1, "repeated")
        .when(covered_days < expected_days, "partial")
        .otherwise("complete")
    )
    return (
        daily_counts.unionByName(calendar, allowMissingColumns=True)
        .groupBy("file_month")
        .agg(
            num_files.alias("num_files"),
            total("rows").alias("num_rows"),
            (expected_days - covered_days).alias("missing_days"),
            status.alias("status"),
        )
    )


def trip_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each pickup month's valid trips by how many months late they arrived.

    ``arrived_share`` is the cumulative share of the month's trips received. ``months_late`` is
    null, and accumulated last, for files with no month in their name.
    """
    file_totals = (
        datasets.read_valid_trips(spark, data_dir)
        .groupBy("source_file", clock.month_start("pickup_datetime").alias("month"))
        .agg(count("*").alias("trips"), F.sum("fare_amount").alias("fares"))
    )
    delays = file_totals.groupBy(
        clock.format_month("month").alias("pickup_month"),
        months_between(file_month(), "month").cast("int").alias("months_late"),
    ).agg(F.sum("trips").alias("num_trips"), F.sum("fares").alias("fare_total"))
    month_window = Window.partitionBy("pickup_month")
    running_total = F.sum("num_trips").over(
        month_window.orderBy(asc_nulls_last("months_late"))
    )
    return delays.withColumn(
        "arrived_share", running_total / F.sum("num_trips").over(month_window)
    )


def trip_measure_drift(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.1
) -> DataFrame:
    """Detect drift in fares, distances, durations and tips between consecutive monthly files.

    A changed unit or tariff passes row-level validation but shifts the distribution. Drift is
    flagged when the population stability index (PSI) is at least ``threshold`` and also exceeds
    ``noise_limit``, which two samples of these sizes rarely reach by chance alone.
    Months without valid trips in their own or the previous month's file are omitted.
    """
    stacked_counts = expr(
        "stack(2, month, trips, 0L, add_months(month, 1), 0L, trips) AS (file_month, now, before)"
    )
    bins = (
        _monthly_histograms(datasets.read_valid_trips(spark, data_dir))
        .select("measure", "bin", stacked_counts)
        .groupBy("file_month", "measure", "bin")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    # Additive smoothing (0.5 per bin) keeps the logarithm finite when a bin is empty in one month.
    histogram_window = Window.partitionBy("file_month", "measure")
    current_share, previous_share = (
        (col(name) + 0.5) / F.sum(col(name) + 0.5).over(histogram_window)
        for name in ("now", "before")
    )
    # With no drift, the PSI is (1/n + 1/m) times a chi-squared variable.
    degrees_of_freedom = count("*") - 1
    noise_limit = (
        degrees_of_freedom + _NOISE_DEVIATIONS * sqrt(2 * degrees_of_freedom)
    ) * sum(try_divide(lit(1), F.sum(name)) for name in ("now", "before"))
    psi = col("stability_index")
    return (
        bins.withColumn(
            "shift",
            (current_share - previous_share) * log(current_share / previous_share),
        )
        .groupBy("file_month", "measure")
        .agg(
            F.sum("now").alias("num_trips"),
            F.sum("before").alias("previous_trips"),
            F.sum("shift").alias("stability_index"),
            noise_limit.alias("noise_limit"),
        )
        .filter("file_month IS NOT NULL AND num_trips > 0 AND previous_trips > 0")
        .withColumn("drifted", (psi >= threshold) & (psi > col("noise_limit")))
    )


def _monthly_histograms(trips: DataFrame) -> DataFrame:
    """Count ``trips`` by their file's ``month``, ``measure`` and ``bin``; nulls form their own bin."""
    bins = [
        when(
            isnotnull(name),
            floor(_BINS_PER_UNIT * log1p(clamp(col(name), 0.0, _LAST_BIN_START))),
        ).alias(name)
        for name in MONITORED_MEASURES
    ]
    return (
        trips.groupBy("source_file", *bins)
        .agg(count("*").alias("trips"))
        .withColumn("month", file_month())
        .unpivot(["month", "trips"], list(MONITORED_MEASURES), "measure", "bin")
    )
