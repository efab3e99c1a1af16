"""Weather reports and trip-to-weather joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    try_divide,
    unix_micros,
    when,
)

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.clock import FEED_PERIOD, Period
from fareweather.functions.weather import fill_unknown
from fareweather.operators import series, weather
from fareweather.session import materialize
from fareweather.sources.tables import TRIP_BASE_COLUMNS

_MICROSECONDS_PER_MINUTE = 60_000_000


def weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical weather per hour and weekday, with the first and most frequent categories."""
    return weather.weekly_profile(
        weather.build_weather_dimension(
            datasets.read_landing_observations(spark, data_dir)
        )
    )


def weather_gap_fill(
    spark: SparkSession, data_dir: str, *, period: Period = FEED_PERIOD
) -> DataFrame:
    """Build a gap-free hourly weather series.

    Temperature and wind speed are linearly interpolated, and the condition is forward-filled.
    Nothing is extrapolated, and observed values are never overwritten.
    """
    value_columns = ["temperature", "wind_speed", "weather_condition"]
    observed = weather.weather_by_hour(
        datasets.read_landing_observations(spark, data_dir), value_columns
    )
    hourly = series.generate_hours(spark, period).join(observed, "hour_start", "left")
    # Gap filling reads the series twice, so materialize it to parse the source files only once.
    hourly = materialize(hourly.select("hour_start", *value_columns), "hourly-weather")
    temperature = series.interpolate_linear("hour_start", "temperature")
    return series.with_nearest_non_null(hourly, "hour_start", value_columns).select(
        "hour_start",
        temperature.alias("temperature"),
        series.interpolate_linear("hour_start", "wind_speed").alias("wind_speed"),
        col("weather_condition_before.value").alias("weather_condition"),
        (isnull("temperature") & temperature.isNotNull()).alias("temperature_filled"),
    )


def trip_weather_same_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid trip to the weather observed in the clock hour of its pickup."""
    return datasets.read_trips_with_weather(spark, data_dir).select(
        *TRIP_BASE_COLUMNS.names,
        "observed_at",
        "temperature",
        "humidity",
        "wind_speed",
        "weather_condition",
        "weather_category",
    )


def trip_weather_asof(
    spark: SparkSession,
    data_dir: str,
    *,
    max_age_seconds: int = weather.MAX_OBSERVATION_AGE,
) -> DataFrame:
    """As-of join each valid trip to the latest observation before pickup, and report its age."""
    trips = weather.with_last_known_weather(
        datasets.read_valid_trips(spark, data_dir),
        datasets.read_archived_observations(spark, data_dir),
        max_age_seconds,
    )
    age_micros = unix_micros("pickup_datetime") - unix_micros("observed_at")
    return trips.select(
        *TRIP_BASE_COLUMNS.names,
        "observed_at",
        (age_micros / _MICROSECONDS_PER_MINUTE).alias("age_minutes"),
        "temperature",
        "wind_speed",
        "weather_category",
    )


def weather_join_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trip match rates for the weekly-profile and same-hour weather joins."""
    num_trips, profile_matches, hour_matches = (
        F.sum(when(isnotnull(name), col("trips")).otherwise(0))
        for name in ("hour_start", "profile_category", "actual_category")
    )
    month = clock.format_month(clock.utc_date("hour_start"))
    return (
        _hourly_trips_with_typical_and_actual_weather(spark, data_dir)
        .groupBy(month.alias("pickup_month"))
        .agg(
            num_trips.alias("num_trips"),
            profile_matches.alias("profile_matches"),
            hour_matches.alias("hour_matches"),
            (100 * profile_matches / num_trips).alias("profile_percent"),
            (100 * hour_matches / num_trips).alias("hour_percent"),
        )
    )


def profile_versus_actual_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the typical weather that the marts join to trips with the observed weather."""
    abs_error = F.abs(col("profile_temperature") - col("actual_temperature"))
    compared_trips = F.sum(when(abs_error.isNotNull(), col("trips")).otherwise(0))
    return (
        _hourly_trips_with_typical_and_actual_weather(spark, data_dir)
        .groupBy(fill_unknown("profile_category"), fill_unknown("actual_category"))
        .agg(
            F.sum("trips").alias("num_trips"),
            compared_trips.alias("compared_trips"),
            try_divide(F.sum(abs_error * col("trips")), compared_trips).alias(
                "mean_temperature_error"
            ),
        )
    )


def _hourly_trips_with_typical_and_actual_weather(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count ``trips`` per clock hour and join each hour's typical and actual weather."""
    hourly = (
        datasets.read_valid_trips(spark, data_dir)
        .groupBy(clock.hour_start("pickup_datetime").alias("hour_start"))
        .agg(count("*").alias("trips"))
        .withColumn("pickup_hour", clock.hour_of_day("hour_start"))
        .withColumn("pickup_day_of_week", clock.day_of_week("hour_start"))
    )
    typical = weather.with_typical_weather(
        hourly, datasets.read_archived_weather_profile(spark, data_dir)
    )
    typical = typical.selectExpr(
        "hour_start",
        "trips",
        "temperature AS profile_temperature",
        "weather_category AS profile_category",
    )
    actual = datasets.read_archived_hourly_weather(spark, data_dir).selectExpr(
        "hour_start",
        "temperature AS actual_temperature",
        "weather_category AS actual_category",
    )
    return typical.join(actual, "hour_start", "left")
