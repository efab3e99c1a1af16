"""Deduplicate weather observations, aggregate them by hour or hour of week, and join to trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, max_by, mode, struct

from fareweather.functions import clock
from fareweather.functions.weather import STANDARD_CATEGORIES, CategoryMap, categorise
from fareweather.operators.documents import MEASUREMENT_COLUMNS, TIME_COLUMNS
from fareweather.operators.joins import join_as_of, join_lookup

# Age in seconds after which an observation is considered stale.
MAX_OBSERVATION_AGE = 3 * clock.SECONDS_PER_HOUR

_HOURLY_MEASUREMENT_COLUMNS = (
    "temperature",
    "humidity",
    "wind_speed",
    "weather_condition",
)


def get_latest_fetches(
    observations: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Deduplicate by observation time, keeping the row with the greatest ``file_path``.

    ``num_fetches`` is the row count per observation time, or the sum of that column if it already
    exists, so results can be merged by applying this function again.
    """
    has_fetch_count = "num_fetches" in observations.columns
    fetch_count = F.sum("num_fetches") if has_fetch_count else count("*")
    return (
        observations.groupBy(*TIME_COLUMNS)
        .agg(
            _latest("file_path", *columns).alias("latest"),
            fetch_count.alias("num_fetches"),
        )
        .select(*TIME_COLUMNS, "latest.*", "num_fetches")
    )


def with_dimension_columns(
    observations: DataFrame, categories: CategoryMap = STANDARD_CATEGORIES
) -> DataFrame:
    """Add the weather dimension's derived columns."""
    derived_cols = {
        "weather_category": categorise(col("weather_condition"), categories),
        "hour_of_day": clock.hour_of_day("timestamp"),
        "day_of_week": clock.day_of_week("timestamp"),
    }
    if "num_fetches" not in observations.columns:
        derived_cols["num_fetches"] = lit(1).cast("bigint")
    return observations.withColumns(derived_cols)


def build_weather_dimension(observations: DataFrame) -> DataFrame:
    """Return the latest fetch for each observation time, with the standard categories."""
    return with_dimension_columns(get_latest_fetches(observations))


def weekly_profile(dimension: DataFrame) -> DataFrame:
    """Aggregate typical weather per hour and weekday from observations that have a temperature.

    ``weather_category`` is the alphabetical minimum, so one clear hour in two years makes a group
    'Clear'. The marts are defined on that column. ``usual_category`` is the most frequent category.
    """
    return (
        dimension.filter("temperature IS NOT NULL")
        .groupBy("hour_of_day", "day_of_week")
        .agg(
            count("*").alias("num_observations"),
            avg("temperature").alias("avg_temperature"),
            avg("humidity").alias("avg_humidity"),
            avg("wind_speed").alias("avg_wind_speed"),
            F.min("weather_condition").alias("weather_condition"),
            F.min("weather_category").alias("weather_category"),
            mode("weather_category", deterministic=True).alias("usual_category"),
        )
    )


def weather_by_hour(
    observations: DataFrame, columns: Sequence[str] = _HOURLY_MEASUREMENT_COLUMNS
) -> DataFrame:
    """Return the observation with the greatest ``file_path`` for each clock hour that has data."""
    return (
        observations.groupBy(clock.hour_start("timestamp").alias("hour_start"))
        .agg(_latest(col("timestamp").alias("observed_at"), *columns).alias("latest"))
        .select("hour_start", "latest.*")
        .withColumn("weather_category", categorise(col("weather_condition")))
    )


def with_typical_weather(trips: DataFrame, profile: DataFrame) -> DataFrame:
    """Left join the :func:`weekly_profile` to trips on pickup hour and weekday."""
    typical_weather = profile.selectExpr(
        "hour_of_day AS pickup_hour",
        "day_of_week AS pickup_day_of_week",
        "avg_temperature AS temperature",
        "avg_humidity AS humidity",
        "avg_wind_speed AS wind_speed",
        "weather_condition",
        "weather_category",
    )
    # Safe to broadcast: the profile has at most 24 x 7 rows regardless of input size.
    return trips.join(
        broadcast(typical_weather), ["pickup_hour", "pickup_day_of_week"], "left"
    )


def with_pickup_hour_weather(
    trips: DataFrame, hours: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each pickup's ``hour_start`` and join ``hours`` on it."""
    trips_with_hour = trips.withColumn(
        "hour_start", clock.hour_start("pickup_datetime")
    )
    return join_lookup(trips_with_hour, hours, "hour_start", how)


def with_last_known_weather(
    trips: DataFrame,
    observations: DataFrame,
    max_age_seconds: int = MAX_OBSERVATION_AGE,
) -> DataFrame:
    """Add the latest weather observed at or before each pickup, using a backward as-of join."""
    readings = get_latest_fetches(
        observations, ["temperature", "wind_speed", "weather_condition"]
    )
    readings = readings.select(
        col("timestamp").alias("observed_at"),
        "temperature",
        "wind_speed",
        categorise(col("weather_condition")).alias("weather_category"),
    )
    return join_as_of(
        trips, readings, "pickup_datetime", "observed_at", max_age_seconds
    )


def _latest(*columns: Column | str) -> Column:
    """Return a struct of ``columns`` from the row with the greatest ``file_path``.

    Uses an aggregate rather than a window so that duplicate fetches are reduced before the shuffle.
    """
    return max_by(struct(*columns), "file_path")
