"""Row-level measures and validation rules for trips."""

from __future__ import annotations

import operator
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_extract,
    unix_seconds,
    when,
)

from fareweather.functions import clock

MILES_PER_KM = 0.621371

# Trips at or above any of these limits are treated as meter errors.
MAX_MINUTES = 300
MAX_KM = 100
MAX_FARE = 500

# Distance bucket labels, and the inclusive upper bounds of the first two buckets.
SHORT, MEDIUM, LONG = "0-2 km", "2-5 km", ">5 km"
SHORT_KM, MEDIUM_KM = 2, 5


def duration_minutes() -> Column:
    """Return the minutes from pickup to dropoff, with both truncated to whole seconds."""
    return (
        unix_seconds("dropoff_datetime") - unix_seconds("pickup_datetime")
    ) / clock.SECONDS_PER_MINUTE


def distance_km() -> Column:
    return col("trip_distance") / MILES_PER_KM


def distance_bucket(km: Column) -> Column:
    return when(km <= SHORT_KM, SHORT).when(km <= MEDIUM_KM, MEDIUM).otherwise(LONG)


def tip_percentage() -> Column:
    """Return the tip as a percentage of the fare: 0 for a free ride, else null for a null tip."""
    fare = col("fare_amount")
    return when(fare > 0, col("tip_amount") / fare * 100).otherwise(0.0)


def amount_spent() -> Column:
    """Return fare plus tip, treating a null tip as 0."""
    return col("fare_amount") + coalesce("tip_amount", lit(0.0))


def file_month() -> Column:
    """Parse the source file name's ``yyyy-MM`` suffix as a month start date; null if absent."""
    return regexp_extract("source_file", r"(\d{4}-\d\d)\.parquet\z", 1).try_cast("date")


def is_refund() -> Column:
    """Return whether the record is a refund: a copy of a trip record with negated amounts."""
    return col("fare_amount") < 0


@cache
def measures() -> tuple[Column, ...]:
    """Return all derived trip columns, aliased to their fact table names."""
    return (
        duration_minutes().alias("trip_duration_minutes"),
        distance_km().alias("distance_km"),
        distance_bucket(distance_km()).alias("distance_bucket"),
        tip_percentage().alias("tip_percentage"),
        clock.hour_of_day("pickup_datetime").alias("pickup_hour"),
        clock.day_of_week("pickup_datetime").alias("pickup_day_of_week"),
    )


def validity_rules() -> dict[str, Column]:
    """Return the validation rules for raw trips in reporting order. NaN fails every upper bound."""
    minutes = duration_minutes()
    fare = col("fare_amount")
    return {
        "pickup_time": isnotnull("pickup_datetime"),
        "dropoff_time": isnotnull("dropoff_datetime"),
        "duration": (minutes > 0) & (minutes < MAX_MINUTES),
        "distance": (col("trip_distance") > 0) & (distance_km() < MAX_KM),
        "fare": (fare >= 0) & (fare < MAX_FARE),
    }


def rule_violations() -> dict[str, Column]:
    """Return a violation flag for each validation rule. A null result counts as a violation."""
    return {
        name: ~condition.eqNullSafe(True)
        for name, condition in validity_rules().items()
    }


@cache
def is_valid() -> Column:
    return reduce(operator.and_, validity_rules().values())
