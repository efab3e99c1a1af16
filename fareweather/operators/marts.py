"""Aggregations for the hourly summary and customer segment marts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    stddev_samp,
    when,
    zeroifnull,
)

from fareweather.functions.numbers import round_float_noise, round_to_two_decimals
from fareweather.functions.trips import amount_spent
from fareweather.functions.weather import fill_unknown

# Trips have no rider ID, so passenger count and pickup zone serve as a proxy customer key.
CUSTOMER_KEY = ("passenger_count", "pickup_location_id")


@dataclass(frozen=True)
class Segment:
    """A customer segment, defined by three minimum thresholds that must all be met."""

    label: str
    min_trips: int
    min_spent: float
    min_tip_percentage: float

    def admits(
        self,
        trips: Column | str = "num_trips",
        spent: Column | str = "total_spent",
        tip_percentage: Column | str = "avg_tip_percentage",
    ) -> Column:
        return (
            (round_float_noise(trips) >= self.min_trips)
            & (round_float_noise(spent) >= self.min_spent)
            & (round_float_noise(tip_percentage) >= self.min_tip_percentage)
        )


HIGH_VALUE = Segment(
    "High Value Customer", min_trips=5, min_spent=100, min_tip_percentage=12
)
REGULAR = Segment("Regular Customer", min_trips=2, min_spent=50, min_tip_percentage=10)
SEGMENTS = (HIGH_VALUE, REGULAR)


def hourly_summary(enriched_trips: DataFrame, min_trips: int = 1) -> DataFrame:
    """Aggregate trips by pickup hour and weather category, keeping groups of at least ``min_trips``."""
    return (
        enriched_trips.groupBy("pickup_hour", fill_unknown("weather_category"))
        .agg(
            count("*").alias("num_trips"),
            round_to_two_decimals(avg("trip_duration_minutes")).alias(
                "avg_trip_duration"
            ),
            round_to_two_decimals(avg(zeroifnull("tip_percentage"))).alias(
                "avg_tip_percentage"
            ),
            round_to_two_decimals(avg("fare_amount")).alias("avg_fare_amount"),
            round_to_two_decimals(avg("distance_km")).alias("avg_distance"),
            F.min("fare_amount").alias("min_fare"),
            F.max("fare_amount").alias("max_fare"),
            round_to_two_decimals(stddev_samp("fare_amount")).alias("stddev_fare"),
        )
        .filter(col("num_trips") >= min_trips)
    )


def sort_by_hour_and_volume(summary: DataFrame) -> DataFrame:
    """Sort the hourly summary for display, since stored tables do not preserve row order."""
    return summary.orderBy("pickup_hour", desc("num_trips"), "weather_category")


def filter_customer_trips(trips: DataFrame) -> DataFrame:
    """Keep the trips usable for customer metrics: those with passengers and a non-null tip."""
    return trips.filter("passenger_count > 0 AND tip_amount IS NOT NULL")


def aggregate_customer_totals(
    trips: DataFrame, keys: Sequence[Column | str] = CUSTOMER_KEY
) -> DataFrame:
    """Compute unrounded ``num_trips``, ``total_spent`` and ``avg_tip_percentage`` per customer."""
    return (
        filter_customer_trips(trips)
        .groupBy(*keys)
        .agg(
            count("*").alias("num_trips"),
            F.sum(amount_spent()).alias("total_spent"),
            avg("tip_percentage").alias("avg_tip_percentage"),
        )
    )


def with_segment(
    totals: DataFrame, segments: Sequence[Segment] = SEGMENTS
) -> DataFrame:
    """Add each customer's first matching segment, or null, and round the metrics to two decimals."""
    labels = [when(segment.admits(), segment.label) for segment in segments]
    return totals.withColumns(
        {
            "total_spent": round_to_two_decimals("total_spent", digits=18),
            "avg_tip_percentage": round_to_two_decimals("avg_tip_percentage"),
            "customer_category": coalesce(*labels),
        }
    )


def build_customer_mart(
    trips: DataFrame,
    keys: Sequence[Column | str] = CUSTOMER_KEY,
    segments: Sequence[Segment] = SEGMENTS,
) -> DataFrame:
    """Return the totals and segment of each customer that qualifies for a segment."""
    segmented_df = with_segment(aggregate_customer_totals(trips, keys), segments)
    return segmented_df.filter("customer_category IS NOT NULL")


def spending_order() -> list[Column]:
    """Return the sort order for total spend descending, with ties broken by customer key."""
    return [desc("total_spent"), *(asc_nulls_last(name) for name in CUSTOMER_KEY)]
