"""Demand reports: peak hours, hourly and daily time series, and anomaly detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    pmod,
    rank,
    sequence,
    size,
    sort_array,
    stack,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    year,
)

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.clock import FEED_PERIOD, SECONDS_PER_HOUR, Period
from fareweather.functions.numbers import round_float_noise, total
from fareweather.functions.trips import amount_spent
from fareweather.functions.weather import fill_unknown
from fareweather.operators import series
from fareweather.operators.joins import join_lookup
from fareweather.operators.trips import with_district
from fareweather.sources import inputs

RUSH_HOURS = {"morning": (7, 8, 9), "evening": (17, 18, 19)}


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by trip count and by average tip percentage."""
    hourly = (
        datasets.read_valid_trips(spark, data_dir)
        .groupBy("pickup_hour")
        .agg(
            count("*").alias("num_trips"),
            avg("tip_percentage").alias("avg_tip_percentage"),
        )
    )
    # Unpartitioned windows are safe here: the input has at most 24 rows.
    avg_tip = round_float_noise("avg_tip_percentage")
    return hourly.select(
        "pickup_hour",
        "num_trips",
        (col("num_trips") / F.sum("num_trips").over(Window.partitionBy())).alias(
            "trip_share"
        ),
        "avg_tip_percentage",
        rank().over(Window.orderBy(desc("num_trips"))).alias("trips_rank"),
        when(avg_tip.isNotNull(), rank().over(Window.orderBy(avg_tip.desc()))).alias(
            "tip_rank"
        ),
    )


def rush_hour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday morning and evening rush-hour trip counts and speeds per pickup zone."""
    trip_counts, speeds = {}, {}
    for rush, hours in RUSH_HOURS.items():
        in_rush = col("pickup_hour").isin(*hours)
        trip_counts[rush] = count_if(in_rush)
        total_km = F.sum(when(in_rush, col("distance_km")))
        speeds[rush] = (
            60 * total_km / F.sum(when(in_rush, col("trip_duration_minutes")))
        )
    is_rush_hour = col("pickup_hour").isin(
        *RUSH_HOURS["morning"], *RUSH_HOURS["evening"]
    )
    return (
        datasets.read_valid_trips(spark, data_dir)
        .filter(is_rush_hour & ~clock.is_weekend("pickup_datetime"))
        .groupBy("pickup_location_id")
        .agg(
            trip_counts["morning"].alias("morning_trips"),
            trip_counts["evening"].alias("evening_trips"),
            try_divide(trip_counts["evening"], trip_counts["morning"]).alias(
                "evening_ratio"
            ),
            speeds["morning"].alias("morning_speed_kmh"),
            speeds["evening"].alias("evening_speed_kmh"),
        )
    )


def hourly_demand_weather(
    spark: SparkSession, data_dir: str, *, period: Period = FEED_PERIOD
) -> DataFrame:
    """Build a gap-free hourly time series of trips, revenue and observed weather."""
    hour_start = clock.hour_start("pickup_datetime").alias("hour_start")
    zone_hours = (
        datasets.read_valid_trips(spark, data_dir)
        .filter(period.holds("pickup_datetime"))
        .groupBy(hour_start, "pickup_location_id")
        .agg(
            count("*").alias("trips"),
            F.sum(amount_spent()).alias("spent"),
            F.sum("trip_duration_minutes").alias("minutes"),
        )
    )
    hourly = (
        series.with_empty_hours(zone_hours, period)
        .groupBy("hour_start")
        .agg(
            total("trips").alias("num_trips"),
            total("spent").alias("total_spent"),
            (F.sum("minutes") / F.sum("trips")).alias("avg_trip_duration"),
            count("pickup_location_id").alias("active_zones"),
        )
    )
    return join_lookup(
        hourly, datasets.read_archived_hourly_weather(spark, data_dir), "hour_start"
    ).select(
        *hourly.columns, "temperature", "wind_speed", fill_unknown("weather_category")
    )


def cabs_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active trips, occupied minutes and peak concurrent trips per clock hour.

    Uses a sweep line: trips are split at hour boundaries, and each segment emits a start and an
    end event. Events are pre-aggregated per second before the running sum, so each hourly window
    partition has at most 3,601 rows.
    """
    pickup = unix_seconds("pickup_datetime")
    dropoff = unix_seconds("dropoff_datetime")
    hours_spanned = sequence(
        floor(pickup / SECONDS_PER_HOUR), floor((dropoff - 1) / SECONDS_PER_HOUR)
    )
    hour_start_seconds = col("hour") * SECONDS_PER_HOUR
    events = stack(
        lit(2),
        greatest(pickup - hour_start_seconds, lit(0)),
        lit(1),
        least(dropoff - hour_start_seconds, lit(SECONDS_PER_HOUR)),
        lit(-1),
    )
    deltas_by_second = (
        datasets.read_valid_trips(spark, data_dir)
        .withColumn("hour", explode(hours_spanned))
        .select("hour", events.alias("second", "step"))
        .groupBy("hour", "second")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("starts"))
    )
    concurrent_trips = F.sum("change").over(
        Window.partitionBy("hour").orderBy("second")
    )
    hourly = (
        deltas_by_second.withColumn("under_way", concurrent_trips)
        .groupBy("hour")
        .agg(
            timestamp_seconds(hour_start_seconds).alias("hour_start"),
            F.sum("starts").alias("active_trips"),
            (F.sum(-col("change") * col("second")) / clock.SECONDS_PER_MINUTE).alias(
                "occupied_minutes"
            ),
            F.max("under_way").alias("peak_trips"),
        )
        .drop("hour")
    )
    weather = datasets.read_archived_hourly_weather(spark, data_dir)
    return join_lookup(hourly, weather, "hour_start").select(
        *hourly.columns, fill_unknown("weather_category")
    )


def daily_demand_trend(
    spark: SparkSession, data_dir: str, *, period: Period = FEED_PERIOD
) -> DataFrame:
    """Count daily trips per district, with 7-day moving average, week-on-week ratio and YTD sum."""
    trips = datasets.read_valid_trips(spark, data_dir).filter(
        period.holds("pickup_datetime")
    )
    counts = (
        with_district(trips, inputs.read_zones(spark, data_dir))
        .groupBy(
            "district",
            clock.floor_time("pickup_datetime", clock.SECONDS_PER_DAY).alias("day"),
        )
        .agg(count("*").alias("num_trips"))
    )
    daily = series.fill_with_zeros(
        counts, "district", "day", "num_trips", period, timedelta(days=1)
    )
    district_window = Window.partitionBy("district").orderBy("day")
    ytd_window = Window.partitionBy("district", year(clock.utc_date("day"))).orderBy(
        "day"
    )
    return daily.select(
        "district",
        clock.utc_date("day").alias("pickup_date"),
        "num_trips",
        avg("num_trips").over(district_window.rowsBetween(-6, 0)).alias("avg_7_days"),
        try_divide("num_trips", lag("num_trips", 7).over(district_window)).alias(
            "week_ratio"
        ),
        F.sum("num_trips").over(ytd_window).alias("year_to_date"),
    )


def demand_anomalies(
    spark: SparkSession, data_dir: str, *, period: Period = FEED_PERIOD, weeks: int = 8
) -> DataFrame:
    """Find hours whose pickup count deviates from the median of the same hour in preceding weeks.

    The deviation must exceed both three Poisson standard deviations and half the median.
    The first ``weeks`` weeks of the period are only used as the baseline and are never flagged.
    """
    pickups = (
        datasets.read_valid_trips(spark, data_dir)
        .filter(period.holds("pickup_datetime"))
        .select(
            clock.hour_start("pickup_datetime").alias("hour_start"),
            lit(1).alias("trip"),
        )
    )
    grouped_by_hour = series.with_empty_hours(pickups, period).groupBy("hour_start")
    lookback_window = (
        Window.partitionBy(pmod(unix_seconds("hour_start"), clock.SECONDS_PER_WEEK))
        .orderBy("hour_start")
        .rowsBetween(-weeks, -1)
    )
    median = (get("history", (weeks - 1) // 2) + get("history", weeks // 2)) / 2
    hourly_with_baseline = (
        grouped_by_hour.agg(count("trip").alias("num_trips"))
        .withColumn(
            "history", sort_array(collect_list("num_trips").over(lookback_window))
        )
        .filter(size("history") == weeks)
        .withColumn("expected_trips", median)
    )
    expected = col("expected_trips")
    residual = col("num_trips") - expected
    anomalies = hourly_with_baseline.filter(
        (residual * residual > 9 * (expected + 1)) & (F.abs(residual) > expected / 2)
    )
    return join_lookup(
        anomalies, datasets.read_archived_hourly_weather(spark, data_dir), "hour_start"
    ).select(
        "hour_start",
        "num_trips",
        "expected_trips",
        when(residual > 0, "high").otherwise("low").alias("direction"),
        "weather_condition",
    )
