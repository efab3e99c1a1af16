"""Reports on how observed weather affects demand, speed and rider behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    rank,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.clock import FEED_PERIOD, Period
from fareweather.functions.numbers import total
from fareweather.functions.trips import SHORT_KM
from fareweather.functions.weather import (
    CLEAR,
    OTHER,
    RAINY,
    normalise_to_celsius,
    fill_unknown,
    wind_band,
)
from fareweather.operators.quantiles import duration_histogram, duration_quantile
from fareweather.operators.trips import ROUTE_KEY, filter_trips_with_route
from fareweather.operators.weather import with_pickup_hour_weather


def behaviour_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trip count, length, fare, passenger count and tips by weather category."""
    category_stats_df = (
        datasets.read_trips_with_weather(spark, data_dir)
        .groupBy(fill_unknown("weather_category"))
        .agg(
            count("*").alias("num_trips"),
            avg("trip_duration_minutes").alias("avg_trip_duration"),
            avg("distance_km").alias("avg_distance"),
            avg("fare_amount").alias("avg_fare_amount"),
            avg("passenger_count").alias("avg_passengers"),
            avg("tip_percentage").alias("avg_tip_percentage"),
            avg((col("distance_km") <= SHORT_KM).cast("int")).alias("short_trip_share"),
        )
    )
    # The unpartitioned window is safe because there is only one row per category.
    trip_share = col("num_trips") / F.sum("num_trips").over(Window.partitionBy())
    category_col, count_col, *avg_cols = category_stats_df.columns
    return category_stats_df.select(
        category_col, count_col, trip_share.alias("trip_share"), *avg_cols
    )


def temperature_at_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's pickup hours by trip count, with the average temperature at pickup."""
    hourly_stats_df = (
        datasets.read_trips_with_weather(spark, data_dir)
        .groupBy(clock.month_start("pickup_datetime").alias("month"), "pickup_hour")
        .agg(
            count("*").alias("num_trips"),
            count("temperature").alias("trips_with_temperature"),
            avg("temperature").alias("avg_temperature"),
        )
    )
    rank_window = Window.partitionBy("month").orderBy(desc("num_trips"))
    return hourly_stats_df.select(
        clock.format_month("month").alias("pickup_month"),
        "pickup_hour",
        "num_trips",
        rank().over(rank_window).alias("trips_rank"),
        "trips_with_temperature",
        "avg_temperature",
    )


def wind_rain_effect(
    spark: SparkSession, data_dir: str, *, period: Period = FEED_PERIOD
) -> DataFrame:
    """Compute trips per hour and speed by weather and wind band, including hours with no trips."""
    return (
        _hourly_weather_with_trip_totals(spark, data_dir, period)
        .groupBy("weather_category", wind_band(col("wind_speed")).alias("wind_band"))
        .agg(
            count("*").alias("num_hours"),
            F.sum("trips").alias("num_trips"),
            avg("trips").alias("trips_per_hour"),
            (F.sum("minutes") / F.sum("trips")).alias("avg_trip_duration"),
            (60 * F.sum("km") / F.sum("minutes")).alias("speed_kmh"),
        )
    )


def rain_demand_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pickup zone's trips in rain with dry hours of the same month and hour of day.

    Weighting avoids a self-join of rainy and dry hours. In a group with r rainy and d dry hours,
    each dry-hour trip adds r / d to the expected trips, which gives the same total.
    """
    baseline_window = Window.partitionBy(
        clock.month_start("hour_start"), clock.hour_of_day("hour_start")
    )
    is_rainy, is_dry = _is_rainy(), _is_dry()
    num_rainy_hours = count_if(is_rainy).over(baseline_window)
    num_dry_hours = count_if(is_dry).over(baseline_window)
    hourly_weights_df = datasets.read_archived_hourly_weather(spark, data_dir).select(
        "hour_start",
        (is_rainy & (num_dry_hours > 0)).alias("in_rain"),
        when(is_dry, num_rainy_hours / num_dry_hours).alias("expectation"),
    )
    return (
        with_pickup_hour_weather(
            datasets.read_valid_trips(spark, data_dir), hourly_weights_df
        )
        .groupBy("pickup_location_id")
        .agg(
            count_if("in_rain").alias("rainy_trips"),
            total("expectation").alias("expected_trips"),
        )
        .withColumn("lift", try_divide("rainy_trips", "expected_trips"))
    )


def rain_onset_response(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FEED_PERIOD,
    hours_before: int = 3,
    hours_after: int = 6,
) -> DataFrame:
    """Compute demand lift in the hours before and after the onset of rain.

    An onset is a rainy hour right after a dry one. Expected trips are the mean over dry hours in
    the same month and time slot. Hours with no weather data or no such baseline are excluded.
    """
    baseline_window = Window.partitionBy(
        clock.month_start("hour_start"), clock.time_slot("hour_start")
    )
    hourly_demand_df = (
        _hourly_weather_with_trip_totals(spark, data_dir, period)
        .withColumn(
            "expected", avg(when(_is_dry(), col("trips"))).over(baseline_window)
        )
        .filter("expected IS NOT NULL")
    )
    weather_df = datasets.read_archived_hourly_weather(spark, data_dir)
    hours_after_dry_df = weather_df.filter(_is_dry()).select(_shift_hour_start(lit(1)))
    onset_offsets_df = (
        weather_df.filter(_is_rainy())
        .join(hours_after_dry_df, "hour_start", "left_semi")
        .withColumn("offset", explode(sequence(lit(-hours_before), lit(hours_after))))
        .select(
            col("offset").alias("hours_from_onset"), _shift_hour_start(col("offset"))
        )
    )
    return (
        onset_offsets_df.join(hourly_demand_df, "hour_start")
        .groupBy("hours_from_onset")
        .agg(avg(_is_rainy().cast("int")).alias("rainy_share"), *_lift_aggregations())
    )


def temperature_demand_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FEED_PERIOD,
    band_degrees: int = 5,
) -> DataFrame:
    """Compare actual and expected trips in each temperature band.

    Only dry hours with a plausible temperature are used, so rain and snow do not confound the
    effect of cold. Kelvin readings are converted to Celsius. Expected trips are the mean over those
    hours in the same month and time slot.
    """
    baseline_window = Window.partitionBy(
        clock.month_start("hour_start"), clock.time_slot("hour_start")
    )
    return (
        _hourly_weather_with_trip_totals(spark, data_dir, period)
        .withColumn("temperature", normalise_to_celsius(col("temperature")))
        .filter(_is_dry() & isnotnull("temperature"))
        .withColumn("expected", avg("trips").over(baseline_window))
        .withColumn("band", floor(col("temperature") / band_degrees))
        .groupBy((col("band") * float(band_degrees)).alias("band_start"))
        .agg(*_lift_aggregations())
    )


def route_rain_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's exact median duration in rainy and clear weather, and their ratio."""
    weather_df = (
        datasets.read_archived_hourly_weather(spark, data_dir)
        .filter(col("weather_category").isin(RAINY, CLEAR))
        .select("hour_start", _is_rainy().alias("in_rain"))
    )
    trips_df = with_pickup_hour_weather(
        filter_trips_with_route(datasets.read_valid_trips(spark, data_dir)),
        weather_df,
        "inner",
    )
    in_rain = col("in_rain")
    return (
        duration_histogram(trips_df, [*ROUTE_KEY, in_rain])
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum(when(in_rain, col("trips"))).alias("rainy_trips"),
            F.sum(when(~in_rain, col("trips"))).alias("clear_trips"),
            duration_quantile(0.5, where=in_rain).alias("rainy_median_minutes"),
            duration_quantile(0.5, where=~in_rain).alias("clear_median_minutes"),
        )
        .filter("rainy_trips > 0 AND clear_trips > 0")
        .withColumn(
            "delay_ratio", col("rainy_median_minutes") / col("clear_median_minutes")
        )
    )


def _hourly_weather_with_trip_totals(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    """Left join the period's hourly weather to hourly trip count, duration and distance totals."""
    trip_totals_df = (
        datasets.read_valid_trips(spark, data_dir)
        .filter(period.holds("pickup_datetime"))
        .groupBy(clock.hour_start("pickup_datetime").alias("hour_start"))
        .agg(
            count("*").alias("trips"),
            F.sum("trip_duration_minutes").alias("minutes"),
            F.sum("distance_km").alias("km"),
        )
    )
    weather_df = datasets.read_archived_hourly_weather(spark, data_dir).filter(
        period.holds("hour_start")
    )
    return weather_df.join(trip_totals_df, "hour_start", "left").fillna(0, "trips")


def _lift_aggregations() -> list[Column]:
    return [
        count("*").alias("num_hours"),
        F.sum("trips").alias("num_trips"),
        F.sum("expected").alias("expected_trips"),
        try_divide(F.sum("trips"), F.sum("expected")).alias("lift"),
    ]


def _shift_hour_start(offset_hours: Column) -> Column:
    epoch_seconds = unix_seconds("hour_start") + offset_hours * clock.SECONDS_PER_HOUR
    return timestamp_seconds(epoch_seconds).alias("hour_start")


def _is_rainy() -> Column:
    return col("weather_category") == RAINY


def _is_dry() -> Column:
    return col("weather_category").isin(CLEAR, OTHER)
