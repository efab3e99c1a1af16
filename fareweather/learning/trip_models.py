"""Trip-level prediction models, trained and scored using a time-based train/test split."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, exp, floor, log, log1p

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.numbers import clamp, round_float_noise
from fareweather.functions.trips import MAX_MINUTES
from fareweather.learning.linear import (
    BINOMIAL,
    GAUSSIAN,
    LinearModel,
    cell_weight,
    precipitation,
)
from fareweather.operators.marts import HIGH_VALUE
from fareweather.operators.trips import ROUTE_KEY, filter_card_trips_with_tip
from fareweather.operators.weather import with_last_known_weather
from fareweather.sources import inputs
from fareweather.sources.tables import TRIP_BASE_COLUMNS

TRAINING_END = date(2023, 7, 1)

# Fitted to log minutes because delays are multiplicative. The prediction is therefore a median.
DURATION_MODEL = LinearModel(
    GAUSSIAN,
    categorical=(*ROUTE_KEY, "time_slot", "precipitation"),
    numeric=("log_km", "log_km_squared"),
    prior_trips=5,
    fallback=math.log(15),
)
GENEROUS_TIP_MODEL = LinearModel(
    BINOMIAL,
    categorical=("pickup_location_id", "pickup_hour", "precipitation", "fare_band"),
    numeric=("log_fare",),
    prior_trips=20,
    fallback=0.5,
)

_MIN_PROBABILITY = 0.001


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: date = TRAINING_END,
    save_model: str | None = None,
) -> DataFrame:
    """Predict trip duration in minutes from ``training_end`` on, using features known at pickup."""
    log_km = log1p("distance_km")
    trips = with_last_known_weather(
        datasets.read_valid_trips(spark, data_dir),
        datasets.read_archived_observations(spark, data_dir),
    ).withColumns(
        {
            "time_slot": clock.time_slot("pickup_datetime"),
            "precipitation": precipitation(),
            "log_km": log_km,
            "log_km_squared": log_km * log_km,
        }
    )
    train_df, test_df = _train_test_split(trips, training_end)
    aggregated_df = train_df.groupBy(*DURATION_MODEL.categorical).agg(
        *(avg(name).alias(name) for name in DURATION_MODEL.numeric),
        avg(log("trip_duration_minutes")).alias("label"),
        cell_weight().alias("weight"),
    )
    predictions = DURATION_MODEL.fit(aggregated_df, save_model).transform(test_df)
    return predictions.select(
        "pickup_datetime",
        *ROUTE_KEY,
        "distance_km",
        "trip_duration_minutes",
        clamp(exp("prediction"), 1 / clock.SECONDS_PER_MINUTE, MAX_MINUTES).alias(
            "predicted_minutes"
        ),
    )


def generous_tip_model(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: date = TRAINING_END,
    save_model: str | None = None,
) -> DataFrame:
    """Predict the probability of a tip of 12% or more for card trips from ``training_end`` on."""
    log_fare = log1p("fare_amount")
    trips = filter_card_trips_with_tip(
        datasets.read_trips_with_weather(spark, data_dir),
        inputs.read_payment_types(spark, data_dir),
    ).withColumns(
        {
            "precipitation": precipitation(),
            "log_fare": log_fare,
            "fare_band": floor(3 * log_fare),
            "generous": round_float_noise("tip_percentage")
            >= HIGH_VALUE.min_tip_percentage,
        }
    )
    train_df, test_df = _train_test_split(trips, training_end)
    aggregated_df = train_df.groupBy(*GENEROUS_TIP_MODEL.categorical).agg(
        avg("log_fare").alias("log_fare"),
        avg(col("generous").cast("int")).alias("label"),
        cell_weight().alias("weight"),
    )
    predictions = GENEROUS_TIP_MODEL.fit(aggregated_df, save_model).transform(test_df)
    probability = clamp(col("prediction"), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return predictions.select(
        *TRIP_BASE_COLUMNS.names, "generous", probability.alias("probability")
    )


def _train_test_split(
    trips: DataFrame, training_end: date
) -> tuple[DataFrame, DataFrame]:
    is_train = col("pickup_datetime") < clock.start_of_day(training_end)
    return trips.filter(is_train), trips.filter(~is_train)
