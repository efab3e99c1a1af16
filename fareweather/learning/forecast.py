"""Hourly demand forecasting per district."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile,
    unix_seconds,
    when,
)

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.clock import FEED_PERIOD, Period
from fareweather.learning.linear import POISSON, LinearModel, precipitation
from fareweather.operators import series
from fareweather.operators.joins import join_lookup
from fareweather.operators.trips import with_district
from fareweather.session import materialize
from fareweather.sources import inputs

FORECAST_START = date(2023, 10, 1)

DEMAND_MODEL = LinearModel(
    POISSON,
    categorical=(
        "district",
        "seasons_ago",
        "time_slot",
        "district_slot",
        "precipitation",
    ),
    numeric=(),
    prior_trips=10,
    fallback=0.01,
)

_SEASON_SECONDS = 13 * clock.SECONDS_PER_WEEK


def hourly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FEED_PERIOD,
    forecast_start: date = FORECAST_START,
    clip_bursts: bool = False,
    save_model: str | None = None,
) -> DataFrame:
    """Forecast each district's pickups per hour from ``forecast_start`` to the period's end.

    Demand is modelled as the product of district, time-of-day and weather effects and a baseline
    level per 13-week season. The effects are fitted on the full history, and the forecast carries
    the latest level forward. Archived weather is used as a proxy for a weather forecast. Trips in
    the forecast window are excluded from training and only reported as ``actual_trips``.

    Training counts are not capped by default. With ``clip_bursts``, they are capped at about twice
    the district's 99.9th percentile, so that a one-off spike is not mistaken for a level shift.
    """
    cutoff = clock.to_epoch_seconds(forecast_start)
    seconds_ahead = unix_seconds("hour_start") - cutoff
    hourly_demand = _build_hourly_district_demand(
        spark, data_dir, period, cutoff
    ).withColumns(
        {
            "seasons_ago": greatest(
                floor((-seconds_ahead - 1) / _SEASON_SECONDS), lit(0)
            ),
            "time_slot": clock.time_slot("hour_start"),
            "district_slot": concat_ws(" ", "district", clock.time_slot("hour_start")),
        }
    )
    history = hourly_demand.filter(seconds_ahead < 0)
    if clip_bursts:
        upper_bound = (
            2 * percentile("trips", 0.999).over(Window.partitionBy("district")) + 2
        )
        history = history.withColumn("trips", least("trips", upper_bound))
    aggregated_df = history.groupBy(*DEMAND_MODEL.categorical).agg(
        avg("trips").alias("label"), count("*").alias("weight")
    )
    predictions = DEMAND_MODEL.fit(aggregated_df, save_model).transform(
        hourly_demand.filter(seconds_ahead >= 0)
    )
    return predictions.selectExpr(
        "district",
        "hour_start",
        "trips AS actual_trips",
        "prediction AS predicted_trips",
    )


def _build_hourly_district_demand(
    spark: SparkSession, data_dir: str, period: Period, cutoff: int
) -> DataFrame:
    """Return zero-filled hourly counts and weather for districts with pickups before ``cutoff``."""
    trips = datasets.read_valid_trips(spark, data_dir).filter(
        period.holds("pickup_datetime")
    )
    counts = (
        with_district(trips, inputs.read_zones(spark, data_dir))
        .groupBy("district", clock.hour_start("pickup_datetime").alias("hour_start"))
        .agg(count("*").alias("trips"))
    )
    trips_before_cutoff = when(unix_seconds("hour_start") < cutoff, col("trips"))
    interval = timedelta(hours=1)
    hourly_demand = (
        series.fill_with_zeros(
            counts, "district", "hour_start", "trips", period, interval
        )
        .withColumn(
            "most", F.max(trips_before_cutoff).over(Window.partitionBy("district"))
        )
        .filter("most > 0")
    )
    hourly_demand = join_lookup(
        hourly_demand,
        datasets.read_archived_hourly_weather(spark, data_dir),
        "hour_start",
    ).select("district", "hour_start", "trips", precipitation().alias("precipitation"))
    return materialize(hourly_demand, "district-hours")
