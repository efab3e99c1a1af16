"""Reports on revenue and taxi supply imbalance by zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    stack,
    try_divide,
)

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.numbers import round_to_two_decimals
from fareweather.functions.trips import amount_spent
from fareweather.functions.weather import fill_unknown
from fareweather.operators.trips import with_district, with_pickup_zone
from fareweather.sources import inputs


def key_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by revenue, with each zone's share and the cumulative share."""
    zone_revenue_df = (
        datasets.read_valid_trips(spark, data_dir)
        .groupBy("pickup_location_id")
        .agg(
            count("*").alias("num_trips"),
            round_to_two_decimals(F.sum(amount_spent()), digits=18).alias(
                "total_spent"
            ),
        )
    )
    # The unpartitioned windows are safe because there is only one row per zone.
    rank_window = Window.orderBy(
        desc("total_spent"), asc_nulls_last("pickup_location_id")
    )
    grand_total = F.sum("total_spent").over(Window.partitionBy()).cast("double")
    return with_pickup_zone(zone_revenue_df, inputs.read_zones(spark, data_dir)).select(
        "pickup_location_id",
        "zone_name",
        "district",
        "is_airport",
        "num_trips",
        "total_spent",
        row_number().over(rank_window).alias("spend_rank"),
        try_divide("total_spent", grand_total).alias("spend_share"),
        try_divide(F.sum("total_spent").over(rank_window), grand_total).alias(
            "cumulative_share"
        ),
    )


def zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups, dropoffs and net taxi inflow per zone and hour of day.

    Dropoffs are counted by dropoff hour. ``surplus_since_midnight`` is the zone's running total of
    ``net_inflow``: the number of taxis that must leave empty or, if negative, arrive empty.
    """
    trip_endpoints = stack(
        lit(2),
        *("pickup_location_id", "pickup_hour", lit(-1)),
        *("dropoff_location_id", clock.hour_of_day("dropoff_datetime"), lit(1)),
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("hour_of_day")
    return (
        datasets.read_valid_trips(spark, data_dir)
        .select(trip_endpoints.alias("location_id", "hour_of_day", "cabs"))
        .groupBy("location_id", "hour_of_day")
        .agg(
            count_if(col("cabs") < 0).alias("pickups"),
            count_if(col("cabs") > 0).alias("dropoffs"),
            F.sum("cabs").alias("net_inflow"),
        )
        .withColumn(
            "surplus_since_midnight", F.sum("net_inflow").over(cumulative_window)
        )
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by month, district and observed weather, with all subtotals.

    A null dimension marks a subtotal across that dimension. The cube expands its input eightfold,
    so trips are pre-aggregated by month, zone and weather.
    """
    pre_aggregated_df = (
        datasets.read_trips_with_weather(spark, data_dir)
        .groupBy(
            clock.month_start("pickup_datetime").alias("month"),
            "pickup_location_id",
            fill_unknown("weather_category"),
        )
        .agg(count("*").alias("trips"), F.sum(amount_spent()).alias("spent"))
    )
    return (
        with_district(pre_aggregated_df, inputs.read_zones(spark, data_dir))
        .withColumn("pickup_month", clock.format_month("month"))
        .cube("pickup_month", "district", "weather_category")
        .agg(
            F.sum("trips").alias("num_trips"),
            F.sum("spent").alias("total_spent"),
            count_distinct("pickup_location_id").alias("active_zones"),
        )
    )
