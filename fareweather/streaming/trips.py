"""Structured Streaming jobs over incoming trip files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, max_by, struct, window

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.weather import categorise, fill_unknown
from fareweather.operators import documents, marts
from fareweather.operators.trips import build_fact_rows, filter_valid_trips
from fareweather.operators.weather import with_typical_weather
from fareweather.plans.merging import merge, upsert
from fareweather.plans.trip_loads import load_changed_files
from fareweather.session import materialize
from fareweather.sources import editions, inputs
from fareweather.sources.editions import Delivery
from fareweather.sources.tables import (
    FACT_TRIPS,
    HIGH_VALUE_CUSTOMERS,
    LIVE_DEMAND,
    TRIP_ENRICHED,
    TRIP_BASE_COLUMNS,
    TYPICAL_WEATHER,
    ZONE_DEMAND,
)
from fareweather.sources.warehouse import Batch, Warehouse
from fareweather.streaming.runner import run_available_now, claim_table


def stream_trip_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally load monthly files, their part files and reissues into the fact table.

    The stream contains only the paths of new part files. Each micro-batch loads the affected
    monthly files in full, whatever their layout, using the same load ledger as the batch jobs.
    A reissued file therefore takes precedence even if it arrived first, and data dropped by
    another job is restored.
    """
    warehouse = Warehouse(spark, output)
    payment_types_df = inputs.read_payment_types(spark, data_dir)

    def load_feeds(filter_delivery: Callable[[Delivery], Delivery]) -> None:
        for feed in inputs.REISSUES, inputs.TRIPS:
            delivery = editions.discover_delivery(warehouse, data_dir, feed)
            load_changed_files(warehouse, filter_delivery(delivery), payment_types_df)

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        paths = {path for (path,) in batch_df.collect()}
        load_feeds(lambda delivery: delivery.with_part_among(paths))

    new_files_df = inputs.stream_trip_arrivals(spark, data_dir, files_per_batch)
    run_available_now(warehouse, "trip_load", new_files_df, write_batch)
    load_feeds(lambda delivery: delivery)
    return warehouse.read(FACT_TRIPS)


def stream_trip_enrich(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Append new valid trips to the enriched table, with the typical weather for their hour.

    Raises ``TableInUseError`` if another job has written the table, unless ``rebuild`` is set.
    """
    warehouse = Warehouse(spark, output)
    checkpoint = claim_table(warehouse, TRIP_ENRICHED, "trip_enrich", rebuild)
    raw_df = inputs.stream_trips(spark, data_dir, files_per_batch)
    facts_df = build_fact_rows(raw_df, inputs.read_payment_types(spark, data_dir))
    # Materialize the profile so it is computed once per run instead of once per micro-batch.
    profile_df = materialize(
        datasets.read_archived_weather_profile(spark, data_dir), "weekly-profile"
    )
    enriched_df = with_typical_weather(facts_df, profile_df)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse.append(TRIP_ENRICHED, batch_df, batch)

    run_available_now(warehouse, checkpoint, enriched_df, write_batch)
    return warehouse.read(TRIP_ENRICHED).select(
        *TRIP_BASE_COLUMNS.names,
        "trip_duration_minutes",
        "distance_km",
        *TYPICAL_WEATHER.names,
    )


def stream_zone_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate pickups and fares per zone over one-hour windows sliding every 30 minutes.

    Windows never close and there are millions per year, so they are not kept in streaming state.
    Instead, each micro-batch's totals are merged into the stored totals exactly once.
    """
    warehouse = Warehouse(spark, output)

    def merge_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df)
            .groupBy("window_start", "window_end", "pickup_location_id")
            .agg(
                F.sum("num_trips").alias("num_trips"),
                F.sum("fare_total").alias("fare_total"),
            )
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Pre-aggregate by half hour so only the totals, not the trips, expand into two windows.
        half_hour = clock.floor_time(
            "pickup_datetime", clock.SECONDS_PER_HOUR // 2
        ).alias("half_hour")
        windowed_df = (
            batch_df.groupBy(half_hour, "pickup_location_id")
            .agg(
                count("*").alias("num_trips"), F.sum("fare_amount").alias("fare_total")
            )
            .withColumn("window", window("half_hour", "1 hour", "30 minutes"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .drop("half_hour", "window")
        )
        merge(warehouse, ZONE_DEMAND, windowed_df, merge_totals, batch)

    trips_df = _stream_valid_trips(spark, data_dir, files_per_batch)
    pickups_df = trips_df.select("pickup_datetime", "pickup_location_id", "fare_amount")
    run_available_now(warehouse, "zone_demand", pickups_df, write_batch)
    return warehouse.read(ZONE_DEMAND)


def stream_customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Insert, update and delete customers in the mart as new trips change their segment.

    Running totals are kept in streaming state, including for customers outside the mart, who may
    qualify later. Raises ``TableInUseError`` if another job has written the mart, unless
    ``rebuild`` is set.
    """
    warehouse = Warehouse(spark, output)
    checkpoint = claim_table(
        warehouse, HIGH_VALUE_CUSTOMERS, "customer_segments", rebuild
    )
    customers_df = marts.with_segment(
        marts.aggregate_customer_totals(
            _stream_valid_trips(spark, data_dir, files_per_batch)
        )
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert(
            warehouse,
            HIGH_VALUE_CUSTOMERS,
            batch_df,
            isnull("customer_category"),
            batch,
        )

    run_available_now(warehouse, checkpoint, customers_df, write_batch)
    return warehouse.read(HIGH_VALUE_CUSTOMERS)


def stream_trip_weather_join(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join hourly demand with the latest weather for that hour, regardless of arrival order.

    A stream-stream join would buffer every trip and could not retract results when weather is
    corrected. Instead, both streams are unioned into one aggregation with one state row per hour.
    """
    warehouse = Warehouse(spark, output)
    trips_df = _stream_valid_trips(spark, data_dir, files_per_batch).select(
        clock.hour_start("pickup_datetime").alias("hour_start"), "trip_duration_minutes"
    )
    category = categorise(col("weather_condition")).alias("weather_category")
    files_df = inputs.stream_weather_files(spark, data_dir, files_per_batch)
    observations_df = documents.extract_file_observations(files_df).select(
        clock.hour_start("timestamp").alias("hour_start"),
        "file_path",
        struct("temperature", "wind_speed", category).alias("weather"),
    )
    hourly_df = (
        trips_df.unionByName(observations_df, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            count("trip_duration_minutes").alias("num_trips"),
            avg("trip_duration_minutes").alias("avg_trip_duration"),
            max_by("weather", "file_path").alias("weather"),
        )
    )

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        demand_df = batch_df.filter("num_trips > 0").select("*", "weather.*")
        demand_df = demand_df.withColumn(
            "weather_category", fill_unknown("weather_category")
        )
        upsert(warehouse, LIVE_DEMAND, demand_df)

    run_available_now(warehouse, "trip_weather_join", hourly_df, write_batch)
    return warehouse.read(LIVE_DEMAND)


def _stream_valid_trips(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return filter_valid_trips(inputs.stream_trips(spark, data_dir, files_per_batch))
