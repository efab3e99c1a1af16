"""A report that reads only the stored warehouse, before and after trip files are reissued."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, lit, max_by, struct, when

from fareweather import catalog, datasets, views
from fareweather.functions import clock
from fareweather.functions.weather import categorise, fill_unknown
from fareweather.operators.weather import (
    build_weather_dimension,
    with_pickup_hour_weather,
)
from fareweather.plans.trip_loads import load_changed_files
from fareweather.sources import editions, inputs
from fareweather.sources.tables import DIM_WEATHER, FACT_TRIPS
from fareweather.sources.warehouse import StagedWrite, Warehouse


def monthly_weather_report(
    spark: SparkSession, location: str, versioned_trips: DataFrame | None = None
) -> DataFrame:
    """Aggregate trips by month and weather from the warehouse's staging views at ``location``.

    Each trip is joined to the last observation in its pickup hour, using that time's latest fetch.
    If given, ``versioned_trips`` (stored trips with an ``editions`` array) replaces the trip view,
    and the report is also grouped by ``edition``. A trip in several is read and joined only once.
    """
    catalog.register_warehouse(spark, location)
    category = categorise(col("weather_condition")).alias("weather_category")
    latest_observation = max_by(struct("temperature", category), "timestamp")
    hourly_weather = (
        spark.table(views.STAGED_WEATHER_VIEW)
        .filter(clock.is_in_safe_timestamp_range("timestamp"))
        .groupBy(clock.hour_start("timestamp").alias("hour_start"))
        .agg(latest_observation.alias("last"))
        .select("hour_start", "last.*")
    )
    group_keys = {
        "pickup_month": clock.month_start("pickup_datetime"),
        "weather_category": fill_unknown("weather_category"),
    }
    trips = (
        spark.table(views.STAGED_TRIPS_VIEW)
        if versioned_trips is None
        else versioned_trips
    )
    trips = with_pickup_hour_weather(trips, hourly_weather).withColumns(group_keys)
    if versioned_trips is None:
        grouped = trips.groupBy(*group_keys)
    else:
        grouped = trips.withColumn("edition", explode("editions")).groupBy(
            "edition", *group_keys
        )
    return grouped.agg(
        count("*").alias("num_trips"),
        avg("trip_duration_minutes").alias("avg_trip_duration"),
        avg("fare_amount").alias("avg_fare_amount"),
        avg("temperature").alias("avg_temperature"),
        avg("tip_percentage").alias("avg_tip_percentage"),
    ).withColumn("pickup_month", clock.format_month("pickup_month"))


def stored_warehouse_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the warehouse and report on it before and after applying the reissued files.

    The two reports have ``edition`` 'first' and 'reissued'. No weather archive is needed. If the
    warehouse already contains the reissued files, both reports reflect them.
    """
    warehouse = Warehouse(spark, output)
    payment_types = inputs.read_payment_types(spark, data_dir)
    load_changed_files(
        warehouse, editions.discover_delivery(warehouse, data_dir), payment_types
    )
    if not warehouse.exists(FACT_TRIPS):
        warehouse.publish(StagedWrite(FACT_TRIPS))
    warehouse.replace(
        DIM_WEATHER,
        build_weather_dimension(datasets.read_landing_documents(spark, data_dir)),
    )
    catalog.register_warehouse(spark, warehouse.folder.location)
    views.stage_trips(warehouse, sample=None)
    views.stage_weather(warehouse)
    original = warehouse.read(FACT_TRIPS)
    reissues = editions.discover_delivery(warehouse, data_dir, inputs.REISSUES)
    changed_files = load_changed_files(warehouse, reissues, payment_types)
    trips = _union_fact_versions(original, warehouse.read(FACT_TRIPS), changed_files)
    return monthly_weather_report(spark, warehouse.folder.location, trips)


def _union_fact_versions(
    original: DataFrame, reissued: DataFrame, changed_files: set[str]
) -> DataFrame:
    """Union two fact table versions, tagged with ``editions``. Unchanged files appear only once."""
    is_changed = col("source_file").isin(sorted(changed_files))
    edition_tags = when(is_changed, lit(["first"])).otherwise(
        lit(["first", "reissued"])
    )
    added = reissued.filter(is_changed).withColumn("editions", lit(["reissued"]))
    return original.withColumn("editions", edition_tags).union(added)
