"""Lazy readers for the cleaned datasets that most jobs use as input.

If ``spark.fareweather.warehouse`` is set, valid trips and weather are read from that warehouse's
tables instead of the data folder, so reports reflect applied reissues and fetched files. The data
folder then supplies only the zone and payment lookups. Audits of raw files are not affected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareweather.errors import MissingConfigError
from fareweather.functions import clock
from fareweather.operators import documents, trips, weather
from fareweather.sources import inputs
from fareweather.sources.tables import DIM_WEATHER, FACT_TRIPS
from fareweather.sources.warehouse import Table, Warehouse

WAREHOUSE_CONF_KEY = "spark.fareweather.warehouse"


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips that pass validation, including duplicates, with their derived measures.

    The fact table stores payment names rather than codes, so when reading from the warehouse a code
    missing from the lookup is null.
    """
    if (stored_df := _read_table_if_exists(spark, FACT_TRIPS)) is not None:
        return trips.with_payment_code(
            stored_df, inputs.read_payment_types(spark, data_dir)
        )
    return trips.filter_valid_trips(inputs.read_trips(spark, data_dir))


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips in the fact table's schema."""
    if (stored_df := _read_table_if_exists(spark, FACT_TRIPS)) is not None:
        return stored_df
    raw_trips_df = inputs.read_trips(spark, data_dir)
    return trips.build_fact_rows(
        raw_trips_df, inputs.read_payment_types(spark, data_dir)
    )


def read_landing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten every document in the landing folder, even those without a timestamp."""
    return documents.parse_flat_documents(inputs.read_weather_files(spark, data_dir))


def read_landing_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing documents that have a valid timestamp."""
    return documents.extract_file_observations(
        inputs.read_weather_files(spark, data_dir)
    )


def read_archived_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one observation per archived document, or per landing document if no archive exists."""
    if (stored_df := _read_table_if_exists(spark, DIM_WEATHER)) is not None:
        return stored_df.filter(clock.is_in_safe_timestamp_range("timestamp")).select(
            *documents.FLAT_COLUMNS
        )
    if not inputs.has_weather_archive(spark, data_dir):
        return read_landing_observations(spark, data_dir)
    return documents.extract_archive_observations(
        inputs.read_weather_archive(spark, data_dir)
    )


def read_archived_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived weather for each hour that has an observation."""
    return weather.weather_by_hour(read_archived_observations(spark, data_dir))


def read_archived_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical archived weather by hour of day and day of week."""
    return weather.weekly_profile(
        weather.build_weather_dimension(read_archived_observations(spark, data_dir))
    )


def read_trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join valid trips to the archived weather for their pickup hour."""
    hourly_weather_df = read_archived_hourly_weather(spark, data_dir)
    return weather.with_pickup_hour_weather(
        read_valid_trips(spark, data_dir), hourly_weather_df
    )


def _read_table_if_exists(spark: SparkSession, table: Table) -> DataFrame | None:
    if not (location := spark.conf.get(WAREHOUSE_CONF_KEY, None)):
        return None
    warehouse = Warehouse(spark, location)
    if not warehouse.exists(table):
        raise MissingConfigError(
            f"{WAREHOUSE_CONF_KEY} names {location}, which has no {table.name}"
        )
    return warehouse.read(table)
