"""Create and restore the staging views over the fact table and the weather dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareweather.functions.clock import Period
from fareweather.operators.sampling import HeadSample, head_sample
from fareweather.sources.tables import (
    DIM_WEATHER,
    FACT_COLUMNS,
    FACT_TRIPS,
    WEATHER_COLUMNS,
)
from fareweather.sources.warehouse import Table, Warehouse

STAGED_TRIPS_VIEW = "source_fact_taxi_trips"
STAGED_WEATHER_VIEW = "source_dim_weather"


def stage_trips(warehouse: Warehouse, sample: HeadSample | None) -> DataFrame:
    """Publish the staging view of trips used by the models, optionally sampled.

    The unsampled view reflects later loads. A sample is recomputed in each session.
    """
    definition = {**vars(sample), "period": str(sample.period)} if sample else {}
    warehouse.define_view(STAGED_TRIPS_VIEW, definition)
    return _create_trip_view(warehouse.spark, definition)


def stage_weather(warehouse: Warehouse) -> DataFrame:
    """Publish the weather measures as a view that reflects later loads of ``dim_weather``."""
    warehouse.define_view(STAGED_WEATHER_VIEW, {})
    return _create_projection_view(
        warehouse.spark, STAGED_WEATHER_VIEW, DIM_WEATHER, WEATHER_COLUMNS
    )


def restore_views(warehouse: Warehouse) -> None:
    """Recreate the published views in a session where the warehouse tables are registered."""
    definition = warehouse.view_definition(STAGED_TRIPS_VIEW)
    if definition is not None and warehouse.exists(FACT_TRIPS):
        _create_trip_view(warehouse.spark, definition)
    if warehouse.view_definition(STAGED_WEATHER_VIEW) is not None and warehouse.exists(
        DIM_WEATHER
    ):
        _create_projection_view(
            warehouse.spark, STAGED_WEATHER_VIEW, DIM_WEATHER, WEATHER_COLUMNS
        )


def _create_trip_view(spark: SparkSession, definition: dict) -> DataFrame:
    if not definition:
        return _create_projection_view(
            spark, STAGED_TRIPS_VIEW, FACT_TRIPS, FACT_COLUMNS
        )
    sample = HeadSample(**definition | {"period": Period.parse(definition["period"])})
    sampled_df = head_sample(spark.table(FACT_TRIPS.name).to(FACT_COLUMNS), sample)
    sampled_df.createOrReplaceTempView(STAGED_TRIPS_VIEW)
    return sampled_df


def _create_projection_view(
    spark: SparkSession, view_name: str, table: Table, schema: StructType
) -> DataFrame:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view_name} "
        f"AS SELECT {', '.join(schema.names)} FROM {table.name}"
    )
    return spark.table(view_name)
