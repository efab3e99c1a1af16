"""The warehouse models: two staging views, the enriched trips and two marts.

::

    fact_taxi_trips -> source_fact_taxi_trips -+                  +-> trip_summary_per_hour
                                               +-> trip_enriched -+
    dim_weather -----> source_dim_weather -----+                  +-> high_value_customers
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fareweather import datasets
from fareweather.errors import ModelRunError
from fareweather.functions.clock import Period
from fareweather.operators import marts, weather
from fareweather.operators.sampling import HeadSample, head_sample
from fareweather.plans.trip_loads import reload_files
from fareweather.plans.weather_loads import backfill_dimension
from fareweather.session import run_concurrently
from fareweather.sources import inputs
from fareweather.sources.tables import (
    DIM_WEATHER,
    FACT_COLUMNS,
    FACT_TRIPS,
    HIGH_VALUE_CUSTOMERS,
    HOURLY_SUMMARY,
    TRIP_ENRICHED,
)
from fareweather.sources.warehouse import Warehouse
from fareweather.views import (
    STAGED_TRIPS_VIEW,
    STAGED_WEATHER_VIEW,
    stage_trips,
    stage_weather,
)

log = logging.getLogger(__name__)

RELATIONS = (
    FACT_TRIPS.name,
    DIM_WEATHER.name,
    STAGED_TRIPS_VIEW,
    STAGED_WEATHER_VIEW,
    TRIP_ENRICHED.name,
    HOURLY_SUMMARY.name,
    HIGH_VALUE_CUSTOMERS.name,
)


def run_models(
    warehouse: Warehouse,
    facts: DataFrame,
    dimension: DataFrame,
    sample: HeadSample | None,
) -> None:
    """Register both sources as temp views with their table schemas, and build the five models.

    A failed model keeps its previous table and its downstream models are skipped, while the others
    are still built. ``ModelRunError`` is then raised, listing the failed and skipped models.
    """
    FACT_TRIPS.conform(facts).createOrReplaceTempView(FACT_TRIPS.name)
    DIM_WEATHER.conform(dimension).createOrReplaceTempView(DIM_WEATHER.name)
    failed: dict[str, Exception] = {}
    skipped: list[str] = []

    def run_model(
        name: str, model: Callable[..., DataFrame], *dependencies: DataFrame | None
    ):
        if any(dependency is None for dependency in dependencies):
            skipped.append(name)
            return None
        try:
            result = model(*dependencies)
        except Exception as error:
            log.exception("model %s failed", name)
            failed[name] = error
            return None
        log.info("model %s built", name)
        return result

    def write_enriched_trips(trips: DataFrame, observations: DataFrame) -> DataFrame:
        profile = weather.weekly_profile(observations)
        return warehouse.replace(
            TRIP_ENRICHED, weather.with_typical_weather(trips, profile)
        )

    def write_hourly_summary(trips: DataFrame) -> DataFrame:
        return warehouse.replace(HOURLY_SUMMARY, marts.hourly_summary(trips))

    def write_customer_mart(trips: DataFrame) -> DataFrame:
        return warehouse.replace(HIGH_VALUE_CUSTOMERS, marts.build_customer_mart(trips))

    staged_trips = run_model(STAGED_TRIPS_VIEW, lambda: stage_trips(warehouse, sample))
    staged_weather = run_model(STAGED_WEATHER_VIEW, lambda: stage_weather(warehouse))
    enriched = run_model(
        TRIP_ENRICHED.name, write_enriched_trips, staged_trips, staged_weather
    )
    run_concurrently(
        warehouse.spark,
        lambda: run_model(HIGH_VALUE_CUSTOMERS.name, write_customer_mart, enriched),
        lambda: run_model(HOURLY_SUMMARY.name, write_hourly_summary, enriched),
    )
    if failed:
        sorted_names = (
            sorted(model_names, key=RELATIONS.index)
            for model_names in (failed, skipped)
        )
        raise ModelRunError(*sorted_names) from next(iter(failed.values()))


def count_relation_rows(
    spark: SparkSession, names: Sequence[str] = RELATIONS
) -> DataFrame:
    """Return the row count of each named table or view in the session."""
    counts = [
        spark.table(name).select(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in names
    ]
    return reduce(DataFrame.union, counts)


def staged_trip_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HeadSample.period,
    slices: int = HeadSample.slices,
    kept_slices: int = HeadSample.kept_slices,
) -> DataFrame:
    """Create the staging view from the period's earliest slices of trips per hour and weekday."""
    facts = datasets.fact_rows(spark, data_dir).to(FACT_COLUMNS)
    staged = head_sample(facts, HeadSample(period, slices, kept_slices))
    staged.createOrReplaceTempView(STAGED_TRIPS_VIEW)
    return staged


def trip_enriched(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all valid trips, enriched with the typical weather for their hour and weekday."""
    facts = datasets.fact_rows(spark, data_dir)
    profile = datasets.read_archived_weather_profile(spark, data_dir)
    enriched = weather.with_typical_weather(facts, profile)
    return Warehouse(spark, output).replace(TRIP_ENRICHED, enriched)


def trip_summary_per_hour(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the hourly mart, aggregating all valid trips by hour and typical weather."""
    trips = datasets.read_valid_trips(spark, data_dir)
    enriched = weather.with_typical_weather(
        trips, datasets.read_archived_weather_profile(spark, data_dir)
    )
    stored = Warehouse(spark, output).replace(
        HOURLY_SUMMARY, marts.hourly_summary(enriched)
    )
    return marts.sort_by_hour_and_volume(stored)


def high_value_customers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the customer mart from all valid trips, and return it sorted by descending spend."""
    customers = marts.build_customer_mart(datasets.read_valid_trips(spark, data_dir))
    stored = Warehouse(spark, output).replace(HIGH_VALUE_CUSTOMERS, customers)
    return stored.orderBy(marts.spending_order())


def warehouse_model_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    period: Period = HeadSample.period,
    slices: int = HeadSample.slices,
    kept_slices: int = HeadSample.kept_slices,
) -> DataFrame:
    """Build the five models on the staging sample, and return the hourly mart.

    The sources are the warehouse's fact table and weather dimension. If either is empty, it is
    derived from the trip files or weather archive in ``data_dir`` instead.
    """
    warehouse = Warehouse(spark, output)
    if warehouse.is_empty(FACT_TRIPS):
        facts = datasets.fact_rows(spark, data_dir)
    else:
        facts = warehouse.read(FACT_TRIPS)
    if warehouse.is_empty(DIM_WEATHER):
        dimension = weather.build_weather_dimension(
            datasets.read_archived_observations(spark, data_dir)
        )
    else:
        dimension = warehouse.read(DIM_WEATHER)
    run_models(warehouse, facts, dimension, HeadSample(period, slices, kept_slices))
    return marts.sort_by_hour_and_volume(warehouse.read(HOURLY_SUMMARY))


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Reload both sources, rebuild all models unsampled, and return each relation's row count.

    The two loads run concurrently, and the models run only if both succeed. Every stage fully
    overwrites its table, so an interrupted run can simply be restarted.
    """
    warehouse = Warehouse(spark, output)
    payment_types = inputs.read_payment_types(spark, data_dir)
    run_concurrently(
        spark,
        lambda: backfill_dimension(
            warehouse, datasets.read_landing_documents(spark, data_dir)
        ),
        lambda: reload_files(warehouse, data_dir, payment_types),
    )
    run_models(
        warehouse, warehouse.read(FACT_TRIPS), warehouse.read(DIM_WEATHER), sample=None
    )
    return count_relation_rows(spark)
