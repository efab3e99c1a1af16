"""Batch jobs that build and maintain the warehouse.

Each job takes a Spark session, a data directory and the warehouse directory as ``output``. If
``output`` is omitted, it uses a new directory under ``spark.checkpoint.dir``. Every job can be
interrupted at any point and safely rerun.
"""

from fareweather.plans.appending import fact_table_append
from fareweather.plans.incremental import (
    daily_summary_incremental,
    trip_incremental_load,
)
from fareweather.plans.models import (
    high_value_customers,
    staged_trip_sample,
    trip_enriched,
    trip_summary_per_hour,
    warehouse_full_refresh,
    warehouse_model_run,
)
from fareweather.plans.stored_report import stored_warehouse_report
from fareweather.plans.trip_loads import (
    fact_trip_ids,
    trip_batch_load,
    trip_batch_load_sampled,
    trip_file_replace,
)
from fareweather.plans.weather_loads import (
    weather_archive_compaction,
    weather_batch_load,
    weather_hourly_load,
    weather_tolerant_load,
    weather_upsert,
)

__all__ = [
    "daily_summary_incremental",
    "fact_table_append",
    "fact_trip_ids",
    "high_value_customers",
    "staged_trip_sample",
    "stored_warehouse_report",
    "trip_batch_load",
    "trip_batch_load_sampled",
    "trip_enriched",
    "trip_file_replace",
    "trip_incremental_load",
    "trip_summary_per_hour",
    "warehouse_full_refresh",
    "warehouse_model_run",
    "weather_archive_compaction",
    "weather_batch_load",
    "weather_hourly_load",
    "weather_tolerant_load",
    "weather_upsert",
]
