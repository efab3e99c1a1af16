"""Incremental jobs whose cost scales with the new data rather than the full history."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    expr,
    lit,
    try_element_at,
    unix_date,
    when,
)

from fareweather.functions import clock
from fareweather.functions import trips as trip
from fareweather.functions.numbers import total
from fareweather.plans.trip_loads import load_changed_files
from fareweather.sources import editions, inputs
from fareweather.sources.tables import (
    DAILY_CONTRIBUTIONS,
    DAILY_SUMMARY,
    TRIP_FILE_LEDGER,
)
from fareweather.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The initial load backfills files whose names sort before this value as a separate batch.
HISTORY_END = "trips_2023"


def update_daily_summary(
    warehouse: Warehouse,
    records: DataFrame,
    file_versions: Mapping[str, str] | None = None,
) -> None:
    """Update the day-by-zone summary from complete monthly files, either new or reissued.

    A maximum cannot be retracted, so per-file partial aggregates (contributions) are stored
    alongside the summary. Only dates in the current or previous version of the files are
    re-aggregated from them, and no historical trips are read. The summary is published before the
    contributions, so after a failure in between, a retry finds the same affected dates from the
    old contributions. ``file_versions`` maps each file to the version stored with its contributions.
    """
    version_map = create_map(
        *(lit(text) for entry in (file_versions or {}).items() for text in entry)
    )
    file_version = try_element_at(
        version_map.cast("map<string, string>"), "source_file"
    )
    contributions = _aggregate_file_contributions(records).withColumn(
        "edition", file_version
    )
    contributions_draft = warehouse.draft(DAILY_CONTRIBUTIONS, contributions)
    if not contributions_draft.row_count:
        return
    incoming = warehouse.read_draft(contributions_draft)
    stored = warehouse.read(DAILY_CONTRIBUTIONS)
    is_superseded = col("source_file").isin(sorted(contributions_draft.partitions))

    affected_days = (
        incoming.union(stored.filter(is_superseded))
        .filter("pickup_date IS NOT NULL")
        .select(unix_date("pickup_date"), DAILY_SUMMARY.partition())
    )
    month_by_day = dict(
        affected_days.distinct().collect()
    )  # At most one entry per calendar day
    if month_by_day:
        affected_months = set(month_by_day.values())
        is_affected = expr(
            f"unix_date(pickup_date) IN ({', '.join(map(str, month_by_day))})"
        )
        recomputed = _summarise_contributions(
            incoming.union(stored.filter(~is_superseded)).filter(is_affected)
        )
        unchanged = warehouse.read(DAILY_SUMMARY, affected_months).filter(~is_affected)
        summary_draft = warehouse.draft(
            DAILY_SUMMARY, unchanged.union(recomputed), compact=True
        )
        warehouse.publish(summary_draft, replacing=affected_months)
    warehouse.publish(contributions_draft, replacing=contributions_draft.partitions)
    log.info("%s: %d dates updated", DAILY_SUMMARY.name, len(month_by_day))


def trip_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    history_end: str = HISTORY_END,
) -> DataFrame:
    """Load new or changed monthly files, and return the ledger of all files.

    Files before ``history_end`` are loaded in a separate run, so the initial backfill is kept even
    if a later run fails. Runs over all files then repeat until one finds nothing new. A month that
    gains a part file is reloaded in full. A run with no changes opens no trip files.
    """
    warehouse = Warehouse(spark, output)
    payment_types = inputs.read_payment_types(spark, data_dir)
    history = editions.discover_delivery(warehouse, data_dir).before(history_end)
    load_changed_files(warehouse, history, payment_types)
    while load_changed_files(
        warehouse,
        editions.discover_delivery(warehouse, data_dir),
        payment_types,
        after_run=1,
    ):
        log.info("looking for files that landed in the meantime")
    return warehouse.read(TRIP_FILE_LEDGER).drop("edition")


def daily_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    history_end: str = HISTORY_END,
) -> DataFrame:
    """Merge new trip files from ``data_dir`` into the day-by-zone summary, and return it.

    Files are merged in three batches: those before ``history_end``, later files, and reissued
    files. A file is reread only if its version has changed since it was merged.
    """
    warehouse = Warehouse(spark, output)
    stored_versions = warehouse.read(DAILY_CONTRIBUTIONS).select(
        "source_file", "edition"
    )
    merged_versions = dict(stored_versions.distinct().collect())
    trip_files = editions.discover_delivery(warehouse, data_dir)
    reissued_files = editions.discover_delivery(warehouse, data_dir, inputs.REISSUES)
    for delivery in trip_files.before(history_end), trip_files, reissued_files:
        if pending_files := delivery.newer_than(merged_versions):
            update_daily_summary(
                warehouse, pending_files.records(), pending_files.marks
            )
            merged_versions |= pending_files.marks
    return warehouse.read(DAILY_SUMMARY)


def _aggregate_file_contributions(records: DataFrame) -> DataFrame:
    """Compute partial aggregates per source file, pickup date and zone.

    Invalid records are grouped under a null date, so a file with no valid records still has a row.
    """
    pickup_date = when(trip.is_valid(), clock.utc_date("pickup_datetime")).alias(
        "pickup_date"
    )
    return (
        records.withColumn("trip_duration_minutes", trip.duration_minutes())
        .groupBy("source_file", pickup_date, "pickup_location_id")
        .agg(
            count("*").alias("num_trips"),
            F.sum("fare_amount").alias("fare_total"),
            total("tip_amount").alias("tip_total"),
            F.sum("trip_duration_minutes").alias("minutes_total"),
            F.max("fare_amount").alias("max_fare"),
        )
    )


def _summarise_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*DAILY_SUMMARY.key).agg(
        F.sum("num_trips").alias("num_trips"),
        F.sum("fare_total").alias("fare_total"),
        F.sum("tip_total").alias("tip_total"),
        (F.sum("minutes_total") / F.sum("num_trips")).alias("avg_trip_duration"),
        F.max("max_fare").alias("max_fare"),
    )
