"""Data quality audits, validation reports and quarantine for the raw trip records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from fareweather import datasets
from fareweather.errors import DataCheckError
from fareweather.functions import clock
from fareweather.functions.numbers import total
from fareweather.functions.trips import rule_violations, file_month, is_valid
from fareweather.sources import inputs
from fareweather.sources.tables import FACT_TRIPS, SCREENED_TRIPS, TRIP_RECORD
from fareweather.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VALID, QUARANTINE = "valid", "quarantine"


def trip_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per monthly file and validation rule, the records that fail it and that fail it first."""
    violations = rule_violations()
    first_violation = coalesce(
        *(when(condition, index) for index, condition in enumerate(violations.values()))
    )
    rule_stats = [
        struct(
            lit(rule).alias("rule"),
            count("*").alias("rows_read"),
            count_if(condition).alias("rows_failed"),
            count_if(col("first_broken") == index).alias("rows_failed_first"),
        )
        for index, (rule, condition) in enumerate(violations.items())
    ]
    return (
        inputs.read_trips(spark, data_dir)
        .withColumn("first_broken", first_violation)
        .groupBy("source_file")
        .agg(array(*rule_stats).alias("rules"))
        .select("source_file", inline("rules"))
        .withColumn("failed_share", col("rows_failed") / col("rows_read"))
    )


def trip_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store valid and rejected records separately, and return the rejects with all their reasons.

    Both partitions are written in one pass, and published only if their total matches the input.
    """
    warehouse = Warehouse(spark, output)
    records = inputs.read_trips(spark, data_dir)
    reasons = concat_ws(
        ",", *(when(condition, rule) for rule, condition in rule_violations().items())
    )
    verdict = when(is_valid(), VALID).otherwise(QUARANTINE)
    validated = records.withColumns({"reasons": reasons, "verdict": verdict})
    staged = warehouse.draft(SCREENED_TRIPS, validated)
    staged_counts = dict(
        warehouse.read_draft(staged).groupBy("verdict").count().collect()
    )
    rows_read = records.count()
    if sum(staged_counts.values()) != rows_read:
        raise DataCheckError(
            f"read {rows_read} trip records but stored {staged_counts}"
        )
    warehouse.publish(staged)
    log.info(
        "%s: %d rows read, stored as %s", SCREENED_TRIPS.name, rows_read, staged_counts
    )
    return (
        warehouse.read(SCREENED_TRIPS)
        .filter(col("verdict") == QUARANTINE)
        .drop("verdict")
    )


def fact_profile(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return a one-row fact table profile: trip count, tipped trip count and mean minutes.

    Profiles the table stored in ``output`` if given, otherwise the rows a full load would write.
    """
    if output:
        trips = Warehouse(spark, output).read(FACT_TRIPS)
    else:
        trips = datasets.read_valid_trips(spark, data_dir)
    return trips.agg(
        count("*").alias("total_trips"),
        count_if(col("tip_percentage") > 0).alias("trips_with_tips"),
        avg("trip_duration_minutes").alias("avg_duration"),
    )


def trip_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monthly file's row count, pickups outside the month in its name, and nulls."""
    # Pre-aggregate by pickup month so that file names are parsed per group, not per record.
    monthly_stats = (
        inputs.read_trips(spark, data_dir)
        .groupBy("source_file", clock.month_start("pickup_datetime").alias("month"))
        .agg(
            count("*").alias("rows"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            count_if(isnull("passengers_entered")).alias("null_passengers"),
            count_if(isnull("tip_amount")).alias("null_tip"),
        )
    )
    pickup_month = col("month")
    expected_month = col("file_month")
    row_count = col("rows")
    return (
        monthly_stats.withColumn("file_month", file_month())
        .groupBy("source_file", "file_month")
        .agg(
            F.sum(row_count).alias("num_rows"),
            total(when(pickup_month == expected_month, row_count)).alias("in_month"),
            total(when(pickup_month < expected_month, row_count)).alias("before_month"),
            total(when(pickup_month > expected_month, row_count)).alias("after_month"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            total(when(pickup_month.isNull(), row_count)).alias("null_pickup"),
            F.sum("null_passengers").alias("null_passengers"),
            F.sum("null_tip").alias("null_tip"),
        )
    )


def trip_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trip records, adding each record's occurrence count and first source file."""
    return (
        inputs.read_trips(spark, data_dir)
        .groupBy(TRIP_RECORD.names)
        .agg(count("*").alias("copies"), F.min("source_file").alias("first_file"))
    )


def trip_reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each reissued file's unchanged, removed and added records against the original file.

    Records have no key, so the versions are compared as multisets: an update counts as a removal
    and an addition.
    """
    reissued = inputs.read_reissues(spark, data_dir)
    # Collect the few file names so the filter is pushed down to the scan and skips other months.
    file_names = [
        name for (name,) in reissued.select("source_file").distinct().collect()
    ]
    original = inputs.read_trips(spark, data_dir).filter(
        col("source_file").isin(file_names)
    )
    record_columns = [name for name in TRIP_RECORD.names if name != "passenger_count"]
    record_counts = (
        original.withColumn("is_new", lit(False))
        .unionByName(reissued.withColumn("is_new", lit(True)))
        .groupBy("source_file", *record_columns, "passengers_entered")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    old_count = col("old")
    new_count = col("new")
    fare = col("fare_amount")
    unchanged_count = F.sum(least(old_count, new_count))
    return record_counts.groupBy("source_file").agg(
        F.sum(old_count).alias("old_rows"),
        F.sum(new_count).alias("new_rows"),
        unchanged_count.alias("unchanged_rows"),
        (F.sum(old_count) - unchanged_count).alias("removed_rows"),
        (F.sum(new_count) - unchanged_count).alias("added_rows"),
        total(when(old_count > 0, old_count * fare)).alias("old_fare_total"),
        total(when(new_count > 0, new_count * fare)).alias("new_fare_total"),
    )
