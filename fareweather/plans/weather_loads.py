"""Loads of the weather dimension and the weather archive."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from fareweather import datasets
from fareweather.errors import EmptyLoadError
from fareweather.functions import clock
from fareweather.functions.clock import FEED_PERIOD
from fareweather.functions.weather import STORM_AWARE_CATEGORIES
from fareweather.operators import documents, weather
from fareweather.plans.merging import upsert
from fareweather.sources import inputs
from fareweather.sources.tables import (
    DIM_WEATHER,
    WEATHER_ARCHIVE,
    WEATHER_ARCHIVE_REJECTS,
    WEATHER_COLUMNS,
    WEATHER_MERGE_LOG,
    WEATHER_SKIPPED_FILES,
)
from fareweather.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    documents: int
    observation_times: int
    without_timestamp: int = 0


@dataclass(frozen=True)
class RecoveryReport:
    files_found: int
    files_loaded: int
    files_skipped: int


def backfill_dimension(
    warehouse: Warehouse,
    observations: DataFrame,
    expected_rows: int = FEED_PERIOD.hours,
) -> BackfillReport:
    """Overwrite the dimension with the latest fetch of each observation time."""
    metrics = Observation()
    rows = weather.build_weather_dimension(observations).observe(
        metrics, F.sum("num_fetches").alias("all"), count("stray_dt").alias("stray")
    )
    staged = warehouse.draft(DIM_WEATHER, rows).require_rows()
    warehouse.publish(staged)
    report = BackfillReport(metrics.get["all"], staged.row_count, metrics.get["stray"])
    log.info("%s: %s", DIM_WEATHER.name, report)
    if staged.row_count != expected_rows:
        log.warning(
            "%s has %d rows, not the expected %d; weather_hour_coverage shows which hours differ",
            DIM_WEATHER.name,
            staged.row_count,
            expected_rows,
        )
    return report


def recover_into_dimension(warehouse: Warehouse, files: DataFrame) -> RecoveryReport:
    """Append a row for every JSON object, of any layout, whose file is not yet in the dimension.

    Unusable files are recorded in ``weather_skipped_files``.
    """
    is_usable = documents.raw_dt().isNotNull()
    is_first_load = warehouse.is_empty(DIM_WEATHER)
    parsed = documents.parse_bodies_lenient(files)
    if not is_first_load:
        existing = warehouse.read(DIM_WEATHER).selectExpr("file_path AS stored_path")
        # Only skipped files need their body, so null it out for the rest before the join.
        parsed = parsed.withColumn("body", when(~is_usable, col("body")))
        parsed = parsed.join(
            existing,
            is_usable & (col("file_path") == existing.stored_path),
            "left_anti",
        )
    staged, unusable = warehouse.draft_usable(
        DIM_WEATHER,
        weather.with_dimension_columns(parsed),
        is_usable,
        aside=WEATHER_SKIPPED_FILES,
    )
    num_skipped = unusable.count()
    num_found = staged.row_count + num_skipped if is_first_load else files.count()
    if num_found == num_skipped:
        raise EmptyLoadError(f"none of {num_found} weather files is usable")
    upsert(warehouse, WEATHER_SKIPPED_FILES, unusable)
    warehouse.publish(staged, replacing=())
    warn_on_out_of_range_times(warehouse, staged)
    report = RecoveryReport(num_found, num_found - num_skipped, num_skipped)
    log.info("%s: %s", DIM_WEATHER.name, report)
    return report


def warn_on_out_of_range_times(warehouse: Warehouse, staged: StagedWrite) -> None:
    """Log a warning with the number of staged rows whose ``dt`` is outside the timestamp range."""
    if (
        num_out_of_range := warehouse.read_draft(staged)
        .filter("stray_dt IS NOT NULL")
        .count()
    ):
        log.warning(
            "%s: %d rows have a dt that no timestamp holds",
            DIM_WEATHER.name,
            num_out_of_range,
        )


def merge_into_dimension(warehouse: Warehouse, observations: DataFrame) -> DataFrame:
    """Upsert the latest incoming fetch of each observation time into the dimension.

    Returns the whole dimension, with the ``action`` that the merge took on each row.
    """
    value_struct = struct(*WEATHER_COLUMNS.names[1:])
    dt = documents.raw_dt().alias("dt")
    # Some loads keep duplicate fetches, so compare each incoming row with the latest stored one.
    existing = warehouse.read(DIM_WEATHER).groupBy(dt)
    existing = existing.agg(max_by(value_struct, "file_path").alias("stored"))
    action = (
        when(isnull("stored"), "inserted")
        .when(col("stored") == value_struct, "unchanged")
        .otherwise("updated")
    )
    incoming = (
        weather.build_weather_dimension(observations)
        .select("*", dt)
        .join(existing, "dt", "left")
    )
    changes = warehouse.replace(
        WEATHER_MERGE_LOG, incoming.withColumn("action", action)
    )
    upsert(warehouse, DIM_WEATHER, changes.filter("action != 'unchanged'"))
    return (
        warehouse.read(DIM_WEATHER)
        .select("*", dt)
        .join(changes.select(dt, "action"), "dt", "left")
        .select(*WEATHER_COLUMNS.names, coalesce("action", lit("kept")).alias("action"))
    )


def weather_batch_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    expected_rows: int = FEED_PERIOD.hours,
) -> DataFrame:
    """Rebuild the weather dimension with one row per observation time, and return it.

    Warns if the row count is not ``expected_rows``, by default one per hour of the two-year feed.
    """
    warehouse = Warehouse(spark, output)
    backfill_dimension(
        warehouse, datasets.read_landing_documents(spark, data_dir), expected_rows
    )
    return warehouse.read(DIM_WEATHER).select(WEATHER_COLUMNS.names)


def weather_hourly_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Reload the weather dimension with one row per document and the storm-aware categories."""
    warehouse = Warehouse(spark, output)
    observations = datasets.read_landing_documents(spark, data_dir)
    rows = weather.with_dimension_columns(observations, STORM_AWARE_CATEGORIES)
    staged = warehouse.draft(DIM_WEATHER, rows)
    warehouse.publish(staged.require_rows())
    warn_on_out_of_range_times(warehouse, staged)
    log.info("%s: %d rows written", DIM_WEATHER.name, staged.row_count)
    return warehouse.read(DIM_WEATHER).select(WEATHER_COLUMNS.names)


def weather_tolerant_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Add weather files of any known layout to the dimension, with defaults for missing fields."""
    warehouse = Warehouse(spark, output)
    recover_into_dimension(warehouse, inputs.read_weather_files(spark, data_dir))
    return warehouse.read(DIM_WEATHER).select("file_path", *WEATHER_COLUMNS.names)


def weather_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert fetched files into the dimension by observation time, and return each row's action.

    An empty dimension is first backfilled from the archive, if there is one.
    """
    warehouse = Warehouse(spark, output)
    if warehouse.is_empty(DIM_WEATHER) and inputs.has_weather_archive(spark, data_dir):
        archived = documents.flatten_documents(
            inputs.read_weather_archive(spark, data_dir)
        )
        warehouse.replace(DIM_WEATHER, weather.build_weather_dimension(archived))
    return merge_into_dimension(
        warehouse, datasets.read_landing_documents(spark, data_dir)
    )


def weather_archive_compaction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact the small JSON files into a typed Parquet archive with few files per month.

    Files that are not valid documents are written to ``weather_archive_rejects`` with their bodies.
    """
    warehouse = Warehouse(spark, output)
    parsed = documents.parse_typed_bodies(inputs.read_weather_files(spark, data_dir))
    month = clock.format_month(clock.utc_date("timestamp"))
    staged, rejects = warehouse.draft_usable(
        WEATHER_ARCHIVE,
        parsed.withColumn("observed_month", month),
        usable=isnotnull("dt"),
        aside=WEATHER_ARCHIVE_REJECTS,
        compact=True,
    )
    warehouse.replace(WEATHER_ARCHIVE_REJECTS, rejects)
    warehouse.publish(staged)
    log.info("%s: %d documents written", WEATHER_ARCHIVE.name, staged.row_count)
    return warehouse.read(WEATHER_ARCHIVE).replace("", None, "observed_month")
