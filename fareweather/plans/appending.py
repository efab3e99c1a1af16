"""Append monthly files to a fact table that has a serial id and no source file column."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from fareweather.operators.joins import fits_broadcast, join_lookup
from fareweather.operators.trips import build_fact_rows
from fareweather.plans.incremental import HISTORY_END
from fareweather.session import materialize, steady_splits
from fareweather.sources import editions, inputs
from fareweather.sources.editions import Delivery
from fareweather.sources.tables import APPENDED_FILES, SERIAL_FACT_TRIPS
from fareweather.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RANGE_KEY = ("source_file", "task")


def append_files(
    warehouse: Warehouse, delivery: Delivery, payment_types: DataFrame
) -> dict[str, int]:
    """Append the files that have not been appended yet, and return the row count for each.

    The list of appended files is a write-ahead log in which each entry references the write that
    adds its rows. An entry is committed only once that write is published, so an interruption
    never loses or duplicates rows. Stored rows are immutable: a file that changes after being
    appended only triggers a warning.
    """
    entries = _read_committed_entries(warehouse)
    appended_versions = {entry["source_file"]: entry["edition"] for entry in entries}
    if changed_files := sorted(
        delivery.newer_than(appended_versions).editions.keys()
        & appended_versions.keys()
    ):
        log.warning(
            "%s changed after being appended; the table keeps the earlier rows",
            changed_files,
        )
    new_files = delivery.only(delivery.editions.keys() - appended_versions.keys())
    if not new_files:
        return {}

    last_id = _get_max_id(warehouse, sum(entry["rows_appended"] for entry in entries))
    with steady_splits(warehouse.spark):
        facts = _build_positioned_facts(new_files.records(), payment_types)
        id_ranges = materialize(_id_ranges(facts, last_id), "id-ranges")
        draft = warehouse.draft(SERIAL_FACT_TRIPS, _with_serial_ids(facts, id_ranges))
    rows_by_file = dict.fromkeys(new_files.editions, 0)
    for file_name, row_count in id_ranges.select("source_file", "rows").collect():
        rows_by_file[file_name] += row_count
    write_metadata = {
        "table_version": warehouse.version(SERIAL_FACT_TRIPS) + 1,
        "folder": "".join(draft.folders),
    }
    entries += [
        {
            "source_file": file_name,
            "edition": file_version,
            "rows_appended": rows_by_file[file_name],
            **write_metadata,
        }
        for file_name, file_version in new_files.marks.items()
    ]
    warehouse.replace_entries(APPENDED_FILES, entries)
    warehouse.publish(draft, replacing=())
    for file_name, row_count in rows_by_file.items():
        log.info(
            "%s: %d rows appended from %s", SERIAL_FACT_TRIPS.name, row_count, file_name
        )
    return rows_by_file


def fact_table_append(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    history_end: str = HISTORY_END,
) -> DataFrame:
    """Append new monthly files to the fact table with serial ids, and return that table.

    Files before ``history_end`` are assumed to be loaded already, possibly by another job, and are
    only backfilled if the table does not exist yet. Ids are assigned in file name order.
    """
    warehouse = Warehouse(spark, output)
    payment_types = inputs.read_payment_types(spark, data_dir)

    def discover_incremental_files() -> Delivery:
        files = editions.discover_delivery(warehouse, data_dir)
        return files.only([name for name in files.editions if name >= history_end])

    if not warehouse.exists(SERIAL_FACT_TRIPS):
        history = editions.discover_delivery(warehouse, data_dir).before(history_end)
        append_files(warehouse, history, payment_types)
    while append_files(warehouse, discover_incremental_files(), payment_types):
        log.info("looking for files that landed in the meantime")
    return warehouse.read(SERIAL_FACT_TRIPS)


def _read_committed_entries(warehouse: Warehouse) -> list[dict]:
    """Return the committed log entries. Only those of the latest append can be uncommitted."""
    entries = warehouse.entries(APPENDED_FILES)
    latest_entry = max(entries, key=lambda entry: entry.table_version, default=None)
    if latest_entry and not warehouse.has_published(
        SERIAL_FACT_TRIPS, latest_entry.table_version, latest_entry.folder
    ):
        entries = [
            entry
            for entry in entries
            if entry.table_version < latest_entry.table_version
        ]
    return [entry.asDict() for entry in entries]


def _get_max_id(warehouse: Warehouse, rows_appended: int) -> int:
    """Return the maximum stored id, or 0 if none is positive.

    Ids are unique, so the maximum is at least ``rows_appended``, which lets Parquet statistics
    skip the smaller ids. Those are scanned only if another job has since deleted rows.
    """
    if warehouse.is_empty(SERIAL_FACT_TRIPS):
        return 0
    candidates = warehouse.read(SERIAL_FACT_TRIPS).filter(col("id") >= rows_appended)
    (max_id,) = candidates.agg(F.max("id")).first()
    if max_id is None and rows_appended:
        return _get_max_id(warehouse, 0)
    return max_id or 0


def _build_positioned_facts(records: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Build fact rows with their partition id (``task``) and row position (``place``).

    Both are stable across evaluations under ``steady_splits``.
    """
    position_cols = {
        "task": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    facts = build_fact_rows(records, payment_types).withColumns(position_cols)
    # A large lookup table may force a shuffle, after which row order is non-deterministic.
    return (
        facts if fits_broadcast(payment_types) else materialize(facts, "appended-trips")
    )


def _id_ranges(facts: DataFrame, last_id: int) -> DataFrame:
    """Allocate an id range per file and partition, where a row's id is ``place`` plus ``shift``."""
    cumulative_id_count = F.sum(col("last") - col("first") + 1).over(
        Window.orderBy(*_RANGE_KEY)
    )
    return (
        facts.groupBy(*_RANGE_KEY)
        .agg(
            count("*").alias("rows"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
        .withColumn("shift", last_id + cumulative_id_count - col("last"))
    )


def _with_serial_ids(facts: DataFrame, id_ranges: DataFrame) -> DataFrame:
    """Add the ``id`` column. A row outside its range fails the write, as its id could collide."""
    position = col("place")
    serial_id = when(
        position.between(col("first"), col("last")), position + col("shift")
    )
    out_of_range_error = raise_error(
        "trips changed places while they were numbered; run the append again"
    )
    return join_lookup(facts, id_ranges, _RANGE_KEY).withColumn(
        "id", serial_id.otherwise(out_of_range_error)
    )
