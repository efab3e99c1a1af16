"""Full and incremental loads of the trip fact table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit, struct

from fareweather.errors import DataCheckError
from fareweather.functions.trips import is_valid, measures
from fareweather.operators import sampling
from fareweather.operators.copies import with_stable_id
from fareweather.operators.trips import build_fact_rows, with_payment_name
from fareweather.session import run_concurrently
from fareweather.sources import editions, inputs
from fareweather.sources.editions import Delivery
from fareweather.sources.inputs import MonthlyFiles, TripParts
from fareweather.sources.tables import (
    FACT_COLUMNS,
    FACT_TRIPS,
    KEYED_FACT_TRIPS,
    TRIP_FILE_LEDGER,
    TRIP_RECORD,
)
from fareweather.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TripLoadReport:
    rows_read: int
    rows_sampled: int
    rows_written: int

    @property
    def sampled_percent(self) -> float:
        return 100 * self.rows_sampled / self.rows_read


def load_fact_table(
    warehouse: Warehouse,
    records: DataFrame,
    payment_types: DataFrame,
    fraction: float = 1.0,
    seed: int = sampling.SEED,
) -> TripLoadReport:
    """Overwrite the fact table with the valid trips from a ``fraction`` of the raw records.

    Sampling requires the ``origin`` column. Records are read once and counted in the same pass.
    Raises ``EmptyLoadError`` without publishing if no trips remain.
    """
    in_sample = lit(True) if fraction == 1 else sampling.is_sampled(fraction, seed)
    metrics = Observation()
    observed = records.observe(
        metrics, count("*").alias("read"), count_if(in_sample).alias("drawn")
    )
    staged = warehouse.draft(
        FACT_TRIPS, build_fact_rows(observed.filter(in_sample), payment_types)
    )
    staged.require_rows()
    # The ledger describes the old data. Clear it first, so a failure only causes a harmless reload.
    warehouse.clear(TRIP_FILE_LEDGER)
    warehouse.publish(staged)
    report = TripLoadReport(metrics.get["read"], metrics.get["drawn"], staged.row_count)
    log.info(
        "%s: %d rows read, %d sampled (%.2f%%), %d written",
        FACT_TRIPS.name,
        report.rows_read,
        report.rows_sampled,
        report.sampled_percent,
        report.rows_written,
    )
    return report


def reload_files(
    warehouse: Warehouse,
    data_dir: str,
    payment_types: DataFrame,
    files: MonthlyFiles | None = None,
) -> None:
    """Run :func:`load_fact_table` on whole monthly files and write the ledger for later loads.

    Every file is loaded regardless of version, so the write runs concurrently with the inventory
    refresh. Both use the same listing; a part file that arrives meanwhile is left to the next load.
    """
    feed = TripParts(warehouse.spark, data_dir, inputs.TRIPS)
    listing = feed.listing(files)
    records = files.among(feed.read(listing)) if files else feed.read(listing)
    report, delivery = run_concurrently(
        warehouse.spark,
        lambda: load_fact_table(warehouse, records, payment_types),
        lambda: editions.refresh_inventory(warehouse, feed, listing, files),
    )
    entries = _build_ledger_entries(
        warehouse.read(FACT_TRIPS), report.rows_written, delivery, run=1
    )
    warehouse.replace_entries(TRIP_FILE_LEDGER, entries)


def load_changed_files(
    warehouse: Warehouse,
    available: Delivery,
    payment_types: DataFrame,
    after_run: int = 0,
) -> set[str]:
    """Load the monthly files whose version is not in the ledger, and return their names.

    Each file overwrites its stored rows, leaving none if it has no valid trips. Other files' rows
    are not rewritten, and nothing is written if no file has changed. The ledger is updated after
    the data, so a failure in between causes a reload but never duplicates. The run number follows
    the highest in the ledger, or ``after_run`` if that is higher (a run that left no entry).
    """
    ledger = warehouse.entries(TRIP_FILE_LEDGER)
    delivery = available.newer_than(
        {entry.source_file: entry.edition for entry in ledger}
    )
    if not delivery:
        log.info("%s: no file to load", FACT_TRIPS.name)
        return set()
    changed_files = set(delivery.editions)
    staged = warehouse.draft(
        FACT_TRIPS, build_fact_rows(delivery.records(), payment_types)
    )
    run = max([after_run, *(entry.load_run for entry in ledger)]) + 1
    entries = _build_ledger_entries(
        warehouse.read_draft(staged), staged.row_count, delivery, run
    )
    entries += [
        entry.asDict() for entry in ledger if entry.source_file not in changed_files
    ]
    warehouse.publish(staged, replacing=changed_files)
    warehouse.replace_entries(TRIP_FILE_LEDGER, entries)
    log.info(
        "%s: %d rows loaded from %d files",
        FACT_TRIPS.name,
        staged.row_count,
        len(changed_files),
    )
    return changed_files


def load_keyed_fact_table(warehouse: Warehouse, keyed_rows: DataFrame) -> DataFrame:
    """Overwrite the keyed fact table after checking that the staged ids are unique."""
    staged = warehouse.draft(KEYED_FACT_TRIPS, keyed_rows)
    distinct_ids = warehouse.read_draft(staged).agg(count_distinct("id")).first()[0]
    if distinct_ids != staged.row_count:
        raise DataCheckError(
            f"{staged.row_count} trips have only {distinct_ids} distinct ids"
        )
    warehouse.publish(staged)
    return warehouse.read(KEYED_FACT_TRIPS)


def trip_batch_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    year: int | None = None,
    months: Sequence[int] | None = None,
    fraction: float = 1.0,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Rebuild the fact table from the monthly trip files, and return it.

    Reads all files unless filtered by ``year`` and optionally ``months``. A sampled load leaves the
    ledger empty, so that the next incremental load reloads those files in full.
    """
    if months and year is None:
        raise ValueError("months can only be chosen together with a year")
    files = None if year is None else MonthlyFiles(year, months or range(1, 13))
    warehouse = Warehouse(spark, output)
    payment_types = inputs.read_payment_types(spark, data_dir)
    if fraction == 1:
        reload_files(warehouse, data_dir, payment_types, files)
    else:
        records = inputs.read_trips(spark, data_dir, files, with_origin=True)
        load_fact_table(warehouse, records, payment_types, fraction, seed)
    return warehouse.read(FACT_TRIPS).select(FACT_COLUMNS.names)


def trip_batch_load_sampled(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild a small development fact table from a 1% sample of January to March 2022."""
    return trip_batch_load(
        spark,
        data_dir,
        output=output,
        year=2022,
        months=(1, 2, 3),
        fraction=sampling.LOAD_FRACTION,
    )


def trip_file_replace(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply the reissued monthly files to the fact table, and return it.

    An empty fact table is first loaded from the original files.
    """
    warehouse = Warehouse(spark, output)
    payment_types = inputs.read_payment_types(spark, data_dir)
    if warehouse.is_empty(FACT_TRIPS):
        load_changed_files(
            warehouse, editions.discover_delivery(warehouse, data_dir), payment_types
        )
    reissues = editions.discover_delivery(warehouse, data_dir, inputs.REISSUES)
    load_changed_files(warehouse, reissues, payment_types)
    return warehouse.read(FACT_TRIPS)


def fact_trip_ids(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the fact table with a primary key that is stable across reloads."""
    # Assign ids from the raw columns; add measures and payment names after the shuffles.
    records = (
        inputs.read_trips(spark, data_dir).filter(is_valid()).select(TRIP_RECORD.names)
    )
    keyed = with_stable_id(records).select("*", *measures())
    facts = with_payment_name(keyed, inputs.read_payment_types(spark, data_dir))
    return load_keyed_fact_table(Warehouse(spark, output), facts)


def _build_ledger_entries(
    loaded: DataFrame, row_count: int, delivery: Delivery, run: int
) -> list[dict]:
    """Build one entry per file. Scans ``loaded`` only if inventory totals are missing or differ."""
    totals = {name: edition.valid for name, edition in delivery.editions.items()}
    if (
        None in totals.values()
        or sum(file_totals.rows for file_totals in totals.values()) != row_count
    ):
        per_file = loaded.groupBy("source_file").agg(
            struct(count("*"), F.sum("fare_amount"))
        )
        totals = dict(per_file.collect())
    entries = []
    for name, edition in delivery.editions.items():
        rows_loaded, fare_total = totals.get(name, (0, 0.0))
        values = (
            name,
            run,
            edition.rows,
            rows_loaded,
            edition.rows - rows_loaded,
            fare_total,
            edition.mark,
        )
        entries.append(dict(zip(TRIP_FILE_LEDGER.schema.names, values, strict=True)))
    return entries
