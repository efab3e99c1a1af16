"""Detect the landed version of each monthly trip file without rereading unchanged files.

A monthly file may span several Parquet part files, and a compacted part file may contain several
monthly files. The warehouse keeps an inventory of each part file's contents, keyed by path, size
and modification time. Only part files missing from the inventory are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from fareweather.functions.numbers import row_hash, total
from fareweather.functions.trips import is_valid
from fareweather.sources import inputs
from fareweather.sources.inputs import MonthlyFiles, TripParts
from fareweather.sources.tables import LANDED_PARTS, TRIP_RECORD
from fareweather.sources.warehouse import Warehouse

# Truncate row hashes to this many bits so their sum fits in a long at any realistic row count.
_CHECKSUM_BITS = 24


class TripTotals(NamedTuple):
    rows: int
    fares: float


@dataclass(frozen=True)
class FileVersion:
    """A landed version of a monthly file. ``mark`` is a fingerprint of its records.

    ``valid`` holds the totals of its valid trips, and is set only if all its part files were read
    during this inventory refresh.
    """

    mark: str
    rows: int
    parts: frozenset[str]
    valid: TripTotals | None = None

    def supersedes(self, stored_fingerprint: str | None) -> bool:
        """Return whether this replaces the stored version. An original never replaces a reissue."""
        return self.mark != stored_fingerprint and is_reissue(self.mark) >= is_reissue(
            stored_fingerprint
        )


@dataclass(frozen=True)
class Delivery:
    """A set of monthly file versions from one feed, keyed by file name."""

    feed: TripParts
    editions: Mapping[str, FileVersion]

    def __bool__(self) -> bool:
        return bool(self.editions)

    def only(self, names: Collection[str]) -> Delivery:
        return Delivery(
            self.feed, {name: self.editions[name] for name in sorted(names)}
        )

    def before(self, cutoff_name: str) -> Delivery:
        return self.only([name for name in self.editions if name < cutoff_name])

    def with_part_among(self, parts: set[str]) -> Delivery:
        return self.only(
            [name for name, version in self.editions.items() if version.parts & parts]
        )

    def newer_than(self, stored_fingerprints: Mapping[str, str | None]) -> Delivery:
        versions = self.editions.items()
        return self.only(
            [
                name
                for name, version in versions
                if version.supersedes(stored_fingerprints.get(name))
            ]
        )

    @property
    def marks(self) -> dict[str, str]:
        return {name: version.mark for name, version in self.editions.items()}

    def records(self) -> DataFrame:
        """Read the files' raw records, scanning only the part files their fingerprints cover."""
        parts = {part for version in self.editions.values() for part in version.parts}
        return self.feed.read(parts).filter(
            col("source_file").isin(list(self.editions))
        )


def is_reissue(fingerprint: str | None) -> bool:
    return bool(fingerprint) and fingerprint.startswith(inputs.REISSUES)


def discover_delivery(
    warehouse: Warehouse,
    data_dir: str,
    feed_name: str = inputs.TRIPS,
    files: MonthlyFiles | None = None,
) -> Delivery:
    """Refresh the inventory and return a feed's monthly files, optionally limited to ``files``."""
    feed = TripParts(warehouse.spark, data_dir, feed_name)
    return refresh_inventory(warehouse, feed, feed.listing(files), files)


def refresh_inventory(
    warehouse: Warehouse,
    feed: TripParts,
    part_stamps: Mapping[str, str],
    files: MonthlyFiles | None,
) -> Delivery:
    """Like :func:`discover_delivery`, but for a given listing, ignoring parts that landed later."""
    inventory = warehouse.entries(LANDED_PARTS)
    current_entries = [
        row.asDict() for row in inventory if part_stamps.get(row.part) == row.stamp
    ]
    if parts_to_scan := part_stamps.keys() - {
        entry["part"] for entry in current_entries
    }:
        new_entries = _build_inventory_entries(feed, parts_to_scan)
        new_entries += [
            {"part": part}
            for part in parts_to_scan - {entry["part"] for entry in new_entries}
        ]
        current_entries += [
            entry | {"stamp": part_stamps[entry["part"]]} for entry in new_entries
        ]
        all_entries = current_entries + [
            row.asDict() for row in inventory if row.part not in part_stamps
        ]
        warehouse.replace_entries(LANDED_PARTS, all_entries)

    entries_by_file = defaultdict(list)
    for entry in current_entries:
        if entry.get("rows") and (
            not files or entry["source_file"].endswith(files.endings)
        ):
            entries_by_file[entry["source_file"]].append(entry)
    return Delivery(
        feed,
        {
            file: _build_file_version(feed.name, entries_by_file[file])
            for file in sorted(entries_by_file)
        },
    )


def _build_inventory_entries(feed: TripParts, parts: Collection[str]) -> list[dict]:
    """Build one entry per part file and monthly file. The valid-trip totals are not persisted."""
    row_checksum = shiftright(row_hash(TRIP_RECORD.names), 64 - _CHECKSUM_BITS)
    valid_fare = when(is_valid(), col("fare_amount"))
    entries_df = (
        feed.read(parts)
        .groupBy("part", "source_file")
        .agg(
            count("*").alias("rows"),
            F.sum(row_checksum).alias("checksum"),
            count(valid_fare).alias("valid_rows"),
            total(valid_fare).alias("valid_fares"),
        )
    )
    return [row.asDict() for row in entries_df.collect()]


def _build_file_version(feed_name: str, entries: list[dict]) -> FileVersion:
    def sum_fields(*names: str) -> list:
        return [sum(entry[name] for entry in entries) for name in names]

    row_count, checksum = sum_fields("rows", "checksum")
    all_parts_scanned = all("valid_rows" in entry for entry in entries)
    valid_totals = (
        TripTotals(*sum_fields("valid_rows", "valid_fares"))
        if all_parts_scanned
        else None
    )
    parts = frozenset(entry["part"] for entry in entries)
    return FileVersion(
        f"{feed_name}:{row_count}:{checksum}", row_count, parts, valid_totals
    )
