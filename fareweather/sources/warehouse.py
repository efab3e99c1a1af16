"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Spark's overwrite mode deletes a table before it writes the new data. Here every write is staged in
a new folder, then committed by a small numbered manifest that lists the table's folders::

    fact_taxi_trips/write=5f0c.../source_file=trips_2022-01.parquet/part-....parquet
    fact_taxi_trips/_published/0000000007.json

A job that fails before writing the manifest leaves the table unchanged and is safe to retry. Files
are never deleted. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from fareweather.errors import EmptyLoadError, MissingConfigError
from fareweather.session import WRITE_SETTINGS, new_scratch_folder, settings_changed
from fareweather.sources.filesystem import Folder

# The folder name that Spark uses for an empty partition value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SET_ASIDE = "set-aside"


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``partition_by`` names a non-null string column. It is either in the schema or derived by
    ``partition_value``, using the partition settings that ``layout`` returns. ``key`` is the
    merge key.
    """

    name: str
    description: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    partition_value: Callable[[], Column] | None = None
    layout: Callable[[], str] | None = None

    def partition(self) -> Column:
        return (
            self.partition_value() if self.partition_value else col(self.partition_by)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Project ``df`` onto the table schema, applying its types and column comments."""
        return df.to(self.schema)


class Batch(NamedTuple):
    """Identifies a micro-batch by stream and batch ID.

    A table records the last batch committed by each stream until a non-streaming job modifies its
    rows. After that, streams can no longer tell which of their batches the table contains.
    """

    stream: str
    number: int


@dataclass(frozen=True)
class StagedWrite:
    """Uncommitted data that is written and can be validated, but is not yet visible to readers."""

    table: Table
    folders: list[str] = field(default_factory=list)
    row_count: int = 0

    @property
    def partitions(self) -> set[str]:
        return {_parse_partition_value(name) for name in self.folders}

    def require_rows(self) -> StagedWrite:
        if not self.row_count:
            raise EmptyLoadError(
                f"no usable row for {self.table.name}; it is left as it was"
            )
        return self


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    layout: str | None = None
    view: dict | None = None


class Warehouse:
    """Manages the tables under ``location``, by default a new folder inside the shared folder."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, location or new_scratch_folder(spark, "warehouse"))
        self._scans: dict[str, tuple[list[str], DataFrame]] = {}
        self._written_entries: dict[str, tuple[int, pa.Table]] = {}

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or only some partitions. Later writes do not affect it."""
        folders = self._current(table).folders
        if partitions is not None:
            folders = [
                name for name in folders if _parse_partition_value(name) in partitions
            ]
        return self._scan(table, folders)

    def partitions(self, table: Table) -> set[str]:
        return {_parse_partition_value(name) for name in self._current(table).folders}

    def exists(self, table: Table) -> bool:
        return self._current(table).number > 0

    def version(self, table: Table) -> int:
        """Return the current version number, which is the number of commits to the table."""
        return self._current(table).number

    def has_published(self, table: Table, version: int, folder: str) -> bool:
        """Check whether ``version`` was committed and includes ``folder``, unless that is blank."""
        if version > self.version(table):
            return False
        return not folder or folder in self._numbered(table.name, version).folders

    def last_stream(self, table: Table) -> str | None:
        """Return the stream that last modified the table, or None if it was not a stream."""
        return next(reversed(self._current(table).batches), None)

    def define_view(self, name: str, definition: dict) -> None:
        """Persist a view definition so that later sessions can recreate the view."""
        current = self._latest(name)
        if current.view != definition:
            self._store(name, _Version(current.number + 1, view=definition))

    def view_definition(self, name: str) -> dict | None:
        return self._latest(name).view

    def is_empty(self, table: Table) -> bool:
        return not self._current(table).folders

    def has_taken(self, table: Table, batch: Batch | None) -> bool:
        """Check whether a micro-batch is already committed, as happens when it is replayed."""
        return (
            bool(batch)
            and self._current(table).batches.get(batch.stream, -1) >= batch.number
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, creating it if needed, and return the new snapshot."""
        self.publish(self.draft(table, df))
        return self.read(table)

    def entries(self, table: Table) -> list[Row]:
        """Collect all rows of a metadata table, which has about one row per input file.

        A version just committed by :meth:`replace_entries` is served from the in-memory cache.
        """
        cached_version, arrow_table = self._written_entries.get(
            table.name, (None, None)
        )
        if cached_version == self.version(table):
            return [Row(**entry) for entry in arrow_table.to_pylist()]
        return [] if self.is_empty(table) else self.read(table).collect()

    def replace_entries(self, table: Table, entries: list[dict]) -> None:
        arrow_table = pa.Table.from_pylist(entries, to_arrow_schema(table.schema))
        self.replace(table, self.spark.createDataFrame(arrow_table).coalesce(1))
        self._written_entries[table.name] = (self.version(table), arrow_table)

    def append(
        self,
        table: Table,
        df: DataFrame,
        batch: Batch | None = None,
        compact: bool = False,
    ) -> None:
        """Append ``df``, skipping the write if ``batch`` is already committed."""
        if not self.has_taken(table, batch):
            self.publish(self.draft(table, df, compact), replacing=(), batch=batch)

    def compact(self, table: Table) -> None:
        """Compact the partitions that appends have fragmented across multiple folders."""
        current = self._current(table)
        if table.partition_by:
            folder_counts = Counter(map(_parse_partition_value, current.folders))
            fragmented = {
                partition for partition, count in folder_counts.items() if count > 1
            }
            if fragmented:
                staged = self.draft(table, self.read(table, fragmented), compact=True)
                self._switch(staged, fragmented, current.batches)
        elif len(current.folders) > 1:
            self._switch(
                self.draft(table, self.read(table), compact=True), None, current.batches
            )

    def clear(self, table: Table) -> None:
        if not self.is_empty(table):
            self.publish(StagedWrite(table))

    def draft(self, table: Table, df: DataFrame, compact: bool = False) -> StagedWrite:
        """Stage ``df`` in a new folder without committing it.

        ``compact`` rebalances first, so each partition has few files and large ones are split. This
        costs a shuffle, which is unnecessary if the input is already clustered by partition.
        """
        df = table.conform(df)
        partition_by = [table.partition_by] if table.partition_by else []
        if table.partition_value:
            df = df.withColumn(table.partition_by, table.partition())
        if compact:
            df = df.hint("rebalance", *partition_by)
        observation = Observation()
        write_dir = f"write={uuid.uuid4().hex}"
        writer = df.observe(observation, F.count("*").alias("rows")).write.partitionBy(
            partition_by
        )
        with settings_changed(df.sparkSession, WRITE_SETTINGS):
            writer.parquet(self.folder.path(f"{table.name}/{write_dir}"))
        row_count = observation.get["rows"]
        if not partition_by:
            return StagedWrite(table, [write_dir] if row_count else [], row_count)
        partition_dirs = self.folder.names_in(f"{table.name}/{write_dir}")
        return StagedWrite(
            table, [f"{write_dir}/{name}" for name in partition_dirs], row_count
        )

    def draft_usable(
        self,
        table: Table,
        df: DataFrame,
        usable: Column,
        aside: Table,
        compact: bool = False,
    ) -> tuple[StagedWrite, DataFrame]:
        """Stage the rows matching ``usable`` and return the rejected rows in ``aside``'s schema.

        ``df`` is computed once without caching: rejected rows go into an extra partition of the
        same write, which is never committed. ``table`` must therefore be partitioned and contain
        the columns that ``usable`` references.
        """
        extra_fields = [
            column for column in aside.schema if column.name not in table.schema.names
        ]
        staging_table = replace(
            table,
            schema=StructType([*table.schema, *extra_fields]),
            partition_value=lambda: when(usable, table.partition()).otherwise(
                _SET_ASIDE
            ),
        )
        reject_only_cols = {
            column.name: when(~usable, col(column.name)) for column in extra_fields
        }
        staged = self.draft(staging_table, df.withColumns(reject_only_cols), compact)
        valid_folders = [
            name
            for name in staged.folders
            if _parse_partition_value(name) != _SET_ASIDE
        ]
        rejected_df = self._list_and_scan(
            staging_table, sorted(set(staged.folders) - set(valid_folders))
        )
        return StagedWrite(
            table, valid_folders, staged.row_count - rejected_df.count()
        ), aside.conform(rejected_df)

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        return self._scan(staged.table, staged.folders)

    def publish(
        self,
        staged: StagedWrite,
        replacing: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Atomically commit a staged write.

        Overwrites the whole table, or only the partitions in ``replacing``, which end up empty if
        the staged write has no rows for them. Also refreshes the table's temp view, and with it
        every SQL view that depends on it.
        """
        batches = {}
        if batch:
            committed = self._current(staged.table).batches
            batches = {
                stream: batch_id
                for stream, batch_id in committed.items()
                if stream != batch.stream
            }
            batches[batch.stream] = batch.number
        self._switch(staged, replacing, batches)

    def superseded_folders(self, table: Table) -> list[str]:
        """List unreferenced folders, for a retention job to delete while no other job is running."""
        referenced, unreferenced = set(self._current(table).folders), []
        for write_dir in set(self.folder.names_in(table.name)) - referenced:
            children = {
                f"{write_dir}/{name}"
                for name in self.folder.names_in(f"{table.name}/{write_dir}")
            }
            unreferenced += (
                children - referenced if children & referenced else [write_dir]
            )
        return [
            self.folder.path(f"{table.name}/{name}") for name in sorted(unreferenced)
        ]

    def _switch(
        self,
        staged: StagedWrite,
        replacing: Collection[str] | None,
        batches: dict[str, int],
    ) -> None:
        table = staged.table
        current = self._current(staged.table)
        retained_folders = []
        layout = table.layout and table.layout()
        if replacing is not None:
            if current.folders and current.layout not in (None, layout):
                raise MissingConfigError(
                    f"{table.name} is partitioned for {current.layout}, not {layout}"
                )
            retained_folders = [
                name
                for name in current.folders
                if _parse_partition_value(name) not in replacing
            ]
        new_version = _Version(
            current.number + 1, retained_folders + staged.folders, batches, layout
        )
        self._store(table.name, new_version)
        self._scan(table, new_version.folders).createOrReplaceTempView(table.name)

    def _store(self, name: str, version: _Version) -> None:
        manifest = {
            key: value for key, value in vars(version).items() if key != "number"
        }
        self.folder.create_text(
            _version_pointer_path(name, version.number), json.dumps(manifest)
        )

    def _numbered(self, name: str, number: int) -> _Version:
        return _Version(
            number,
            **json.loads(self.folder.read_text(_version_pointer_path(name, number))),
        )

    def _current(self, table: Table) -> _Version:
        return self._latest(table.name)

    def _latest(self, name: str) -> _Version:
        """Find the latest version by exponential search, as version numbers have no gaps."""

        def is_missing(number: int) -> bool:
            return not self.folder.exists(_version_pointer_path(name, number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return _Version()
        latest = (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self._numbered(name, latest)

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read ``folders``, reusing the table's last scan if it matches; folders are immutable."""
        cached_folders, df = self._scans.get(table.name, (None, None))
        if folders != cached_folders:
            df = self._list_and_scan(table, folders)
            self._scans[table.name] = (folders, df)
        return df

    def _list_and_scan(self, table: Table, folders: list[str]) -> DataFrame:
        base_path = self.folder.path(table.name)
        path_columns = {"write", table.partition_by} - {None, *table.schema.names}
        path_fields = [StructField(name, StringType()) for name in path_columns]
        reader = self.spark.read.schema(StructType([*table.schema, *path_fields]))
        if folders:
            reader = reader.option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{name}" for name in folders))
        if any(name.endswith(_DEFAULT_PARTITION) for name in folders):
            df = df.fillna("", table.partition_by)
        return table.conform(df)


def _version_pointer_path(name: str, number: int) -> str:
    return f"{name}/_published/{number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    value = folder.rpartition("=")[2]
    return "" if value == _DEFAULT_PARTITION else unquote(value)
