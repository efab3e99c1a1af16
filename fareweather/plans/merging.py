"""Merge changed rows into a stored table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from fareweather.operators.joins import anti_join_null_safe
from fareweather.session import cached
from fareweather.sources.warehouse import Batch, Table, Warehouse


def get_affected_partitions(table: Table, df: DataFrame) -> set[str]:
    """Return the table partitions that ``df`` has rows in, as one short name per directory."""
    return {name for (name,) in df.select(table.partition()).distinct().collect()}


def merge(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Overwrite the partitions affected by ``changes`` with ``combine(stored, changes)``.

    A streaming ``batch`` is committed atomically with its rows and skipped on replay, so
    ``combine`` need not be idempotent and may add to running totals.
    """
    if not warehouse.has_taken(table, batch):
        _rewrite_partitions(warehouse, table, changes, combine, batch)


def _rewrite_partitions(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    batch: Batch | None,
) -> None:
    def rewrite(partitions: set[str] | None) -> None:
        merged = combine(warehouse.read(table, partitions), changes)
        warehouse.publish(
            warehouse.draft(table, merged, compact=True), partitions, batch
        )

    if table.partition_by is None or warehouse.is_empty(table):
        rewrite(None)
    else:
        with cached(changes):
            rewrite(get_affected_partitions(table, changes))


def upsert(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    delete_if: Column | None = None,
    batch: Batch | None = None,
) -> None:
    """Upsert ``changes`` by the table's key, deleting the keys of those that match ``delete_if``.

    This is idempotent, so a streaming ``batch`` is recorded but never skipped, which lets a
    replayed batch update the stream's own state.
    """

    def combine(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        upserts = incoming if delete_if is None else incoming.filter(~delete_if)
        if warehouse.is_empty(table):
            return upserts
        return anti_join_null_safe(stored, incoming, table.key).unionByName(
            table.conform(upserts)
        )

    with cached(changes):
        _rewrite_partitions(warehouse, table, changes, combine, batch)
