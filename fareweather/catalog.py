"""Warehouse-level commands: SQL queries, table metadata and compaction."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fareweather import views
from fareweather.sources import tables
from fareweather.sources.warehouse import Table, Warehouse


def register_warehouse(spark: SparkSession, location: str) -> None:
    """Register a warehouse's currently published tables and views in the Spark session."""
    warehouse = Warehouse(spark, location)
    for table in _list_existing_tables(warehouse):
        warehouse.read(table).createOrReplaceTempView(table.name)
    views.restore_views(warehouse)


def sql(
    spark: SparkSession, location: str, *, statement: str = "SHOW TABLES"
) -> DataFrame:
    """Run a SQL statement against a warehouse's tables and views."""
    register_warehouse(spark, location)
    return spark.sql(statement)


def describe(spark: SparkSession, location: str) -> DataFrame:
    """List a warehouse's tables and columns with their data types and descriptions."""
    rows = []
    for table in _list_existing_tables(Warehouse(spark, location)):
        rows.append((table.name, None, None, table.description))
        rows += [
            (
                table.name,
                field.name,
                field.dataType.simpleString(),
                field.metadata.get("comment"),
            )
            for field in table.schema
        ]
    return _create_listing_df(
        spark, ["table_name", "column_name", "data_type", "description"], rows
    )


def compact(spark: SparkSession, location: str) -> DataFrame:
    """Compact the small files left by appends and list the superseded folders.

    Do not run this concurrently with other writers. Nothing is deleted: a retention job can remove
    the listed folders once all readers that started before the compaction have finished.
    """
    warehouse = Warehouse(spark, location)
    superseded_folders = []
    for table in _list_existing_tables(warehouse):
        warehouse.compact(table)
        superseded_folders += [
            (table.name, folder) for folder in warehouse.superseded_folders(table)
        ]
    return _create_listing_df(
        spark, ["table_name", "superseded_folder"], superseded_folders
    )


def _list_existing_tables(warehouse: Warehouse) -> list[Table]:
    declared_tables = [
        value for value in vars(tables).values() if isinstance(value, Table)
    ]
    return [table for table in declared_tables if warehouse.exists(table)]


def _create_listing_df(
    spark: SparkSession, columns: list[str], rows: list[tuple]
) -> DataFrame:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    schema = pa.schema(dict.fromkeys(columns, pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
