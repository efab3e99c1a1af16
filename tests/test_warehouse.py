"""Tests for publishing and merging into warehouse tables."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, raise_error

from fareweather.plans.merging import merge, upsert
from fareweather.sources.filesystem import Folder
from fareweather.sources.schemas import BIGINT, STRING, TIMESTAMP, struct
from fareweather.sources.tables import FACT_TRIPS
from fareweather.sources.warehouse import Batch, StagedWrite, Table, Warehouse
from tests.comparing import collect_sorted_column

SHELVES = Table(
    "shelves",
    "",
    struct(shelf=STRING, item=BIGINT, stock=BIGINT),
    ("shelf", "item"),
    "shelf",
)


@pytest.fixture
def shelves(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SHELVES.schema)


def test_missing_table_reads_as_empty_with_column_comments(warehouse):
    facts_df = warehouse.read(FACT_TRIPS)
    assert facts_df.count() == 0
    assert facts_df.columns == FACT_TRIPS.schema.names
    assert all(field.metadata["comment"] for field in facts_df.schema)


def test_staged_write_is_invisible_until_published(warehouse, shelves):
    old_snapshot_df = warehouse.replace(SHELVES, shelves(("a", 1, 1)))
    staged_write = warehouse.draft(SHELVES, shelves(("b", 2, 2)))
    assert collect_sorted_column(warehouse.read(SHELVES), "stock") == [1]
    warehouse.publish(staged_write)
    assert collect_sorted_column(warehouse.read(SHELVES), "stock") == [2]
    assert collect_sorted_column(old_snapshot_df, "stock") == [1]


def test_latest_version_is_resolved_after_each_commit(warehouse):
    for batch_id in range(20):
        assert not warehouse.has_taken(SHELVES, Batch("north", batch_id))
        warehouse.publish(StagedWrite(SHELVES), batch=Batch("north", batch_id))
        assert warehouse.has_taken(SHELVES, Batch("north", batch_id))


def test_timestamps_are_written_as_int64_without_changing_session_config(
    spark, warehouse
):
    original_conf = spark.conf.getAll
    table = Table("times", "", struct(time=TIMESTAMP))
    (path,) = warehouse.replace(table, spark.sql("SELECT now() AS time")).inputFiles()
    # Parquet column statistics are available for INT64 timestamps, unlike INT96.
    assert pq.read_metadata(path).row_group(0).column(0).physical_type == "INT64"
    assert spark.conf.getAll == original_conf


def test_failed_write_leaves_table_unchanged(spark, warehouse, output, shelves):
    warehouse.replace(SHELVES, shelves(("a", 1, 1)))
    failing_df = shelves(("a", 1, 2)).withColumn(
        "stock", raise_error("disk full").cast("bigint")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(SHELVES, failing_df)
    assert collect_sorted_column(Warehouse(spark, output).read(SHELVES), "stock") == [1]


def test_views_reflect_table_overwrite(spark, warehouse, shelves):
    warehouse.replace(SHELVES, shelves(("a", 1, 1)))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW doubled AS SELECT 2 * stock AS stock FROM shelves"
    )
    warehouse.replace(SHELVES, shelves(("a", 1, 5)))
    assert collect_sorted_column(spark.table("doubled"), "stock") == [10]


@pytest.mark.parametrize("name", ["a", "", "x/y=z 100%", "007", "é+[*]"])
def test_empty_overwrite_clears_only_target_partition(warehouse, shelves, name):
    before_df = warehouse.replace(SHELVES, shelves((name, 1, 1), ("other", 2, 2)))
    assert collect_sorted_column(warehouse.read(SHELVES, [name]), "shelf") == [name]
    warehouse.publish(warehouse.draft(SHELVES, shelves()), replacing=[name])
    after_df = warehouse.read(SHELVES)
    assert collect_sorted_column(after_df, "shelf") == ["other"]
    assert set(after_df.inputFiles()) < set(before_df.inputFiles())


def test_rejected_rows_are_excluded_from_table(warehouse, shelves):
    rejects_table = Table("notes", "", struct(item=BIGINT, note=STRING))
    df = shelves(("a", 1, 5), ("a", 2, None)).withColumn("note", lit("uncounted"))
    staged_write, rejected_df = warehouse.draft_usable(
        SHELVES, df, isnotnull("stock"), aside=rejects_table
    )
    warehouse.publish(staged_write)
    assert staged_write.row_count == 1
    assert warehouse.read(SHELVES).collect() == [("a", 1, 5)]
    assert rejected_df.collect() == [(2, "uncounted")]


def test_replayed_batch_is_appended_once_per_stream(warehouse, shelves):
    for batch in (
        Batch("north", 0),
        Batch("north", 0),
        Batch("south", 0),
        Batch("north", 1),
    ):
        warehouse.append(SHELVES, shelves(("a", 1, batch.number)), batch)
    assert collect_sorted_column(warehouse.read(SHELVES), "stock") == [0, 0, 1]


@pytest.mark.parametrize(("partition_by", "files"), [("shelf", 2), (None, 1)])
def test_compaction_preserves_rows_and_committed_batch_ids(
    warehouse, shelves, partition_by, files
):
    table = replace(SHELVES, partition_by=partition_by)
    for batch_id, shelf in enumerate("aab"):
        warehouse.append(table, shelves((shelf, 1, batch_id)), Batch("north", batch_id))
    warehouse.compact(table)
    assert collect_sorted_column(warehouse.read(table), "stock") == [0, 1, 2]
    assert len(warehouse.read(table).inputFiles()) == files
    assert warehouse.has_taken(table, Batch("north", 2))


def test_replayed_batch_is_merged_once(warehouse, shelves):
    def sum_stock(target_df, source_df):
        return (
            target_df.union(source_df)
            .groupBy("shelf", "item")
            .agg(F.sum("stock").alias("stock"))
        )

    for batch_id in (0, 1, 1):
        merge(
            warehouse,
            SHELVES,
            shelves(("a", 1, 10)),
            sum_stock,
            Batch("north", batch_id),
        )
    assert collect_sorted_column(warehouse.read(SHELVES), "stock") == [20]


def test_upsert_inserts_updates_and_deletes_with_null_safe_keys(warehouse, shelves):
    warehouse.replace(
        SHELVES, shelves(("a", None, 1), ("a", 2, 2), ("a", 3, 3), ("b", 4, 4))
    )
    changes_df = shelves(("a", None, 10), ("b", 4, 0), ("c", 5, 50))
    for _ in range(2):
        upsert(warehouse, SHELVES, changes_df, delete_if=col("stock") == 0)
        assert collect_sorted_column(warehouse.read(SHELVES), "stock") == [2, 3, 10, 50]


def test_superseded_folders_are_listed_but_not_deleted(warehouse, shelves):
    old_snapshot_df = warehouse.replace(SHELVES, shelves(("a", 1, 1)))
    warehouse.replace(SHELVES, shelves(("a", 1, 2)))
    (folder,) = warehouse.superseded_folders(SHELVES)
    assert folder in old_snapshot_df.inputFiles()[0]
    assert Path(folder).exists()


def test_partition_overwrite_supersedes_only_that_partition(warehouse, shelves):
    warehouse.replace(SHELVES, shelves(("a", 1, 1), ("b", 2, 2)))
    (old_file,) = warehouse.read(SHELVES, ["a"]).inputFiles()
    warehouse.publish(warehouse.draft(SHELVES, shelves(("a", 1, 3))), replacing=["a"])
    (folder,) = warehouse.superseded_folders(SHELVES)
    assert folder.endswith("shelf=a") and folder in old_file


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("notes/1.json", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("notes/1.json", "second")
    assert folder.read_text("notes/1.json") == "première"
    assert folder.names_in("notes") == ["1.json"]
