"""Join and row-numbering helpers that avoid single-task stages, skew and unchecked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from fareweather.operators.joins import fits_broadcast
from fareweather.session import materialize

BROADCAST_BYTES = 8 << 20
MAX_BROADCAST_ROWS = 500_000


def document_key() -> Column:
    """Return a document's composite key of id and text hash, as a struct for null-safe joins."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text")
    )


DOCUMENT_KEY_TYPE = "struct<doc_id: long, text: long>"


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def materialise_and_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with a lookup table that has one row per join key and may grow with the corpus.

    The lookup table is materialised first to check whether it is small enough to broadcast. If it
    is not, both join inputs are plain shuffles, which lets Spark split skewed partitions.
    """
    lookup_df = materialize(lookup_df, "join-side")
    if (
        fits_broadcast(lookup_df, BROADCAST_BYTES)
        and lookup_df.count() <= MAX_BROADCAST_ROWS
    ):
        lookup_df = broadcast(lookup_df)
    return rows.join(lookup_df, on, how)


def numbered(rows: DataFrame, shard: Column | None = None) -> DataFrame:
    """Return each ``row`` with a zero-based ``number``, ordered by ``shard``, then input order.

    Rows are numbered within each partition; the global window only sums one count per partition
    and shard.
    """
    shard = lit(0) if shard is None else shard
    run_key = struct(shard.alias("shard"), spark_partition_id().alias("task")).alias(
        "run"
    )
    indexed_df = materialize(
        rows.select(
            row_struct(), run_key, monotonically_increasing_id().alias("arrival")
        ),
        "numbered",
    )
    preceding_window = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    rows_before = coalesce(
        F.sum(col("last") - col("first") + 1).over(preceding_window), lit(0)
    )
    offsets_df = (
        indexed_df.groupBy("run")
        .agg(F.min("arrival").alias("first"), F.max("arrival").alias("last"))
        .select("run", (rows_before - col("first")).alias("shift"))
    )
    return materialise_and_join(indexed_df, offsets_df, "run").selectExpr(
        "row", "arrival + shift AS number"
    )


def collect_in_chunks(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Collect the rows of each ``key`` into ``members`` arrays of at most ``size`` elements.

    ``part`` is the zero-based chunk index. Members are structs of the remaining columns, sorted by
    those columns. Null is treated as a regular key. Range partitioning spreads a hot key over many
    partitions, so keys may be arbitrarily skewed.
    """
    value_cols = rows.drop(key).columns
    # Break ties by input partition id so that even duplicate rows spread across partitions.
    sorted_df = rows.withColumn("_task", spark_partition_id()).orderBy(
        key, *value_cols, "_task"
    )
    members_df = numbered(sorted_df.drop("_task")).select(
        struct(f"row.{key}").alias("owner"),
        struct(*(f"row.{name}" for name in value_cols)).alias("member"),
        "number",
    )
    oversized_groups_df = (
        members_df.groupBy("owner")
        .agg(F.min("number").alias("first"), count("*").alias("members"))
        .filter(col("members") > size)
    )
    chunk_index = expr(f"coalesce((number - first) div {size}, 0)").alias("part")
    return (
        materialise_and_join(
            members_df, oversized_groups_df.drop("members"), "owner", "left"
        )
        .groupBy(col(f"owner.{key}").alias(key), chunk_index)
        .agg(sort_array(collect_list("member")).alias("members"))
    )
