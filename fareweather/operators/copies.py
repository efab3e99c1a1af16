"""Count, number and assign IDs to duplicate rows that have no key and may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from fareweather.functions.numbers import row_hash

# Maximum duplicates per chunk. Each chunk is shuffled as a single row with a count.
CHUNK_SIZE = 1 << 16

# An ID is a 43-bit hash bucket followed by a position of this many bits.
_POSITION_BITS = 20
_BUCKET_BITS = 63 - _POSITION_BITS


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``, aggregating map-side before the shuffle."""
    return df.groupBy(df.columns).agg(count("*").alias("copies"))


def explode_duplicates(counts_df: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Invert :func:`count_duplicates`, giving each duplicate a zero-based ``copy_number``.

    A heavily duplicated row is exploded in chunks, spread across many tasks.
    """
    columns = [name for name in counts_df.columns if name != "copies"]
    chunks = _split_into_chunks(counts_df, chunk_size).repartition(
        *columns, "first_copy"
    )
    return chunks.select(
        *columns, _explode_copy_numbers(col("first_copy")).alias("copy_number")
    )


def with_stable_id(
    df: DataFrame, chunk_size: int = CHUNK_SIZE, bucket_bits: int = _BUCKET_BITS
) -> DataFrame:
    """Prepend a unique, non-negative ``id`` that depends on row contents, not on row order.

    A plain 64-bit hash would start to collide at a few billion rows, so the hash only selects a
    bucket, and rows within a bucket are numbered in sort order. New rows can change an existing
    ID only if they hash to the same bucket.
    """
    columns = df.columns
    chunk_hash = xxhash64(row_hash(columns), "first_copy")
    chunks = _split_into_chunks(count_duplicates(df), chunk_size).withColumn(
        "bucket", shiftrightunsigned(chunk_hash, 64 - bucket_bits)
    )
    cumulative_window = (
        Window.partitionBy("bucket")
        .orderBy(*columns, "first_copy")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = F.sum("copies").over(cumulative_window) - col("copies")
    numbered_chunks = chunks.withColumn(
        "first_id", shiftleft("bucket", _POSITION_BITS) + position
    )
    return numbered_chunks.select(
        _explode_copy_numbers(col("first_id")).alias("id"), *columns
    )


def _split_into_chunks(counts_df: DataFrame, chunk_size: int) -> DataFrame:
    """Split ``copies`` into chunks of at most ``chunk_size``, each with a ``first_copy`` offset."""
    copies = col("copies")
    starts = sequence(lit(0), copies - 1, lit(chunk_size))
    return counts_df.withColumn("first_copy", explode(starts)).withColumn(
        "copies", least(copies - col("first_copy"), lit(chunk_size))
    )


def _explode_copy_numbers(start: Column) -> Column:
    return explode(sequence(start, start + col("copies") - 1))
