"""Skew-tolerant joins between a large table and a lookup table."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    floor,
    isnull,
    lead,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
)

from fareweather.functions import clock
from fareweather.functions.numbers import row_hash
from fareweather.session import estimate_size_bytes, materialize

BROADCAST_LIMIT_BYTES = 16 << 20
_NUM_SALTS = 32


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the files backing ``df`` total at most ``limit`` bytes."""
    return estimate_size_bytes(df) <= limit


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left or inner equi-join to ``lookup``, broadcasting it when small to avoid shuffling ``df``.

    A lookup over the limit uses a salted join instead: it is replicated once per salt, and each
    partition of ``df`` is assigned one salt, which spreads a hot key across that many tasks.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    df, lookup, salt_columns = _broadcast_or_salt(df, lookup, broadcast_limit)
    return df.join(lookup, join_keys + salt_columns, how).drop(*salt_columns)


def join_as_of(
    df: DataFrame,
    readings: DataFrame,
    row_time: str,
    reading_time: str,
    max_age_seconds: int,
    bucket_seconds: int = clock.SECONDS_PER_HOUR,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join each row to the latest reading at or before its time, within ``max_age_seconds``.

    ``readings`` must have one row per timestamp. Each reading is exploded into every time bucket
    in which it is valid, along with the next reading's timestamp, so a row finds its single match
    through an equi-join on the bucket and ``df`` is never sorted by time.
    """
    reading_ts = col(reading_time)
    expires_at = timestamp_add("second", lit(max_age_seconds), reading_ts)
    buckets = sequence(
        floor(unix_seconds(reading_ts) / bucket_seconds),
        floor(unix_seconds(expires_at) / bucket_seconds),
    )
    next_reading_ts = lead(reading_ts).over(
        Window.partitionBy("_bucket").orderBy(reading_ts)
    )
    intervals = (
        readings.withColumn("_bucket", explode(buckets))
        .withColumn("_successor", next_reading_ts)
        .filter(
            isnull("_successor")
            | (col("_successor") > timestamp_seconds(col("_bucket") * bucket_seconds))
        )
    )
    buckets_per_reading = max_age_seconds // bucket_seconds + 2
    df, intervals, salt_columns = _broadcast_or_salt(
        df, intervals, broadcast_limit // buckets_per_reading
    )
    row_ts = col(row_time)
    join_conditions = [
        floor(unix_seconds(row_ts) / bucket_seconds) == col("_bucket"),
        row_ts.between(reading_ts, expires_at),
        isnull("_successor") | (row_ts < col("_successor")),
        *(df[name] == intervals[name] for name in salt_columns),
    ]
    return df.join(intervals, join_conditions, "left").drop(
        "_bucket", "_successor", *salt_columns
    )


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[Column | str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Keep rows whose key may be in ``keys_df``, using a Bloom filter to cheaply reduce a shuffle.

    Key comparison is null-safe. The filter uses at most ``broadcast_limit`` bytes, and each key sets
    four bits in one 64-bit word. At the default size, the false positive rate is 1% at ten million
    keys and 10% at twenty-five million. There are never false negatives.
    """
    key_hash = row_hash(keys)
    word_index = pmod(shiftright(key_hash, 24), lit(max(1, broadcast_limit // 8)))
    shifts = (shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(4))
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts),
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def anti_join_null_safe(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, using null-safe equality."""
    other_keys_df = other_df.select([col(key).alias(f"_their_{key}") for key in keys])
    join_conditions = [col(key).eqNullSafe(col(f"_their_{key}")) for key in keys]
    return df.join(other_keys_df, reduce(operator.and_, join_conditions), "left_anti")


def _broadcast_or_salt(
    df: DataFrame, lookup: DataFrame, broadcast_limit: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Prepare a broadcast or salted join, returning both sides and any extra join key columns."""
    if not fits_broadcast(lookup, broadcast_limit):
        # Large inputs may yield a small lookup (e.g. one row per hour); materialise it to get its size.
        lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup, broadcast_limit):
        return df, broadcast(lookup), []
    return (
        df.withColumn("_salt", spark_partition_id() % _NUM_SALTS),
        lookup.withColumn("_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))),
        ["_salt"],
    )
