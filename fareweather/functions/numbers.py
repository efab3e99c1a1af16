"""Rounding, ratios and hashing that do not depend on how rows are partitioned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    var_pop,
    when,
    xxhash64,
)

_FRACTION_BITS = 53


def round_float_noise(value: Column | str) -> Column:
    """Round half up to 8 decimal places to remove floating-point error from summation order."""
    return F.round(value, 8)


def round_to_two_decimals(value: Column | str, digits: int = 10) -> Column:
    """Remove floating-point noise and cast to ``decimal(digits, 2)``; null on NaN or overflow."""
    return round_float_noise(value).try_cast(f"decimal({digits},2)")


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp ``value`` to the bounds. Null maps to the lower bound and NaN to the upper bound."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def variance(value: Column | str) -> Column:
    """Return the population variance, forced to exactly 0 for constant input.

    ``var_pop`` alone can leave floating-point error when it merges partial aggregates.
    """
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


def row_hash(columns: Sequence[Column | str]) -> Column:
    """Return a 64-bit hash of the given columns.

    ``xxhash64`` skips nulls, so (null, 5) and (5, null) would collide without the null flags.
    """
    return xxhash64(*columns, *(isnull(column) for column in columns))


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Hash ``seed`` and ``key_columns`` to a number in [0, 1) that is stable on task retries."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_columns), 64 - _FRACTION_BITS)
    return bits / float(1 << _FRACTION_BITS)
