"""Exact quantiles from histograms, without sorting rows or collecting a group's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, percentile, when


def duration_histogram(trips: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count ``trips`` by group and duration in ``minutes``.

    Valid durations are whole seconds under five hours, so a group of any size produces fewer than
    18,000 rows, and its aggregation is spread across that many shuffle keys.
    """
    minutes = col("trip_duration_minutes").alias("minutes")
    return trips.groupBy(*keys, minutes).agg(count("*").alias("trips"))


def duration_quantile(
    quantile: float | Sequence[float], where: Column | None = None
) -> Column:
    """Aggregate a :func:`duration_histogram` to exact, linearly interpolated quantiles."""
    minutes = col("minutes") if where is None else when(where, col("minutes"))
    return percentile(minutes, quantile, col("trips"))
