"""Time series operators: date spines, interval merging and gap filling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from fareweather.functions import clock
from fareweather.functions.clock import Period

_RUN_BLOCK_SECONDS = 4 * clock.SECONDS_PER_WEEK
_HOURS_PER_TASK = 100_000


def generate_hours(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``hour_start`` row for each hour in the period."""
    start = clock.to_epoch_seconds(period.start)
    end = clock.to_epoch_seconds(period.end)
    seconds = spark.range(
        start, end, clock.SECONDS_PER_HOUR, period.hours // _HOURS_PER_TASK + 1
    )
    return seconds.select(timestamp_seconds("id").alias("hour_start"))


def with_empty_hours(df: DataFrame, period: Period) -> DataFrame:
    """Add a row of nulls for every ``hour_start`` in the period.

    Grouping by hour then includes hours with no data, without needing a join.
    """
    return df.unionByName(
        generate_hours(df.sparkSession, period), allowMissingColumns=True
    )


def fill_with_zeros(
    counts: DataFrame,
    series_col: str,
    time_col: str,
    count_col: str,
    period: Period,
    step: timedelta,
) -> DataFrame:
    """Return a row per series and time step in the period, filling missing counts with 0.

    ``counts`` must have at most one row per series and timestamp, and every timestamp must be
    aligned to a step within the period.
    """
    step_seconds = int(step.total_seconds())
    start = clock.to_epoch_seconds(period.start)
    end = clock.to_epoch_seconds(period.end)
    window = Window.partitionBy(series_col).orderBy(time_col)
    row_seconds = unix_seconds(time_col)
    # Each row generates the steps up to the next row. The first also covers the leading gap.
    step_sequence = sequence(
        when(lag(row_seconds).over(window).isNull(), start).otherwise(row_seconds),
        coalesce(lead(row_seconds).over(window), lit(end)) - step_seconds,
        lit(step_seconds),
    )
    exploded = counts.withColumn("_reach", step_sequence).withColumn(
        "_step", explode("_reach")
    )
    return exploded.select(
        series_col,
        timestamp_seconds("_step").alias(time_col),
        when(col("_step") == row_seconds, col(count_col)).otherwise(0).alias(count_col),
    )


def merge_adjacent_spans(
    spans: DataFrame,
    start_col: str,
    end_col: str,
    max_gap_seconds: int,
    aggregations: Mapping[str, Callable[[str], Column]],
    block_seconds: int = _RUN_BLOCK_SECONDS,
) -> DataFrame:
    """Merge consecutive spans at most ``max_gap_seconds`` apart into maximal runs.

    Spans extend from ``start_col`` to ``end_col``, must not overlap, and must each lie within one
    time block. ``aggregations`` maps the other columns to their aggregate functions. Spans are
    first merged within each block. Only the runs near a block boundary, at most two per block,
    are then merged in a single group.
    """

    def merge_within_group(df: DataFrame, group_key: Column) -> DataFrame:
        window = Window.partitionBy("_group").orderBy(start_col)
        gap = unix_seconds(start_col) - unix_seconds(lag(end_col).over(window))
        return (
            df.withColumn("_group", group_key)
            .withColumn("_starts_run", gap > max_gap_seconds)
            .withColumn("_run", count_if("_starts_run").over(window))
            .groupBy("_group", "_run")
            .agg(
                F.min(start_col).alias(start_col),
                F.max(end_col).alias(end_col),
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in aggregations.items()
                ),
            )
            .drop("_group", "_run")
        )

    def block_index(column: str, offset_seconds: int = 0) -> Column:
        return floor((unix_seconds(column) + offset_seconds) / block_seconds)

    is_interior = block_index(start_col, -max_gap_seconds) == block_index(
        end_col, max_gap_seconds
    )
    return merge_within_group(
        merge_within_group(spans, block_index(start_col)),
        when(is_interior, block_index(start_col)),
    )


def with_nearest_non_null(
    df: DataFrame,
    time_col: str,
    columns: Sequence[str],
    block_seconds: int = _RUN_BLOCK_SECONDS,
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_after``: the nearest non-null value on each side.

    Each is a struct of ``second`` and ``value``, taken from the row itself if it is non-null.
    ``df`` must have one row per timestamp. Values are forward- and back-filled within time blocks,
    and across any number of empty blocks using a table with one row per block.
    """
    points = {
        name: when(
            isnotnull(name),
            struct(unix_seconds(time_col).alias("second"), col(name).alias("value")),
        )
        for name in columns
    }
    sides = {"before": (F.max, asc), "after": (F.min, desc)}
    bucketed = df.withColumn("_block", floor(unix_seconds(time_col) / block_seconds))
    boundary_aggs = []
    cross_block_cols = []
    nearest_cols = {}
    for name, point in points.items():
        for side, (agg_func, sort_order) in sides.items():
            output_col = f"{name}_{side}"
            boundary_aggs.append(agg_func(point).alias(output_col))
            cross_block_window = Window.orderBy(sort_order("_block")).rowsBetween(
                Window.unboundedPreceding, -1
            )
            cross_block_cols.append(
                agg_func(output_col).over(cross_block_window).alias(output_col)
            )
            block_window = Window.partitionBy("_block").orderBy(sort_order(time_col))
            nearest_cols[output_col] = coalesce(
                agg_func(point).over(block_window), output_col
            )
    cross_block_values = (
        bucketed.groupBy("_block")
        .agg(*boundary_aggs)
        .select("_block", *cross_block_cols)
    )
    return (
        bucketed.join(cross_block_values, "_block")
        .withColumns(nearest_cols)
        .drop("_block")
    )


def interpolate_linear(time_col: str, value_col: str) -> Column:
    """Fill nulls by linear interpolation between the points from :func:`with_nearest_non_null`."""
    before = col(f"{value_col}_before")
    after = col(f"{value_col}_after")
    weight = try_divide(
        unix_seconds(time_col) - before.second, after.second - before.second
    )
    return coalesce(value_col, before.value + (after.value - before.value) * weight)
