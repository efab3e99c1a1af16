"""Test each code path of the join, duplicate-row and time series operators against brute force."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, timestamp_seconds, unix_seconds

from fareweather.operators import series
from fareweather.operators.copies import (
    count_duplicates,
    explode_duplicates,
    with_stable_id,
)
from fareweather.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    join_as_of,
    join_lookup,
    prefilter_by_keys,
)
from tests.comparing import assert_same_rows, collect_sorted_column, explain_plan


def make_timestamps(spark, column_name, seconds):
    seconds_col = explode(expr(f"array({', '.join(map(str, seconds))})"))
    return (
        spark.range(1)
        .select(seconds_col.alias("second"))
        .select(timestamp_seconds("second").alias(column_name))
    )


def has_broadcast_hint(df):
    return "strategy=broadcast" in explain_plan(df, "extended")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_over_broadcast_limit_uses_salted_join(spark, how):
    df = spark.range(300, numPartitions=5).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id"
    )
    lookup = spark.range(50).selectExpr("id AS key", "-id AS found")
    broadcast_df, salted_df = (
        join_lookup(df, lookup, "key", how, limit) for limit in (10_000, 10)
    )
    assert has_broadcast_hint(broadcast_df) and "_salt" not in explain_plan(
        broadcast_df
    )
    assert not has_broadcast_hint(salted_df) and "_salt" in explain_plan(salted_df)
    for joined in (broadcast_df, salted_df):
        assert_same_rows(joined, df.join(lookup, "key", how))


def test_small_aggregate_of_large_table_is_broadcast(spark):
    lookup = spark.range(100_000).groupBy((col("id") % 3).alias("id")).count()
    joined = join_lookup(spark.range(4), lookup, "id", broadcast_limit=10_000)
    assert has_broadcast_hint(joined)
    assert collect_sorted_column(joined, "count") == [None, 33_333, 33_333, 33_334]


@pytest.mark.parametrize(
    ("limit", "most"), [(100_000, 1000), (1600, 1200), (10, 10_000)]
)
def test_prefilter_has_no_false_negatives(spark, limit, most):
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    retained_keys = collect_sorted_column(
        prefilter_by_keys(df, keys_df, ["key"], limit), "key"
    )
    assert set(collect_sorted_column(keys_df, "key")) <= set(retained_keys)
    assert len(retained_keys) <= most


@pytest.mark.parametrize(
    ("bucket", "limit"),
    [(7, BROADCAST_LIMIT_BYTES), (100, BROADCAST_LIMIT_BYTES), (10, 0)],
)
def test_as_of_join_matches_latest_reading_within_tolerance(spark, bucket, limit):
    reading_times = random.Random(5).sample(range(-200, 400), 30)
    events = make_timestamps(spark, "asked", range(-220, 450))
    readings = make_timestamps(spark, "taken", reading_times)
    joined = join_as_of(events, readings, "asked", "taken", 20, bucket, limit)
    assert sorted(
        joined.select(unix_seconds("asked"), unix_seconds("taken")).collect()
    ) == [
        (
            event_time,
            max(
                (time for time in reading_times if 0 <= event_time - time <= 20),
                default=None,
            ),
        )
        for event_time in range(-220, 450)
    ]


def test_duplicates_are_numbered_consecutively_across_chunks(spark):
    df = spark.range(30).selectExpr("if(id < 23, NULL, id % 2) AS value")
    numbered = explode_duplicates(count_duplicates(df), chunk_size=5)
    assert collect_sorted_column(
        numbered.filter("value IS NULL"), "copy_number"
    ) == list(range(23))
    assert collect_sorted_column(numbered.filter("value = 1"), "copy_number") == list(
        range(4)
    )


def test_ids_stay_unique_when_hashes_collide(spark):
    df = spark.range(900).selectExpr("if(id < 300, NULL, id % 200) AS a", "id % 2 AS b")
    keyed = with_stable_id(df, chunk_size=16, bucket_bits=3)
    ids = collect_sorted_column(keyed, "id")
    assert len(set(ids)) == 900 and ids[0] >= 0
    assert_same_rows(keyed.drop("id"), df)
    assert_same_rows(
        with_stable_id(df.repartition(7), chunk_size=16, bucket_bits=3), keyed
    )


def test_adding_rows_preserves_existing_ids(spark):
    original_df, extended_df = (
        spark.range(size).selectExpr("id % 700 AS value") for size in (500, 1000)
    )
    assert set(with_stable_id(original_df).collect()) < set(
        with_stable_id(extended_df).collect()
    )


@pytest.mark.parametrize("block_seconds", [2, 9, 50, 10_000])
def test_merged_spans_are_independent_of_block_boundaries(spark, block_seconds):
    seconds = sorted(
        {*random.Random(6).sample(range(-300, 300), 120), *range(400, 520)}
    )
    runs = []
    for second in seconds:
        if not runs or second - runs[-1][-1] > 4:
            runs.append([])
        runs[-1].append(second)
    spans = make_timestamps(spark, "first", seconds).selectExpr(
        "first", "first AS last", "1 AS size"
    )
    merged = series.merge_adjacent_spans(
        spans, "first", "last", 4, {"size": F.sum}, block_seconds
    )
    actual = merged.select(
        unix_seconds("first"), unix_seconds("last"), "size"
    ).collect()
    assert sorted(actual) == [(run[0], run[-1], len(run)) for run in runs]


@pytest.mark.parametrize("block_seconds", [1, 3, 1000])
def test_interpolates_across_empty_blocks_without_extrapolating(spark, block_seconds):
    level = expr(
        "CASE unix_seconds(time) WHEN 1 THEN 10D WHEN 9 THEN 2 WHEN 11 THEN 3 END"
    )
    points = make_timestamps(spark, "time", range(13)).withColumn("level", level)
    filled = series.with_nearest_non_null(
        points, "time", ["level"], block_seconds
    ).orderBy("time")
    levels = [
        value
        for (value,) in filled.select(
            series.interpolate_linear("time", "level")
        ).collect()
    ]
    assert levels == [None, 10, 9, 8, 7, 6, 5, 4, 3, 2, 2.5, 3, None]
