"""Test sampling operators and sample-based reports against brute-force implementations."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, date_format, ntile

from fareweather import analytics, datasets, plans
from fareweather.operators.sampling import (
    FIRST_QUARTER,
    HeadSample,
    head_sample,
    stratified_sample,
)
from fareweather.sources.tables import FACT_COLUMNS
from tests.builders import to_datetime, append_inputs, trip
from tests.comparing import (
    assert_same_rows,
    collect_sorted_column,
    collect_rows,
    run_sql,
)


def load_facts(spark, data_dir):
    return datasets.fact_rows(spark, data_dir).select(FACT_COLUMNS.names)


def count_distinct_rows(df, *columns):
    return Counter(
        tuple(row.values()) for row in collect_rows(df.select(*columns or ["*"]))
    )


@pytest.mark.parametrize(
    ("slices", "kept", "max_block_rows"),
    [(10, 3, 1000), (59, 3, 1000), (7, 7, 1000), (1000, 3, 2), (7, 5, 2)],
)
def test_head_sample_matches_ntile_including_skewed_minutes(
    spark, odd, slices, kept, max_block_rows
):
    facts = load_facts(spark, odd)
    stratum_window = Window.partitionBy("pickup_hour", "pickup_day_of_week").orderBy(
        facts.columns
    )
    expected = (
        facts.filter(FIRST_QUARTER.holds("pickup_datetime"))
        .withColumn("tile", ntile(slices).over(stratum_window))
        .filter(col("tile") <= kept)
    )
    sample = head_sample(
        facts, HeadSample(slices=slices, kept_slices=kept), max_block_rows
    )
    assert_same_rows(sample, expected.drop("tile"))


def test_head_sample_returns_expected_size_per_stratum(spark, inputs):
    sizes = {0: 1, 1: 2, 2: 3, 3: 1003}
    trips = [
        trip(f"2022-01-03 0{hour}") for hour, size in sizes.items() for _ in range(size)
    ]
    sample = plans.staged_trip_sample(spark, inputs(trips=trips))
    assert Counter(collect_sorted_column(sample, "pickup_hour")) == {
        0: 1,
        1: 2,
        2: 3,
        3: 6,
    }


def test_rejects_invalid_sampling_parameters(spark, odd):
    with pytest.raises(ValueError, match="slices"):
        HeadSample(slices=3, kept_slices=4)
    with pytest.raises(ValueError, match="fraction"):
        analytics.trip_stable_sample(spark, odd, fraction=1.5)


def test_stratified_sample_has_exact_stratum_sizes_and_no_month_bias(spark, city):
    trips = datasets.read_valid_trips(spark, city)
    sample = analytics.trip_stratified_sample(spark, city, fraction=0.05)
    stratum_cols = ("pickup_hour", "pickup_day_of_week")
    sizes = count_distinct_rows(trips, *stratum_cols)
    assert count_distinct_rows(sample, *stratum_cols) == {
        key: -(-size // 20) for key, size in sizes.items()
    }
    assert count_distinct_rows(sample) <= count_distinct_rows(trips, *sample.columns)
    month = date_format("pickup_datetime", "yyyy-MM")
    sample_counts = count_distinct_rows(sample, month)
    for key, size in count_distinct_rows(trips, month).items():
        expected = size * sample_counts.total() / sizes.total()
        assert abs(sample_counts[key] - expected) <= 4 * math.sqrt(expected) + 2


def test_stratified_sample_is_independent_of_row_order_and_margin(spark, odd):
    facts = load_facts(spark, odd)
    shuffled = facts.repartition(3, "fare_amount").sortWithinPartitions("tip_amount")
    assert_same_rows(
        stratified_sample(shuffled, 0.1, margin=0), stratified_sample(facts, 0.1)
    )


def test_stratified_sample_selects_duplicates_independently(spark, inputs):
    distinct_trips = [
        trip(to_datetime("2022-01-03 08") + timedelta(seconds=second))
        for second in range(2000)
    ]
    data_dir = inputs(trips=distinct_trips + [trip(fare_amount=7.0)] * 1000)
    sample = analytics.trip_stratified_sample(spark, data_dir, fraction=0.1)
    fare_counts = Counter(collect_sorted_column(sample, "fare_amount"))
    assert fare_counts.total() == 300
    assert abs(fare_counts[7.0] - 100) <= 35


def test_stable_sample_is_determined_by_row_values_and_seed(spark, city, inputs):
    sample = count_distinct_rows(analytics.trip_stable_sample(spark, city))
    assert sample <= count_distinct_rows(
        analytics.trip_stable_sample(spark, city, fraction=0.03)
    )
    assert sample != count_distinct_rows(
        analytics.trip_stable_sample(spark, city, seed=1)
    )
    records = collect_rows(run_sql(city, "FROM taxi_trips"))
    assert abs(len(sample) - len(records) / 100) <= 4 * math.sqrt(len(records) / 100)

    duplicated_dir = inputs(trips=records[::-1])
    append_inputs(
        duplicated_dir, trips=[record | {"source_file": "again"} for record in records]
    )
    assert (
        count_distinct_rows(analytics.trip_stable_sample(spark, duplicated_dir))
        == sample + sample
    )


def test_estimates_use_batch_load_sample_and_are_within_error_bounds(spark, city):
    sampled_fares = defaultdict(list)
    true_totals = defaultdict(float)
    for row in collect_rows(plans.trip_batch_load(spark, city, fraction=0.1)):
        sampled_fares[row["pickup_hour"]].append(row["fare_amount"])
    for row in collect_rows(load_facts(spark, city)):
        true_totals[row["pickup_hour"]] += row["fare_amount"]
    estimates = analytics.sampled_hourly_estimates(spark, city, fraction=0.1).collect()
    assert sorted(row.pickup_hour for row in estimates) == list(range(24))
    for hour, sample_size, estimated_trips, fare_total, std_error in estimates:
        assert (sample_size, estimated_trips) == (
            len(sampled_fares[hour]),
            10 * len(sampled_fares[hour]),
        )
        assert fare_total == pytest.approx(10 * sum(sampled_fares[hour]))
        assert std_error == pytest.approx(
            math.sqrt(90 * sum(fare**2 for fare in sampled_fares[hour]))
        )
        assert abs(fare_total - true_totals[hour]) <= 5 * std_error


@pytest.mark.parametrize("data", ["city", "odd"])
def test_raking_matches_row_level_iterative_proportional_fitting(spark, request, data):
    data_dir = request.getfixturevalue(data)
    margins = ("pickup_hour", "pickup_day_of_week", "distance_bucket")
    population = collect_rows(
        load_facts(spark, data_dir).filter(FIRST_QUARTER.holds("pickup_datetime"))
    )
    sample = collect_rows(plans.staged_trip_sample(spark, data_dir).select(*margins))
    weights = [1.0] * len(sample)
    for margin in margins * 20:
        target_totals = Counter(row[margin] for row in population)
        weighted_totals = Counter()
        for row, weight in zip(sample, weights, strict=True):
            weighted_totals[row[margin]] += weight
        for index, row in enumerate(sample):
            weights[index] *= target_totals[row[margin]] / weighted_totals[row[margin]]
    cells = {
        str(row): row | {"sampled_trips": sample.count(row), "weight": weight}
        for row, weight in zip(sample, weights, strict=True)
    }
    assert_same_rows(
        analytics.sample_raking_weights(spark, data_dir), list(cells.values())
    )
