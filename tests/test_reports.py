"""Test that reports and audits detect known patterns in small synthetic datasets."""

import os
from datetime import date, timedelta

import pytest

from fareweather import analytics, learning, plans, quality
from fareweather.functions.clock import Period
from tests.builders import (
    make_archive_rows,
    to_datetime,
    append_inputs,
    document,
    make_weather_files,
    trip,
)
from tests.comparing import collect_sorted_column, collect_rows


def test_revenue_excludes_duplicate_and_refunded_trips(spark, inputs):
    duplicates = [
        trip(),
        trip(),
        trip(tip_amount=9.0, source_file="trips_2022-02.parquet"),
    ]
    refunded = [trip(minutes=30, fare_amount=fare) for fare in (50.0, -50.0)]
    unmatched_refund = [trip(minutes=40, fare_amount=-7.0)]
    data_dir = inputs(trips=duplicates + refunded + unmatched_refund)
    assert quality.revenue_reconciliation(spark, data_dir).collect() == [
        ("2022-01", 4, 110, 2, 40, 1, 50, 1, 20)
    ]


def test_fact_profile_can_read_stored_fact_table(spark, inputs, output):
    data_dir = inputs(
        trips=[trip(), trip(source_file="trips_2023-01.parquet", minutes=30)]
    )
    plans.trip_batch_load(spark, data_dir, output=output, year=2023)
    assert quality.fact_profile(spark, data_dir).collect() == [(2, 2, 20)]
    assert quality.fact_profile(spark, data_dir, output=output).collect() == [
        (1, 1, 30)
    ]


def test_file_coverage_distinguishes_missing_partial_and_duplicate_files(spark, inputs):
    days_by_file = {
        "a_2022-01": 31,
        "a_2022-02": 20,
        "a_2022-04": 30,
        "b_2022-04": 1,
        "a_2022-05": 2,
    }
    trips = [
        trip(f"{name[2:]}-{day + 1:02d}", source_file=f"{name}.parquet")
        for name, days in days_by_file.items()
        for day in range(days)
    ]
    period = Period(date(2022, 1, 1), date(2022, 5, 1))
    coverage = quality.trip_file_coverage(spark, inputs(trips=trips), period=period)
    assert [(row.status, row.missing_days) for row in sorted(coverage.collect())] == [
        ("complete", 0),
        ("partial", 8),
        ("missing", 31),
        ("repeated", 0),
        ("outside", 0),
    ]


def test_arrived_share_accumulates_over_late_files(spark, inputs):
    file_names = ["trips_2022-01.parquet"] * 2 + [
        "trips_2022-03.parquet",
        "undated.parquet",
    ]
    data_dir = inputs(trips=[trip(source_file=name) for name in file_names])
    report = quality.trip_lateness_report(spark, data_dir).select(
        "months_late", "arrived_share"
    )
    assert dict(report.collect()) == {0: 0.5, 2: 0.75, None: 1}


def test_distance_unit_change_flags_only_distance_drift(spark, inputs):
    trips = [
        trip(
            km=unit_factor * (1 + step / 50), source_file=f"trips_2022-0{month}.parquet"
        )
        for month, unit_factor in ((1, 1), (2, 1), (3, 1.609))
        for step in range(200)
    ]
    drift = quality.trip_measure_drift(spark, inputs(trips=trips)).collect()
    assert len(drift) == 2 * 4
    assert [row[:2] for row in drift if row.drifted] == [
        (date(2022, 3, 1), "distance_km")
    ]


def test_repairs_normalize_kelvin_and_conditions_and_nullify_invalid_values(
    spark, inputs
):
    documents = [
        document(),
        document(condition=None, temp=None),
        document(condition=" RAIN", temp=283.15),
        document(condition="Frogs", temp=150, wind=-1),
    ]
    repairs = quality.weather_value_repairs(
        spark, inputs(files=make_weather_files(*documents))
    )
    repairs = repairs.select("faults", "repaired_temperature", "repaired_condition")
    assert sorted(repairs.collect()) == [
        ("temperature,weather_condition", 10, "Rain"),
        ("temperature,wind_speed,weather_condition", None, None),
    ]


def test_tariff_is_recovered_unless_duration_and_distance_are_collinear(spark, inputs):
    varied_trips = [
        trip(km=km, minutes=minutes, fare_amount=3 + 2 * km + 0.5 * minutes)
        for km, minutes in ((1, 5), (4, 9), (4, 30), (9, 20))
    ]
    collinear_trips = [trip("2022-02-01", km=km, minutes=3 * km) for km in (1, 2, 3, 4)]
    january, february = sorted(
        analytics.monthly_tariff(
            spark, inputs(trips=varied_trips + collinear_trips)
        ).collect()
    )
    assert january[1:] == pytest.approx((4, 3, 2, 0.5, 20.5))
    assert february[1:] == (4, None, None, None, None)


def test_zone_balance_counts_dropoffs_by_dropoff_hour(spark, inputs):
    round_trip = [
        trip("2022-01-03 08:55"),
        trip("2022-01-03 17", pulocationid=2, dolocationid=1),
    ]
    balance = analytics.zone_balance(spark, inputs(trips=round_trip)).filter(
        "location_id = 2"
    )
    assert sorted(balance.collect()) == [(2, 9, 0, 1, 1, 1), (2, 17, 1, 0, -1, 0)]


def test_rain_onset_response_detects_doubled_demand(spark, inputs):
    monday, tuesday = (
        [to_datetime(day) + timedelta(hours=hour) for hour in (7, 8, 9)]
        for day in ("2022-01-03", "2022-01-04")
    )
    rainy_hours = tuesday[1:]
    weather = [
        document(hour, "Rain" if hour in rainy_hours else "Clear")
        for hour in monday + tuesday
    ]
    data_dir = inputs(
        trips=list(map(trip, monday + tuesday + rainy_hours[:1])),
        archive=make_archive_rows(*weather),
    )
    response = analytics.rain_onset_response(spark, data_dir).select(
        "hours_from_onset", "lift"
    )
    assert dict(response.collect()) == {-1: 1, 0: 2, 1: 1}


def test_temperature_demand_curve_is_not_confounded_by_snow(spark, inputs):
    days = {
        "2022-01-03": ("Clear", -1, 3),
        "2022-01-04": ("Fog", 7, 1),
        "2022-01-05": ("Snow", -1, 9),
    }
    data_dir = inputs(
        trips=[
            trip(day) for day, (*_, num_trips) in days.items() for _ in range(num_trips)
        ],
        archive=make_archive_rows(
            *(document(day, *observation) for day, (*observation, _) in days.items())
        ),
    )
    curve = analytics.temperature_demand_curve(spark, data_dir)
    assert dict(curve.select("band_start", "lift").collect()) == {-5: 1.5, 5: 0.5}


def test_back_to_back_trips_do_not_overlap(spark, inputs):
    trips = [trip("2022-01-03 08:50", minutes=20), trip("2022-01-03 09:10")]
    occupancy = analytics.cabs_in_service(spark, inputs(trips=trips))
    assert collect_sorted_column(occupancy, "peak_trips") == [1, 1]
    assert collect_sorted_column(occupancy, "occupied_minutes") == [10, 20]


@pytest.mark.parametrize("split", [(11, 11), (23, 23), (7, 19, 3)])
def test_constant_predictor_has_null_slope_regardless_of_file_split(
    spark, inputs, split
):
    days = [to_datetime("2022-01-01") + timedelta(days=day) for day in range(23)]
    weather = [
        document(day, ("Clear", "Rain", "Snow")[n % 3], 12.7, n % 5)
        for n, day in enumerate(days)
    ]
    constant_distance_dir = inputs()
    constant_temperature_dir = inputs(archive=make_archive_rows(*weather))
    for size in split:
        varied_trips = [
            trip(day, 5 + n, 1 + n % 7, tip_amount=n % 4, fare_amount=9.0 + n)
            for n, day in enumerate(days[:size])
        ]
        append_inputs(constant_temperature_dir, trips=varied_trips)
        append_inputs(
            constant_distance_dir,
            trips=[record | {"trip_distance": 1.0} for record in varied_trips],
        )
    correlations = analytics.distance_tip_correlation(
        spark, constant_distance_dir
    ).collect()
    assert [row[2:] for row in correlations] == [(None, None, None)] * 2
    assert collect_sorted_column(
        analytics.monthly_tariff(spark, constant_distance_dir), "per_km"
    ) == [None]
    fit = learning.weather_effect_regression(spark, constant_temperature_dir)
    assert set(collect_sorted_column(fit, "coefficient")) == {None}


def test_kelvin_readings_are_binned_as_celsius(spark, inputs):
    readings = [
        document(f"2022-01-03 0{hour}", temp=temp)
        for hour, temp in enumerate((7, 280, 900))
    ]
    bands = analytics.temperature_demand_curve(
        spark, inputs(archive=make_archive_rows(*readings))
    )
    assert bands.select("band_start", "num_hours").collect() == [(5, 2)]


def test_drift_has_few_false_positives_on_small_files_and_detects_fare_increase(
    spark, city
):
    small_data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert (
        quality.trip_measure_drift(spark, small_data_dir).filter("drifted").count() <= 3
    )
    drifted_df = quality.trip_measure_drift(spark, city).filter("drifted")
    assert drifted_df.select("file_month", "measure").collect() == [
        (date(2023, 1, 1), "fare_amount")
    ]


def test_demand_anomalies_use_eight_week_median_baseline(spark, inputs):
    mondays = [
        to_datetime("2022-01-03 08:00") + timedelta(weeks=week) for week in range(9)
    ]
    counts = [1, 1, 1, 2, 3, 3, 3, 90, 9]
    trips = [
        trip(monday) for monday, count in zip(mondays, counts) for _ in range(count)
    ]
    data_dir = inputs(
        trips=trips, archive=make_archive_rows(document(mondays[-1], "Snow"))
    )
    (anomaly,) = collect_rows(analytics.demand_anomalies(spark, data_dir))
    assert list(anomaly.values()) == [mondays[-1], 9, 2.5, "high", "Snow"]


def test_rain_lift_includes_zero_trip_dry_hours_and_excludes_rain_without_baseline(
    spark, inputs
):
    weather = {"01-03": "Rain", "01-04": "Clear", "01-05": "Clouds", "02-01": "Rain"}
    days = ["01-03"] * 6 + ["01-04"] * 3 + ["02-01"] * 50
    data_dir = inputs(
        trips=[trip(f"2022-{day} 08:30") for day in days],
        archive=make_archive_rows(
            *(
                document(f"2022-{day} 08:00", condition)
                for day, condition in weather.items()
            )
        ),
    )
    assert analytics.rain_demand_lift(spark, data_dir).collect() == [(1, 6, 1.5, 4.0)]


def test_segment_history_splits_on_segment_change_or_month_gap(spark, inputs):
    trips_per_month = {1: 3, 2: 4, 3: 5, 5: 6, 6: 1}
    data_dir = inputs(
        trips=[
            trip(f"2022-0{month}-09")
            for month in trips_per_month
            for _ in range(trips_per_month[month])
        ]
    )
    history = sorted(analytics.customer_segment_history(spark, data_dir).collect())
    assert [
        (row.first_month.month, row.last_month.month, *row[-2:]) for row in history
    ] == [
        (1, 2, "Regular Customer", 7),
        (3, 3, "High Value Customer", 5),
        (5, 5, "High Value Customer", 6),
    ]
