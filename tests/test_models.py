"""Tests for the model run and full refresh: ordering, views, failure handling and restarts."""

from datetime import date

import pytest

from fareweather import analytics, catalog, datasets, plans, statements
from fareweather.errors import EmptyLoadError, ModelRunError
from fareweather.functions.clock import Period
from fareweather.operators import marts, weather
from fareweather.plans import models
from fareweather.plans.stored_report import monthly_weather_report
from fareweather.session import settings_changed
from fareweather.sources import tables
from tests.builders import (
    make_archive_rows,
    document,
    make_weather_files,
    stopped,
    trip,
    write_inputs,
)
from tests.comparing import (
    assert_same_rows,
    collect_sorted_column,
    count_scanned_rows,
    run_sql,
)


@pytest.fixture
def data(inputs):
    return inputs(
        trips=[trip(minutes=minutes) for minutes in range(1, 11)],
        archive=make_archive_rows(document(condition="Rain")),
        files=make_weather_files(document(condition="Snow")),
    )


def fail(*_):
    raise RuntimeError("broken model")


def test_run_publishes_views_and_builds_both_marts_from_the_sample(
    spark, data, warehouse, output
):
    summary = plans.warehouse_model_run(spark, data, output=output)
    assert summary.select("weather_category", "num_trips").collect() == [("Rainy", 3)]
    assert collect_sorted_column(
        spark.table(models.STAGED_TRIPS_VIEW), "trip_duration_minutes"
    ) == [1, 2, 3]
    assert (
        spark.table(models.STAGED_WEATHER_VIEW).columns == tables.WEATHER_COLUMNS.names
    )
    assert collect_sorted_column(
        warehouse.read(tables.HIGH_VALUE_CUSTOMERS), "num_trips"
    ) == [3]
    for source in (tables.FACT_TRIPS, tables.DIM_WEATHER):
        assert all(
            column.comment for column in spark.sql(f"DESCRIBE {source.name}").collect()
        )


def test_run_prefers_loaded_source_tables(spark, data, output):
    plans.weather_batch_load(spark, data, output=output)
    summary = plans.warehouse_model_run(
        spark, data, output=output, slices=2, kept_slices=1
    )
    assert summary.select("weather_category", "num_trips").collect() == [("Snowy", 5)]


def test_staging_period_is_configurable(spark, inputs):
    data_dir = inputs(
        trips=[trip(day) for day in ("2023-01-31 23:59", "2023-02-01", "2023-03-01")]
    )
    february = Period(date(2023, 2, 1), date(2023, 3, 1))
    assert plans.staged_trip_sample(spark, data_dir, period=february).count() == 1
    assert spark.table(models.STAGED_TRIPS_VIEW).count() == 1


def test_failed_model_skips_downstream_models(
    spark, data, warehouse, output, monkeypatch
):
    monkeypatch.setattr(weather, "weekly_profile", fail)
    with pytest.raises(ModelRunError) as exc_info:
        plans.warehouse_model_run(spark, data, output=output)
    assert exc_info.value.failed == ["trip_enriched"]
    assert exc_info.value.skipped == ["trip_summary_per_hour", "high_value_customers"]
    assert warehouse.is_empty(tables.HOURLY_SUMMARY)


def test_failed_mart_does_not_block_independent_mart(
    spark, data, warehouse, output, monkeypatch
):
    monkeypatch.setattr(marts, "hourly_summary", fail)
    with pytest.raises(ModelRunError) as exc_info:
        plans.warehouse_model_run(spark, data, output=output)
    assert (exc_info.value.failed, exc_info.value.skipped) == (
        ["trip_summary_per_hour"],
        [],
    )
    assert warehouse.read(tables.HIGH_VALUE_CUSTOMERS).count() == 1


def test_full_refresh_recovers_from_failure_at_any_stage(spark, data, output):
    for table in (tables.FACT_TRIPS, tables.DIM_WEATHER, tables.HOURLY_SUMMARY):
        with stopped(table, published=True):
            plans.warehouse_full_refresh(spark, data, output=output)
    counts = plans.warehouse_full_refresh(spark, data, output=output)
    assert_same_rows(
        counts, run_sql(data, statements.load_all()["warehouse_full_refresh"])
    )


def test_full_refresh_aborts_on_empty_weather_load(spark, inputs, warehouse, output):
    with pytest.raises(EmptyLoadError):
        plans.warehouse_full_refresh(spark, inputs(trips=[trip()]), output=output)
    assert warehouse.is_empty(tables.TRIP_ENRICHED)


def test_weather_view_remains_queryable_after_hourly_reload(
    spark, data, inputs, output
):
    plans.warehouse_model_run(spark, data, output=output)
    plans.weather_hourly_load(
        spark, inputs(files=make_weather_files(document(temp=30))), output=output
    )
    assert collect_sorted_column(
        spark.table(models.STAGED_WEATHER_VIEW), "temperature"
    ) == [30]


def test_mart_results_are_sorted(spark, odd):
    hourly_rows = plans.trip_summary_per_hour(spark, odd).collect()
    assert hourly_rows == sorted(
        hourly_rows, key=lambda row: (row.pickup_hour, -row.num_trips)
    )
    customers = plans.high_value_customers(spark, odd).collect()
    assert customers == sorted(customers, key=lambda row: -row.total_spent)


def test_new_session_uses_latest_staging_view_definitions(spark, data, output):
    view_names = "source_fact_taxi_trips", "source_dim_weather"
    count_query = " UNION ".join(f"SELECT count(*) FROM {name}" for name in view_names)
    for job, expected_trips in (plans.warehouse_full_refresh, 10), (
        plans.warehouse_model_run,
        3,
    ):
        job(spark, data, output=output)
        counts_df = catalog.sql(spark.newSession(), output, statement=count_query)
        assert sorted(counts_df.collect()) == [(1,), (expected_trips,)]


@pytest.fixture(scope="module")
def reissued(spark, tmp_path_factory):
    """Return paths to a warehouse with a reissue applied, its inputs, and equivalent raw inputs."""
    base_dir = tmp_path_factory.mktemp("reissued")
    reissued_trips = [
        trip(minutes=n, km=n % 4 + 1, fare_amount=9.0 + n, pulocationid=n % 2)
        for n in range(1, 13)
    ]
    snow = document(condition="Snow")
    data_dir = write_inputs(
        base_dir / "data",
        trips=[trip()],
        reissues=reissued_trips,
        files=make_weather_files(snow),
    )
    plans.stored_warehouse_report(spark, data_dir, output=str(base_dir / "warehouse"))
    equivalent_dir = write_inputs(
        base_dir / "equal",
        trips=reissued_trips,
        archive=make_archive_rows(snow),
        files=make_weather_files(snow),
    )
    return str(base_dir / "warehouse"), data_dir, equivalent_dir


@pytest.mark.parametrize(
    "job",
    [
        plans.trip_enriched,
        plans.trip_summary_per_hour,
        plans.high_value_customers,
        analytics.weather_tips,
        analytics.payment_mix,
        analytics.key_zones,
        analytics.trip_weather_asof,
    ],
)
def test_warehouse_reports_include_reissues_and_fetched_weather(spark, reissued, job):
    warehouse_dir, data_dir, equivalent_dir = reissued
    with settings_changed(spark, {datasets.WAREHOUSE_CONF_KEY: warehouse_dir}):
        from_warehouse = job(spark, data_dir)
    assert_same_rows(from_warehouse, job(spark, equivalent_dir))


def test_report_editions_share_one_scan_of_unchanged_files(spark, inputs):
    february = {"source_file": "trips_2022-02.parquet"}
    data_dir = inputs(
        trips=[trip()] * 20 + [trip(**february)] * 3,
        reissues=[trip(**february)] * 2,
        files=make_weather_files(document()),
    )
    report = plans.stored_warehouse_report(spark, data_dir)
    assert count_scanned_rows(report, "fare_amount") == 25
    assert collect_sorted_column(report, "num_trips") == [22, 23]


@pytest.mark.parametrize("reissued_files", [[], ["b"], ["", "b", "c"]])
def test_report_averages_include_duplicates_and_ignore_nulls_across_files(
    spark, inputs, output, reissued_files
):
    data_dir = inputs(
        trips=[
            *[trip(source_file="", tip_amount=None)] * 3,
            trip(source_file="", fare_amount=0.0),
            trip(source_file="b", fare_amount=50.0),
            trip("2022-02-03", source_file="b", tip_amount=None),
        ],
        reissues=[
            trip(source_file=name, km=3 if name else 0) for name in reissued_files
        ],
        files=make_weather_files(document(temp=None)),
    )
    report = plans.stored_warehouse_report(spark, data_dir, output=output)
    assert_same_rows(
        report, run_sql(data_dir, statements.load_all()["stored_warehouse_report"])
    )
    from_views = monthly_weather_report(spark.newSession(), output)
    assert_same_rows(from_views, report.filter("edition = 'reissued'").drop("edition"))


def test_hourly_summary_excludes_groups_below_min_trips(spark, inputs):
    enriched = plans.trip_enriched(
        spark, inputs(trips=[trip(), trip(), trip("2022-01-03 09:00")])
    )
    assert collect_sorted_column(
        marts.hourly_summary(enriched, min_trips=2), "pickup_hour"
    ) == [8]
