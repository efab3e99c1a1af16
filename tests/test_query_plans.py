"""Check physical plan properties that matter at scale but do not show up on small test data."""

import re

import pytest

from fareweather import analytics, datasets, plans, quality
from fareweather.jobs import JOBS
from fareweather.sources.inputs import MonthlyFiles, read_trips
from tests.comparing import explain_plan

REPORTS = [*analytics.__all__, *quality.__all__]


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


@pytest.fixture(scope="module")
def cautious(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cartesian_joins(spark, odd, name):
    operators = " ".join(get_plan_operators(JOBS[name](spark, odd)))
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", operators)


def test_validation_filters_are_pushed_down_and_columns_pruned(spark, city):
    plan = explain_plan(quality.fact_profile(spark, city))
    assert "LessThan(fare_amount,500.0)" in plan
    assert "locationid" not in plan and "row_index" not in plan


def test_file_and_period_filters_are_pushed_down(spark, city):
    january_trips = read_trips(spark, city, MonthlyFiles(2022, [1]))
    assert "StringEndsWith(source_file,2022-01.parquet)" in explain_plan(january_trips)
    assert "LessThan(tpep_pickup_datetime," in explain_plan(
        plans.staged_trip_sample(spark, city)
    )


def test_unused_nested_weather_fields_are_pruned(spark, city):
    plan = explain_plan(analytics.trip_weather_same_hour(spark, city))
    assert "main:struct<temp:double,humidity:int>" in plan
    assert "icon" not in plan


@pytest.mark.parametrize(
    "job",
    [datasets.fact_rows, analytics.trip_weather_same_hour, analytics.trip_weather_asof],
)
def test_trip_lookups_use_broadcast_joins(cautious, city, job):
    joins = [
        operator
        for operator in get_plan_operators(job(cautious, city))
        if "Join" in operator
    ]
    assert joins == ["BroadcastHashJoin"]


@pytest.mark.parametrize(
    "job",
    [
        analytics.weather_profile,
        quality.weather_outages,
        quality.weather_arrival_report,
    ],
)
def test_json_body_is_parsed_once(spark, city, job):
    plan = explain_plan(job(spark, city))
    assert plan.count("from_json") == plan.count("parseJson") == 1


@pytest.mark.parametrize(
    "job",
    [
        analytics.premium_customer_hours,
        analytics.zone_flow_matrix,
        analytics.daily_demand_trend,
        analytics.duration_percentiles,
        analytics.rain_demand_lift,
        quality.warehouse_tests,
        quality.trip_reject_report,
    ],
)
def test_trips_are_scanned_once(spark, city, job):
    assert explain_plan(job(spark, city)).count("taxi_trips.parquet") == 1
