"""Test that every job with a reference SQL statement returns the same rows as that statement."""

import pytest

from fareweather import statements
from fareweather.jobs import JOBS
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = statements.load_all()

JOBS_REJECTING_EMPTY_INPUT = {
    "trip_batch_load",
    "trip_batch_load_sampled",
    "database_export_trial",
    "warehouse_full_refresh",
    "weather_batch_load",
    "weather_hourly_load",
    "weather_tolerant_load",
}


@pytest.mark.parametrize("data", ["city", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(JOBS[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", sorted(STATEMENTS.keys() - JOBS_REJECTING_EMPTY_INPUT))
def test_job_matches_reference_sql_on_empty_tables(spark, empty, name):
    assert_same_rows(JOBS[name](spark, empty), run_sql(empty, STATEMENTS[name]))
