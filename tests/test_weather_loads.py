"""Tests for weather dimension and archive loads, and strict JSON parsing."""

import pytest

from fareweather import datasets, plans, quality
from fareweather.errors import EmptyLoadError
from fareweather.plans import weather_loads
from fareweather.sources import tables
from fareweather.sources.inputs import read_weather_files
from fareweather.sources.schemas import WEATHER_DOCUMENT
from tests.builders import (
    make_archive_rows,
    to_datetime,
    append_inputs,
    document,
    make_weather_files,
    stopped,
)
from tests.comparing import (
    assert_same_rows,
    collect_sorted_column,
    reference_parse_json,
    collect_rows,
    run_sql,
)

# The malformed payloads in this module are synthetic test data.
TRUNCATED_JSON = '{"dt": 1641196800, "main": {"te'


def test_backfill_reports_duplicates_and_warns_on_missing_hours(
    spark, inputs, warehouse, caplog
):
    data_dir = inputs(
        files=make_weather_files(
            document(), document(temp=None), TRUNCATED_JSON, document("2022-02-02")
        )
    )
    observations_df = datasets.read_landing_observations(spark, data_dir)
    weather_loads.backfill_dimension(warehouse, observations_df, expected_rows=2)
    assert "expected" not in caplog.text
    report = weather_loads.backfill_dimension(warehouse, observations_df)
    assert "not the expected 17520" in caplog.text
    assert report == weather_loads.BackfillReport(documents=3, observation_times=2)
    assert collect_sorted_column(warehouse.read(tables.DIM_WEATHER), "temperature") == [
        None,
        5.5,
    ]


@pytest.mark.parametrize(
    "load",
    [plans.weather_batch_load, plans.weather_hourly_load, plans.weather_tolerant_load],
)
def test_load_is_idempotent_and_preserves_table_when_all_files_are_invalid(
    spark, inputs, warehouse, output, load
):
    data_dir = inputs(files=make_weather_files(document()))
    for _ in range(2):
        load(spark, data_dir, output=output)
    with pytest.raises(EmptyLoadError):
        load(
            spark, inputs(files=make_weather_files(TRUNCATED_JSON, "[]")), output=output
        )
    assert warehouse.read(tables.DIM_WEATHER).count() == 1


def test_hourly_and_batch_category_mappings(spark, inputs):
    conditions = ["Clear", "Drizzle", "Rain", "Snow", "Thunderstorm", "rain"]
    data_dir = inputs(
        files=make_weather_files(*(document(condition=name) for name in conditions))
    )
    comparison_rows = sorted(
        quality.weather_category_comparison(spark, data_dir).collect()
    )
    assert [(row.hourly_category, row.batch_category) for row in comparison_rows] == [
        ("Clear", "Clear"),
        ("Other", "Rainy"),
        ("Rainy", "Rainy"),
        ("Other", "Snowy"),
        ("Stormy", "Rainy"),
        ("Other", "Other"),
    ]


def test_recovery_fills_defaults_records_skipped_files_and_loads_new_files(
    spark, inputs, warehouse
):
    data_dir = inputs(files=make_weather_files({}, TRUNCATED_JSON))
    weather_loads.recover_into_dimension(warehouse, read_weather_files(spark, data_dir))
    (default_row,) = collect_rows(
        warehouse.read(tables.DIM_WEATHER).select(tables.WEATHER_COLUMNS.names)
    )
    assert list(default_row.values()) == [
        to_datetime("2023-01-01"),
        0,
        0,
        0,
        *["Unknown"] * 2,
        "Other",
        0,
        1,
    ]

    append_inputs(data_dir, files=make_weather_files({"temp": 4}, None, first=2))
    report = weather_loads.recover_into_dimension(
        warehouse, read_weather_files(spark, data_dir)
    )
    assert report == weather_loads.RecoveryReport(
        files_found=4, files_loaded=2, files_skipped=2
    )
    assert collect_sorted_column(warehouse.read(tables.DIM_WEATHER), "temperature") == [
        0,
        4,
    ]
    assert collect_sorted_column(
        warehouse.read(tables.WEATHER_SKIPPED_FILES), "body"
    ) == [None, TRUNCATED_JSON]


def test_upsert_recovers_from_failure_and_is_idempotent(
    spark, inputs, warehouse, output
):
    days = ["2022-01-01", "2022-01-02", "2022-01-03", "2023-01-04"]
    data_dir = inputs(archive=make_archive_rows(*map(document, days[:3])))
    plans.weather_upsert(spark, data_dir, output=output)
    append_inputs(
        data_dir,
        files=make_weather_files(
            document(days[1]), document(days[2], temp=None), document(days[3])
        ),
    )
    with stopped(tables.DIM_WEATHER):
        plans.weather_upsert(spark, data_dir, output=output)
    assert (
        collect_sorted_column(warehouse.read(tables.DIM_WEATHER), "temperature")
        == [5.5] * 3
    )

    retry_df = plans.weather_upsert(spark, data_dir, output=output).orderBy("timestamp")
    rerun_df = plans.weather_upsert(spark, data_dir, output=output).orderBy("timestamp")
    assert [row.action for row in retry_df.collect()] == [
        "kept",
        "unchanged",
        "updated",
        "inserted",
    ]
    assert [row.action for row in rerun_df.collect()] == ["kept", *["unchanged"] * 3]
    assert_same_rows(rerun_df.drop("action"), retry_df.drop("action"))


@pytest.mark.parametrize("data", ["city", "odd"])
def test_archive_stores_valid_documents_and_rejects_invalid_files(
    spark, request, warehouse, output, data
):
    data_dir = request.getfixturevalue(data)
    expected_documents, expected_rejects = [], []
    for file in collect_rows(
        run_sql(data_dir, "SELECT file_path, body FROM weather_files")
    ):
        fields = reference_parse_json(file["body"], WEATHER_DOCUMENT)
        if fields and fields["dt"] is not None:
            expected_documents.append({"file_path": file["file_path"], **fields})
        else:
            expected_rejects.append(file)

    for _ in range(2):
        archive_df = plans.weather_archive_compaction(spark, data_dir, output=output)
    assert_same_rows(archive_df.drop("observed_month"), expected_documents)
    rejected_df = warehouse.read(tables.WEATHER_ARCHIVE_REJECTS)
    assert_same_rows(rejected_df.select("file_path", "body"), expected_rejects)
    partition_dirs = [path.split("/")[-2] for path in archive_df.inputFiles()]
    months = {
        month or "__HIVE_DEFAULT_PARTITION__"
        for month in collect_sorted_column(archive_df, "observed_month")
    }
    assert sorted(partition_dirs) == sorted(
        f"observed_month={month}" for month in months
    )


def test_archive_is_partitioned_by_utc_month(spark, inputs):
    data_dir = inputs(
        files=make_weather_files(
            document("2022-01-31 23:59:59"), document("2022-02-01")
        )
    )
    archive_df = plans.weather_archive_compaction(spark, data_dir)
    assert collect_sorted_column(archive_df, "observed_month") == ["2022-01", "2022-02"]


def test_malformed_payloads_are_quarantined_unmodified(
    spark, inputs, warehouse, output
):
    expected_problems = {
        '{"dt": 1}, 0]': "not_json",
        '{"dt": 1, "main": {"temp": NaN}}': "not_json",
        "[" * 5000: "not_json",
        '{"dt": 1e9}': "no_dt",
        '{"dt": 99999999999999999999999}': "no_dt",
        '{"dt": 1, "main": {"humidity": 3000000000}}': "wrong_type",
        '{"dt": 1, "weather": "[]"}': "wrong_type",
    }
    valid_payloads = document(), '{"dt": 9000000000000000000}'
    quality.weather_bad_files(
        spark,
        inputs(files=make_weather_files(*expected_problems, *valid_payloads)),
        output=output,
    )
    quarantine_df = warehouse.read(tables.WEATHER_QUARANTINE)
    assert dict(quarantine_df.select("body", "problem").collect()) == expected_problems


def test_schema_survey_parses_large_payloads_without_truncation(spark, inputs):
    payload = {
        "text": '\\"x' * 100_000,
        "numbers": list(range(50_000)),
        "last": {"deep": [[True]]},
    }
    schema_profile_df = quality.weather_schema_survey(
        spark, inputs(files=make_weather_files(payload))
    )
    assert dict(schema_profile_df.select("field_path", "json_type").collect()) == {
        "text": "string",
        "numbers": "array",
        "numbers[]": "number",
        "last": "object",
        "last.deep": "array",
        "last.deep[]": "array",
        "last.deep[][]": "boolean",
    }
