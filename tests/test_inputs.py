"""Test reading monthly Parquet and JSON files from the landing zone, and session configuration."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fareweather import analytics, plans, quality, session, streaming
from fareweather.errors import EmptyLoadError, MissingConfigError
from fareweather.sources.inputs import MonthlyFiles, read_trips
from fareweather.sources.tables import TRIP_FILE_LEDGER
from tests.builders import REISSUE_SCHEMA, TRIP_SCHEMA, to_datetime, document, trip
from tests.comparing import assert_same_rows, collect_sorted_column


def write_month(data_dir, month, schema, column_renames=None, **overrides):
    table = pa.Table.from_pylist([trip(f"{month}-03", **overrides)], schema)
    (data_dir / "taxi_trips").mkdir(exist_ok=True)
    table = table.drop_columns("source_file").rename_columns(column_renames or {})
    pq.write_table(table, data_dir / "taxi_trips" / f"cabs_{month}.parquet")


@pytest.fixture
def landed(tmp_path):
    write_month(tmp_path, "2022-01", TRIP_SCHEMA, {"pulocationid": "PULocationID"})
    write_month(
        tmp_path, "2022-02", REISSUE_SCHEMA, passenger_count=2.7, payment_type=6
    )
    bodies = {
        "a/one.json": json.dumps(document(temp=1), indent=2),
        "b/one.json": json.dumps(document(temp=2)),
        "b/cut.json": '{"dt": 16',  # intentionally truncated
        "b/notes.txt": "not a weather file",
    }
    for name, body in bodies.items():
        path = tmp_path / "weather_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    return tmp_path


def test_loads_monthly_files_with_schema_drift(spark, landed):
    column_types = dict(zip(TRIP_SCHEMA.names, TRIP_SCHEMA.types, strict=True))
    drifted_schema = pa.schema(
        column_types | {"passenger_count": pa.int64(), "pulocationid": pa.int32()}
    )
    write_month(landed, "2023-01", drifted_schema, passenger_count=3)
    facts = plans.trip_batch_load(spark, str(landed))
    assert collect_sorted_column(facts, "passenger_count") == [1, 2, 3]
    assert collect_sorted_column(facts, "pickup_location_id") == [1, 1, 1]
    assert collect_sorted_column(facts, "pickup_datetime")[0] == to_datetime(
        "2022-01-03"
    )
    assert collect_sorted_column(facts, "payment_type") == [
        "Credit card",
        "Credit card",
        "Voided trip",
    ]


def test_reads_only_selected_months(spark, landed):
    trips = read_trips(spark, str(landed), MonthlyFiles(2022, [2, 3]))
    assert [path.rpartition("/")[2] for path in trips.inputFiles()] == [
        "cabs_2022-02.parquet"
    ]
    assert collect_sorted_column(trips, "source_file") == ["cabs_2022-02.parquet"]
    with pytest.raises(EmptyLoadError):
        plans.trip_batch_load(spark, str(landed), year=2019)


def test_reads_month_stored_as_directory_of_part_files(spark, landed):
    month_dir = landed / "taxi_trips" / "cabs_2022-03.parquet"
    month_dir.mkdir()
    part = pa.Table.from_pylist([trip("2022-03-03")], TRIP_SCHEMA).drop_columns(
        "source_file"
    )
    for name in ("part-0.parquet", "part-1.parquet"):
        pq.write_table(part, month_dir / name)
    audit = quality.trip_file_audit(spark, str(landed))
    assert sorted(audit.select("source_file", "in_month").collect())[1:] == [
        ("cabs_2022-02.parquet", 1),
        ("cabs_2022-03.parquet", 2),
    ]
    assert (
        sum(
            collect_sorted_column(
                streaming.stream_zone_demand(spark, str(landed)), "num_trips"
            )
        )
        == 8
    )


def test_months_are_validated():
    with pytest.raises(ValueError, match="between 1 and 12"):
        MonthlyFiles(2022, [0])


def test_reads_multiline_json_files_from_nested_directories(spark, landed):
    assert collect_sorted_column(
        plans.weather_batch_load(spark, str(landed)), "temperature"
    ) == [2.0]
    assert collect_sorted_column(
        quality.weather_bad_files(spark, str(landed)), "problem"
    ) == ["not_json"]


def test_landed_files_can_be_streamed(spark, landed):
    assert collect_sorted_column(
        streaming.stream_weather_ingest(spark, str(landed)), "temperature"
    ) == [1, 2]
    assert (
        collect_sorted_column(
            streaming.stream_zone_demand(spark, str(landed)), "num_trips"
        )
        == [1] * 4
    )


def test_stream_accepts_mixed_numeric_types_for_passenger_count(spark, landed, output):
    data_dir = str(landed)
    jobs = streaming.stream_trip_load, streaming.stream_customer_segments
    for job in jobs:
        job(spark, data_dir, output=output)
    int64_schema = TRIP_SCHEMA.set(4, pa.field("passenger_count", pa.int64()))
    for month in "2023-01", "2023-02":
        write_month(landed, month, int64_schema, passenger_count=2)
    facts, customers = (job(spark, data_dir, output=output) for job in jobs)
    assert_same_rows(facts.drop("source_file"), plans.trip_batch_load(spark, data_dir))
    assert customers.select("passenger_count", "num_trips").collect() == [(2, 3)]


def test_trip_load_stream_commits_each_micro_batch_separately(
    spark, landed, warehouse, output
):
    streaming.stream_trip_load(spark, str(landed), output=output, files_per_batch=1)
    assert collect_sorted_column(warehouse.read(TRIP_FILE_LEDGER), "load_run") == [1, 2]


def test_loads_table_partitioned_by_source_file_with_special_characters_in_path(
    spark, tmp_path
):
    records = [
        trip(source_file=name) for name in ("é 2022-01.parquet", "a%b 2022-02.parquet")
    ]
    data_dir = tmp_path / "raw files"
    trips = spark.createDataFrame(pa.Table.from_pylist(records, TRIP_SCHEMA))
    trips.write.parquet(str(data_dir / "taxi_trips.parquet"), partitionBy="source_file")
    ledger = plans.trip_incremental_load(spark, str(data_dir))
    assert set(ledger.select("source_file", "rows_loaded").collect()) == {
        (record["source_file"], 1) for record in records
    }


def test_reports_fall_back_to_landed_files_when_archive_is_missing(spark, landed):
    assert collect_sorted_column(
        analytics.weather_profile(spark, str(landed)), "avg_temperature"
    ) == [2]
    assert (
        sum(
            collect_sorted_column(
                analytics.weather_tips(spark, str(landed)), "num_trips"
            )
        )
        == 2
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in session.materialize(spark.range(3), "x").inputFiles()
    )
    assert session.cut_lineage(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_context_manager_cleans_up_only_its_own_intermediate_tables(spark):
    existing_df = session.materialize(spark.range(3), "x")
    with session.passing_tables() as materialize_result:
        temp_df = session.materialize(existing_df, "x")
        result_df = materialize_result(temp_df, "x")
    assert existing_df.count() == result_df.count() == 3
    assert not Path(temp_df.inputFiles()[0].removeprefix("file:")).parent.exists()


def test_cluster_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert session.new_scratch_folder(spark, "x").startswith(
        session.local_temp_folder()
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(MissingConfigError):
        session.new_scratch_folder(spark, "x")


def test_object_store_settings_contain_no_secrets():
    assert session.object_store_settings("https://store.example") == {
        "spark.hadoop.fs.s3a.endpoint": "https://store.example",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
