"""Test the command-line interface."""

import re

import pytest

from fareweather import catalog, cli, plans
from fareweather.functions.clock import Period
from fareweather.jobs import JOBS
from fareweather.sources.tables import FACT_TRIPS
from tests.builders import append_inputs, document, make_weather_files, trip
from tests.comparing import collect_sorted_column


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_load_applies_options_and_prints_preview(inputs, warehouse, output, capsys):
    data_dir = inputs(trips=[trip(), trip(source_file="trips_2022-05.parquet")])
    options = [
        "--output",
        output,
        "--year",
        "2022",
        "--months",
        "4",
        "5",
        "--fraction",
        "1",
    ]
    assert cli.main(["trip_batch_load", data_dir, *options]) == 0
    assert warehouse.read(FACT_TRIPS).count() == 1
    assert "Credit card" in capsys.readouterr().out


def test_failed_job_exits_with_an_error(empty, caplog):
    assert cli.main(["weather_batch_load", empty]) == 1
    assert "no usable row" in caplog.text


def test_exit_code_depends_only_on_must_pass_data_tests(inputs, caplog):
    data_dir = inputs(trips=[trip(tip_amount=-1.0)])
    assert cli.main(["warehouse_tests", data_dir, "--must-pass", "payment_listed"]) == 0
    assert (
        cli.main(["warehouse_tests", data_dir, "--must-pass", "tip_not_negative"]) == 1
    )
    assert "tip_not_negative" in caplog.text


def test_report_can_be_saved(spark, odd, tmp_path):
    report_path = str(tmp_path / "report")
    cli.main(
        [
            "duration_distribution",
            odd,
            "--bin-minutes",
            "30",
            "--save-result",
            report_path,
        ]
    )
    assert spark.read.parquet(report_path).count() == 10


def test_stored_tables_can_be_queried_and_described_in_a_new_session(
    spark, inputs, output
):
    plans.trip_batch_load(spark, inputs(trips=[trip(), trip()]), output=output)
    new_session = spark.newSession()
    table_names = collect_sorted_column(catalog.sql(new_session, output), "tableName")
    assert table_names == ["fact_taxi_trips", "landed_trip_parts", "trip_file_ledger"]
    fares = catalog.sql(
        new_session, output, statement="SELECT sum(fare_amount) FROM fact_taxi_trips"
    )
    assert fares.collect() == [(40,)]
    metadata_rows = catalog.describe(new_session, output).collect()
    columns = [
        row.column_name for row in metadata_rows if row.table_name == FACT_TRIPS.name
    ]
    assert columns == [None, *FACT_TRIPS.schema.names]
    assert all(row.description for row in metadata_rows)


def test_compaction_lists_superseded_directories(spark, inputs, output, capsys):
    assert catalog.compact(spark, output).isEmpty()
    data_dir = inputs(trips=[trip()])
    plans.trip_batch_load(spark, data_dir, output=output)
    for file_index in range(2):
        append_inputs(data_dir, files=make_weather_files(document(), first=file_index))
        appended = plans.weather_tolerant_load(spark, data_dir, output=output)
    assert cli.main(["compact", output]) == 0
    stdout = capsys.readouterr().out
    write_dirs = {re.search(r"write=\w+", path)[0] for path in appended.inputFiles()}
    assert len(write_dirs) == 2 and all(write_dir in stdout for write_dir in write_dirs)
    assert FACT_TRIPS.name not in stdout


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())
