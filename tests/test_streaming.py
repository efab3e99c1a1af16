"""Test that streams match batch results regardless of arrival order, batch size and restarts."""

import random

import pytest

from fareweather import plans, statements, streaming
from fareweather.errors import TableInUseError
from fareweather.sources import tables
from tests.builders import (
    to_datetime,
    append_inputs,
    document,
    make_weather_files,
    stopped,
    trip,
)
from tests.comparing import collect_sorted_column, collect_rows
from tests.odd_rows import EDGE_CASE_INPUTS

STATEMENTS = statements.load_all()

TABLE_BY_STREAM = {
    "stream_weather_ingest": tables.DIM_WEATHER,
    "stream_weather_upsert": tables.DIM_WEATHER,
    "stream_hourly_weather": tables.HOURLY_WEATHER,
    "stream_rain_spells": tables.RAIN_SPELLS,
    "stream_trip_enrich": tables.TRIP_ENRICHED,
    "stream_zone_demand": tables.ZONE_DEMAND,
    "stream_customer_segments": tables.HIGH_VALUE_CUSTOMERS,
    "stream_trip_weather_join": tables.LIVE_DEMAND,
}


def get_shuffled_input_split(split_index: int) -> dict[str, list[dict]]:
    return {
        kind: random.Random(4).sample(
            EDGE_CASE_INPUTS[kind], len(EDGE_CASE_INPUTS[kind])
        )[split_index::3]
        for kind in ("trips", "files")
    }


def run_with_two_failures(spark, job, table, data_dir, output):
    """Fail the first batch before its table commit and the second after it, forcing a replay."""
    append_inputs(data_dir, **get_shuffled_input_split(0))
    with stopped(table):
        job(spark, data_dir, output=output)
    job(spark, data_dir, output=output)
    append_inputs(data_dir, **get_shuffled_input_split(1))
    with stopped(table, published=True):
        job(spark, data_dir, output=output)
    append_inputs(data_dir, **get_shuffled_input_split(2))
    return job(spark, data_dir, output=output, files_per_batch=1)


def test_dedupe_preserves_written_rows_and_accepts_late_data(spark, inputs, output):
    data_dir = inputs(
        files=make_weather_files(document("2023-12-01", "Drizzle"), first=5)
    )
    streaming.stream_weather_dedupe(spark, data_dir, output=output)
    append_inputs(
        data_dir,
        files=make_weather_files(
            document("2023-12-01", "Clear"), document("2022-01-01", "Snow")
        ),
    )
    stored = streaming.stream_weather_dedupe(spark, data_dir, output=output)
    assert collect_sorted_column(stored, "weather_category") == ["Rainy", "Snowy"]


def test_ingest_quarantines_invalid_files_and_reads_each_file_once(
    spark, inputs, warehouse, output
):
    data_dir = inputs(
        files=make_weather_files(document(), "{", {"cod": 429})
    )  # Two synthetic invalid responses
    first_run = streaming.stream_weather_ingest(spark, data_dir, output=output)
    second_run = streaming.stream_weather_ingest(spark, data_dir, output=output)
    assert second_run.inputFiles() == first_run.inputFiles()
    skipped = warehouse.read(tables.WEATHER_SKIPPED_FILES)
    assert collect_sorted_column(skipped, "problem") == ["no_dt", "not_json"]


@pytest.mark.parametrize(
    ("load", "stream"),
    [
        (plans.weather_hourly_load, streaming.stream_weather_ingest),
        (plans.trip_enriched, streaming.stream_trip_enrich),
    ],
)
def test_new_stream_rejects_batch_loaded_table(spark, inputs, output, load, stream):
    data_dir = inputs(trips=[trip()], files=make_weather_files(document()))
    load(spark, data_dir, output=output)
    with pytest.raises(TableInUseError):
        stream(spark, data_dir, output=output)


def test_upsert_after_backfill_does_not_double_count(spark, inputs, output):
    data_dir = inputs(files=make_weather_files(document(), document()))
    plans.weather_batch_load(spark, data_dir, output=output)
    append_inputs(data_dir, files=make_weather_files(document(temp=9), first=2))
    for _ in range(2):
        stored = streaming.stream_weather_upsert(spark, data_dir, output=output)
    assert stored.select("temperature", "num_fetches").collect() == [(9, 3)]


def test_late_observation_merges_two_rain_spells(spark, inputs, output):
    data_dir = inputs(
        files=make_weather_files(
            *(document(f"2022-03-01 {hour}", "Rain") for hour in (10, 14))
        )
    )
    assert streaming.stream_rain_spells(spark, data_dir, output=output).count() == 2
    append_inputs(
        data_dir,
        files=make_weather_files(
            document("2022-03-01 12", "Thunderstorm", wind=9), first=2
        ),
    )
    (spell,) = collect_rows(
        streaming.stream_rain_spells(spark, data_dir, output=output)
    )
    assert list(spell.values()) == [
        to_datetime("2022-03-01 10"),
        to_datetime("2022-03-01 14"),
        3,
        9.0,
        True,
    ]


def test_customer_segments_are_inserted_updated_and_deleted(spark, inputs, output):
    data_dir, categories = inputs(), []
    for new_trips in ([trip()] * 3, [trip()] * 2, [trip(tip_amount=0.0)] * 5):
        append_inputs(data_dir, trips=new_trips)
        mart = streaming.stream_customer_segments(spark, data_dir, output=output)
        categories.append(collect_sorted_column(mart, "customer_category"))
    assert categories == [["Regular Customer"], ["High Value Customer"], []]


def test_late_weather_updates_previously_written_hours(spark, inputs, output):
    data_dir, categories = inputs(trips=[trip()]), []
    fetches = [(5, "Rain"), (9, "Snow"), (1, "Clear")]
    for files in [
        [],
        *(
            make_weather_files(document(condition=condition), first=file_index)
            for file_index, condition in fetches
        ),
    ]:
        append_inputs(data_dir, files=files)
        hourly_df = streaming.stream_trip_weather_join(spark, data_dir, output=output)
        categories += collect_sorted_column(hourly_df, "weather_category")
    assert categories == ["Unknown", "Rainy", "Snowy", "Snowy"]


def test_watermark_drops_late_data_when_max_lateness_is_set(spark, inputs, output):
    data_dir = inputs(
        files=make_weather_files(document("2022-01-01"), document("2022-06-01"))
    )
    streaming.stream_hourly_weather(
        spark, data_dir, output=output, max_lateness="2 days"
    )
    append_inputs(
        data_dir,
        files=make_weather_files(
            document("2022-01-01"), document("2022-06-01"), first=2
        ),
    )
    hourly_df = streaming.stream_hourly_weather(
        spark, data_dir, output=output, max_lateness="2 days"
    )
    assert [row.num_documents for row in hourly_df.orderBy("hour_start").collect()] == [
        1,
        2,
    ]


def test_upsert_counts_each_fetch_once_across_a_full_refresh(spark, inputs, output):
    data_dir = inputs(trips=[trip()], files=make_weather_files(document()))
    streaming.stream_weather_upsert(spark, data_dir, output=output)
    append_inputs(data_dir, files=make_weather_files(document(temp=9), first=1))
    plans.warehouse_full_refresh(spark, data_dir, output=output)
    stored = streaming.stream_weather_upsert(spark, data_dir, output=output)
    assert stored.select("temperature", "num_fetches").collect() == [(9, 2)]
