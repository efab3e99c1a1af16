"""Tests for full, sampled, incremental and reissue trip loads, including failure recovery."""

import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from fareweather import datasets, plans, quality, statements
from fareweather.errors import DataCheckError, EmptyLoadError, MissingConfigError
from fareweather.plans import appending
from fareweather.plans.incremental import update_daily_summary
from fareweather.plans.trip_loads import (
    TripLoadReport,
    load_fact_table,
    load_keyed_fact_table,
)
from fareweather.session import SHARED_FOLDER_SETTING, settings_changed
from fareweather.sources import editions, tables
from fareweather.sources.inputs import (
    TripParts,
    read_payment_types,
    read_reissues,
    read_trips,
)
from fareweather.sources.warehouse import Warehouse
from tests.builders import to_datetime, append_inputs, stopped, trip
from tests.comparing import (
    assert_same_rows,
    collect_sorted_column,
    collect_rows,
    run_sql,
)

STATEMENTS = statements.load_all()
LATER_FILE = "trips_2023-05.parquet"
CARD = {"payment_type_id": 1, "payment_type_desc": "Credit card"}


def test_fact_row_matches_expected_values(spark, inputs):
    data_dir = inputs(
        trips=[trip("2022-01-02 23:59:30.9", minutes=7.5, trip_distance=1.242742)]
    )
    assert_same_rows(
        plans.trip_batch_load(spark, data_dir),
        [
            {
                "pickup_datetime": to_datetime("2022-01-02 23:59:30.9"),
                "dropoff_datetime": to_datetime("2022-01-03 00:07:00.9"),
                "trip_duration_minutes": 7.5,
                "distance_km": 2.0,
                "distance_bucket": "0-2 km",
                "fare_amount": 20.0,
                "tip_amount": 3.0,
                "tip_percentage": 15.0,
                "payment_type": "Credit card",
                "pickup_hour": 23,
                "pickup_day_of_week": 1,
                "passenger_count": 1,
                "pickup_location_id": 1,
                "dropoff_location_id": 2,
            }
        ],
    )


def test_full_load_reports_row_counts_and_overwrites_table(spark, inputs, warehouse):
    data_dir = inputs(trips=[trip(), trip(), trip(km=0)])
    trips_df = read_trips(spark, data_dir)
    payment_types_df = read_payment_types(spark, data_dir)
    for _ in range(2):
        report = load_fact_table(warehouse, trips_df, payment_types_df)
        assert report == TripLoadReport(rows_read=3, rows_sampled=3, rows_written=2)
    assert warehouse.read(tables.FACT_TRIPS).count() == 2


def test_load_without_valid_trips_preserves_existing_table(
    spark, inputs, warehouse, output
):
    plans.trip_batch_load(spark, inputs(trips=[trip()]), output=output)
    with pytest.raises(EmptyLoadError):
        plans.trip_batch_load(spark, inputs(trips=[trip(minutes=0)]), output=output)
    assert warehouse.read(tables.FACT_TRIPS).count() == 1


def test_sampled_load_takes_one_percent_of_rows_from_q1_files(spark, inputs):
    # Duplicates are sampled independently; the April file is excluded regardless of pickup time.
    march_trips = [trip(source_file="trips_2022-03.parquet")] * 20_000
    april_trips = [trip(source_file="trips_2022-04.parquet", fare_amount=9.0)] * 5_000
    sample_df = plans.trip_batch_load_sampled(
        spark, inputs(trips=march_trips + april_trips)
    )
    fares = collect_sorted_column(sample_df, "fare_amount")
    assert set(fares) == {20.0}
    assert abs(len(fares) - 200) <= 4 * math.sqrt(200)


def test_sampled_load_is_independent_of_input_partitioning(spark, city):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    sample_rows = collect_rows(plans.trip_batch_load_sampled(spark, city))
    assert_same_rows(
        plans.trip_batch_load_sampled(small_split_session, city), sample_rows
    )
    all_rows = collect_rows(run_sql(city, STATEMENTS["trip_batch_load"]))
    assert sample_rows and Counter(map(str, sample_rows)) <= Counter(map(str, all_rows))


def test_ids_are_unique_and_stable_across_row_order_and_file_layout(spark, inputs):
    records = [trip(minutes=1 + i % 30, tip_amount=None) for i in range(100)]
    keyed_df = plans.fact_trip_ids(spark, inputs(trips=records))
    reordered_dir = inputs(trips=records[:49:-1])
    append_inputs(
        reordered_dir,
        trips=[record | {"source_file": LATER_FILE} for record in records[:50]],
    )
    assert_same_rows(plans.fact_trip_ids(spark, reordered_dir), keyed_df)
    assert len(set(collect_sorted_column(keyed_df, "id"))) == 100


def test_keyed_table_matches_fact_rows(spark, odd):
    expected_facts = run_sql(odd, STATEMENTS["trip_batch_load"])
    assert_same_rows(plans.fact_trip_ids(spark, odd).drop("id"), expected_facts)


@pytest.mark.parametrize("bad_id", [7, None])
def test_duplicate_or_null_ids_are_not_published(spark, inputs, warehouse, bad_id):
    facts_df = datasets.fact_rows(spark, inputs(trips=[trip(), trip()]))
    with pytest.raises(DataCheckError):
        load_keyed_fact_table(
            warehouse, facts_df.withColumn("id", lit(bad_id).cast("bigint"))
        )
    assert warehouse.is_empty(tables.KEYED_FACT_TRIPS)


def test_incremental_load_processes_only_new_files(spark, inputs, warehouse, output):
    data_dir = inputs(trips=[trip(), trip(km=0)])
    plans.trip_incremental_load(spark, data_dir, output=output)
    initial_files = set(warehouse.read(tables.FACT_TRIPS).inputFiles())
    append_inputs(data_dir, trips=[trip(source_file=LATER_FILE)] * 3)
    ledger_df = plans.trip_incremental_load(spark, data_dir, output=output)
    assert sorted(map(tuple, ledger_df.collect())) == [
        ("trips_2022-01.parquet", 1, 2, 1, 1, 20.0),
        (LATER_FILE, 2, 3, 3, 0, 60.0),
    ]
    assert initial_files < set(warehouse.read(tables.FACT_TRIPS).inputFiles())


def test_empty_historical_load_counts_as_first_run(spark, inputs):
    ledger_df = plans.trip_incremental_load(
        spark, inputs(trips=[trip(source_file=LATER_FILE)])
    )
    assert collect_sorted_column(ledger_df, "load_run") == [2]


def test_retry_after_ledger_write_failure_loads_rows_exactly_once(
    spark, inputs, warehouse, output
):
    data_dir = inputs(trips=[trip(), trip(source_file=LATER_FILE)])
    with stopped(tables.TRIP_FILE_LEDGER):
        plans.trip_incremental_load(spark, data_dir, output=output)
    ledger_df = plans.trip_incremental_load(spark, data_dir, output=output)
    assert_same_rows(ledger_df, run_sql(data_dir, STATEMENTS["trip_incremental_load"]))
    assert warehouse.read(tables.FACT_TRIPS).count() == 2


def test_incremental_load_reloads_files_dropped_by_full_load(
    spark, inputs, warehouse, output
):
    data_dir = inputs(trips=[trip(), trip(source_file=LATER_FILE)])
    plans.trip_incremental_load(spark, data_dir, output=output)
    plans.trip_batch_load(spark, data_dir, output=output, year=2022)
    plans.trip_incremental_load(spark, data_dir, output=output)
    assert warehouse.read(tables.FACT_TRIPS).count() == 2


def test_reissue_load_is_idempotent_and_preserves_other_files(
    spark, odd, warehouse, output
):
    plans.trip_batch_load(spark, odd, output=output)
    unaffected_files = warehouse.read(
        tables.FACT_TRIPS, ["trips_2022-01.parquet"]
    ).inputFiles()
    with stopped(tables.FACT_TRIPS):
        plans.trip_file_replace(spark, odd, output=output)
    for _ in range(2):
        facts_df = plans.trip_file_replace(spark, odd, output=output)
    assert_same_rows(facts_df, run_sql(odd, STATEMENTS["trip_file_replace"]))
    assert set(unaffected_files) <= set(facts_df.inputFiles())


def test_incremental_load_does_not_revert_reissue(spark, inputs, warehouse, output):
    data_dir = inputs(
        trips=[trip(), trip(source_file=LATER_FILE)], reissues=[trip(fare_amount=9.0)]
    )
    plans.trip_batch_load(spark, data_dir, output=output)
    plans.trip_file_replace(spark, data_dir, output=output)
    ledger_df = plans.trip_incremental_load(spark, data_dir, output=output)
    assert collect_sorted_column(warehouse.read(tables.FACT_TRIPS), "fare_amount") == [
        9,
        20,
    ]
    assert collect_sorted_column(ledger_df, "fare_total") == [9, 20]


@pytest.mark.parametrize("stop_at", [tables.DAILY_SUMMARY, tables.DAILY_CONTRIBUTIONS])
def test_retried_or_replayed_summary_update_is_idempotent(
    spark, inputs, warehouse, stop_at
):
    # The reissue lowers one day's maximum fare and removes all trips from another day.
    later_file_kwargs = {"source_file": LATER_FILE}
    data_dir = inputs(
        trips=[
            trip(),
            trip("2021-03-03"),
            trip(fare_amount=90.0, **later_file_kwargs),
            trip("2023-05-05", **later_file_kwargs),
        ],
        reissues=[trip(fare_amount=10.0, **later_file_kwargs)],
    )
    update_daily_summary(warehouse, read_trips(spark, data_dir))
    files_before = set(warehouse.read(tables.DAILY_SUMMARY).inputFiles())
    with stopped(stop_at):
        update_daily_summary(warehouse, read_reissues(spark, data_dir))
    for _ in range(2):
        update_daily_summary(warehouse, read_reissues(spark, data_dir))
    summary_df = warehouse.read(tables.DAILY_SUMMARY)
    assert_same_rows(
        summary_df, run_sql(data_dir, STATEMENTS["daily_summary_incremental"])
    )
    assert len(files_before & set(summary_df.inputFiles())) == 1


def test_summary_update_rewrites_only_affected_month_partitions(
    spark, inputs, warehouse
):
    update_daily_summary(
        warehouse, read_trips(spark, inputs(trips=[trip("2023-04-30")]))
    )
    april_files = warehouse.read(tables.DAILY_SUMMARY).inputFiles()
    may_dir = inputs(trips=[trip("2023-05-01", source_file=LATER_FILE)])
    update_daily_summary(warehouse, read_trips(spark, may_dir))
    assert set(april_files) < set(warehouse.read(tables.DAILY_SUMMARY).inputFiles())


def test_incremental_summary_merges_only_new_files(spark, inputs, output):
    data_dir = inputs(trips=[trip()])
    first_run_df = plans.daily_summary_incremental(spark, data_dir, output=output)
    append_inputs(data_dir, trips=[trip("2023-05-01", source_file=LATER_FILE)])
    second_run_df = plans.daily_summary_incremental(spark, data_dir, output=output)
    assert set(first_run_df.inputFiles()) < set(second_run_df.inputFiles())
    assert_same_rows(
        second_run_df, run_sql(data_dir, STATEMENTS["daily_summary_incremental"])
    )


def test_quarantined_and_valid_records_reconcile_with_input(
    spark, odd, warehouse, output
):
    for _ in range(2):
        quality.trip_quarantine(spark, odd, output=output)
    columns = ["source_file", *tables.TRIP_RECORD.names]
    screened_df = warehouse.read(tables.SCREENED_TRIPS)
    assert_same_rows(
        screened_df.select(columns), read_trips(spark, odd).select(columns)
    )
    valid_df = warehouse.read(tables.SCREENED_TRIPS, ["valid"])
    assert valid_df.count() == datasets.read_valid_trips(spark, odd).count()


def list_stored_files(output):
    return set(Path(output).rglob("*"))


def test_month_split_across_part_files_is_fully_loaded(spark, inputs, output):
    data_dir = inputs()
    for count in 3, 5:
        append_inputs(data_dir, trips=[trip()] * count)
        ledger_df = plans.trip_incremental_load(spark, data_dir, output=output)
        summary_df = plans.daily_summary_incremental(spark, data_dir, output=output)
    assert ledger_df.select("rows_read", "rows_loaded").collect() == [(8, 8)]
    assert collect_sorted_column(summary_df, "num_trips") == [8]


def test_part_file_arriving_during_full_load_is_deferred_to_next_run(
    spark, inputs, output, monkeypatch
):
    data_dir = inputs(trips=[trip()])
    original_listing = TripParts.listing

    def list_then_add_part(*args):
        listed_parts = original_listing(*args)
        append_inputs(data_dir, trips=[trip()] * 2)
        return listed_parts

    with monkeypatch.context() as patch:
        patch.setattr(TripParts, "listing", list_then_add_part)
        assert plans.trip_batch_load(spark, data_dir, output=output).count() == 1
    assert collect_sorted_column(
        plans.trip_incremental_load(spark, data_dir, output=output), "rows_loaded"
    ) == [3]


def test_full_load_failure_at_inventory_write_causes_no_duplicates(
    spark, inputs, warehouse, output
):
    data_dir = inputs(trips=[trip(), trip(source_file=LATER_FILE)])
    with stopped(tables.LANDED_PARTS):
        plans.trip_batch_load(spark, data_dir, output=output)
    ledger_df = plans.trip_incremental_load(spark, data_dir, output=output)
    assert collect_sorted_column(ledger_df, "rows_loaded") == [1, 1]
    assert warehouse.read(tables.FACT_TRIPS).count() == 2


def test_runs_without_new_data_read_no_trip_files_and_write_nothing(
    spark, odd, output, monkeypatch
):
    plans.trip_batch_load(spark, odd, output=output)
    files_after_full_load = list_stored_files(output)
    plans.trip_incremental_load(spark, odd, output=output)
    assert list_stored_files(output) == files_after_full_load

    jobs = (
        plans.trip_file_replace,
        plans.daily_summary_incremental,
        plans.trip_incremental_load,
    )
    for job in jobs:
        job(spark, odd, output=output)
    files_before_rerun = list_stored_files(output)
    monkeypatch.delattr(TripParts, "read")
    for job in jobs:
        job(spark, odd, output=output)
    assert list_stored_files(output) == files_before_rerun


def test_rewritten_months_are_reloaded_only_if_records_changed(spark, inputs, output):
    plans.trip_incremental_load(
        spark, inputs(trips=[trip(), trip(source_file=LATER_FILE)]), output=output
    )
    rewritten_dir = inputs(
        trips=[trip(source_file=LATER_FILE, fare_amount=9.0), trip()]
    )
    ledger_df = plans.trip_incremental_load(spark, rewritten_dir, output=output)
    assert sorted(ledger_df.select("load_run", "fare_total").collect()) == [
        (1, 20),
        (3, 9),
    ]


@pytest.mark.parametrize("job", [plans.trip_batch_load, plans.trip_file_replace])
@pytest.mark.parametrize("matches", [1, 2])
def test_ledger_rereads_facts_only_if_payment_type_join_fans_out(
    spark, inputs, warehouse, output, collected_files, job, matches
):
    data_dir = inputs(
        trips=[
            trip(),
            trip(fare_amount=None),
            trip(source_file=LATER_FILE, fare_amount=math.nan),
        ],
        payments=[CARD] * matches,
    )
    append_inputs(
        data_dir,
        trips=[trip(), trip(source_file="", payment_type=None, fare_amount=0.0)],
    )
    job(spark, data_dir, output=output)
    assert any(tables.FACT_TRIPS.name in path for path in collected_files) == (
        matches > 1
    )
    ledger_df = warehouse.read(tables.TRIP_FILE_LEDGER).drop("load_run", "edition")
    assert sorted(ledger_df.collect()) == [
        ("", 1, 1, 0, 0.0),
        ("trips_2022-01.parquet", 3, 2 * matches, 3 - 2 * matches, 40.0 * matches),
        (LATER_FILE, 1, 0, 1, 0.0),
    ]


def test_serial_table_matches_fact_rows_and_has_unique_ids(spark, odd):
    facts_df = plans.fact_table_append(spark, odd)
    assert_same_rows(facts_df.drop("id"), run_sql(odd, STATEMENTS["trip_batch_load"]))
    ids = collect_sorted_column(facts_df, "id")
    assert ids[0] > 0 and len(set(ids)) == len(ids)


@pytest.mark.parametrize("published", [False, True])
def test_append_to_external_jobs_table_recovers_from_failure(
    spark, inputs, warehouse, output, published
):
    data_dir = inputs(trips=[trip(fare_amount=1.0)])
    other_job_df = datasets.fact_rows(spark, data_dir).withColumn("id", lit(70))
    warehouse.replace(tables.SERIAL_FACT_TRIPS, other_job_df)
    new_trips = [
        trip(source_file=f"trips_2023-0{n}.parquet", fare_amount=float(n))
        for n in (3, 2, 3, 2)
    ]
    append_inputs(data_dir, trips=new_trips)
    with stopped(tables.SERIAL_FACT_TRIPS, published):
        plans.fact_table_append(spark, data_dir, output=output)
    warehouse.compact(tables.SERIAL_FACT_TRIPS)
    for _ in range(2):
        rows = (
            plans.fact_table_append(spark, data_dir, output=output)
            .orderBy("id")
            .collect()
        )
    assert rows[0].id == 70
    assert [row.fare_amount for row in rows] == [1, 2, 2, 3, 3]
    assert collect_sorted_column(
        warehouse.read(tables.APPENDED_FILES), "rows_appended"
    ) == [2, 2]


def test_append_leaves_no_scratch_copy_of_trips(spark, inputs, output):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    files_before = set(shared_dir.rglob("*.parquet"))
    facts_df = plans.fact_table_append(
        spark, inputs(trips=[trip()] * 50), output=output
    )
    assert collect_sorted_column(facts_df, "id") == list(range(1, 51))
    scratch_files = set(shared_dir.rglob("*.parquet")) - files_before
    assert sum(pq.read_metadata(path).num_rows for path in scratch_files) == 1


@pytest.mark.parametrize("small_lookup", [True, False])
def test_append_ids_and_counts_with_interleaved_duplicate_and_invalid_records(
    spark, inputs, warehouse, monkeypatch, small_lookup
):
    monkeypatch.setattr(appending, "fits_broadcast", lambda _: small_lookup)
    data_dir = inputs(
        trips=[
            trip(source_file="b", fare_amount=1.0, payment_type=None),
            trip(source_file="c", fare_amount=None),
            trip(source_file="", fare_amount=2.0),
            trip(source_file="b", fare_amount=1.0, payment_type=None),
        ],
        payments=[CARD, CARD],
    )
    delivery = editions.discover_delivery(warehouse, data_dir)
    appended_counts = appending.append_files(
        warehouse, delivery, read_payment_types(spark, data_dir)
    )
    assert appended_counts == {"": 2, "b": 2, "c": 0}
    facts_df = warehouse.read(tables.SERIAL_FACT_TRIPS).select("id", "fare_amount")
    assert sorted(facts_df.collect()) == [(1, 2), (2, 2), (3, 1), (6, 1)]


def test_ids_follow_source_file_order_across_tasks(spark, inputs):
    data_dir = inputs()
    unsorted_trips = [
        trip(source_file=f"trips_2023-0{n}.parquet", fare_amount=float(n))
        for n in (3, 1, 2)
    ]
    for copies in range(1, 7):
        append_inputs(data_dir, trips=[*unsorted_trips, trip(km=0)] * copies)
    rows = plans.fact_table_append(spark, data_dir).orderBy("id").collect()
    assert [row.fare_amount for row in rows] == [1] * 21 + [2] * 21 + [3] * 21
    assert len({row.id for row in rows}) == len(rows)


def test_trips_outside_their_id_range_are_not_published(
    spark, inputs, warehouse, output, monkeypatch
):
    original_id_ranges = appending._id_ranges
    monkeypatch.setattr(
        appending,
        "_id_ranges",
        lambda df, last_id: original_id_ranges(df.filter("place > 0"), last_id),
    )
    with pytest.raises(Exception, match="changed places"):
        plans.fact_table_append(spark, inputs(trips=[trip()] * 3), output=output)
    assert not warehouse.exists(tables.SERIAL_FACT_TRIPS)


@pytest.mark.parametrize(
    ("their_id", "next_id"), [(70, 71), (2, 3), (-5, 1), (None, 1)]
)
def test_ids_continue_from_max_id_written_by_another_job(
    spark, inputs, warehouse, output, their_id, next_id
):
    data_dir = inputs(trips=[trip()] * 5)
    other_job_df = plans.fact_table_append(spark, data_dir, output=output).limit(1)
    warehouse.replace(tables.SERIAL_FACT_TRIPS, other_job_df.replace(1, their_id, "id"))
    append_inputs(data_dir, trips=[trip(source_file=LATER_FILE, fare_amount=9.0)])
    facts_df = plans.fact_table_append(spark, data_dir, output=output)
    assert collect_sorted_column(facts_df.filter("fare_amount = 9"), "id") == [next_id]


def test_control_table_is_cached_until_another_job_writes_it(
    spark, warehouse, output, collected_files
):
    table = tables.LANDED_PARTS
    other_warehouse = Warehouse(spark, output)
    warehouse.replace_entries(table, [{"part": "", "rows": None, "undeclared": 1}] * 2)
    cached_entries = warehouse.entries(table)
    assert not collected_files
    assert [row.asDict() for row in cached_entries] == [
        row.asDict() for row in other_warehouse.entries(table)
    ]
    other_warehouse.replace_entries(table, [{"part": "theirs"}])
    assert [row.part for row in warehouse.entries(table)] == ["theirs"]
    warehouse.clear(table)
    assert warehouse.entries(table) == []


def test_merge_requires_consistent_partition_days_config(
    spark, inputs, warehouse, output
):
    data_dir = inputs(trips=[trip("2015-01-05"), trip("2016-01-05")])
    with settings_changed(
        spark, {tables.PARTITION_DAYS_SETTING: "2009-01-01..2030-01-01"}
    ):
        plans.daily_summary_incremental(spark, data_dir, output=output)
    assert warehouse.partitions(tables.DAILY_SUMMARY) == {"2015-01", "2016-01"}
    append_inputs(data_dir, trips=[trip("2015-01-05", source_file=LATER_FILE)])
    with pytest.raises(MissingConfigError):
        plans.daily_summary_incremental(spark, data_dir, output=output)
