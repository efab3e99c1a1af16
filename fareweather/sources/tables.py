"""Warehouse table definitions, with a description of every column."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import greatest, least, lit, year
from pyspark.sql.types import BinaryType, DataType, DecimalType, StructField, StructType

from fareweather.functions import clock
from fareweather.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    WEATHER_DOCUMENT,
)
from fareweather.sources.warehouse import Table

_DECIMAL_10_2 = DecimalType(10, 2)

# Outlier dates are clamped to this range when partitioning, to avoid many small files. The range
# is part of the stored partition layout: after a change, a table rejects merges until rebuilt.
PARTITION_DAYS_SETTING = "spark.fareweather.partitionDays"
_DEFAULT_PARTITION_DAYS = "2021-12-31..2100-01-01"


def _build_schema(
    *base_fields: StructField, **column_specs: tuple[DataType, str]
) -> StructType:
    new_fields = [
        StructField(name, dtype, metadata={"comment": comment})
        for name, (dtype, comment) in column_specs.items()
    ]
    return StructType([*base_fields, *new_fields])


def _select_fields(schema: StructType, *names: str) -> list[StructField]:
    return [schema[name] for name in names]


def _get_partition_day_range() -> str:
    return SparkSession.active().conf.get(
        PARTITION_DAYS_SETTING, _DEFAULT_PARTITION_DAYS
    )


def _clamp_partition_day(date_col: Column | str) -> Column:
    day_range = clock.Period.parse(_get_partition_day_range())
    return least(greatest(date_col, lit(day_range.start)), lit(day_range.end))


def _year_partition(timestamp_col: str) -> Column:
    return year(_clamp_partition_day(clock.utc_date(timestamp_col))).cast("string")


def _month_partition(date_col: Column | str) -> Column:
    return clock.format_month(_clamp_partition_day(date_col))


_SOURCE_FILE = _build_schema(
    source_file=(STRING, "Monthly file that the record came in")
)
_FILE_VERSION = (STRING, "Feed, size and checksum of the edition that was read")
_FILE_PATH = _build_schema(file_path=(STRING, "Weather file that the row came from"))

FACT_COLUMNS = _build_schema(
    pickup_datetime=(TIMESTAMP, "Meter on"),
    dropoff_datetime=(TIMESTAMP, "Meter off"),
    trip_duration_minutes=(DOUBLE, "Dropoff minus pickup, both cut to seconds"),
    distance_km=(DOUBLE, "Metered distance, converted from miles"),
    distance_bucket=(STRING, "'0-2 km', '2-5 km' or '>5 km'"),
    fare_amount=(DOUBLE, "Metered fare in dollars"),
    tip_amount=(DOUBLE, "Tip in dollars; cash tips go unrecorded"),
    tip_percentage=(DOUBLE, "Tip per 100 dollars of fare; 0 for a zero fare"),
    payment_type=(STRING, "Name of the payment code; null if the code is not listed"),
    pickup_hour=(INT, "UTC hour of the pickup, 0 to 23"),
    pickup_day_of_week=(INT, "UTC weekday of the pickup, 1 for Sunday"),
    passenger_count=(INT, "Party size as entered in the cab"),
    pickup_location_id=(BIGINT, "Zone where the trip began"),
    dropoff_location_id=(BIGINT, "Zone where the trip ended"),
)

# The columns that identify a trip to consumers: timestamps, zones and amounts.
TRIP_BASE_COLUMNS = _build_schema(
    *_select_fields(FACT_COLUMNS, "pickup_datetime", "dropoff_datetime"),
    *_select_fields(
        FACT_COLUMNS,
        "pickup_location_id",
        "dropoff_location_id",
        "fare_amount",
        "tip_amount",
    ),
)

# The raw columns read by the trip load. Rows that match on all of them are duplicates.
TRIP_RECORD = _build_schema(
    *TRIP_BASE_COLUMNS,
    FACT_COLUMNS["passenger_count"],
    trip_distance=(DOUBLE, "Metered distance in miles"),
    payment_type=(BIGINT, "Payment code"),
)

WEATHER_COLUMNS = _build_schema(
    timestamp=(TIMESTAMP, "When the weather was observed"),
    temperature=(DOUBLE, "Degrees Celsius, as reported"),
    humidity=(INT, "Relative humidity in percent"),
    wind_speed=(DOUBLE, "Metres per second"),
    weather_condition=(STRING, "Leading condition, as reported"),
    weather_description=(STRING, "The feed's wording of the leading condition"),
    weather_category=(STRING, "Broad class of the condition"),
    hour_of_day=(INT, "UTC hour of the observation, 0 to 23"),
    day_of_week=(INT, "UTC weekday of the observation, 1 for Sunday"),
)

TYPICAL_WEATHER = _build_schema(
    temperature=(DOUBLE, "Mean temperature at the pickup's hour and weekday"),
    humidity=(DOUBLE, "Mean humidity at the pickup's hour and weekday"),
    wind_speed=(DOUBLE, "Mean wind speed at the pickup's hour and weekday"),
    weather_condition=(
        STRING,
        "Alphabetically first condition seen at that hour and weekday",
    ),
    weather_category=(
        STRING,
        "Alphabetically first category seen at that hour and weekday",
    ),
)

FACT_TRIPS = Table(
    "fact_taxi_trips",
    "One row per valid trip",
    _build_schema(*_SOURCE_FILE, *FACT_COLUMNS),
    partition_by="source_file",
)

KEYED_FACT_TRIPS = Table(
    "fact_taxi_trips_keyed",
    "One row per valid trip, under a primary key that survives reloads",
    _build_schema(
        *_build_schema(id=(BIGINT, "Primary key, derived from the trip's values")),
        *FACT_COLUMNS,
    ),
    key=("id",),
)

TRIP_FILE_LEDGER = Table(
    "trip_file_ledger",
    "What each monthly file, in its latest loaded edition, contributes to fact_taxi_trips",
    _build_schema(
        *_SOURCE_FILE,
        load_run=(INT, "Number of the run that loaded the file"),
        rows_read=(BIGINT, "Raw records in the file"),
        rows_loaded=(BIGINT, "Its valid trips, as stored"),
        rows_rejected=(BIGINT, "Its other records"),
        fare_total=(DOUBLE, "Sum of the stored fares"),
        edition=_FILE_VERSION,
    ),
    key=("source_file",),
)

LANDED_PARTS = Table(
    "landed_trip_parts",
    "What each Parquet part of the trip feeds holds of each monthly file",
    _build_schema(
        *_SOURCE_FILE,
        part=(STRING, "URI of the part"),
        stamp=(STRING, "Its size and time of change when it was read"),
        rows=(
            BIGINT,
            "Its records of the monthly file; null for a part without records",
        ),
        checksum=(BIGINT, "Sum of those records' hashes"),
    ),
    key=("part", "source_file"),
)

SERIAL_FACT_TRIPS = Table(
    "fact_taxi_trips_serial",
    "One row per valid trip, numbered in the order in which files were appended",
    _build_schema(
        *_build_schema(id=(BIGINT, "Primary key; later files have greater ones")),
        *FACT_COLUMNS,
    ),
    key=("id",),
)

APPENDED_FILES = Table(
    "appended_trip_files",
    "The monthly files appended to fact_taxi_trips_serial",
    _build_schema(
        *_SOURCE_FILE,
        edition=_FILE_VERSION,
        rows_appended=(BIGINT, "The file's valid trips"),
        table_version=(BIGINT, "Version of the fact table that is to bring the rows"),
        folder=(STRING, "Their folder; the entry counts only if that version lists it"),
    ),
    key=("source_file",),
)

SCREENED_TRIPS = Table(
    "screened_trips",
    "Raw trip records, in a 'valid' and a 'quarantine' folder",
    _build_schema(
        *_SOURCE_FILE,
        *TRIP_RECORD,
        reasons=(STRING, "The broken rules, joined by commas"),
        verdict=(STRING, "'valid' or 'quarantine'"),
    ),
    partition_by="verdict",
)

DIM_WEATHER = Table(
    "dim_weather",
    "Weather observations",
    _build_schema(
        *_FILE_PATH,
        *WEATHER_COLUMNS,
        num_fetches=(BIGINT, "Documents the row stands for"),
        stray_dt=(BIGINT, "The document's dt if no timestamp holds it, else null"),
    ),
    key=("timestamp", "stray_dt"),
    partition_by="observed_year",
    partition_value=lambda: _year_partition("timestamp"),
    layout=_get_partition_day_range,
)

WEATHER_MERGE_LOG = Table(
    "dim_weather_last_merge",
    "The incoming rows of the latest merge into dim_weather",
    _build_schema(
        *DIM_WEATHER.schema, action=(STRING, "'inserted', 'updated' or 'unchanged'")
    ),
    key=("timestamp", "stray_dt"),
)

WEATHER_QUARANTINE = Table(
    "weather_quarantine",
    "Weather files with any problem, bodies untouched",
    _build_schema(
        *_FILE_PATH,
        landed_at=(TIMESTAMP, "When the file was stored"),
        problem=(STRING, "'empty', 'not_json', 'not_object', 'no_dt' or 'wrong_type'"),
        body=(STRING, "The file's whole text"),
    ),
    key=("file_path",),
)

WEATHER_SKIPPED_FILES = replace(
    WEATHER_QUARANTINE,
    name="weather_skipped_files",
    description="Weather files that gave no row of dim_weather",
)

WEATHER_ARCHIVE = Table(
    "weather_archive",
    "Every weather document, typed with the feed's full nested schema",
    _build_schema(
        *_build_schema(
            *_FILE_PATH, observed_month=(STRING, "UTC month of dt as yyyy-MM, or blank")
        ),
        *WEATHER_DOCUMENT,
    ),
    key=("file_path",),
    partition_by="observed_month",
)

WEATHER_ARCHIVE_REJECTS = replace(
    WEATHER_QUARANTINE,
    name="weather_archive_rejects",
    description="Weather files that are not in the archive",
)

TRIP_ENRICHED = Table(
    "trip_enriched",
    "Trips with the typical weather of their hour and weekday",
    _build_schema(*FACT_COLUMNS, *TYPICAL_WEATHER),
)

HOURLY_SUMMARY = Table(
    "trip_summary_per_hour",
    "Trip statistics per hour of the day and typical weather",
    _build_schema(
        FACT_COLUMNS["pickup_hour"],
        weather_category=(STRING, "Typical category, 'Unknown' without any"),
        num_trips=(BIGINT, "Trips"),
        avg_trip_duration=(_DECIMAL_10_2, "Mean minutes"),
        avg_tip_percentage=(_DECIMAL_10_2, "Mean tip percentage, unknown tips as 0"),
        avg_fare_amount=(_DECIMAL_10_2, "Mean fare"),
        avg_distance=(_DECIMAL_10_2, "Mean kilometres"),
        min_fare=(DOUBLE, "Lowest fare"),
        max_fare=(DOUBLE, "Highest fare"),
        stddev_fare=(_DECIMAL_10_2, "Sample standard deviation of the fare"),
    ),
    key=("pickup_hour", "weather_category"),
)

HIGH_VALUE_CUSTOMERS = Table(
    "high_value_customers",
    "Spending per party size and pickup zone, which together stand in for a customer",
    _build_schema(
        *_select_fields(FACT_COLUMNS, "passenger_count", "pickup_location_id"),
        num_trips=(BIGINT, "Trips with a known tip"),
        total_spent=(DecimalType(18, 2), "Their fares and tips"),
        avg_tip_percentage=(_DECIMAL_10_2, "Their mean tip percentage"),
        customer_category=(STRING, "'High Value Customer' or 'Regular Customer'"),
    ),
    key=("passenger_count", "pickup_location_id"),
)

_DAY_AND_ZONE_TOTALS = _build_schema(
    *_build_schema(pickup_date=(DATE, "UTC date of the pickup")),
    FACT_COLUMNS["pickup_location_id"],
    num_trips=(BIGINT, "Trips"),
    fare_total=(DOUBLE, "Sum of fares"),
    tip_total=(DOUBLE, "Sum of known tips"),
)

DAILY_SUMMARY = Table(
    "daily_zone_summary",
    "Trips and takings per day and pickup zone",
    _build_schema(
        *_DAY_AND_ZONE_TOTALS,
        avg_trip_duration=(DOUBLE, "Mean minutes"),
        max_fare=(DOUBLE, "Highest fare"),
    ),
    key=("pickup_date", "pickup_location_id"),
    partition_by="month",
    partition_value=lambda: _month_partition("pickup_date"),
    layout=_get_partition_day_range,
)

DAILY_CONTRIBUTIONS = Table(
    "daily_zone_contributions",
    "What each monthly file adds to daily_zone_summary; its rejected records have no date",
    _build_schema(
        *_SOURCE_FILE,
        *_DAY_AND_ZONE_TOTALS,
        minutes_total=(DOUBLE, "Sum of minutes"),
        max_fare=(DOUBLE, "Highest fare"),
        edition=_FILE_VERSION,
    ),
    key=("source_file", "pickup_date", "pickup_location_id"),
    partition_by="source_file",
)

DAILY_ROUTE_SKETCHES = Table(
    "daily_route_sketches",
    "A mergeable summary of the routes driven on each day",
    _build_schema(
        *_select_fields(_DAY_AND_ZONE_TOTALS, "pickup_date", "num_trips"),
        routes=(BinaryType(), "HyperLogLog sketch of the day's routes"),
    ),
    key=("pickup_date",),
)

HOURLY_WEATHER = Table(
    "hourly_weather",
    "Averages of all documents observed in each clock hour",
    _build_schema(
        hour_start=(TIMESTAMP, "Start of the hour, included"),
        hour_end=(TIMESTAMP, "End of the hour, excluded"),
        num_documents=(BIGINT, "Documents, repeated fetches included"),
        avg_temperature=(DOUBLE, "Mean temperature"),
        avg_humidity=(DOUBLE, "Mean humidity"),
        avg_wind_speed=(DOUBLE, "Mean wind speed"),
        weather_category=(STRING, "Alphabetically first category of the hour"),
    ),
    key=("hour_start",),
    partition_by="year",
    partition_value=lambda: _year_partition("hour_start"),
    layout=_get_partition_day_range,
)

LIVE_DEMAND = Table(
    "live_hourly_demand",
    "Pickups of each clock hour beside its latest weather",
    _build_schema(
        HOURLY_WEATHER.schema["hour_start"],
        num_trips=(BIGINT, "Pickups"),
        avg_trip_duration=(DOUBLE, "Their mean minutes"),
        temperature=(DOUBLE, "Temperature in the hour's latest fetch"),
        wind_speed=(DOUBLE, "Wind speed in that fetch"),
        weather_category=(STRING, "Its category, 'Unknown' until one arrives"),
    ),
    key=("hour_start",),
    partition_by="year",
    partition_value=lambda: _year_partition("hour_start"),
    layout=_get_partition_day_range,
)

ZONE_DEMAND = Table(
    "zone_demand_windows",
    "Pickups and fares per zone in one-hour windows that start every half hour",
    _build_schema(
        window_start=(TIMESTAMP, "Start of the window, included"),
        window_end=(TIMESTAMP, "End of the window, excluded"),
        pickup_location_id=(BIGINT, "Pickup zone"),
        num_trips=(BIGINT, "Pickups"),
        fare_total=(DOUBLE, "Sum of their fares"),
    ),
    key=("window_start", "pickup_location_id"),
    partition_by="month",
    partition_value=lambda: _month_partition(clock.utc_date("window_start")),
    layout=_get_partition_day_range,
)

RAIN_SPELLS = Table(
    "rain_spells",
    "Unbroken stretches of rain",
    _build_schema(
        first_seen=(TIMESTAMP, "First wet observation"),
        last_seen=(TIMESTAMP, "Last wet observation"),
        num_observations=(BIGINT, "Distinct observation times"),
        max_wind_speed=(DOUBLE, "Highest wind speed"),
        has_thunder=(BOOLEAN, "Whether any observation was a thunderstorm"),
    ),
    key=("first_seen",),
)
