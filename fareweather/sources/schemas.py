"""Explicit schemas for the raw inputs. Jobs never infer a schema from the data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


# Covers every trip file schema version. The Parquet reader matches columns by name, ignores extra
# ones and widens 32-bit numbers, so each column is declared with the widest type it is published
# in. The source timestamps have no time zone; declaring them as TimestampType reads them as UTC.
TRIP_FILE = struct(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
)
TRIP_TABLE = StructType([StructField("source_file", STRING), *TRIP_FILE])

WEATHER_FILES = struct(file_path=STRING, landed_at=TIMESTAMP, body=STRING)

# A single weather API response.
WEATHER_DOCUMENT = struct(
    dt=BIGINT,
    coord=struct(lon=DOUBLE, lat=DOUBLE),
    weather=ArrayType(struct(id=INT, main=STRING, description=STRING, icon=STRING)),
    base=STRING,
    main=struct(
        temp=DOUBLE,
        feels_like=DOUBLE,
        temp_min=DOUBLE,
        temp_max=DOUBLE,
        pressure=INT,
        humidity=INT,
    ),
    visibility=INT,
    wind=struct(speed=DOUBLE, deg=INT, gust=DOUBLE),
    clouds=struct(all=INT),
    sys=struct(type=INT, id=INT, country=STRING, sunrise=BIGINT, sunset=BIGINT),
    timezone=INT,
    id=BIGINT,
    name=STRING,
    cod=INT,
)
WEATHER_ARCHIVE = StructType(
    [*struct(file_path=STRING, landed_at=TIMESTAMP), *WEATHER_DOCUMENT]
)

# The response fields needed to build the weather dimension. The parser skips all other fields.
WEATHER_ESSENTIALS = struct(
    dt=BIGINT,
    weather=ArrayType(struct(main=STRING, description=STRING)),
    main=struct(temp=DOUBLE, humidity=INT),
    wind=struct(speed=DOUBLE),
)

# The equivalent fields in the feed's two flat schema variants.
FLAT_WEATHER_FIELDS = struct(
    timestamp=STRING,
    temp=DOUBLE,
    temperature=DOUBLE,
    humidity=INT,
    wind_speed=DOUBLE,
    weather_main=STRING,
    weather_condition=STRING,
    weather_description=STRING,
)

ZONES = struct(
    location_id=BIGINT, zone_name=STRING, district=STRING, is_airport=BOOLEAN
)
PAYMENT_TYPES = struct(payment_type_id=BIGINT, payment_type_desc=STRING)
