"""Parse raw weather files into typed documents and flattened observations.

A *document* is a file whose body is a single JSON object with an integer ``dt``; for duplicate
keys, the last value is used. A flattened document has the :data:`FLAT_COLUMNS`. A ``dt`` outside the
timestamp range, such as one in microseconds, is stored in ``stray_dt`` with a null ``timestamp``.
All other flattened documents are *observations*, which are the input to time-based jobs.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    timestamp_seconds,
    try_variant_get,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from fareweather.functions import clock
from fareweather.functions.json_values import (
    allow_duplicate_keys,
    parse_object,
    parse_variant,
)
from fareweather.functions.weather import UNKNOWN
from fareweather.sources.schemas import (
    FLAT_WEATHER_FIELDS,
    WEATHER_DOCUMENT,
    WEATHER_ESSENTIALS,
)

MEASUREMENT_COLUMNS = (
    "temperature",
    "humidity",
    "wind_speed",
    "weather_condition",
    "weather_description",
)
TIME_COLUMNS = ("timestamp", "stray_dt")
FLAT_COLUMNS = ("file_path", *TIME_COLUMNS, *MEASUREMENT_COLUMNS)

# Default timestamp used by the lenient (rescue) load for files that have none.
FALLBACK_TIME = "2023-01-01 00:00:00"

# A type mismatch in any of these fields quarantines the document.
_TYPE_CHECKED_FIELDS = ("main.temp", "main.humidity", "wind.speed", "weather")


def parse_flat_documents(files: DataFrame) -> DataFrame:
    """Parse files into one flattened row per document, dropping files that are not documents."""
    return flatten_documents(_with_parsed_fields(files, WEATHER_ESSENTIALS))


def flatten_documents(parsed_df: DataFrame) -> DataFrame:
    """Flatten already parsed documents, dropping rows without a ``dt``."""
    return (
        parsed_df.filter(isnotnull("dt"))
        .withColumns(_nested_field_columns())
        .select(*FLAT_COLUMNS)
    )


def extract_file_observations(files: DataFrame) -> DataFrame:
    return parse_flat_documents(files).filter(
        clock.is_in_safe_timestamp_range("timestamp")
    )


def extract_archive_observations(archive: DataFrame) -> DataFrame:
    return flatten_documents(archive).filter(
        clock.is_in_safe_timestamp_range("timestamp")
    )


def raw_dt() -> Column:
    """Return the original ``dt`` of a flattened row; null if and only if the file is not a document."""
    return coalesce(unix_seconds("timestamp"), "stray_dt")


def parse_bodies(files: DataFrame) -> DataFrame:
    """Add the flattened columns to every file, with its first validation error, if any, in ``problem``.

    Columns that the caller does not select are pruned and never computed.
    """
    new_columns = {**_nested_field_columns(), "problem": _validation_error()}
    return (
        _with_parsed_fields(files, WEATHER_ESSENTIALS)
        .withColumns(new_columns)
        .select(*files.columns, *new_columns)
    )


def parse_bodies_lenient(files: DataFrame) -> DataFrame:
    """Like :func:`parse_bodies`, but accept mixed schemas and fill missing values with defaults.

    For each file, a column takes the first candidate field that is present and correctly typed.
    :func:`raw_dt` is null if and only if the file is not a JSON object.
    """
    fallback_timestamp = coalesce(
        _parse_utc_timestamp(col("timestamp")), _parse_utc_timestamp(lit(FALLBACK_TIME))
    )
    fallbacks = {
        "timestamp": [when(isnull("dt"), fallback_timestamp)],
        "stray_dt": [],
        "temperature": ["temp", "temperature", lit(0.0)],
        "humidity": ["humidity", lit(0)],
        "wind_speed": ["wind_speed", lit(0.0)],
        "weather_condition": ["weather_main", "weather_condition", lit(UNKNOWN)],
        "weather_description": ["weather_description", lit(UNKNOWN)],
    }
    flat_columns = [
        when(col("is_object"), coalesce(nested_column, *fallbacks[name])).alias(name)
        for name, nested_column in _nested_field_columns().items()
    ]
    parsed_df = _with_parsed_fields(
        files, StructType([*WEATHER_ESSENTIALS, *FLAT_WEATHER_FIELDS])
    )
    return parsed_df.select(
        *files.columns, *flat_columns, _validation_error().alias("problem")
    )


def parse_typed_bodies(files: DataFrame) -> DataFrame:
    """Add all schema fields, ``timestamp`` and ``problem`` to every file; only documents have a ``dt``."""
    new_columns = {
        "timestamp": _nested_field_columns()["timestamp"],
        "problem": _validation_error(),
    }
    return (
        _with_parsed_fields(files, WEATHER_DOCUMENT)
        .withColumns(new_columns)
        .drop("is_object")
    )


def _with_parsed_fields(files: DataFrame, layout: StructType) -> DataFrame:
    """Parse the body with schema ``layout``, adding its top-level fields and an ``is_object`` flag."""
    allow_duplicate_keys(files.sparkSession)
    parsed_df = files.select("*", _parse_body(layout).alias("json"))
    return parsed_df.selectExpr(
        *files.columns, "json.*", "json IS NOT NULL AS is_object"
    )


@cache
def _parse_body(layout: StructType) -> Column:
    return parse_object("body", layout)


def _nested_field_columns() -> dict[str, Column]:
    dt_in_range = col("dt").between(-clock.MAX_EPOCH_SECONDS, clock.MAX_EPOCH_SECONDS)
    return {
        "timestamp": when(dt_in_range, timestamp_seconds("dt")),
        "stray_dt": when(~dt_in_range, col("dt")),
        "temperature": col("main.temp"),
        "humidity": col("main.humidity"),
        "wind_speed": col("wind.speed"),
        "weather_condition": get("weather.main", 0),
        "weather_description": get("weather.description", 0),
    }


@cache
def _validation_error() -> Column:
    """Return the first validation error, re-parsing the body only to diagnose null results."""
    body = col("body")
    parse_error = (
        when(body.isNull() | ~body.rlike(r"[^ \t\r\n]"), "empty")
        .when(parse_variant(body).isNull(), "not_json")
        .otherwise("not_object")
    )
    error = when(~col("is_object"), parse_error).when(isnull("dt"), "no_dt")
    for path in _TYPE_CHECKED_FIELDS:
        is_present = try_variant_get(
            parse_variant(body), f"$.{path}", "string"
        ).isNotNull()
        error = error.when(isnull(path) & is_present, "wrong_type")
    return error


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, returning null for any other format."""
    is_well_formed = text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))
