"""Transformations from raw trip records to valid trips and fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from fareweather.functions import trips as trip
from fareweather.functions.weather import fill_unknown
from fareweather.operators.joins import join_lookup
from fareweather.sources.inputs import CARD
from fareweather.sources.tables import FACT_TRIPS

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")


def filter_valid_trips(records: DataFrame) -> DataFrame:
    """Return the records that pass every validation rule, with derived measures added."""
    return records.filter(trip.is_valid()).select("*", *trip.measures())


def build_fact_rows(records: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Return the valid trips, projected to the fact table's columns."""
    return with_payment_name(filter_valid_trips(records), payment_types).select(
        FACT_TRIPS.schema.names
    )


def with_payment_name(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Replace the ``payment_type`` code with its name, or null if the lookup has no match.

    The original code is kept in ``payment_code``.
    """
    name_lookup = payment_types.selectExpr(
        "payment_type_id AS payment_code", "payment_type_desc AS payment_type"
    )
    renamed = trips.withColumnRenamed("payment_type", "payment_code")
    return join_lookup(renamed, name_lookup, "payment_code")


def with_payment_code(facts: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Map the name in ``payment_type`` back to its code."""
    code_lookup = payment_types.groupBy(
        col("payment_type_desc").alias("payment_name")
    ).agg(F.min("payment_type_id").alias("payment_type"))
    renamed = facts.withColumnRenamed("payment_type", "payment_name")
    return join_lookup(renamed, code_lookup, "payment_name").drop("payment_name")


def with_pickup_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_name``, ``district`` and ``is_airport``, which are null for unmatched zones."""
    zone_lookup = zones.withColumnRenamed("location_id", "pickup_location_id")
    return join_lookup(df, zone_lookup, "pickup_location_id")


def with_district(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup zone's ``district``, defaulting to 'Unknown'."""
    districts = zones.select("location_id", "district")
    return with_pickup_zone(df, districts).withColumn(
        "district", fill_unknown("district")
    )


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return the trips that have both a pickup and a dropoff zone."""
    return trips.filter(
        isnotnull("pickup_location_id") & isnotnull("dropoff_location_id")
    )


def filter_card_trips_with_tip(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Return trips with a meaningful tip percentage: paid by card, positive fare, non-null tip."""
    with_fare_and_tip = trips.filter((col("fare_amount") > 0) & isnotnull("tip_amount"))
    return with_payment_name(with_fare_and_tip, payment_types).filter(
        col("payment_type") == CARD
    )
