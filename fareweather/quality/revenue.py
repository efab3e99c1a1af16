"""Reports on revenue overstated in the fact table by refunded rides and duplicate records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, when

from fareweather.functions import clock
from fareweather.functions.numbers import total
from fareweather.functions.trips import is_refund, is_valid
from fareweather.operators.joins import prefilter_by_keys
from fareweather.sources import inputs

# Records of the same ride match on these columns and on the absolute fare.
_RIDE_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
)


def trip_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to loaded trips and report the overstated revenue per month.

    Validation drops a refund's negative fare but keeps the charge. Matches are computed from the
    two group counts rather than by joining pairs, so duplicate records cause no row explosion.
    """
    records = inputs.read_trips(spark, data_dir)
    rides = _aggregate_rides(
        prefilter_by_keys(records, records.filter(is_refund()), _RIDE_KEY)
    )
    num_matched = least("refunds", "charges")
    return (
        rides.filter("refunds > 0")
        .groupBy(_pickup_month())
        .agg(
            F.sum("refunds").alias("refunds"),
            F.sum(num_matched).alias("matched_refunds"),
            (F.sum("refunds") - F.sum(num_matched)).alias("unmatched_refunds"),
            total(when(num_matched > 0, num_matched * col("fare"))).alias(
                "overstated_fare"
            ),
        )
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table's trips and fares to net trips and fares per month.

    A resent ride, whether identical or with a different tip, counts once. A refunded ride is
    excluded. So net = loaded - resent - refunded.
    """
    charges = col("charges")
    refunded = (col("refunds") > 0).cast("int")
    line_items = {
        "loaded": charges,
        "resent": charges - 1,
        "refunded": refunded,
        "net": 1 - refunded,
    }
    agg_exprs = []
    for line_item, trip_count in line_items.items():
        agg_exprs.append(F.sum(trip_count).alias(f"{line_item}_trips"))
        agg_exprs.append(F.sum(trip_count * col("fare")).alias(f"{line_item}_fare"))
    rides = _aggregate_rides(inputs.read_trips(spark, data_dir))
    return rides.filter(charges > 0).groupBy(_pickup_month()).agg(*agg_exprs)


def _aggregate_rides(records: DataFrame) -> DataFrame:
    """Return each ride's ``fare`` and its counts of valid ``charges`` and of ``refunds``."""
    return (
        records.filter(is_refund() | is_valid())
        .groupBy(*_RIDE_KEY, F.abs("fare_amount").alias("fare"))
        .agg(
            count_if(is_refund()).alias("refunds"),
            count_if(~is_refund()).alias("charges"),
        )
    )


def _pickup_month() -> Column:
    return clock.format_month(clock.utc_date("pickup_datetime")).alias("pickup_month")
