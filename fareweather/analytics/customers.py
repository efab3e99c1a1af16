"""Customer reports: top spenders, hourly activity and segment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    isnotnull,
    row_number,
    try_divide,
    when,
)

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.numbers import total
from fareweather.functions.trips import amount_spent
from fareweather.operators import marts
from fareweather.operators.marts import CUSTOMER_KEY
from fareweather.operators.trips import with_pickup_zone
from fareweather.sources import inputs


def top_customers(spark: SparkSession, data_dir: str, *, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by total spend, with their pickup zone name."""
    customers = marts.build_customer_mart(datasets.read_valid_trips(spark, data_dir))
    order = marts.spending_order()
    top_spenders = customers.orderBy(order).limit(top_n)
    top_spenders = top_spenders.withColumn(
        "spend_rank", row_number().over(Window.orderBy(order))
    )
    return with_pickup_zone(top_spenders, inputs.read_zones(spark, data_dir)).select(
        "spend_rank",
        *CUSTOMER_KEY,
        "num_trips",
        "total_spent",
        "avg_tip_percentage",
        "zone_name",
    )


def premium_customer_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trips and spend of high-value customers by hour of day.

    Trips are scanned once: each customer's totals are summed from at most 24 hourly rows.
    """
    has_tip_amount = isnotnull("tip_amount")
    customer_hours = (
        datasets.read_valid_trips(spark, data_dir)
        .groupBy(*CUSTOMER_KEY, "pickup_hour")
        .agg(
            count("*").alias("trips"),
            F.sum(amount_spent()).alias("spent"),
            count_if(has_tip_amount).alias("rated_trips"),
            F.sum(when(has_tip_amount, amount_spent())).alias("rated_spent"),
            F.sum(when(has_tip_amount, col("tip_percentage"))).alias(
                "rated_percentages"
            ),
        )
    )
    customer_window = Window.partitionBy(*CUSTOMER_KEY)
    trip_count, total_spent, tip_percentage_sum = (
        F.sum(name).over(customer_window)
        for name in ("rated_trips", "rated_spent", "rated_percentages")
    )
    is_high_value = marts.HIGH_VALUE.admits(
        trip_count, total_spent, try_divide(tip_percentage_sum, trip_count)
    )
    premium_trips = total(when(col("premium"), col("trips")))
    return (
        customer_hours.withColumn(
            "premium", (col("passenger_count") > 0) & is_high_value
        )
        .groupBy("pickup_hour")
        .agg(
            F.sum("trips").alias("num_trips"),
            premium_trips.alias("premium_trips"),
            (premium_trips / F.sum("trips")).alias("premium_share"),
            count_if("premium").alias("premium_customers"),
            total(when(col("premium"), col("spent"))).alias("premium_spent"),
        )
    )


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and run of consecutive months in the same segment."""
    month = clock.month_start("pickup_datetime").alias("month")
    monthly = marts.build_customer_mart(
        datasets.read_valid_trips(spark, data_dir), [*CUSTOMER_KEY, month]
    )
    row_num = row_number().over(
        Window.partitionBy(*CUSTOMER_KEY, "customer_category").orderBy("month")
    )
    return (
        # Gaps and islands: month minus row number is constant within a run of consecutive months.
        monthly.withColumn("stretch", add_months("month", -row_num))
        .groupBy(*CUSTOMER_KEY, "customer_category", "stretch")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.sum("num_trips").alias("num_trips"),
        )
        .select(
            *CUSTOMER_KEY, "first_month", "last_month", "customer_category", "num_trips"
        )
    )
