"""Route reports: origin-destination flows, route counts and zone graph metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    max_by,
    when,
    xxhash64,
)

from fareweather import datasets
from fareweather.functions import clock
from fareweather.operators import graph
from fareweather.operators.quantiles import duration_histogram, duration_quantile
from fareweather.operators.trips import ROUTE_KEY, filter_trips_with_route
from fareweather.sources.tables import DAILY_ROUTE_SKETCHES
from fareweather.sources.warehouse import Warehouse

# 2 ** 14 registers give the HyperLogLog (HLL) route sketch a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix with volume, averages, busiest hour and return trips."""
    avg_columns = {
        "avg_trip_duration": "trip_duration_minutes",
        "avg_distance": "distance_km",
        "avg_fare_amount": "fare_amount",
    }
    route_hours = (
        filter_trips_with_route(datasets.read_valid_trips(spark, data_dir))
        .groupBy(*ROUTE_KEY, "pickup_hour")
        .agg(
            count("*").alias("trips"),
            *(F.sum(name).alias(name) for name in avg_columns.values()),
        )
    )
    busiest_then_earliest = col("trips") * 24 - col("pickup_hour")
    routes = route_hours.groupBy(*ROUTE_KEY).agg(
        F.sum("trips").alias("num_trips"),
        *(
            (F.sum(name) / F.sum("trips")).alias(avg_name)
            for avg_name, name in avg_columns.items()
        ),
        max_by("pickup_hour", busiest_then_earliest).alias("busiest_hour"),
    )
    origin, destination = map(col, ROUTE_KEY)
    num_trips = col("num_trips")
    bidirectional_trips = F.sum(num_trips).over(
        Window.partitionBy(least(*ROUTE_KEY), greatest(*ROUTE_KEY))
    )
    return routes.select(
        *ROUTE_KEY,
        num_trips,
        (num_trips / F.sum(num_trips).over(Window.partitionBy(origin))).alias(
            "origin_share"
        ),
        when(origin == destination, num_trips)
        .otherwise(bidirectional_trips - num_trips)
        .alias("return_trips"),
        *avg_columns,
        "busiest_hour",
    )


def approx_busiest_routes(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0015
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips with a route.

    Callers should treat the counts as estimates. They are currently exact: route cardinality is so
    low that per-route counts are as small as a heavy-hitter sketch and also merge in parallel.
    """
    routes = (
        filter_trips_with_route(datasets.read_valid_trips(spark, data_dir))
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("estimated_trips"))
    )
    total_trips = routes.select(F.sum("estimated_trips")).scalar()
    return routes.filter(col("estimated_trips") >= min_share * total_trips)


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write daily HLL sketches and estimate distinct routes per day, per month and overall."""
    daily_sketches = (
        filter_trips_with_route(datasets.read_valid_trips(spark, data_dir))
        .groupBy(clock.utc_date("pickup_datetime").alias("pickup_date"))
        .agg(
            count("*").alias("num_trips"),
            hll_sketch_agg(xxhash64(*ROUTE_KEY), _HLL_LG_CONFIG_K).alias("routes"),
        )
    )
    return distinct_routes_by_period(
        Warehouse(spark, output).replace(DAILY_ROUTE_SKETCHES, daily_sketches)
    )


def distinct_routes_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up stored daily sketches by day, month and 'all', without rescanning trips."""
    day = col("pickup_date")
    periods = array(date_format(day, "yyyy-MM-dd"), clock.format_month(day), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("num_trips").alias("num_trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
        )
    )


def zone_flow_rank(
    spark: SparkSession, data_dir: str, *, damping_factor: float = 0.85
) -> DataFrame:
    """Score zones by PageRank on the route graph, with edges weighted by trip count."""
    flows = (
        filter_trips_with_route(datasets.read_valid_trips(spark, data_dir))
        .groupBy(*ROUTE_KEY)
        .count()
    )
    scores = graph.compute_pagerank(
        flows.toDF("source", "target", "weight"), damping_factor
    )
    return scores.selectExpr(
        "node AS location_id",
        "outflow AS pickups",
        "inflow AS dropoffs",
        "share AS score",
    )


def zone_travel_times(
    spark: SparkSession, data_dir: str, *, min_trips: int = 3
) -> DataFrame:
    """Compute shortest-path times from median durations of routes with ``min_trips`` or more."""
    # Medians of whole seconds are multiples of 0.5 s. Integer weights make equal paths tie exactly.
    ticks_per_minute = 2 * clock.SECONDS_PER_MINUTE
    median_ticks = F.round(duration_quantile(0.5) * ticks_per_minute).cast("bigint")
    edges = (
        duration_histogram(
            filter_trips_with_route(datasets.read_valid_trips(spark, data_dir)),
            ROUTE_KEY,
        )
        .groupBy(*ROUTE_KEY)
        .agg(median_ticks.alias("ticks"), F.sum("trips").alias("trips"))
        .filter(col("trips") >= min_trips)
        .drop("trips")
    )
    return graph.shortest_paths(edges.toDF("source", "target", "weight")).select(
        col("source").alias("pickup_location_id"),
        col("target").alias("dropoff_location_id"),
        (col("best") / ticks_per_minute).alias("best_minutes"),
        (col("direct") / ticks_per_minute).alias("direct_minutes"),
    )
