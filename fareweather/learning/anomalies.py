"""Anomaly scores for trips that pass validation but deviate strongly from similar trips."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    inline,
    lit,
    log,
    log1p,
    percentile,
    struct,
    when,
    year,
    zeroifnull,
)

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.numbers import row_hash
from fareweather.learning.linear import precipitation
from fareweather.operators.joins import join_lookup
from fareweather.operators.trips import ROUTE_KEY
from fareweather.session import materialize
from fareweather.sources.tables import TRIP_BASE_COLUMNS

# Log values are binned in steps of 1%, so the histogram stays small for a peer group of any size.
_BINS_PER_UNIT = 100

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class _AnomalyMetric:
    """A trip metric to check for anomalies.

    ``log(measured / unit)`` is compared with the first of ``peer_groups`` that has enough trips.
    ``least_spread`` is a lower bound on the spread, so that a low-variance group does not flag
    small deviations.
    """

    name: str
    measured: Column
    unit: Column
    peer_groups: list[list[str]]
    least_spread: float
    too_low: str
    too_high: str

    @property
    def logarithm(self) -> str:
        return f"{self.name}_logarithm"

    @property
    def group_columns(self) -> list[str]:
        return [f"{self.name}_group_{level}" for level in range(len(self.peer_groups))]


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, *, min_peers: int = 20, threshold: float = 5.0
) -> DataFrame:
    """Score every valid trip for meter faults and overcharging.

    Distance is compared with trips on the same route, duration with trips of similar length in the
    same time slot and weather, and fare with trips of similar length and duration in the same
    tariff year. Each score is a robust z-score relative to the peer median, or null if there are
    too few peers. ``anomaly_score`` is the largest absolute score, and ``finding`` is set when it
    is at least ``threshold``.
    """
    metrics = _build_anomaly_metrics()
    trips = _with_peer_groups(
        datasets.read_trips_with_weather(spark, data_dir), metrics
    )
    baselines = materialize(
        _compute_peer_baselines(trips, metrics, min_peers), "trip-norms"
    )
    output_columns = [*TRIP_BASE_COLUMNS.names, "distance_km", "trip_duration_minutes"]
    scored_findings = []
    for metric in metrics:
        trips = _with_score(trips, metric, baselines)
        output_columns += [f"expected_{metric.name}", f"{metric.name}_score"]
        score = col(f"{metric.name}_score")
        finding = (
            when(score > 0, metric.too_high).otherwise(metric.too_low).alias("finding")
        )
        scored_findings.append(struct(zeroifnull(F.abs(score)).alias("size"), finding))
    top_finding = greatest(*scored_findings)
    return trips.select(
        *output_columns,
        top_finding.size.alias("anomaly_score"),
        when(top_finding.size >= threshold, top_finding.finding).alias("finding"),
    )


def _build_anomaly_metrics() -> list[_AnomalyMetric]:
    km = col("distance_km")
    minutes = col("trip_duration_minutes")
    one = lit(1.0)
    return [
        _AnomalyMetric(
            "km",
            measured=km,
            unit=one,
            peer_groups=[list(ROUTE_KEY), ["pickup_location_id"]],
            least_spread=0.15,
            too_low="distance_too_short",
            too_high="detour",
        ),
        _AnomalyMetric(
            "minutes",
            measured=minutes,
            unit=1 + km,
            peer_groups=[
                ["rough_length", "time_slot", "precipitation"],
                ["rough_length"],
            ],
            least_spread=0.15,
            too_low="too_fast",
            too_high="meter_left_on",
        ),
        _AnomalyMetric(
            "fare",
            measured=col("fare_amount"),
            unit=one,
            peer_groups=[["tariff_year", "length", "duration"], ["length"]],
            least_spread=0.05,
            too_low="undercharge",
            too_high="overcharge",
        ),
    ]


def _with_peer_groups(trips: DataFrame, metrics: list[_AnomalyMetric]) -> DataFrame:
    """Add each metric's log value and a hashed join key for each of its peer groups."""
    grouping_columns = {
        "rough_length": floor(3 * log1p("distance_km")),
        "length": floor(10 * log1p("distance_km")),
        "duration": floor(5 * log1p("trip_duration_minutes")),
        "time_slot": clock.time_slot("pickup_datetime"),
        "precipitation": precipitation(),
        "tariff_year": year(clock.utc_date("pickup_datetime")),
    }
    metric_columns = {}
    for metric in metrics:
        metric_columns[metric.logarithm] = log(
            greatest(metric.measured, lit(0.01)) / metric.unit
        )
        for name, keys in zip(metric.group_columns, metric.peer_groups, strict=True):
            metric_columns[name] = row_hash([lit(name), *keys])
    return trips.withColumns(grouping_columns).withColumns(metric_columns)


def _with_score(
    trips: DataFrame, metric: _AnomalyMetric, baselines: DataFrame
) -> DataFrame:
    """Add the expected value and the score, using the first peer group that has a baseline."""
    for name in metric.group_columns:
        trips = join_lookup(trips, baselines.toDF(name, f"{name}_norm"), name)
    baseline = coalesce(*(f"{name}_norm" for name in metric.group_columns))
    spread = greatest(baseline.spread, lit(metric.least_spread))
    return trips.withColumns(
        {
            f"expected_{metric.name}": exp(baseline.median) * metric.unit,
            f"{metric.name}_score": (col(metric.logarithm) - baseline.median) / spread,
        }
    )


def _compute_peer_baselines(
    trips: DataFrame, metrics: list[_AnomalyMetric], min_peers: int
) -> DataFrame:
    """Compute each peer group's median and spread in one pass. Both are robust to outliers."""
    histogram_entries = [
        struct(
            col(name).alias("peer_group"),
            floor(col(metric.logarithm) * _BINS_PER_UNIT + 0.5).alias("bin"),
        )
        for metric in metrics
        for name in metric.group_columns
    ]
    quartiles = percentile(col("bin") / _BINS_PER_UNIT, [0.25, 0.5, 0.75], col("count"))
    spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
    return (
        trips.select(inline(array(*histogram_entries)))
        .groupBy("peer_group", "bin")
        .count()
        .groupBy("peer_group")
        .agg(
            struct(quartiles[1].alias("median"), spread.alias("spread")).alias("norm"),
            F.sum("count").alias("peers"),
        )
        .filter(col("peers") >= min_peers)
        .drop("peers")
    )
