"""Test route graph algorithms and approximate sketches against exact results."""

from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from fareweather import analytics, datasets
from fareweather.analytics.routes import distinct_routes_by_period
from fareweather.sources.tables import DAILY_ROUTE_SKETCHES
from tests.builders import trip
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def awkward_network(inputs):
    """Build a graph with a long path to a sink, a slow shortcut, a cycle and an isolated zone."""
    edges = [(zone, zone + 1, 2.5) for zone in range(20)]
    edges += [
        (0, 2, 60),
        (50, 51, 1),
        (51, 50, 3),
        (49, 50, 1),
        (70, 70, 5),
        (None, 3, 1),
    ]
    trips = [
        trip(
            minutes=minutes + extra_seconds / 60,
            pulocationid=origin,
            dolocationid=destination,
        )
        for origin, destination, minutes in edges
        for extra_seconds in (0, 1, 2, 600)
    ]
    return inputs(
        trips=[*trips, *[trip(minutes=1, pulocationid=0, dolocationid=20)] * 2]
    )


def collect_routed_trips(spark, data_dir):
    trips = datasets.read_valid_trips(spark, data_dir).select(
        "pickup_location_id",
        "dropoff_location_id",
        "trip_duration_minutes",
        "pickup_datetime",
    )
    return [tuple(row.values()) for row in collect_rows(trips.dropna())]


@pytest.mark.parametrize("data", ["city", "awkward_network"])
def test_flow_rank_matches_exact_pagerank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips = collect_routed_trips(spark, data_dir)
    zones = sorted({zone for row in trips for zone in row[:2]})
    flows = np.zeros((len(zones), len(zones)))
    for origin, destination, *_ in trips:
        flows[zones.index(origin), zones.index(destination)] += 1
    outflow = flows.sum(axis=1, keepdims=True)
    transitions = np.where(
        outflow > 0, 0.85 * flows / np.maximum(outflow, 1), 0.85 / len(zones)
    )
    exact_scores = np.linalg.solve(
        np.eye(len(zones)) - transitions.T, np.full(len(zones), 0.15 / len(zones))
    )

    ranked = sorted(analytics.zone_flow_rank(spark, data_dir).collect())
    assert [row[:3] for row in ranked] == list(
        zip(zones, flows.sum(1), flows.sum(0), strict=True)
    )
    assert np.abs([row.score for row in ranked] - exact_scores).sum() < 1e-9


@pytest.mark.parametrize("data", ["city", "awkward_network"])
def test_travel_times_match_floyd_warshall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    durations = defaultdict(list)
    for origin, destination, minutes, _ in collect_routed_trips(spark, data_dir):
        durations[origin, destination].append(minutes)
    edges = {
        route: median(minutes)
        for route, minutes in durations.items()
        if len(minutes) >= 3
    }
    zones = sorted({zone for route in edges for zone in route})
    shortest = np.array(
        [[edges.get((src, dst), np.inf) for dst in zones] for src in zones]
    )
    for via in range(len(zones)):
        shortest = np.minimum(shortest, shortest[:, [via]] + shortest[[via], :])
    expected = [
        {
            "pickup_location_id": zones[src],
            "dropoff_location_id": zones[dst],
            "best_minutes": float(shortest[src, dst]),
            "direct_minutes": edges.get((zones[src], zones[dst])),
        }
        for src, dst in np.argwhere(np.isfinite(shortest))
        if src != dst
    ]
    assert_same_rows(analytics.zone_travel_times(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["city", "odd"])
def test_busiest_routes_match_exact_heavy_hitters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = Counter(row[:2] for row in collect_routed_trips(spark, data_dir))
    busiest = [
        (*route, n) for route, n in counts.items() if n >= 0.0015 * counts.total()
    ]
    assert sorted(analytics.approx_busiest_routes(spark, data_dir).collect()) == sorted(
        busiest
    )


@pytest.mark.parametrize("data", ["city", "odd"])
def test_distinct_route_estimates_are_within_tolerance_and_use_stored_sketches(
    spark, request, warehouse, output, data
):
    data_dir = request.getfixturevalue(data)
    routes = defaultdict(list)
    for origin, destination, _, pickup in collect_routed_trips(spark, data_dir):
        for period in (f"{pickup:%Y-%m-%d}", f"{pickup:%Y-%m}", "all"):
            routes[period].append((origin, destination))
    estimates = analytics.approx_distinct_routes(spark, data_dir, output=output)
    assert {row.period: row.num_trips for row in estimates.collect()} == {
        period: len(period_routes) for period, period_routes in routes.items()
    }
    for period, _, estimate in estimates.collect():
        assert estimate == pytest.approx(len(set(routes[period])), rel=0.03, abs=1)
    assert_same_rows(
        distinct_routes_by_period(warehouse.read(DAILY_ROUTE_SKETCHES)), estimates
    )
    assert all(DAILY_ROUTE_SKETCHES.name in path for path in estimates.inputFiles())


@pytest.mark.parametrize("data", ["city", "odd"])
def test_duration_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    durations = defaultdict(list)
    for row in collect_rows(datasets.read_valid_trips(spark, data_dir)):
        durations[row["pickup_location_id"]].append(row["trip_duration_minutes"])
    estimates = analytics.approx_duration_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(durations)
    for zone, count, *quantiles in estimates:
        minutes = np.array(durations[zone])
        assert count == len(minutes)
        for fraction, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (minutes < estimate).sum() <= (fraction + 0.002) * count + 1
            assert (minutes <= estimate).sum() >= (fraction - 0.002) * count - 1
