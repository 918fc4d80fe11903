"""Compare the rebalancing planners with brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docklens.operators.flows import min_cost_flows
from docklens.operators.transport import solve_min_cost_transport
from docklens.plans.models import build_station_dimension
from docklens.rebalancing import queries
from docklens.rebalancing.routes import plan_truck_routes
from docklens.rebalancing.transfers import pair_stations, build_transfer_plan
from docklens.rebalancing.visits import detect_truck_visits
from docklens.statements import load_statement
from tests.builders import (
    at,
    make_df,
    make_info_df,
    listing,
    make_poll,
    make_station_report,
    status_rows,
    values,
)
from tests.compare import run_sql


def make_critical_report(stations, get_region=lambda name: "r"):
    return make_station_report(
        [
            listing(name, 2 * abs(surplus), *coords, region_id=get_region(name))
            for name, (coords, surplus) in stations.items()
        ],
        [
            make_poll(at("08:00"), docks=max(-2 * surplus, 0), station=name)
            for name, (_, surplus) in stations.items()
        ],
    )


def sequential_matching(candidates):
    matched_ids, matches = set(), []
    for distance, full_id, empty_id in sorted(
        (math.floor(d + 0.5), *pair) for pair, d in candidates.items()
    ):
        if not matched_ids & {full_id, empty_id}:
            matched_ids |= {full_id, empty_id}
            matches.append((full_id, empty_id, distance))
    return sorted(matches)


@pytest.fixture(scope="module")
def network(data_dir):
    """Return the distances between nearby stations and the critical station-hours in the test data."""
    distances = defaultdict(dict)
    for row in run_sql(load_statement("station_distances"), data_dir).to_pylist():
        distances[row["station_id"]][row["other_id"]] = row["distance_m"]
    rated_sql = load_statement("rated_hours")
    critical_sql = f"SELECT hour_ts, station_id, station_status FROM ({rated_sql}) WHERE station_status <> 'Normal'"
    return distances, [
        tuple(row.values()) for row in run_sql(critical_sql, data_dir).to_pylist()
    ]


def test_hourly_pairs_equal_sequential_greedy_matching(spark, data_dir, network):
    distances, critical_hours = network
    statuses = {row[:2]: row[2] for row in critical_hours}
    candidates = defaultdict(dict)
    for hour, full_id, status in critical_hours:
        for empty_id, distance in distances[full_id].items():
            if (status, statuses.get((hour, empty_id))) == (
                "Critical Full",
                "Critical Empty",
            ):
                candidates[hour][full_id, empty_id] = distance
    expected = [
        (hour, *pair)
        for hour in sorted(candidates)
        for pair in sequential_matching(candidates[hour])
    ]
    assert values(queries.rebalancing_pair_matching(spark, data_dir)) == expected


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 2), st.integers(3, 5)), st.integers(0, 9), max_size=6
    ),
    st.lists(st.integers(0, 2), min_size=6, max_size=6),
)
def test_min_cost_flows_match_exhaustive_search_on_small_graphs(costs, amounts):
    arcs = [(*endpoints, cost) for endpoints, cost in costs.items()]

    def score_flows(flows):
        feasible = all(
            sum(f for f, arc in zip(flows, arcs) if node in arc[:2]) <= amounts[node]
            for node in range(6)
        )
        return feasible, sum(flows), -sum(f * arc[2] for f, arc in zip(flows, arcs))

    best_score = max(map(score_flows, itertools.product(range(3), repeat=len(arcs))))
    assert (
        score_flows(
            min_cost_flows(
                *np.array(arcs, np.int64).reshape(-1, 3).T, np.array(amounts)
            )
        )
        == best_score
    )


def run_transport_plan(stations, points_per_task):
    rows = [
        (name, abs(surplus), *coords, surplus > 0)
        for name, (coords, surplus) in stations.items()
    ]
    nodes_df = make_df(
        "node string, amount bigint, lat double, lon double, gives boolean", rows
    )
    return values(
        solve_min_cost_transport(
            nodes_df.filter("gives"),
            nodes_df.filter("NOT gives"),
            2000,
            (),
            points_per_task,
        )
    )


def test_truck_visits_require_large_valid_delta_within_short_interval():
    bike_counts = {
        "01:00": 1,
        "01:30": 11,
        "02:00": 14,
        "02:30": 255,
        "03:00": 19,
        "03:30": 10,
        "09:00": 0,
    }
    status_df = status_rows(
        *(make_poll(at(time), bikes) for time, bikes in bike_counts.items())
    )
    visits_df = detect_truck_visits(
        status_df, build_station_dimension(make_info_df(listing(capacity=20)))
    )
    assert values(
        visits_df, "latest_at", "action", "bikes", "status_before", "status_after"
    ) == [
        (at("01:30"), "drop_off", 10, "Critical Empty", "Normal"),
        (at("03:30"), "pick_up", 9, "Critical Full", "Normal"),
    ]


def test_planners_return_no_rows_for_single_station():
    report_df = make_critical_report({"lonely": ((10.0, 20.0), 5)})
    assert (
        pair_stations(report_df).count()
        == build_transfer_plan(report_df).count()
        == plan_truck_routes(report_df).count()
        == 0
    )


def test_depot_siting_matches_sequential_greedy_max_coverage(spark, data_dir, network):
    distances, critical_hours = network
    located_stations = run_sql(load_statement("located_stations"), data_dir).to_pylist()
    sites = {
        row["station_id"] for row in located_stations if (row["capacity"] or 0) > 0
    }
    weights = Counter(station for _, station, _ in critical_hours)
    uncovered, expected = set(sites), []
    for pick_no in range(1, 11):
        coverage = {
            site: {other for other, d in distances[site].items() if d <= 1000}
            & uncovered
            for site in sorted(sites)
        }
        best_site = max(
            coverage, key=lambda site: sum(weights[other] for other in coverage[site])
        )
        if covered_hours := sum(weights[other] for other in coverage[best_site]):
            expected.append(
                (pick_no, best_site, len(coverage[best_site]), covered_hours)
            )
            uncovered -= coverage[best_site]
    assert values(queries.depot_siting(spark, data_dir)) == expected
