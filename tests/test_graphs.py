"""Test PageRank, shortest paths, congestion zones and OD flow balancing against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from ridelake.operators import graph
from ridelake.operators.frames import create_local_df
from ridelake.operators.joins import BROADCAST_LIMIT_SETTING
from ridelake.operators.margins import fit_margins
from ridelake.plans.fleet.places import find_congested_cells, with_zones
from ridelake.plans.network.flows import (
    compute_shortest_bus_times,
    rank_stops,
    stop_importance,
)
from ridelake.plans.rail.rides import balance_od_flows, od_balancing
from ridelake.sources.feeds import GPS, TAPS
from ridelake.statements import load_statement
from tests.builders import (
    MONDAY,
    make_cleaned_df,
    make_input_df,
    reading,
    tap,
    make_trip,
)
from tests.comparison import assert_same_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["broadcast joins", "salted joins"])
def session(spark, request):
    if request.param == "broadcast joins":
        return spark
    salted_join_session = spark.newSession()
    salted_join_session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    salted_join_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return salted_join_session


def reference_pagerank(weights, damping=0.85):
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (origin, destination), weight in weights.items():
        transitions[node_index[origin], node_index[destination]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return list(zip(nodes, ranks.tolist()))


def test_stop_importance_matches_reference_pagerank(spark, data_dir):
    sql = "SELECT origin_stop_id, dest_stop_id FROM trips WHERE origin_stop_id != dest_stop_id"
    expected = reference_pagerank(Counter(connect_duckdb(data_dir).sql(sql).fetchall()))
    assert_same_rows(
        collect_sorted_rows(stop_importance(spark, data_dir), "stop_id", "importance"),
        expected,
        tolerance=1e-12,
    )


def test_rank_stops_ignores_self_loops_and_null_endpoints_and_redistributes_dangling_rank(
    spark,
):
    edges = [
        ("A", "B"),
        ("A", "B"),
        ("A", ""),
        ("B", "A"),
        ("C", "C"),
        ("A", None),
        (None, "D"),
    ]
    trips_df = make_input_df(
        spark,
        "trips",
        [
            make_trip(str(n), origin_stop_id=src, dest_stop_id=dst)
            for n, (src, dst) in enumerate(edges)
        ],
    )
    ranks = dict(reference_pagerank(Counter(edges[:4])))
    assert_same_rows(
        collect_sorted_rows(rank_stops(trips_df)),
        [("", 1, 0, ranks[""]), ("A", 1, 3, ranks["A"]), ("B", 2, 1, ranks["B"])],
    )


def test_page_rank_converges_when_high_degree_nodes_are_split(session, monkeypatch):
    monkeypatch.setattr(graph, "_EDGES_PER_PART", 2)
    rng = random.Random(5)
    weights = {
        (src, dst): rng.randint(1, 9)
        for src, dst in product(range(10), range(14))
        if src != dst and rng.random() < 0.3
    }
    expected = reference_pagerank(weights)
    nodes_df = create_local_df(session, [row[:1] for row in expected], "id bigint")
    edges_df = create_local_df(
        session,
        [(*edge, weight) for edge, weight in weights.items()],
        "src bigint, dst bigint, weight bigint",
    )
    assert_same_rows(
        collect_sorted_rows(graph.page_rank(nodes_df, edges_df)),
        expected,
        tolerance=1e-10,
    )


def test_travel_times_use_shortest_paths_and_break_ties_by_fewest_legs(session):
    rng = random.Random(6)
    stops = [f"S{n:02d}" for n in range(14)]
    rides = [(*rng.sample(stops[:12], 2), rng.randint(1, 6)) for _ in range(45)] + [
        ("S12", "S13", 1)
    ]
    ignored_trips = [
        make_trip("rail", modal="metro", origin_stop_id="S00", dest_stop_id="S13"),
        *(
            make_trip(
                f"instant {stop}",
                origin_stop_id=stop,
                dest_stop_id="S13",
                duration_min=0,
            )
            for stop in stops
        ),
        *(
            make_trip(f"depot {stop}", origin_stop_id=stop, dest_stop_id="unregistered")
            for stop in stops
        ),
    ]
    trips = [
        make_trip(str(n), origin_stop_id=src, dest_stop_id=dst, duration_min=minutes)
        for n, (src, dst, minutes) in enumerate(rides)
    ]

    source_stop = min(
        Counter(src for src, _, _ in rides).items(),
        key=lambda item: (-item[1], item[0]),
    )[0]
    min_costs = {source_stop: (0, 0)}
    for _, (src, dst, _minutes) in product(stops, rides):
        durations = sorted(ride[2] for ride in rides if ride[:2] == (src, dst))
        if src in min_costs:
            candidate = (
                min_costs[src][0] + durations[(len(durations) - 1) // 2],
                min_costs[src][1] + 1,
            )
            min_costs[dst] = min(candidate, min_costs.get(dst, candidate))

    stops_df = make_input_df(session, "stops", [{"stop_id": stop} for stop in stops])
    travel_times_df = compute_shortest_bus_times(
        make_input_df(session, "trips", trips + ignored_trips), stops_df
    )
    assert_same_rows(
        collect_sorted_rows(travel_times_df),
        [(stop, source_stop, *cost) for stop, cost in min_costs.items()],
    )


def test_cell_is_congested_when_most_of_at_least_three_moving_readings_are_slow(spark):
    speeds_by_lat = {
        -0.0001: [5, 19.9, 20],
        0.0021: [5, 5],
        0.0041: [5, 5, 30, 30],
        0.0061: [5, 5, 0, -1, 130],
    }
    records = [
        reading(
            f"08:0{minute}",
            vehicle_id=str(lat),
            lat=lat,
            lon=0.0,
            speed_kmh=float(speed),
        )
        for lat, cell_speeds in speeds_by_lat.items()
        for minute, speed in enumerate(cell_speeds)
    ]
    assert collect_sorted_rows(
        find_congested_cells(make_cleaned_df(spark, GPS, records))
    ) == [(-1, 0, 3, 2)]


def test_zones_are_connected_components_of_adjacent_cells(session):
    rng = random.Random(7)
    cells = {cell for cell in product(range(-6, 6), repeat=2) if rng.random() < 0.35}
    cells |= {(100 + step, 700 - step) for step in range(600)} | {
        (-45000, -90000),
        (45000, 90000),
        (44999, -90000),
    }
    expected, unvisited = [], set(cells)
    while unvisited:
        zone = [min(unvisited)]
        unvisited.remove(zone[0])
        for lat, lon in zone:
            adjacent_cells = unvisited & set(
                product(range(lat - 1, lat + 2), range(lon - 1, lon + 2))
            )
            unvisited -= adjacent_cells
            zone += adjacent_cells
        expected += [(*cell, *zone[0], len(zone)) for cell in zone]
    assert_same_rows(
        collect_sorted_rows(
            with_zones(create_local_df(session, cells, "cell_lat int, cell_lon int"))
        ),
        expected,
    )


@pytest.mark.parametrize("imbalance", [0, 1, 1e5])
def test_fit_margins_converges_on_nearly_block_diagonal_matrix(spark, imbalance):
    seed = np.kron(np.eye(2), [[1e9, 3e8], [2e8, 1]]) + 0.1
    row_totals = seed.sum(axis=1) + [imbalance, 0, 0, 0]
    column_totals = seed.sum(axis=0) + [0, 0, 0, imbalance]
    values = [
        (0, i, j, seed[i, j], row_totals[i], column_totals[j])
        for i, j in np.ndindex(4, 4)
    ]
    cells_df = create_local_df(
        spark,
        values,
        "day int, i int, j int, flow double, row_total double, column_total double",
    )
    flow = np.array(
        collect_sorted_rows(fit_margins(cells_df, "day", "i", "j"), "i", "j", "flow")
    )[:, 2].reshape(4, 4)
    assert flow.sum(axis=1) == pytest.approx(row_totals, rel=1e-12)
    assert flow.sum(axis=0) == pytest.approx(column_totals, rel=1e-12)
    factors = flow / seed
    assert factors == pytest.approx(
        np.outer(factors[:, 0], factors[0]) / factors[0, 0], rel=1e-9
    )


def test_od_balancing_skips_days_without_both_entries_and_exits(spark):
    taps = [
        tap("08:00"),
        tap("08:20", direction="EXIT", station_id="EST-02"),
        tap("09:00"),
        tap("09:20", direction="EXIT", station_id="EST-02"),
        tap("23:50"),
        tap("00:10", day=6, direction="EXIT", station_id="EST-03"),
        tap("08:00", day=7),
    ]
    assert_same_rows(
        collect_sorted_rows(balance_od_flows(make_cleaned_df(spark, TAPS, taps))),
        [(MONDAY, "EST-01", "EST-02", 2, 3.0)],
    )


def test_od_balancing_matches_iterative_proportional_fitting(spark, data_dir):
    connection = connect_duckdb(data_dir)
    tap_counts = Counter(
        connection.sql(load_statement("silver_taps"))
        .select("data, direction, station_id")
        .fetchall()
    )
    ride_counts = Counter(
        connection.sql(load_statement("rail_rides"))
        .select("entered::date, origin, destination")
        .fetchall()
    )
    expected = []
    for day in {key[0] for key in tap_counts}:
        entries, exits = (
            {key[2]: n for key, n in tap_counts.items() if key[:2] == (day, direction)}
            for direction in ("ENTRY", "EXIT")
        )
        if entries and exits:
            flow = np.array(
                [
                    [
                        ride_counts[day, origin, destination] + 0.1
                        for destination in exits
                    ]
                    for origin in entries
                ]
            )
            for _ in range(3000):
                flow *= list(exits.values()) / flow.sum(axis=0)
                flow *= (list(entries.values()) / flow.sum(axis=1))[:, None]
            od_pairs = product(entries, exits)
            expected += [
                (day, *pair, ride_counts[day, *pair], cell)
                for pair, cell in zip(od_pairs, flow.ravel().tolist())
            ]
    assert_same_rows(collect_sorted_rows(od_balancing(spark, data_dir)), expected)
