"""Tests for stop arrival estimates against known bus trajectories, and for bike rebalancing invariants."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby, permutations

import numpy as np
import pytest

from ridelake.operators.frames import create_local_df
from ridelake.plans.bikes import rebalancing
from ridelake.plans.core.loading import load_clean
from ridelake.plans.fleet.arrivals import (
    stop_arrival_times,
    estimate_stop_arrivals,
    compute_segment_times,
)
from ridelake.sources.feeds import BIKES, GPS
from ridelake.workspace import materialize
from tests.builders import at, bike, make_cleaned_df, make_input_df, reading
from tests.comparison import collect_sorted_rows

METRES_PER_DEGREE = 111_195
STOPS_AT_M = {"A": 0, "?": 500, "B": 1000, "C": 1100, "D": 2000, "E": 3000}


def make_route_position(metres, noise=lambda: 0):
    """Return the coordinates at ``metres`` along a route that runs 2 km east on the equator, then 1 km north."""
    return {
        "lat": (max(metres - 2000, 0) + noise()) / METRES_PER_DEGREE,
        "lon": (min(metres, 2000) + noise()) / METRES_PER_DEGREE,
    }


@pytest.mark.parametrize("direction", ["IDA", "VOLTA"])
def test_arrival_estimates_are_accurate_despite_gps_noise_and_outliers(
    spark, direction
):
    rng = random.Random(8)
    start = at("23:57:40")

    def make_gps_reading(seconds, **overrides):
        metres = 10 * seconds if direction == "IDA" else 3000 - 10 * seconds
        position = make_route_position(metres, lambda: rng.uniform(-12, 12))
        return reading(
            direction=direction,
            timestamp=(start + timedelta(seconds=seconds)).isoformat(),
            **position | overrides,
        )

    outliers = [
        make_gps_reading(45, lat=0.0, lon=0.0),
        make_gps_reading(15, **make_route_position(3000 if direction == "IDA" else 0)),
    ]
    readings = (
        [make_gps_reading(seconds) for seconds in range(0, 301, 30)]
        + outliers
        + [make_gps_reading(0, vehicle_id="lost", line_id="unknown")]
    )
    stops = [
        {"stop_id": stop_id, **make_route_position(metres)}
        for stop_id, metres in STOPS_AT_M.items()
        if stop_id != "?"
    ]
    routes = [
        {"line_id": "L001", "stop_ids": [*STOPS_AT_M, "unlocated end"]},
        {"line_id": "unknown"},
    ]
    arrivals_df = estimate_stop_arrivals(
        make_cleaned_df(spark, GPS, readings),
        make_input_df(spark, "routes", routes),
        make_input_df(spark, "stops", stops),
    )

    rows = collect_sorted_rows(
        arrivals_df, "stop_sequence", "stop_id", "arrival_ts", "run_start_ts"
    )
    expected_order = (
        enumerate("A?BCDE", start=1)
        if direction == "IDA"
        else enumerate("EDCB?A", start=2)
    )
    assert [row[:2] for row in rows] == list(expected_order)
    assert collect_sorted_rows(
        arrivals_df.filter("NOT is_located"), "stop_id", "is_observed"
    ) == [("?", False)]
    for _, stop_id, arrival, run_start in rows:
        metres = (
            STOPS_AT_M[stop_id] if direction == "IDA" else 3000 - STOPS_AT_M[stop_id]
        )
        assert (run_start, (arrival - start).total_seconds()) == (
            start,
            pytest.approx(metres / 10, abs=2),
        )

    segments = collect_sorted_rows(
        compute_segment_times(arrivals_df), "from_stop_id", "to_stop_id", "mean_s"
    )
    outbound_seconds = {"A?": 50, "?B": 50, "BC": 10, "CD": 90, "DE": 100}
    expected_seconds = (
        outbound_seconds
        if direction == "IDA"
        else {pair[::-1]: duration for pair, duration in outbound_seconds.items()}
    )
    assert {
        from_stop + to_stop: mean for from_stop, to_stop, mean in segments
    } == pytest.approx(expected_seconds, abs=4)


@pytest.mark.parametrize("every_seconds", [30, 40])
def test_backtracking_and_loop_routes_reach_every_stop_in_order(spark, every_seconds):
    stop_points = {"A": 0, "B": 900, "C": 1800, "D": 900 + 900j, "E": 900j}
    lines = ["ABCBA", "ABCBD", "ABDEA", "ABDEABDEA"]

    def to_lat_lon(point):
        return {
            "lat": point.imag / METRES_PER_DEGREE,
            "lon": point.real / METRES_PER_DEGREE,
        }

    def make_gps_reading(line, seconds):
        point = np.interp(
            seconds,
            90 * np.arange(len(line)),
            [complex(stop_points[stop_id]) for stop_id in line],
        )
        timestamp = at("08:00") + timedelta(seconds=seconds)
        return reading(
            vehicle_id=line,
            line_id=line,
            timestamp=timestamp.isoformat(),
            **to_lat_lon(point),
        )

    readings = [
        make_gps_reading(line, seconds)
        for line in lines
        for seconds in range(0, 90 * len(line) - 89, every_seconds)
    ]
    routes_df = make_input_df(
        spark, "routes", [{"line_id": line, "stop_ids": list(line)} for line in lines]
    )
    stops_df = make_input_df(
        spark,
        "stops",
        [
            {"stop_id": stop_id, **to_lat_lon(point)}
            for stop_id, point in stop_points.items()
        ],
    )
    arrivals_df = estimate_stop_arrivals(
        make_cleaned_df(spark, GPS, readings), routes_df, stops_df
    )
    rows = collect_sorted_rows(
        arrivals_df, "line_id", "stop_sequence", "stop_id", "arrival_ts"
    )
    assert [row[:3] for row in rows] == [
        (line, n + 1, stop_id) for line in lines for n, stop_id in enumerate(line)
    ]
    assert [(row[3] - at("08:00")).total_seconds() for row in rows] == pytest.approx(
        [90 * (row[1] - 1) for row in rows], abs=1
    )


def test_nearly_all_recorded_runs_reach_their_stops_in_order(spark, data_dir):
    rows = collect_sorted_rows(
        stop_arrival_times(spark, data_dir),
        "vehicle_id",
        "run_start_ts",
        "stop_sequence",
        "arrival_ts",
    )
    assert len({row[:3] for row in rows}) == len(rows)
    runs = [
        [row[3] for row in run] for _, run in groupby(rows, key=lambda row: row[:2])
    ]
    assert sum(times == sorted(times) for times in runs) > 0.99 * len(runs)
    assert len(rows) > 5 * len(runs)


def test_rebalancing_moves_bikes_to_nearby_origin_stations(spark):
    station_lons = {
        "west home": 0.0,
        "west work": 0.001,
        "east home": 1.0,
        "east work": 1.001,
    }

    def make_commute_readings(side, bike_no):
        home, work = (
            {
                "bike_id": f"{side}{bike_no}",
                "station_id": f"{side} {endpoint}",
                "lon": station_lons[f"{side} {endpoint}"],
            }
            for endpoint in (
                "home",
                "work",
            )
        )
        return [
            bike("08:00", status="in_use", **home),
            bike("08:20", **work),
            bike("02:00", day=6, **work),
        ]

    readings = [
        record
        for side in ("west", "east")
        for bike_no in range(3)
        for record in make_commute_readings(side, bike_no)
    ]
    excluded_readings = [
        bike("20:00", bike_id="silent", station_id="west work", lat=0.0),
        bike(
            "02:00",
            day=6,
            bike_id="broken",
            station_id="west work",
            status="maintenance",
        ),
        bike("02:00", day=6, bike_id="undocked", station_id=None),
        bike(
            "03:00",
            day=6,
            bike_id="next morning",
            station_id="east work",
            status="in_use",
        ),
    ]
    silver_df = make_cleaned_df(spark, BIKES, readings + excluded_readings)
    moves_df = rebalancing.plan_moves(
        rebalancing.compute_nightly_targets(silver_df),
        rebalancing.estimate_station_locations(silver_df),
    )
    assert collect_sorted_rows(
        moves_df, "night", "from_station_id", "to_station_id", "bikes"
    ) == [
        (date(2026, 1, 6), f"{side} work", f"{side} home", 3)
        for side in ("east", "west")
    ]


def test_target_above_dock_capacity_is_redistributed(spark):
    origins = ["busy"] * 4 + ["calm"] * 2
    rides = [
        bike(bike_id=f"ridden{n}", station_id=station_id, status="in_use")
        for n, station_id in enumerate(origins)
    ]
    parked_bikes = [
        bike("02:00", day=6, bike_id=f"parked{n}", station_id="depot")
        for n in range(15)
    ]
    silver_df = make_cleaned_df(spark, BIKES, rides + parked_bikes)
    docks_df = make_input_df(
        spark,
        "bike_docks",
        [{"station_id": station_id} for station_id in ["busy"] * 3 + ["depot", None]],
    )
    for capacity_df, expected_targets in [(None, [9, 5, 1]), (docks_df, [3, 10, 2])]:
        targets_df = rebalancing.compute_nightly_targets(silver_df, capacity_df)
        assert collect_sorted_rows(targets_df, "station_id", "target") == list(
            zip(["busy", "calm", "depot"], expected_targets)
        )


def test_moves_meet_station_targets_exactly_and_more_tours_reduce_distance(
    spark, rough_data_dir
):
    readings_df = load_clean(spark, rough_data_dir, BIKES)
    targets_df = materialize(
        rebalancing.compute_nightly_targets(readings_df).filter("stock != target")
    )
    expected_deltas = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            targets_df.selectExpr("night", "station_id", "target - stock")
        )
    }
    bike_km_totals = []
    for moves_df in (
        rebalancing.plan_moves(
            targets_df, rebalancing.estimate_station_locations(readings_df), tours=1
        ),
        rebalancing.bike_rebalancing_plan(spark, rough_data_dir),
    ):
        moves = collect_sorted_rows(
            moves_df,
            "night",
            "from_station_id",
            "to_station_id",
            "bikes",
            "distance_km",
        )
        stock_deltas = Counter()
        for night, from_station, to_station, bike_count, _ in moves:
            stock_deltas[night, from_station] -= bike_count
            stock_deltas[night, to_station] += bike_count
        assert dict(stock_deltas) == expected_deltas
        assert 2 * sum(move[3] for move in moves) == sum(
            map(abs, expected_deltas.values())
        )
        bike_km_totals.append(
            sum(bike_count * distance for *_, bike_count, distance in moves)
        )
    assert bike_km_totals[0] > bike_km_totals[1] > 0


def test_rebalancing_cost_is_near_optimal_for_billions_of_bikes(spark):
    coordinates = np.random.default_rng(9).uniform(0, 0.1, (20, 12, 2))
    bike_count = 10**9
    stations = [
        (night, f"{night}/{n}", n < 6, *coordinates[night, n])
        for night, n in np.ndindex(20, 12)
    ]
    stations_df = create_local_df(
        spark,
        stations,
        "night int, station_id string, full boolean, lat double, lon double",
    )
    targets_df = stations_df.selectExpr(
        "night",
        "station_id",
        f"IF(full, {bike_count}L, 0) AS stock",
        f"{bike_count} - stock AS target",
    )
    moves_df = rebalancing.plan_moves(
        targets_df, stations_df.select("station_id", "lat", "lon")
    )

    distances = (
        np.linalg.norm(coordinates[:, :6, None] - coordinates[:, None, 6:], axis=3)
        * METRES_PER_DEGREE
        / 1000
    )
    optimal_cost = (
        distances[:, range(6), list(permutations(range(6)))]
        .sum(axis=2)
        .min(axis=1)
        .sum()
    )
    assert (
        0.999 * optimal_cost
        < moves_df.selectExpr("sum(bikes * distance_km)").first()[0] / bike_count
        < 1.03 * optimal_cost
    )
