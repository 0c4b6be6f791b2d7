"""Tests for wait times, occupancy, card sharing and battery drain against hand-calculated results."""

from __future__ import annotations

from ridelake.plans.bikes.batteries import compute_battery_drain
from ridelake.plans.rail.crowding import compute_hourly_occupancy
from ridelake.plans.rail.misuse import count_suspicious_entries
from ridelake.plans.trips.waiting import compute_daily_waits
from ridelake.sources.feeds import BIKES, TAPS
from tests.builders import (
    MONDAY,
    at,
    bike,
    make_cleaned_df,
    make_input_df,
    tap,
    make_trip,
)
from tests.comparison import assert_same_rows, collect_sorted_rows


def make_ride_taps(card_hash, entry_time, exit_time):
    entry_tap = tap(entry_time, card_hash=card_hash, event_id=f"{card_hash} in")
    return [
        entry_tap,
        tap(
            exit_time,
            card_hash=card_hash,
            event_id=f"{card_hash} out",
            direction="EXIT",
        ),
    ]


def test_bunching_increases_wait_when_mean_headway_matches_schedule(spark):
    departures = [
        make_trip(f"T{n}", departure_ts=at(time_of_day))
        for n, time_of_day in enumerate(["08:00", "08:18", "08:18", "08:20"])
    ]
    trips_df = make_input_df(
        spark,
        "trips",
        [
            *departures,
            make_trip("alone", line_id="L002"),
            make_trip("untimed", departure_ts=None),
        ],
    )
    timetable_rows = [
        {"line_id": "L001", "weekday": 1, "departures": departure_minutes}
        for departure_minutes in ([480, 490], [490, 500])
    ]
    assert_same_rows(
        collect_sorted_rows(
            compute_daily_waits(
                trips_df, make_input_df(spark, "timetable", timetable_rows)
            )
        ),
        [
            ("L001", MONDAY, 3, 1, 8.2, 5.0, 3.2),
            ("L002", MONDAY, 1, 0, None, None, None),
        ],
    )


def test_reentry_within_five_minutes_without_exit_is_suspicious(spark):
    shared_card_taps = [
        tap("08:58"),
        tap("09:03"),
        tap("09:04", station_id="EST-02"),
        tap("09:09:01", station_id="EST-02"),
    ]
    legitimate_taps = [
        *make_ride_taps("card-b", "10:00", "10:01"),
        tap("10:02", card_hash="card-b"),
    ]
    assert collect_sorted_rows(
        count_suspicious_entries(
            make_cleaned_df(spark, TAPS, [*shared_card_taps, *legitimate_taps])
        )
    ) == [
        (MONDAY, "EST-01", "SINGLE", 4, 1, 1, 1),
        (MONDAY, "EST-02", "SINGLE", 2, 0, 0, 0),
    ]


def test_occupancy_counts_riders_in_every_hour_between_entry_and_exit(spark):
    ride_taps = [
        *make_ride_taps("a", "08:30", "10:00"),
        *make_ride_taps("b", "08:45", "09:15"),
        *make_ride_taps("c", "09:15", "09:30"),
    ]
    assert_same_rows(
        collect_sorted_rows(
            compute_hourly_occupancy(
                make_cleaned_df(
                    spark, TAPS, [*ride_taps, tap("08:50", card_hash="never left")]
                )
            )
        ),
        [(at("08:00"), 2, at("08:45"), 0.75), (at("09:00"), 2, at("09:00"), 1.5)],
    )


def test_battery_drain_excludes_swaps_telemetry_gaps_and_invalid_levels(spark):
    battery_levels = {
        "08:00": 22,
        "08:30": 16,
        "09:30": 10,
        "10:00": 90,
        "11:01": 50,
        "11:30": 255,
        "12:00": 40,
    }
    in_use_readings = [
        bike(time_of_day, status="in_use", battery_pct=level)
        for time_of_day, level in battery_levels.items()
    ]
    docked_readings = [
        bike("08:00", bike_id="B2", battery_pct=80),
        bike("08:30", bike_id="B2", battery_pct=70),
    ]
    assert_same_rows(
        collect_sorted_rows(
            compute_battery_drain(
                make_cleaned_df(spark, BIKES, [*in_use_readings, *docked_readings])
            )
        ),
        [("B1", 1.5, 12, 1, 8.0)],
    )


def test_empty_inputs_return_no_rows(spark):
    taps_df = make_cleaned_df(spark, TAPS, [])
    waits_df = compute_daily_waits(
        make_input_df(spark, "trips", []), make_input_df(spark, "timetable", [])
    )
    for result_df in (
        waits_df,
        count_suspicious_entries(taps_df),
        compute_hourly_occupancy(taps_df),
        compute_battery_drain(make_cleaned_df(spark, BIKES, [])),
    ):
        assert result_df.collect() == []
