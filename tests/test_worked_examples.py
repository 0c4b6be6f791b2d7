"""Edge-case tests for each model's rules, using small inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ridelake.plans.bikes import usage
from ridelake.plans.core.cleaning import enrich_with_registry
from ridelake.plans.core.marts import line_day_kpis, station_hour_demand
from ridelake.plans.core.staging import stage_gps, stage_taps
from ridelake.plans.network import boardings, dimensions
from ridelake.plans.quality import monitoring
from ridelake.plans.rail import demand, fares, rides
from ridelake.plans.trips import facts, punctuality, service
from ridelake.sources.feeds import BIKES, GPS, TAPS
from tests.builders import (
    MONDAY,
    at,
    bike,
    make_cleaned_df,
    make_input_df,
    reading,
    tap,
    make_trip,
)
from tests.comparison import assert_same_rows, collect_sorted_rows

TUESDAY = date(2026, 1, 6)


@pytest.fixture
def timetable(spark):
    """Return a timetable with hourly L001 departures from 08:00 to 12:00 on Mondays, with one slot duplicated."""
    loads = [[480, 540, 600], [600, 660, 720, 1440]]
    return make_input_df(
        spark,
        "timetable",
        [{"line_id": "L001", "weekday": 1, "departures": slots} for slots in loads],
    )


@pytest.fixture
def departures(spark):
    departure_times = ["07:59", "08:05", "08:05", "09:05:30", None]
    return make_input_df(
        spark,
        "trips",
        [
            make_trip(str(n), departure_ts=time and at(time))
            for n, time in enumerate(departure_times)
        ],
    )


def test_five_minute_delay_is_on_time_and_unmatched_trip_is_not(departures, timetable):
    delays_df = punctuality.compute_trip_delays(departures, timetable)
    assert [
        delay for _, delay in collect_sorted_rows(delays_df, "trip_id", "delay_minutes")
    ] == [None, 5, 5, 5.5, None]
    assert_same_rows(
        collect_sorted_rows(punctuality.compute_daily_punctuality(delays_df)),
        [(MONDAY, "L001", "onibus", 5, 5, 15.5 / 3, 40.0)],
    )


def test_headways_use_distinct_departures(departures):
    assert collect_sorted_rows(punctuality.compute_headways(departures)) == [
        ("L001", MONDAY, 3, 33.25, 33.25, 60.5)
    ]


def test_line_service_includes_days_with_trips_or_gps_readings(
    spark, departures, timetable
):
    readings_df = make_cleaned_df(
        spark, GPS, [reading(), reading("08:01", speed_kmh=10.0), reading(day=6)]
    )
    assert_same_rows(
        collect_sorted_rows(service.line_service(departures, timetable, readings_df)),
        [
            (MONDAY, "L001", 5, 5, 15.5 / 3, 40.0, 33.25, 2, 50.0),
            (TUESDAY, "L001", 0, 0, None, None, None, 1, 100.0),
        ],
    )


def test_slot_fulfilment_counts_each_slot_once_across_sources(
    spark, departures, timetable
):
    runs_df = make_cleaned_df(
        spark, GPS, [reading("09:00"), reading("23:59"), reading(day=6)]
    ).withColumnRenamed("timestamp", "start_ts")
    assert collect_sorted_rows(
        service.compute_slot_fulfilment(
            timetable, runs_df, departures, MONDAY, date(2026, 1, 12)
        )
    ) == [
        ("L001", MONDAY, 5, 2, 2, 3, 60.0, 2),
        ("L001", date(2026, 1, 12), 5, 0, 0, 0, 0.0, 5),
    ]


def test_daily_revenue_uses_only_gate_taps_for_rail_and_excludes_refunds(spark):
    refund = make_trip("refund", fare_paid=Decimal(-1), duration_min=0, passengers=None)
    trip_records = [make_trip("bus"), refund, make_trip("rail", modal="metro")]
    trips_df = make_input_df(spark, "trips", trip_records)
    taps_df = stage_taps(
        make_cleaned_df(spark, TAPS, [tap(), tap("09:00", fare_paid=0.0)])
    )
    assert collect_sorted_rows(facts.aggregate_daily_revenue(taps_df, trips_df)) == [
        (MONDAY, "metro", "SINGLE", 2, Decimal("5.50")),
        (MONDAY, "onibus", None, 1, Decimal("5.50")),
    ]
    assert collect_sorted_rows(facts.daily_trips(trips_df))[-1] == (
        MONDAY,
        "L001",
        "onibus",
        "A",
        2,
        1,
        20.0,
    )


def test_trip_counts_toward_every_segment_between_origin_and_destination(spark):
    trip_records = [
        make_trip("out", dest_stop_id="C", passengers=2),
        make_trip("short"),
        make_trip("back", origin_stop_id="C"),
    ]
    routes_df = make_input_df(
        spark, "routes", [{"line_id": "L001", "stop_ids": ["A", "B", "C"]}]
    )
    segment_loads_df = facts.compute_segment_loads(
        make_input_df(
            spark,
            "trips",
            [*trip_records, make_trip("off the route", dest_stop_id="Z")],
        ),
        routes_df,
    )
    assert collect_sorted_rows(
        segment_loads_df,
        "direction",
        "from_stop_id",
        "to_stop_id",
        "trips",
        "passengers",
    ) == [
        ("IDA", "A", "B", 2, 3),
        ("IDA", "B", "C", 1, 2),
        ("VOLTA", "C", "B", 1, 1),
    ]


def test_monthly_otp_is_weighted_by_reading_count(spark):
    records = [
        reading("08:00"),
        reading("08:01"),
        reading("08:02"),
        reading(day=6, speed_kmh=0.0),
    ]
    kpis_df = line_day_kpis(
        stage_gps(enrich_with_registry(make_cleaned_df(spark, GPS, records), GPS, None))
    )
    assert collect_sorted_rows(
        facts.aggregate_monthly_service(
            kpis_df,
            make_input_df(
                spark, "trips", [make_trip("T"), make_trip("bike", line_id=None)]
            ),
        )
    ) == [(date(2026, 1, 1), "L001", 4, 75.0, 1, 0, 1, 1, 1, Decimal("5.50"))]


def test_rejection_rate_alerts_only_above_five_percent(spark):
    valid_taps = [
        tap(f"08:{minute:02d}", day)
        for day, count in [(5, 19), (6, 18)]
        for minute in range(count)
    ]
    rates_df = monitoring.compute_rejection_rates(
        make_input_df(spark, "gate_taps", [*valid_taps, tap(day=5), tap(day=6)]), TAPS
    )
    assert collect_sorted_rows(
        rates_df, "landing_day", "lidas", "rejeitadas", "alerta"
    ) == [
        (MONDAY, 20, 1, False),
        (TUESDAY, 19, 1, True),
    ]


def test_vehicle_faults_and_dry_run_metrics_count_each_record_once(spark, tmp_path):
    records = [
        *[reading("08:00", speed_kmh=121.0)] * 2,
        reading("08:01", lat=None),
        reading("08:02", lat=91.0, occupancy_pct=255),
        reading("08:03", lat=0.0, lon=0.0, occupancy_pct=101),
        reading(timestamp="2000-01-01T00:00:00Z", occupancy_pct=100),
    ]
    faults_df = monitoring.count_faults_by_vehicle(
        make_input_df(spark, "gps_readings", records)
    )
    assert collect_sorted_rows(faults_df) == [("BUS-0001", 6, 1, 1, 1, 1, 3, 1, 1, 1)]
    for name, rows in {
        "gps_readings": records,
        "gate_taps": [tap()],
        "bike_readings": [],
    }.items():
        make_input_df(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_sorted_rows(monitoring.run_metrics(spark, str(tmp_path))) == [
        ("bikes_iot", 0, 0, 0, 0, 0, 0, 0.0),
        ("catracas", 1, 0, 0, 0, 0, 1, 100.0),
        ("gps_onibus", 6, 1, 1, 1, 1, 3, 50.0),
    ]


def test_ingestion_cutoff_is_exclusive_and_any_record_marks_partition_present(spark):
    records = [
        tap("23:00"),
        tap("23:01", landed_at=at("02:59", day=6)),
        tap("23:02", landed_at=at("03:00", day=6)),
    ]
    lag_df = monitoring.compute_ingestion_lag(
        [(TAPS, make_cleaned_df(spark, TAPS, records))]
    )
    assert collect_sorted_rows(lag_df) == [
        ("catracas", MONDAY, 3, 238 * 60, 238 * 60, 1)
    ]
    missing_partitions_df = monitoring.find_missing_partitions(
        make_input_df(spark, "gate_taps", [tap(event_id=None)]), TAPS, MONDAY, TUESDAY
    )
    assert collect_sorted_rows(missing_partitions_df) == [
        ("catracas", at("00:00", day=6), "catracas/ano=2026/mes=01/dia=06")
    ]


def test_duplicate_tap_is_not_an_id_collision(spark):
    records = [
        tap("07:00"),
        tap("07:00", fare_paid=0.0),
        tap(),
        tap(),
        tap(card_hash="card-b"),
    ]
    assert collect_sorted_rows(
        monitoring.find_tap_id_collisions(make_input_df(spark, "gate_taps", records))
    ) == [("E5-08:00", 3, 2, 2, 1, 2)]


def test_entry_fares_are_reconciled_against_tariff(spark):
    charges = [
        ("SINGLE", 5.5),
        ("SINGLE", 5.0),
        ("STUDENT", 5.5),
        ("SENIOR", 0.01),
        ("GOLD", 1.0),
        ("SINGLE", 65535.0),
    ]
    records = [
        tap(f"08:0{n}", card_type=card_type, fare_paid=fare)
        for n, (card_type, fare) in enumerate(charges)
    ]
    taps_df = stage_taps(
        make_cleaned_df(
            spark, TAPS, [*records, tap("09:00", direction="EXIT", fare_paid=0.0)]
        )
    )
    assert collect_sorted_rows(fares.reconcile_fares(taps_df)) == [
        (MONDAY, "EST-01", None, 6, 2, 1, 2, Decimal("0.50"), Decimal("2.76"))
    ]


def test_local_hourly_demand_uses_local_date_and_counts_distinct_cards(spark):
    taps_df = stage_taps(
        make_cleaned_df(spark, TAPS, [tap("02:00"), tap("02:59", direction="EXIT")])
    )
    assert collect_sorted_rows(
        demand.compute_local_hourly_demand(taps_df, "-03:00")
    ) == [("EST-01", date(2026, 1, 4), 23, "noturno", 2, 1, Decimal("5.50"))]


def test_weekly_demand_profile_and_anomaly_threshold(spark):
    records = [
        tap(f"08:0{n}", day)
        for day, num_entries in {5: 1, 12: 2, 19: 8}.items()
        for n in range(num_entries)
    ]
    hourly_demand_df = station_hour_demand(
        stage_taps(
            make_cleaned_df(spark, TAPS, [*records, tap(day=26, station_id="EST-02")])
        )
    )
    assert collect_sorted_rows(demand.build_weekly_profile(hourly_demand_df))[0] == (
        "EST-01",
        1,
        8,
        4,
        11,
        2.75,
        8,
        100.0,
    )
    for threshold, is_anomaly in [(5, True), (6, False)]:
        scores = collect_sorted_rows(
            demand.score_demand_anomalies(hourly_demand_df, threshold).filter(
                "estacao = 'EST-01'"
            ),
            "score",
            "is_anomaly",
        )
        assert scores == [(-1, False), (0, False), (6, is_anomaly)]


def test_bike_trip_stays_open_until_status_changes(spark):
    records = [
        bike("08:00", status="in_use"),
        bike("08:30", status="in_use", station_id=None),
        bike("08:45", status="maintenance", station_id="ST-2"),
        bike("09:00", station_id="ST-2"),
        bike("10:00", status="in_use", station_id=None),
    ]
    assert collect_sorted_rows(
        usage.reconstruct_trips(make_cleaned_df(spark, BIKES, records))
    ) == [
        ("B1", 0, at("08:00"), at("08:45"), "ST-1", "ST-2", 45.0, 2),
        ("B1", 4, at("10:00"), None, None, None, None, 1),
    ]
    assert collect_sorted_rows(
        usage.compute_hourly_availability(make_cleaned_df(spark, BIKES, records))
    ) == [
        ("ST-2", at("08:00"), 1, 0, -0.5),
        ("ST-2", at("09:00"), 1, 1, 0.5),
    ]


def test_60_minute_transfer_and_120_minute_ride_limits_are_inclusive(spark):
    entries = [tap(card_hash=card, event_id=card) for card in ("in time", "too late")]
    exits = [
        tap("10:00", card_hash="in time", direction="EXIT"),
        tap("10:01", card_hash="too late", direction="EXIT"),
    ]
    taps_df = make_cleaned_df(spark, TAPS, entries + exits)
    assert collect_sorted_rows(
        rides.build_od_matrix(taps_df), "rides", "mean_minutes"
    ) == [(1, 120.0)]
    departure_times = {"in time": "09:00", "too late": "09:00:00.000001"}
    trips_df = make_input_df(
        spark,
        "trips",
        [
            make_trip(card, card_hash=card, departure_ts=at(departure_times[card]))
            for card in departure_times
        ],
    )
    assert collect_sorted_rows(
        boardings.find_multimodal_journeys(boardings.union_boardings(taps_df, trips_df))
    ) == [("in time", at("08:00"), at("09:00"), "metro", "onibus", 2, 1)]


def test_stop_dimension_covers_all_sources_and_maps_boardings_to_grid_cells(spark):
    registry_df = make_input_df(
        spark,
        "stops",
        [{"stop_id": "A", "stop_name": "Centro", "lat": -0.001, "lon": 0.019}],
    )
    trips_df = make_input_df(spark, "trips", [make_trip("T")])
    taps_df = make_cleaned_df(spark, TAPS, [tap()])
    bikes_df = make_cleaned_df(
        spark, BIKES, [bike(lat=1.0, lon=2.0), bike("09:00", lat=2.0, lon=2.0)]
    )
    stops_df = dimensions.build_stop_dimension(registry_df, trips_df, taps_df, bikes_df)
    assert collect_sorted_rows(stops_df) == [
        ("A", "Centro", "onibus", -0.001, 0.019, True),
        ("B", None, "onibus", None, None, False),
        ("EST-01", None, "metro", None, None, False),
        ("ST-1", None, "bicicleta", 1.5, 2.0, False),
    ]
    cell_counts_df = boardings.count_boardings_per_cell(
        boardings.union_boardings(taps_df, trips_df), stops_df
    )
    assert collect_sorted_rows(cell_counts_df) == [
        (-1, 1, 8, 1, 0, 1),
        (None, None, 8, 1, 1, 1),
    ]


def test_calendar_dimension_covers_full_years_with_no_peak_on_holidays_or_weekends(
    spark,
):
    days = collect_sorted_rows(
        dimensions.build_calendar_dimension(
            make_input_df(spark, "trips", [make_trip("T")])
        )
    )
    assert len(days) == 365
    assert [day[-3:] for day in days[:3]] == [
        ("Quinta", True, False),
        ("Sexta", False, True),
        ("Sábado", False, False),
    ]
