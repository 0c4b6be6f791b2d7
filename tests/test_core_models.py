"""Test the cleaning rules and the two main marts against hand-computed expected results."""

from __future__ import annotations

import math
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridelake.plans.core import cleaning, marts, reports, staging
from ridelake.plans.quality.data_tests import (
    MODEL_CHECKS,
    check_models,
    compute_completeness,
)
from ridelake.sources.feeds import GPS, TAPS
from tests.builders import MONDAY, at, make_cleaned_df, make_input_df, reading, tap
from tests.comparison import collect_sorted_rows


def get_rejection_reasons(spark, feed, records):
    return [
        reason
        for _, reason in collect_sorted_rows(
            cleaning.classify_records(
                make_input_df(spark, feed.input_table, records), feed
            ),
            "seq",
            "reason",
        )
    ]


def make_staged_gps(spark, records):
    return staging.stage_gps(
        cleaning.enrich_with_registry(make_cleaned_df(spark, GPS, records), GPS, None)
    )


def make_staged_taps(spark, records):
    return staging.stage_taps(make_cleaned_df(spark, TAPS, records))


def test_gps_rules_apply_in_order(spark):
    cases = [
        (reading("08:00", line_id=None), "null_required"),
        (reading("08:00", speed_kmh=math.nan), "null_required"),
        (reading("08:00", line_id="", status=None), None),
        (reading("08:00", speed_kmh=99.0), "duplicate"),
        (reading(timestamp="2026-01-05T08:00:00+00:00"), None),
        (reading("08:00", vehicle_id="bus-0001"), None),
        (reading("09:00", lat=95.0), "bad_coordinates"),
        (reading("09:00"), "duplicate"),
        (reading(timestamp="junk", lat=95.0), "bad_timestamp"),
        (reading(timestamp="junk"), "duplicate"),
        (reading("10:00", lat=90.0, lon=-180.0, speed_kmh=-5.0), None),
        (reading("11:00", lon=-180.0001), "bad_coordinates"),
    ]
    records, expected = zip(*cases)
    assert get_rejection_reasons(spark, GPS, records) == list(expected)
    assert collect_sorted_rows(make_cleaned_df(spark, GPS, records), "seq") == [
        (seq,) for seq, reason in enumerate(expected) if not reason
    ]


def test_tap_rules_apply_in_order(spark):
    cases = [
        (tap("08:00", card_hash=None), "null_required"),
        (tap("08:00", fare_paid=0.0, card_type=None), None),
        (tap("09:00", event_id="E5-08:00"), "duplicate"),
        (tap("10:00", direction="entry", fare_paid=-1.0), "bad_direction"),
        *(
            (tap(f"11:0{n}", fare_paid=fare), "bad_fare")
            for n, fare in enumerate([-1.0, None, math.nan])
        ),
    ]
    records, expected = zip(*cases)
    assert get_rejection_reasons(spark, TAPS, records) == list(expected)


def test_feed_supports_custom_rule(spark):
    custom_feed = replace(GPS, rules={**GPS.rules, "negative_speed": "speed_kmh >= 0"})
    assert get_rejection_reasons(
        spark, custom_feed, [reading("08:00", speed_kmh=-1.0), reading("08:01")]
    ) == ["negative_speed", None]


def test_only_speeds_above_120_are_flagged(spark):
    records = [
        reading(f"08:0{n}", speed_kmh=speed)
        for n, speed in enumerate([120.0, 120.1, -5.0])
    ]
    assert collect_sorted_rows(
        make_cleaned_df(spark, GPS, records), "seq", "is_outlier"
    ) == [(0, False), (1, True), (2, False)]


def test_clean_day_matches_full_history_cleaning(spark):
    records = [
        tap(event_id="late evening", timestamp="2026-01-04T22:14:30-03:00"),
        tap(event_id="far east", timestamp="2026-01-06T09:00:00+14:00"),
        tap(event_id="next day", timestamp="2026-01-05T22:00:00-03:00"),
        tap(event_id="reused", day=1),
        tap(event_id="reused"),
        tap(event_id="blocked", timestamp="junk"),
        tap(event_id="blocked"),
    ]
    cleaned_df = cleaning.clean_day(
        make_input_df(spark, "gate_taps", records), TAPS, MONDAY
    )
    assert collect_sorted_rows(cleaned_df, "event_id", "timestamp") == [
        ("far east", at("19:00")),
        ("late evening", at("01:14:30")),
    ]


def test_strict_cleaning_keeps_valid_duplicate_and_ignores_timestamp_format(spark):
    records = [
        reading(speed_kmh=-1.0),
        reading(lat=95.0),
        reading(),
        reading(timestamp="2026-01-05 05:00:00-03:00"),
    ]
    routes_df = make_input_df(
        spark, "routes", [{"line_id": "L001", "line_name": "Centro"}]
    )
    cleaned_df = cleaning.clean_gps_strictly(
        make_input_df(spark, "gps_readings", records),
        cleaning.build_default_registry(spark),
        routes_df,
    )
    assert collect_sorted_rows(cleaned_df, "seq", "line_name", "capacidade") == [
        (2, "Centro", 60)
    ]


def test_line_kpis_weight_buses_equally_and_exclude_outliers(spark):
    records = [
        *(reading(f"08:0{n}", speed_kmh=20.0, occupancy_pct=None) for n in range(3)),
        reading("08:00", vehicle_id="BUS-0002", speed_kmh=60.0, occupancy_pct=70),
        reading("08:01", vehicle_id="BUS-0002", speed_kmh=130.0, occupancy_pct=99),
        reading("08:01", vehicle_id="BUS-0003", speed_kmh=130.0),
        reading("08:00", vehicle_id="BUS-9999", speed_kmh=5.0, occupancy_pct=None),
    ]
    assert collect_sorted_rows(
        marts.line_day_kpis(make_staged_gps(spark, records))
    ) == [
        (at("00:00"), "L001", "onibus", 2, 40.0, 70.0, 70, 4, 0, 100.0, "BOM"),
        (at("00:00"), "L001", None, 1, 5.0, None, None, 1, 0, 0.0, "CRITICO"),
    ]


def test_otp_is_percentage_of_readings_in_operation(spark):
    states = [
        (10.0, "on_route"),
        (11.0, "delayed"),
        (50.0, "out_of_service"),
        (50.0, None),
    ]
    records = [
        reading(f"08:0{n}", speed_kmh=speed, status=status)
        for n, (speed, status) in enumerate(states)
    ]
    assert collect_sorted_rows(
        marts.line_day_kpis(make_staged_gps(spark, records)), "otp_pct"
    ) == [(25.0,)]


def test_entry_and_exit_taps_both_count_toward_demand_and_revenue(spark):
    records = [
        tap("08:00"),
        tap("08:30", direction="EXIT"),
        tap("21:00", fare_paid=65535.0),
    ]
    assert collect_sorted_rows(
        marts.station_hour_demand(make_staged_taps(spark, records))
    ) == [
        (
            "EST-01",
            at("00:00"),
            8,
            1,
            "Segunda",
            2,
            1,
            1,
            Decimal("11.00"),
            2,
            "pico_manha",
        ),
        ("EST-01", at("00:00"), 21, 1, "Segunda", 1, 1, 0, None, 1, "noturno"),
    ]


def test_mart_supports_local_time_zone(spark):
    local_taps_df = staging.to_local_time(
        make_staged_taps(spark, [tap("01:30")]), "America/Sao_Paulo"
    )
    demand_df = marts.station_hour_demand(local_taps_df)
    assert collect_sorted_rows(demand_df, "data", "hora_do_dia", "nome_dia") == [
        (at("00:00", day=4), 22, "Domingo")
    ]


def test_line_ranking_breaks_ties_by_latest_date_then_name(spark):
    records = [
        reading(day=day, line_id=line, vehicle_id=line)
        for day in (5, 6)
        for line in ("a", "B", "")
    ]
    top_lines_df = reports.get_top_line_days(
        marts.line_day_kpis(make_staged_gps(spark, records)), 4
    )
    assert [
        (line, day.day)
        for _, line, day in collect_sorted_rows(
            top_lines_df, "posicao", "linha", "data"
        )
    ] == [
        ("", 6),
        ("B", 6),
        ("a", 6),
        ("", 5),
    ]


def test_mean_revenue_rounds_half_up(spark):
    demand_df = marts.station_hour_demand(
        make_staged_taps(
            spark, [tap("08:00", fare_paid=1.0), tap("09:00", fare_paid=1.01)]
        )
    )
    assert collect_sorted_rows(reports.aggregate_by_period(demand_df)) == [
        ("pico_manha", 2, 1.01, 1)
    ]


@pytest.fixture(scope="module")
def good_models(spark):
    gps_df = make_staged_gps(spark, [reading()])
    taps_df = make_staged_taps(spark, [tap()])
    return dict(
        zip(
            MODEL_CHECKS,
            [
                gps_df,
                taps_df,
                marts.line_day_kpis(gps_df),
                marts.station_hour_demand(taps_df),
            ],
        )
    )


def test_all_26_checks_pass_on_valid_rows(good_models):
    report = check_models(good_models)
    assert (len(report.results), report.passed) == (26, True)


def test_all_26_checks_fail_on_invalid_rows(spark, good_models):
    null_or_invalid = F.expr("IF(id = 0, NULL, 'nonsense')")
    invalid_models = {
        name: spark.range(3).withColumns(dict.fromkeys(df.columns, null_or_invalid))
        for name, df in good_models.items()
    }
    report = check_models(invalid_models)
    assert (len(report.failed), report.passed) == (26, False)


def test_completeness_must_exceed_target(spark):
    df = spark.range(100).selectExpr("nullif(id, 0) AS one_missing", "'' AS blank")
    assert collect_sorted_rows(
        compute_completeness({"full": df, "empty": df.limit(0).select("blank")})
    ) == [
        ("empty", "blank", 0, 0, None, False),
        ("full", "blank", 100, 100, 100.0, True),
        ("full", "one_missing", 100, 99, 99.0, False),
    ]
