"""Test sketch estimates against exact counts, and fitted models against holdout days."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from ridelake.plans.fleet.performance import approx_speed_percentiles
from ridelake.plans.forecasts import segments, station_demand, trip_models
from ridelake.plans.rail import riders
from ridelake.plans.trips.punctuality import compute_trip_delays
from ridelake.plans.weather.effects import fit_rain_effect
from ridelake.plans.weather.hours import deduplicate_hourly_weather
from ridelake.sources.feeds import TAPS
from ridelake.statements import load_statement
from tests.builders import at, make_cleaned_df, make_input_df, tap, make_trip
from tests.comparison import assert_same_rows, connect_duckdb, collect_sorted_rows


def run_statement(data_dir, name, columns):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_statement(name)).select(columns).fetchall()


def entries(data_dir, columns):
    return [
        row[1:]
        for row in run_statement(data_dir, "silver_taps", f"direction, {columns}")
        if row[0] == "ENTRY"
    ]


def rain(spark, precip_mm_by_hour):
    records = [
        {"timestamp": hour.isoformat(), "precip_mm": float(mm)}
        for hour, mm in precip_mm_by_hour.items()
    ]
    return deduplicate_hourly_weather(make_input_df(spark, "weather", records))


def test_rider_estimates_are_within_tolerance_at_every_grain(spark, large_data_dir):
    cards_by_group = defaultdict(list)
    for station, day, card in run_statement(
        large_data_dir, "silver_taps", "station_id, data, card_hash"
    ):
        month = day.replace(day=1)
        groups = (
            ("station_day", station, day),
            ("station_month", station, month),
            ("network_month", None, month),
        )
        for group in (*groups, ("network_all", None, None)):
            cards_by_group[group].append(card)
    estimates = collect_sorted_rows(riders.approx_unique_riders(spark, large_data_dir))
    assert {row[:3]: row[3] for row in estimates} == {
        group: len(cards) for group, cards in cards_by_group.items()
    }
    assert all(
        row[4] == pytest.approx(len(set(cards_by_group[row[:3]])), rel=0.05, abs=2)
        for row in estimates
    )


def test_frequent_cards_include_at_least_two_percent_and_exclude_below_one_percent(
    spark, large_data_dir
):
    card_counts = Counter(entries(large_data_dir, "station_id, card_hash"))
    station_counts = Counter(station for station, _ in card_counts.elements())
    reported = collect_sorted_rows(riders.approx_frequent_cards(spark, large_data_dir))
    required, allowed = (
        {
            pair
            for pair, count in card_counts.items()
            if count >= share * station_counts[pair[0]]
        }
        for share in (0.02, 0.01)
    )
    assert required <= {row[:2] for row in reported} <= allowed
    for station, card, estimate, total in reported:
        assert (
            total == station_counts[station]
            and abs(estimate - card_counts[station, card]) <= 0.005 * total
        )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    card_expr = "CASE WHEN id % 3 = 0 THEN 'staff' WHEN id % 150 IN (1, 2, 4) THEN 'two percent' ELSE string(id) END"
    taps_df = spark.range(0, 300_000, 1, 6).selectExpr(
        "'' AS station_id",
        "'ENTRY' AS direction",
        "DATE '2026-01-05' AS data",
        f"IF(id % 150 = 5, 'few', {card_expr}) AS card_hash",
    )
    frequent_cards = dict(
        collect_sorted_rows(riders.find_frequent_cards(taps_df), "card_hash", "entries")
    )
    assert frequent_cards == pytest.approx(
        {"staff": 100_000, "two percent": 6_000}, abs=0.005 * 300_000
    )
    estimates = collect_sorted_rows(
        riders.estimate_riders_by_grain(riders.build_daily_rider_sketches(taps_df)),
        "riders",
    )
    assert [rider_count for (rider_count,) in estimates] == pytest.approx(
        [192_003] * 4, rel=0.05
    )


def test_demand_forecast_outperforms_station_mean_baseline(spark, large_data_dir):
    forecasts_df = station_demand.demand_forecast(spark, large_data_dir)
    actual, baseline, forecast = np.array(
        collect_sorted_rows(forecasts_df, "actual", "baseline", "forecast")
    ).T
    rmse = [
        math.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (forecast, baseline)
    ]
    assert rmse[0] <= 0.8 * rmse[1] and forecast.min() >= 0
    assert list(station_demand.compute_forecast_rmse(forecasts_df)) == pytest.approx(
        rmse
    )

    counts = Counter(
        entries(large_data_dir, "station_id, date_trunc('hour', timestamp)")
    )
    holdout_hours = [
        datetime(2026, 1, 25) + timedelta(hours=hours) for hours in range(168)
    ]
    train_counts = Counter(
        station
        for station, hour in counts.elements()
        if datetime(2025, 12, 14) <= hour < holdout_hours[0]
    )
    expected = [
        (station_id, hour, counts[station_id, hour], total / 1008)
        for station_id, total in train_counts.items()
        for hour in holdout_hours
    ]
    assert_same_rows(collect_sorted_rows(forecasts_df.drop("forecast")), expected)


def test_holdout_taps_do_not_leak_into_forecast(spark):
    history = [
        tap(day=5),
        tap("08:30", day=5),
        tap(day=6),
        tap(day=1, station_id="too early"),
    ]
    holdout = [tap(day=7), tap("09:00", day=7, station_id="too new")]
    weather_df = rain(spark, {at("08:00", 5): 3, at("08:00", 7): 3})
    results = [
        collect_sorted_rows(
            station_demand.forecast_entries(
                make_cleaned_df(spark, TAPS, taps),
                weather_df,
                date(2026, 1, 5),
                date(2026, 1, 7),
            )
        )
        for taps in (history, history + holdout)
    ]
    assert [row[3:] for row in results[0]] == [row[3:] for row in results[1]]
    assert [row[:3] for row in results[1] if row[2]] == [("EST-01", at("08:00", 7), 1)]
    assert all(
        baseline == 3 / 48 and 0 <= forecast < 3
        for *_, baseline, forecast in results[1]
    )


def test_duration_model_outperforms_transport_mode_mean_baseline(spark, rough_data_dir):
    predictions_df = trip_models.trip_duration_model(spark, rough_data_dir)
    actual, baseline, predicted = np.array(
        collect_sorted_rows(
            predictions_df, "duration_min", "baseline_min", "predicted_min"
        )
    ).T
    mae = [np.abs(estimate - actual).mean() for estimate in (predicted, baseline)]
    assert mae[0] <= 0.7 * mae[1] and predicted.min() > 0
    assert list(trip_models.compute_duration_mae(predictions_df)) == pytest.approx(mae)

    holdout_sql = """
        SELECT trip_id, modal, duration_min,
               avg(duration_min) FILTER (trip_date < '2026-01-25') OVER (PARTITION BY modal)
        FROM trips WHERE departure_ts IS NOT NULL AND duration_min BETWEEN 1 AND 240 QUALIFY trip_date >= '2026-01-25'
    """
    assert_same_rows(
        collect_sorted_rows(predictions_df.drop("predicted_min")),
        connect_duckdb(rough_data_dir).sql(holdout_sql).fetchall(),
    )


def test_duration_model_handles_unseen_categories(spark):
    unknown_route = {"line_id": None, "origin_stop_id": None, "dest_stop_id": "?"}
    history = [
        make_trip("a", 1, duration_min=10),
        make_trip("b", 1, modal="metro", duration_min=30),
        make_trip("odd", 1, duration_min=1440),
    ]
    holdout = [
        make_trip("bus", duration_min=1),
        make_trip("same bus", duration_min=240),
        make_trip("ferry", modal="balsa", **unknown_route),
    ]
    trips_df = make_input_df(
        spark, "trips", [*history, *holdout, make_trip("never left", departure_ts=None)]
    )
    stops_df = make_input_df(
        spark, "stops", [{"stop_id": stop, "lat": 0.0, "lon": 0.0} for stop in "AB"]
    )
    weather_df = rain(spark, {})

    predictions_df = trip_models.predict_durations(
        trips_df, stops_df, weather_df, date(2026, 1, 2)
    )
    expected = [("bus", 10.0, 10.0), ("same bus", 10.0, 10.0), ("ferry", 20.0, 20.0)]
    assert_same_rows(
        collect_sorted_rows(predictions_df, "trip_id", "baseline_min", "predicted_min"),
        expected,
    )
    assert (
        collect_sorted_rows(
            trip_models.predict_durations(
                trips_df, stops_df, weather_df, date(2026, 1, 1)
            ),
            "predicted_min",
        )
        == []
    )


def test_late_departures_have_higher_risk_scores(spark, data_dir):
    scores_df = trip_models.late_departure_risk(spark, data_dir)
    rows = collect_sorted_rows(scores_df, "line_id", "scheduled_ts", "risk", "is_late")
    late_scores, on_time_scores = (
        np.array([row[2] for row in rows if row[3] is label]) for label in (True, False)
    )
    auc = (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2
    assert auc >= 0.7 and trip_models.compute_roc_auc(scores_df) == pytest.approx(auc)
    assert len({row[:2] for row in rows}) == len({row[:3] for row in rows})

    delays = (
        connect_duckdb(data_dir)
        .sql(load_statement("schedule_delay"))
        .filter("delay_minutes IS NOT NULL")
    )
    holdout = delays.filter(
        "trip_id IN (SELECT trip_id FROM trips WHERE trip_date >= '2026-01-25')"
    )
    expected = holdout.select(
        "trip_id, line_id, scheduled_ts, delay_minutes > 5"
    ).fetchall()
    assert_same_rows(collect_sorted_rows(scores_df.drop("risk")), expected)


@pytest.mark.parametrize(
    "history", [[], [make_trip(str(n), departure_ts=at("08:30")) for n in range(50)]]
)
def test_risk_is_valid_probability_with_empty_or_single_class_training_data(
    spark, history
):
    timetable_df = make_input_df(
        spark,
        "timetable",
        [
            {"line_id": line, "weekday": 1, "departures": [480]}
            for line in ("L001", "new")
        ],
    )
    holdout = [
        make_trip("seen", 12),
        make_trip("unseen", 12, line_id="new"),
        make_trip("unscheduled", 13),
    ]
    delays_df = compute_trip_delays(
        make_input_df(spark, "trips", history + holdout), timetable_df
    )
    scores_df = trip_models.score_lateness(
        delays_df, rain(spark, {}), date(2026, 1, 10)
    )
    assert [
        (trip_id, 0 < risk < 1)
        for trip_id, risk in collect_sorted_rows(scores_df, "trip_id", "risk")
    ] == [
        ("seen", True),
        ("unseen", True),
    ]
    assert trip_models.compute_roc_auc(scores_df) is None


def test_segments_have_low_variance_and_are_independent_of_partitioning(
    spark, data_dir
):
    segmented_df = segments.rider_segments(spark, data_dir)
    matrix = np.array(
        collect_sorted_rows(segmented_df, "segment", *segments.TRAVEL_FEATURES)
    )
    weighted_variances = [
        np.var(matrix[matrix[:, 0] == segment_id, 1:], axis=0).sum()
        * np.mean(matrix[:, 0] == segment_id)
        for segment_id in range(4)
    ]
    assert sum(weighted_variances) <= 0.55 * np.var(matrix[:, 1:], axis=0).sum()
    assert collect_sorted_rows(
        segments.with_segments(segmented_df.drop("segment").repartition(3))
    ) == collect_sorted_rows(segmented_df)


def test_segmentation_handles_fewer_distinct_feature_vectors_than_segments(spark):
    taps_per_card = {"a": 5, "b": 5, "rare": 4}
    taps = [
        tap(day=day, card_hash=card, event_id=f"{card}{day}")
        for card, count in taps_per_card.items()
        for day in range(1, count + 1)
    ]
    segmented_df = segments.with_segments(
        segments.build_travel_features(make_cleaned_df(spark, TAPS, taps))
    )
    assert collect_sorted_rows(segmented_df) == [
        (card, 5, 1.0, 0.0, 0.0, 0.0, 0.4, 0) for card in "ab"
    ]


def test_rain_effect_recovers_coefficients_or_returns_null_when_unidentifiable(spark):
    precip_mm_by_hour = {at("08:00"): 0, at("09:00"): 4, at("12:00"): 0, at("13:00"): 1}
    hours_by_line = {
        "exact": list(precip_mm_by_hour),
        "never wet": [at("08:00"), at("12:00")],
        "wet only at peak": [at("09:00"), at("12:00")],
    }
    trips = [
        make_trip(
            f"{line}{hour}{n}",
            line_id=line,
            departure_ts=hour,
            duration_min=10 + 2 * precip_mm_by_hour[hour],
        )
        for line, departure_hours in {**hours_by_line, "too few": [at("08:00")]}.items()
        for hour in departure_hours
        for n in range(5)
    ]
    fits = collect_sorted_rows(
        fit_rain_effect(
            make_input_df(spark, "trips", trips), rain(spark, precip_mm_by_hour)
        )
    )
    assert fits == [
        ("exact", 20, 10.0, 2.0, 0.0, 0.0),
        ("never wet", 10, *[None] * 4),
        ("wet only at peak", 10, *[None] * 4),
    ]
