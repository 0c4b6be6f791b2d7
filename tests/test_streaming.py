"""Tests for the streaming jobs on small inputs, restarting after each batch and replaying the last one."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pytest

from ridelake.jobs.quarantine import quarantine_table
from ridelake.operators.frames import create_local_df
from ridelake.plans.core.cleaning import silver_table
from ridelake.sources.feeds import BIKES, GPS, TAPS
from ridelake.streaming import bikes, fleet, incidents, ingest, rail
from ridelake.streaming.keyed import KeyedTable
from ridelake.streaming.runner import read_parquet_stream
from tests.builders import (
    at,
    bike,
    make_cleaned_df,
    make_document,
    make_input_df,
    reading,
    tap,
    write_files,
)
from tests.comparison import assert_same_rows, collect_sorted_rows


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a write, forcing a replay of that batch."""
    commits_dir = checkpoint / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


@pytest.fixture
def replay(spark, tmp_path):
    """Provide a job runner that returns the output rows after each batch and records the last run's `state_rows`."""

    def run(start_job, get_table, feed, batches, *columns, raw=False):
        source_dir, output_dir, checkpoint = (
            str(tmp_path / name) for name in ("watched", "live", "checkpoint")
        )

        def process_available(df):
            query = start_job(
                read_parquet_stream(spark, source_dir, dict(df.dtypes)),
                output_dir,
                checkpoint,
            )
            query.awaitTermination()
            run.state_rows = sum(
                operator["numRowsTotal"]
                for operator in json.loads(query.lastProgress.json)["stateOperators"]
            )
            return collect_sorted_rows(get_table(spark, output_dir).read(), *columns)

        results = []
        for batch_no, batch in enumerate(batches):
            records = [
                {"seq": 100 * batch_no + offset, **record}
                for offset, record in enumerate(batch)
            ]
            batch_df = (
                make_input_df(spark, feed.input_table, records)
                if raw
                else make_cleaned_df(spark, feed, records)
            )
            batch_df.write.mode("append").parquet(source_dir)
            results.append(process_available(batch_df))
        delete_last_commit(Path(checkpoint))
        assert process_available(batch_df) == results[-1]
        return results

    return run


def test_documents_are_written_to_silver_or_quarantine_exactly_once(spark, tmp_path):
    bronze, silver, checkpoint = (
        tmp_path / name for name in ("bronze", "silver", "checkpoint")
    )
    # The invalid records and corrupt files are synthetic test data.
    file_batches = [
        {
            "gps_onibus/1.json": make_document(
                reading("08:00"), reading("08:00"), reading("08:01", lat=95.0)
            ),
            "gps_onibus/2.json": "[",
        },
        {
            "gps_onibus/3.json": make_document(
                reading("08:00"), reading("08:01"), reading(day=1), reading(lat=None)
            ),
            "gps_onibus/4.json": "",
            "gps_onibus/5.json.tmp": make_document(reading("09:00")),
            "gps_onibus/_6.json": make_document(reading("10:00")),
        },
        {},
    ]
    for files in file_batches:
        if not files:
            delete_last_commit(checkpoint)
        ingest.start_silver_stream(
            spark, write_files(bronze, files), str(silver), str(checkpoint)
        ).awaitTermination()
        ingest.ingest_skipped_files(spark, str(bronze), str(silver))

    assert collect_sorted_rows(
        silver_table(spark, str(silver), GPS).read(), "file_path", "pos"
    ) == [
        ("gps_onibus/1.json", 0),
        ("gps_onibus/3.json", 2),
        ("gps_onibus/_6.json", 0),
    ]
    quarantined_df = quarantine_table(spark, str(silver), GPS).read()
    assert collect_sorted_rows(
        quarantined_df.selectExpr("right(file_path, 6)", "pos", "reason")
    ) == [
        ("1.json", 1, "duplicate"),
        ("1.json", 2, "bad_coordinates"),
        ("2.json", 0, "bad_file"),
        ("3.json", 0, "duplicate"),
        ("3.json", 1, "duplicate"),
        ("3.json", 3, "null_required"),
        ("4.json", 0, "bad_file"),
    ]


def test_tap_dedup_keeps_first_on_time_record_and_evicts_expired_state(replay):
    batches = [
        [
            tap("08:00", landed_at=at("08:02"), station_id="second"),
            tap(
                "08:00",
                landed_at=at("08:01"),
                station_id="first",
                timestamp="2026-01-05 05:00:00-03:00",
            ),
            tap("23:00", landed_at=at("08:05"), station_id="clock ahead"),
            tap("08:06", event_id=None),
            tap("08:10", station_id=None),
        ],
        [tap("07:59:59", landed_at=at("08:10"), station_id="too late")],
        [
            tap("08:00", landed_at=at("08:10"), station_id="third"),
            tap(
                "08:00",
                landed_at=at("08:10"),
                station_id="just in time",
                event_id="other",
            ),
            tap("12:00", station_id="same id", event_id="E5-08:00"),
        ],
        [
            tap("12:00", landed_at=at("12:01"), event_id="E5-08:00"),
            tap("12:01", station_id="last"),
        ],
    ]
    results = replay(
        ingest.start_tap_dedup,
        ingest.unique_taps_table,
        TAPS,
        batches,
        "station_id",
        raw=True,
    )
    assert results[-1] == [
        ("first",),
        ("just in time",),
        ("last",),
        ("same id",),
        (None,),
    ]
    assert replay.state_rows == 2


def test_hourly_demand_assigns_late_taps_by_event_time_and_counts_distinct_cards(
    replay,
):
    batches = [
        [tap("08:00"), tap("09:00", card_type=None, fare_paid=65535.0), tap("10:00")],
        [
            tap("08:59:59.999999", landed_at=at("12:00", day=20)),
            tap("08:30", card_hash="card-b", fare_paid=1.0),
        ],
    ]
    columns = (
        "window_start",
        "total_eventos",
        "receita_total",
        "ticket_medio",
        "passageiros_unicos",
    )
    initial_rows, updated_rows = replay(
        rail.start_hourly_demand, rail.hourly_demand_table, TAPS, batches, *columns
    )
    unchanged_rows = [
        (at("09:00"), 1, None, None, 1),
        (at("10:00"), 1, Decimal("5.50"), 5.5, 1),
    ]
    assert initial_rows == [(at("08:00"), 1, Decimal("5.50"), 5.5, 1), *unchanged_rows]
    assert updated_rows == [(at("08:00"), 3, Decimal("12.00"), 4.0, 2), *unchanged_rows]


def test_late_position_does_not_overwrite_newer_position(replay):
    batches = [
        [
            reading("08:00"),
            reading("09:00", status=None),
            reading(vehicle_id="quiet"),
            reading(vehicle_id="tied"),
        ],
        [
            reading("08:30"),
            reading(
                vehicle_id="tied", timestamp="2026-01-05 08:00:00", status="later seq"
            ),
        ],
    ]
    results = replay(
        fleet.start_fleet_positions,
        fleet.positions_table,
        GPS,
        batches,
        "vehicle_id",
        "status",
        "readings",
    )
    assert results[-1] == [
        ("BUS-0001", None, 3),
        ("quiet", "on_route", 1),
        ("tied", "later seq", 2),
    ]


def test_each_on_time_reading_falls_in_three_sliding_windows(replay):
    batches = [
        [
            reading("08:00", speed_kmh=5.0),
            reading("08:01", speed_kmh=130.0),
            reading("07:00", landed_at=at("08:01")),
        ],
        [
            reading("08:05", speed_kmh=35.0, landed_at=at("08:15")),
            reading("12:00", line_id="L002"),
        ],
        [reading("12:01", line_id="L002")],
    ]
    columns = ("window_start", "readings", "mean_speed_kmh", "otp_pct")
    results = replay(
        fleet.start_line_monitor, fleet.line_windows_table, GPS, batches, *columns
    )
    morning_windows = [
        ("07:50", 1, 5.0, 0.0),
        ("07:55", 2, 20.0, 50.0),
        ("08:00", 2, 20.0, 50.0),
        ("08:05", 1, 35.0, 100.0),
    ]
    noon_windows = [(start, 2, 30.0, 100.0) for start in ("11:50", "11:55", "12:00")]
    assert_same_rows(
        results[-1],
        [(at(start), *metrics) for start, *metrics in morning_windows + noon_windows],
    )
    assert replay.state_rows == len(noon_windows)


def test_late_reading_merges_two_delay_sessions_across_midnight(replay):
    def make_delayed_readings(day, *times, **overrides):
        return [reading(time, day, status="delayed", **overrides) for time in times]

    batches = [
        [
            *make_delayed_readings(5, "23:53", "23:55", "23:57", "23:58"),
            *make_delayed_readings(6, "00:02", "00:03"),
            *make_delayed_readings(6, "00:05:00.000001", "00:07", "00:09", "00:10"),
            *make_delayed_readings(5, "10:00", "10:02", "10:04", "10:06"),
            reading("23:54"),
        ],
        make_delayed_readings(6, "00:00", occupancy_pct=90),
    ]
    columns = ("start_ts", "end_ts", "readings", "max_occupancy_pct")
    morning_incident = (at("10:00"), at("10:06"), 4, 50)
    assert replay(
        incidents.start_delay_incidents,
        incidents.incidents_table,
        GPS,
        batches,
        *columns,
    ) == [
        [morning_incident, (at("23:53"), at("23:58"), 4, 50)],
        [morning_incident, (at("23:53"), at("00:03", day=6), 7, 90)],
    ]


def test_station_availability_decreases_when_bike_leaves(replay):
    batches = [
        [
            bike(battery_pct=80),
            bike(bike_id="B2", battery_pct=255),
            bike("07:00", station_id="ST-0"),
        ],
        [
            bike("09:00", station_id="ST-2", status="maintenance"),
            bike("09:00", bike_id="B2", status="in_use"),
            bike("08:30", bike_id="B2", station_id="ST-3"),
        ],
    ]
    columns = ("station_id", "available", "unavailable", "mean_battery_pct")
    assert replay(
        bikes.start_bike_gauge, bikes.gauge_table, BIKES, batches, *columns
    ) == [
        [("ST-0", 0, 0, None), ("ST-1", 2, 0, 80.0)],
        [
            ("ST-0", 0, 0, None),
            ("ST-1", 0, 0, None),
            ("ST-2", 0, 1, None),
            ("ST-3", 0, 0, None),
        ],
    ]


@pytest.mark.parametrize(
    ("start_job", "feed", "event"),
    [
        (
            fleet.start_fleet_positions,
            GPS,
            lambda key, **overrides: reading(vehicle_id=key, **overrides),
        ),
        (
            incidents.start_delay_incidents,
            GPS,
            lambda key, **overrides: reading(status="delayed", **overrides),
        ),
        (
            rail.start_hourly_demand,
            TAPS,
            lambda key, **overrides: tap(event_id=key, **overrides),
        ),
    ],
    ids=["positions", "incidents", "demand"],
)
def test_very_old_event_does_not_read_or_rewrite_existing_files(
    spark, tmp_path, start_job, feed, event
):
    def process_record(record):
        batch_df = make_cleaned_df(spark, feed, [record])
        batch_df.write.mode("append").parquet(f"{tmp_path}/watched")
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/watched", dict(batch_df.dtypes)
        )
        start_job(
            stream_df, f"{tmp_path}/job/live", f"{tmp_path}/job/checkpoint"
        ).awaitTermination()

    process_record(event("first"))
    # Deliberately corrupt the existing files so that any attempt to read them fails.
    existing_files = list((tmp_path / "job").rglob("*.parquet"))
    for path in existing_files:
        path.write_bytes(b"unreadable")
    process_record(event("second", timestamp="2000-01-01T00:00:00Z"))
    assert existing_files and all(
        path.read_bytes() == b"unreadable" for path in existing_files
    )


def test_bike_gauge_batch_writes_only_affected_stations(spark, replay, tmp_path):
    batches = [
        [bike(bike_id=f"B{n}", station_id=f"ST-{n}") for n in range(5)],
        [bike("09:00", station_id="ST-3")],
    ]
    replay(bikes.start_bike_gauge, bikes.gauge_table, BIKES, batches)
    written_df = spark.read.parquet(f"{tmp_path}/live/bike_gauge").filter(
        "batch_no = 1"
    )
    assert collect_sorted_rows(written_df, "station_id", "available") == [
        ("ST-1", 0),
        ("ST-3", 2),
    ]


def test_keyed_table_upsert_is_idempotent_across_ring_wraparound(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), "key", {"key": "int", "value": "int"}, ring=2
    )
    expected = {}
    for batch_no, keys in enumerate([[1, 2], [3], [2], [], [4]]):
        updates_df = create_local_df(
            spark, [(key, batch_no) for key in keys], "key int, value int"
        )
        for _ in range(2):
            table.upsert(updates_df, batch_no)
        assert dict(collect_sorted_rows(table.read(before=batch_no))) == expected
        expected |= dict.fromkeys(keys, batch_no)
    assert dict(collect_sorted_rows(table.read())) == expected


def test_entry_stays_open_until_exit_and_exit_is_rematched_to_intervening_entry(
    spark, replay, tmp_path
):
    batches = [
        [
            tap("08:00"),
            tap("08:01", card_hash="b"),
            tap("08:20", card_hash="b", direction="EXIT"),
            tap("07:59", card_hash="c"),
        ],
        [
            tap("08:15", card_hash="b", landed_at=at("08:25")),
            tap("10:10", card_hash="d", direction="EXIT"),
        ],
        [
            tap("10:00", direction="EXIT", landed_at=at("10:10")),
            tap("10:00:01", card_hash="c", direction="EXIT", landed_at=at("10:10")),
            tap("20:00", direction="EXIT"),
        ],
    ]
    results = replay(
        rail.start_entry_exit_match,
        rail.rides_table,
        TAPS,
        batches,
        "entry_ts",
        "exit_ts",
    )
    assert results[0] == [
        (at("07:59"), None),
        (at("08:00"), None),
        (at("08:01"), at("08:20")),
    ]
    assert results[-1] == [
        (at("07:59"), None),
        (at("08:00"), at("10:00")),
        (at("08:01"), None),
        (at("08:15"), at("08:20")),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/checkpoint/recent_taps/0"), "timestamp"
    ) == [(at("20:00"),)]
