"""Landing and reading Bronze. All damaged files and odd texts here are made up for the tests."""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from ridelake.jobs import landing
from ridelake.plans.quality.bronze_audit import (
    profile_json_fields,
    summarize_layer_files,
)
from ridelake.sources import bronze, files, trips
from ridelake.sources.feeds import GPS, TAPS
from ridelake.sources.schemas import TRIP_FIELDS
from tests.builders import (
    MONDAY,
    at,
    read_data_files,
    make_input_df,
    reading,
    tap,
    make_trip,
    write_files,
)
from tests.comparison import assert_same_rows, collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "crlf\r\n",
    "\r",
    "back\\slash\\",
    "São",
    "#1",
    "null",
]


def scan(spark, tmp_path, bodies, *columns):
    bronze_dir = write_files(
        tmp_path, {f"gps_onibus/{name}": body for name, body in bodies.items()}
    )
    rows = collect_sorted_rows(
        bronze.scan_documents(spark, bronze_dir, GPS),
        "file_path",
        "pos",
        "error",
        *columns,
    )
    return [(path.removeprefix("gps_onibus/"), *rest) for path, *rest in rows]


def test_reads_arrays_and_single_records_recursively(spark, tmp_path):
    bodies = {
        "a b+100%.json": '\n [{"lat": 1, "status": "a}, {b]"}, {"more": {"lat": 9}, "LAT": 9, "status": "S\\u00e3o"}] ',
        "status=folder/deep/one.json": json.dumps(
            {"status": "alone", "lat": 2.5}, indent=2
        ),
        ".hidden.json": '{"lat": 4}',
        "_hidden/a.json": '{"lat": 5}',
        "_not=hidden/a.json": '{"lat": 6}',
        "nothing.json": "[]",
        "unfinished.json.tmp": '[{"lat": 3}]',
    }
    assert scan(spark, tmp_path, bodies, "lat", "status") == [
        (".hidden.json", 0, None, 4.0, None),
        ("_hidden/a.json", 0, None, 5.0, None),
        ("_not=hidden/a.json", 0, None, 6.0, None),
        ("a b+100%.json", 0, None, 1.0, "a}, {b]"),
        ("a b+100%.json", 1, None, None, "São"),
        ("status=folder/deep/one.json", 0, None, 2.5, "alone"),
    ]


def test_malformed_json_file_yields_one_error_row(spark, tmp_path):
    malformed = [
        "",
        " \n",
        '[{"lat": 1}, {"la',
        "[{}] x",
        "[{}]]",
        "{}, {}",
        "[{}], [{}]",
        "{}\n{}",
        "{'lat': 1}",
        "[{},]",
    ]
    bodies = {
        f"{i:02d}.json": body
        for i, body in enumerate([*malformed, '{"lat": NaN}', b'{"status": "\xff"}'])
    }
    assert scan(spark, tmp_path, bodies, "lat") == [
        (name, 0, "bad_file", None) for name in bodies
    ]


def test_invalid_record_does_not_affect_other_records(spark, tmp_path):
    type_mismatches = [
        {"lat": "1.5"},
        {"lat": "NaN"},
        {"lat": ""},
        {"lat": [1]},
        {"occupancy_pct": 1.5},
        {"occupancy_pct": 2**70},
    ]
    invalid_records = [
        None,
        204,
        "ping",
        '{"status": "text"}',
        [{}],
        {"door_open": "true"},
        *type_mismatches,
    ]
    elements = [
        {"status": "first"},
        *(
            {**record, "status": "x"} if isinstance(record, dict) else record
            for record in invalid_records
        ),
        {"status": '{"'},
    ]
    assert scan(spark, tmp_path, {"a.json": json.dumps(elements)}, "status") == [
        ("a.json", 0, None, "first"),
        *(("a.json", i + 1, "bad_record", None) for i in range(len(invalid_records))),
        ("a.json", len(invalid_records) + 1, None, '{"'),
    ]


def test_string_fields_keep_non_string_values_as_json(spark, tmp_path):
    body = '{"schema_version": 1.0, "line_id": 7, "status": {"ok": [true]}}'
    assert scan(
        spark, tmp_path, {"a.json": body}, "schema_version", "line_id", "status"
    ) == [("a.json", 0, None, "1.0", "7", '{"ok":[true]}')]


def test_missing_or_empty_directory_yields_no_records(spark, tmp_path):
    assert scan(spark, tmp_path, {}) == []
    (tmp_path / "gps_onibus").mkdir()
    assert scan(spark, tmp_path, {}) == []
    assert (
        collect_sorted_rows(summarize_layer_files(spark, str(tmp_path / "absent")))
        == []
    )


def test_inventory_counts_all_files_and_reports_sizes_in_bytes(spark, tmp_path):
    bodies = {
        "gps/ano=2026/mes=01/dia=05/hora=08/a.json": "ção",
        "gps/ano=2026/mes=01/dia=05/hora=09/_empty.tmp": "",
        "gps/ano=2026/mes=02/dia=30/b.json": "12",
        "gps/loose.txt": "1",
        "clean/data=2026-01-05/part.parquet": "123",
    }
    assert collect_sorted_rows(
        summarize_layer_files(spark, write_files(tmp_path, bodies))
    ) == [
        ("clean", None, 1, 3, 3, 0),
        ("gps", MONDAY, 2, 5, 5, 1),
        ("gps", None, 2, 3, 2, 0),
    ]
    assert collect_sorted_rows(
        summarize_layer_files(spark, str(tmp_path), date_partitions=True)
    )[0] == ("clean", MONDAY, 1, 3, 3, 0)


def test_each_line_of_a_split_file_is_read_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_SPLIT_BYTES", 4)
    input_dir = write_files(
        tmp_path, {"a.txt": "abc\nde\r\n\nfghijklmnop\nq", "empty.txt": ""}
    )
    lines_df = files.read_listed_lines(files.list_files(spark, input_dir), input_dir)
    assert collect_sorted_rows(lines_df, "offset", "content") == [
        (0, b"abc"),
        (4, b"de"),
        (9, b"fghijklmnop"),
        (21, b"q"),
    ]


def test_field_profile_counts_each_record_once_per_type_and_handles_large_numbers(
    spark,
):
    body = '[{"lat": 1, "lat": 2, "v1e400": 1e400}, {"lat": 1, "lat": "\\"123"}]'
    files_df = make_input_df(
        spark, "bronze_files", [{"file_path": "catracas/1.json", "body": body}]
    )
    assert collect_sorted_rows(
        profile_json_fields(files_df), "field", "json_type", "records"
    ) == [
        ("lat", "number", 2),
        ("lat", "string", 1),
        ("v1e400", "number", 1),
    ]


def test_field_profile_reports_top_level_fields_of_valid_files(spark):
    bodies = {
        "catracas/1.json": '[{"fare_paid": "5", "lat": {"deep": 1}}, {"fare_paid": -5e0, "Gate_id": null}, 7]',
        "catracas/2.json": '{"fare_paid": 0, "flags": [], "ok": false}',
        "catracas/3.json": '[{"cut": 1}',
        "catracas/4.json.tmp": '{"unfinished": 1}',
        "other/5.json": '{"foreign": 1}',
    }
    file_records = [
        {"file_path": path, "body": body, "landed_at": at(f"0{n}:00")}
        for n, (path, body) in enumerate(bodies.items())
    ]
    assert collect_sorted_rows(
        profile_json_fields(make_input_df(spark, "bronze_files", file_records)).drop(
            "source"
        )
    ) == [
        ("Gate_id", "null", 1, 1, at("00:00"), False),
        ("fare_paid", "number", 2, 2, at("00:00"), True),
        ("fare_paid", "string", 1, 1, at("00:00"), True),
        ("flags", "array", 1, 1, at("01:00"), False),
        ("lat", "object", 1, 1, at("00:00"), False),
        ("ok", "boolean", 1, 1, at("01:00"), False),
    ]


def test_landed_readings_round_trip_and_existing_files_are_preserved(spark, tmp_path):
    records = [reading(status=text, timestamp=text) for text in EDGE_CASE_TEXTS]
    records += [
        reading(
            speed_kmh=math.nan,
            lat=None,
            lon=-math.inf,
            landed_at=datetime(2026, 3, 8, 2, 30, 0, 123456),
        )
    ]
    readings_df = make_input_df(spark, "gps_readings", records)
    landing.land_readings(readings_df.filter("seq < 5"), str(tmp_path))
    first_batch_files = read_data_files(tmp_path)
    landing.land_readings(readings_df.filter("seq >= 5"), str(tmp_path))

    assert first_batch_files.items() < read_data_files(tmp_path).items()
    assert_same_rows(
        collect_sorted_rows(
            bronze.read_lines(spark, str(tmp_path), GPS), *readings_df.columns
        ),
        collect_sorted_rows(readings_df),
    )
    assert collect_sorted_rows(
        bronze.read_lines(spark, str(tmp_path), GPS, date(2026, 3, 8)), "seq", "dia"
    ) == [(13, "08")]
    assert collect_sorted_rows(
        landing.summarize_landed_readings(spark, str(tmp_path))
    ) == [
        ("gps_onibus/ano=2026/mes=01/dia=05/hora=08", 13, 1, 0, 12, 13),
        ("gps_onibus/ano=2026/mes=03/dia=08/hora=02", 1, 1, 13, 13, 0),
    ]


def test_card_ids_and_salt_are_not_written_to_bronze(spark, tmp_path):
    buffered_taps = [
        {**tap(day=day), "card_id": "CARD-77", "sent_at": at("09:00", day)}
        for day in (6, 5, 5)
    ]
    landing.land_taps(
        make_input_df(spark, "gate_buffer", buffered_taps),
        str(tmp_path),
        salt="made-up-salt",
    )

    written_bytes = b"".join(read_data_files(tmp_path).values())
    assert not any(
        secret in written_bytes for secret in (b"CARD-77", b"card_id", b"made-up-salt")
    )
    landed_rows = collect_sorted_rows(
        bronze.read_lines(spark, str(tmp_path), TAPS), "seq", "dia", "card_hash"
    )
    assert [day for _, day, _ in landed_rows] == ["05", "05", "06"]
    assert len({card_hash for _, _, card_hash in landed_rows}) == 1


def test_land_taps_requires_a_salt(spark, tmp_path):
    with pytest.raises(ValueError, match="salt"):
        landing.land_taps(
            make_input_df(spark, "gate_buffer", []), str(tmp_path), salt=""
        )


def test_landed_trips_round_trip(spark, tmp_path):
    records = [
        make_trip(text, line_id=text, vehicle_id=None, created_at=at("08:00:00.000001"))
        for text in EDGE_CASE_TEXTS
    ]
    source_df = make_input_df(
        spark,
        "trips",
        [*records, make_trip("bare", day=6, fare_paid=None, departure_ts=None)],
    )
    trips.land_days(source_df, str(tmp_path))
    assert collect_sorted_rows(
        trips.read_landed_days(spark, str(tmp_path)), *TRIP_FIELDS
    ) == collect_sorted_rows(source_df)
    single_day_df = trips.read_landed_days(spark, str(tmp_path), [date(2026, 1, 6)])
    assert collect_sorted_rows(single_day_df, "trip_id", "folder") == [
        ("bare", "viagens/ano=2026/mes=01/dia=06")
    ]


def test_jdbc_read_partitions_trips_by_day(spark, tmp_path):
    # Spark bundles Derby, which runs in-process and opens no port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:ticketing;create=true"
    source_df = make_input_df(
        spark,
        "trips",
        [
            make_trip(f"T{day}", day, fare_paid=Decimal(day), passengers=None)
            for day in range(1, 9)
        ],
    )
    source_df.drop("passengers").coalesce(1).write.jdbc(url, "trips")

    result_df = trips.read_database(
        spark, url, "trips", date(2026, 1, 4), date(2026, 1, 6)
    )
    assert result_df.rdd.getNumPartitions() == 3
    assert collect_sorted_rows(result_df) == collect_sorted_rows(source_df)
