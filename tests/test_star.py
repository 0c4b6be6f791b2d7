"""Tests for incremental star schema refreshes, nightly Bronze file loads, weather ingestion and compaction."""

from __future__ import annotations

import json
import os
from datetime import UTC, date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest

from ridelake.jobs import Lake, compaction, trips, weather
from ridelake.jobs.incremental import merge_load
from ridelake.jobs.nightly_files import NightlyFiles
from ridelake.jobs.stages import MissingPartitionError
from ridelake.jobs.star import StarSchema
from ridelake.plans.bikes.usage import reconstruct_trips
from ridelake.plans.trips.facts import trips_daily
from ridelake.plans.weather.hours import load_weather
from ridelake.sources import files
from ridelake.sources.feeds import BIKES
from tests.builders import (
    MONDAY,
    at,
    bike,
    make_cleaned_df,
    make_trips_csv,
    read_data_files,
    make_document,
    make_input_df,
    reading,
    tap,
    make_trip,
    write_files,
)
from tests.comparison import collect_sorted_rows
from tests.failures import SimulatedFailure


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path))


def changed_folders(before, after):
    return {
        str(Path(name).parent)
        for name, _ in before.items() ^ after.items()
        if not name.startswith("_")
    }


def test_corrections_and_late_bike_readings_rewrite_only_affected_partitions(
    spark, lake
):
    initial_readings = [
        bike(day=1, bike_id="settled", status="in_use"),
        bike("09:00", day=1, bike_id="settled"),
        bike(day=2, bike_id="closed", status="in_use"),
        *(bike(day=day, bike_id="split", status="in_use") for day in (3, 8)),
        bike(day=9, bike_id="lengthened", status="in_use"),
    ]
    late_readings = [
        bike(day=7, bike_id=name, seq=10 + n)
        for n, name in enumerate(["settled", "closed", "split"])
    ]
    late_readings.append(bike(day=7, bike_id="lengthened", status="in_use", seq=20))
    trips.store_trips(
        make_input_df(
            spark,
            "trips",
            [make_trip("kept", 3), make_trip("moved", 4), make_trip("repriced", 5)],
        ),
        lake.silver,
    )
    merge_load(
        make_input_df(spark, "bike_readings", initial_readings), BIKES, lake.silver, 1
    )
    star = StarSchema(lake.silver, lake.gold, make_input_df(spark, "timetable", []))
    report = star.build(
        make_input_df(spark, "vehicles", [{"vehicle_id": "twice"}] * 2),
        make_input_df(spark, "stops", []),
        MONDAY,
    )
    assert report.failed == ["dim_veiculos.vehicle_id: unique"]
    assert (spark.table("stg_viagens").count(), spark.table("stg_bikes").count()) == (
        3,
        6,
    )
    initial_files = read_data_files(lake.gold)

    changes = [
        make_trip("moved", 6, change_id=1),
        make_trip("repriced", change_id=2, fare_paid=Decimal("9.00")),
    ]
    trips.merge_changes(make_input_df(spark, "trip_changes", changes), lake.silver)
    merge_load(
        make_input_df(spark, "bike_readings", late_readings), BIKES, lake.silver, 2
    )
    star.refresh_facts()
    refreshed_files = read_data_files(lake.gold)
    fact_dfs = star.facts()
    assert collect_sorted_rows(
        fact_dfs["fct_receita_diaria"].selectExpr("day(data)", "receita")
    ) == [(3, 5.5), (5, 9), (6, 5.5)]
    full_refresh_df = reconstruct_trips(
        make_cleaned_df(spark, BIKES, initial_readings + late_readings)
    )
    assert collect_sorted_rows(
        fact_dfs["fct_trips_bikes"], *full_refresh_df.columns
    ) == collect_sorted_rows(full_refresh_df)
    trip_fact_prefixes = (
        "fct_receita_diaria/data",
        "fct_viagens_diarias/trip_date",
        "kpi_otp_diario/trip_date",
    )
    assert changed_folders(initial_files, refreshed_files) == {
        *(
            f"{prefix}=2026-01-0{day}"
            for prefix in trip_fact_prefixes
            for day in (4, 5, 6)
        ),
        *(f"fct_trips_bikes/data=2026-01-0{day}" for day in (2, 3, 7, 8, 9)),
    }
    assert not Path(lake.gold, "fct_receita_diaria/data=2026-01-04").exists()

    star.refresh_facts()
    assert read_data_files(lake.gold) == refreshed_files
    assert collect_sorted_rows(
        trips_daily(spark, lake.silver).selectExpr("day(trip_date)")
    ) == [(3,), (5,), (6,)]


def test_bike_trip_reopens_when_closing_reading_is_retracted(spark, lake):
    star = StarSchema(lake.silver, lake.gold, make_input_df(spark, "timetable", []))
    loads = [[bike(day=4, status="in_use"), bike()], [bike(seq=-1, lat=95.0)]]
    for load_no, (records, expected_end_ts) in enumerate(
        zip(loads, [at("08:00"), None])
    ):
        merge_load(
            make_input_df(spark, "bike_readings", records), BIKES, lake.silver, load_no
        )
        star.refresh_facts()
        assert collect_sorted_rows(
            star.facts()["fct_trips_bikes"], "start_ts", "end_ts"
        ) == [(at("08:00", day=4), expected_end_ts)]


def test_nightly_run_catches_up_after_missed_and_interrupted_runs(spark, lake):
    def write_bronze_files(landed_at, day, **content_by_source):
        for source, content in content_by_source.items():
            name = f"{source}/ano=2026/mes=01/dia=0{day}/{landed_at:%d%H%M}.{'csv' if source == 'viagens' else 'json'}"
            write_files(Path(lake.bronze), {name: content})
            os.utime(
                Path(lake.bronze, name),
                (landed_at.replace(tzinfo=UTC).timestamp(),) * 2,
            )

    def make_feed_documents(day):
        builders = {"gps_onibus": reading, "catracas": tap, "bikes_iot": bike}
        return {
            source: make_document(make_event(day=day), make_event())
            for source, make_event in builders.items()
        }

    write_bronze_files(
        at("12:00"),
        5,
        **make_feed_documents(5),
        viagens=make_trips_csv(make_trip("resent")),
    )
    write_bronze_files(
        at("03:00", day=6),
        4,
        viagens=make_trips_csv(make_trip("resent", 4), make_trip(None)),
    )
    write_bronze_files(at("12:00", day=6), 6, gps_onibus=make_document(reading(day=6)))
    write_bronze_files(at("12:00", day=7), 7, **make_feed_documents(7))
    # The corrupt file is synthetic test data.
    write_bronze_files(at("02:59", day=8), 8, catracas="[{")
    write_bronze_files(at("03:00", day=8), 8, **make_feed_documents(8))

    nightly_job = NightlyFiles(
        lake, make_input_df(spark, "timetable", []), json_lines=()
    )
    nightly_job.run(MONDAY, until="silver")
    with pytest.raises(
        MissingPartitionError, match="catracas/ano=2026/mes=01/dia=06, bikes_iot/"
    ):
        nightly_job.run(date(2026, 1, 6))
    nightly_job.run(date(2026, 1, 7))

    assert [nightly_job.status(date(2026, 1, day)) for day in (5, 6, 7)] == [
        "done",
        "missing_partition",
        "done",
    ]
    counts = dict(
        collect_sorted_rows(nightly_job.summary(date(2026, 1, 7)), "model", "row_count")
    )
    assert (
        counts["kpi_operacional_diario"],
        counts["catracas_clean"],
        counts["viagens_clean"],
    ) == (3, 2, 1)
    assert collect_sorted_rows(
        spark.read.parquet(f"{lake.gold}/fct_viagens_diarias"), "trip_date"
    ) == [(date(2026, 1, 4),)]
    merge_counters = files.RunLog(
        spark, f"{lake.gold}/_runs/nightly_files/2026-01-07"
    ).entries()[1]["counters"]
    assert [
        (c["fonte"], c["ilegiveis"], c["lidas"], c["rejeitadas_dedup"], c["escritas"])
        for c in merge_counters
    ] == [
        ("gps_onibus", 0, 3, 1, 2),
        ("catracas", 1, 2, 1, 1),
        ("bikes_iot", 0, 2, 1, 1),
        ("viagens", 0, 2, 0, 1),
    ]


def test_weather_files_with_mixed_json_layouts_load_into_silver(spark, lake):
    assert weather.clean_weather_files(spark, lake.bronze, lake.silver).count() == 0
    record = {"timestamp": "2026-01-05T08:10:00Z", "precip_mm": 2.5}
    # The invalid records and corrupt file are synthetic test data.
    content_by_path = {
        "clima/a/1.json": json.dumps(
            [
                {**record, "seq": 7, "precip_mm": 0},
                "junk",
                {**record, "precip_mm": -9999},
            ]
        ),
        "clima/b/2.json": json.dumps(
            {"wind": {"seq": 9}, "seq": 3, **record}, indent=2
        ),
        "clima/b/3.json": "{",
    }
    hourly_df = weather.clean_weather_files(
        spark, write_files(Path(lake.bronze), content_by_path), lake.silver
    )
    assert collect_sorted_rows(hourly_df) == [(at("08:00"), 2.5, True, 3, "clima/b", 2)]
    assert collect_sorted_rows(load_weather(spark, lake.silver)) == [
        (at("08:00"), 2.5, True, 3)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{lake.silver}/quarantine/clima"), "reason"
    ) == [("bad_file",), ("bad_record",)]


def test_compaction_minimizes_file_count_and_recovers_from_interrupted_swap(
    spark, lake
):
    path = f"{lake.silver}/events"
    assert compaction.compact(trips.get_trips_table(spark, lake.silver)) == []
    for day, num_rows, num_partitions in [(4, 3, 1), (5, 23, 7), (6, 12, 1), (7, 4, 2)]:
        df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            "nullif(id, 1) AS id", f"make_date(2026, 1, {day}) AS data"
        )
        df.write.parquet(path, mode="append", partitionBy="data")
    table = compaction.load_stored_table(spark, path)
    expected_rows = collect_sorted_rows(table.read())
    already_compact_files = read_data_files(f"{path}/data=2026-01-04")

    def fail_on_staged_move(spark, source, target, original_move=files.move):
        if "_drafts" in source:
            raise SimulatedFailure
        original_move(spark, source, target)

    with mock.patch.object(files, "move", fail_on_staged_move), pytest.raises(
        SimulatedFailure
    ):
        compaction.compact(table, max_rows=10)
    assert compaction.compact(table, max_rows=10) == ["2026-01-06", "2026-01-07"]
    assert collect_sorted_rows(table.read()) == expected_rows
    assert [
        count for _, count in collect_sorted_rows(compaction.count_files(table))
    ] == [1, 3, 2, 1]
    assert read_data_files(f"{path}/data=2026-01-04") == already_compact_files
    assert compaction.compact(table, max_rows=10) == []
