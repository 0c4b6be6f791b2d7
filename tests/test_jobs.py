"""Tests for batch job writes: idempotency, failure recovery and partition isolation."""

from __future__ import annotations

import logging
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from ridelake.jobs import (
    Lake,
    adhoc,
    incremental,
    medallion,
    nightly,
    quarantine,
    release,
    silver,
    trips,
)
from ridelake.jobs.gold import BUILD_TIME_COLUMN, DEMAND, KPIS
from ridelake.plans.core.cleaning import clean, silver_table
from ridelake.plans.core.marts import load_kpis
from ridelake.session import default_settings
from ridelake.sources.feeds import GPS, TAPS
from ridelake.sources.files import RunLog
from ridelake.sources.schemas import TRIP_FIELDS, read_input
from ridelake.sources.tables import PartitionProfile, Table, publish
from tests.builders import (
    MONDAY,
    at,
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
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.failures import stopped_at

TUESDAY = date(2026, 1, 6)


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path))


def test_counters_reconcile_and_rerun_overwrites_table(spark, lake):
    records = [
        reading("08:00", speed_kmh=130.0),
        reading("08:00", speed_kmh=140.0),
        reading("08:01", speed_kmh=130.0, lat=95.0),
        reading("08:02", speed_kmh=130.0, lat=None),
        reading("08:02", lat=None),
        reading("08:00", day=6),
    ]
    silver.write_silver(
        make_input_df(spark, "gps_readings", [*records, reading(day=7)]),
        GPS,
        lake.silver,
    )
    counters = silver.write_silver(
        make_input_df(spark, "gps_readings", records), GPS, lake.silver
    )

    assert counters == silver.Counters(
        "gps_onibus",
        lidas=6,
        rejeitadas_nulos=2,
        rejeitadas_dedup=1,
        rejeitadas_outras=1,
        outliers=2,
        escritas=2,
    )
    silver_df = silver_table(spark, lake.silver, GPS).read()
    assert collect_sorted_rows(silver_df, "seq", "data", "tipo") == [
        (0, MONDAY, "onibus"),
        (5, TUESDAY, "onibus"),
    ]
    assert silver_df.select("_processed_at").dropna().distinct().count() == 1
    assert all(
        name.endswith(".snappy.parquet")
        for name in read_data_files(f"{lake.silver}/{GPS.silver_table}")
    )


def test_failed_overwrite_preserves_existing_rows(spark, lake):
    valid_df = spark.range(5).selectExpr("id", "DATE '2026-01-05' AS data")
    failing_df = valid_df.selectExpr(
        "IF(id = 3, raise_error('made-up fault'), id) AS id", "data"
    )
    table = Table(
        spark,
        f"{lake.gold}/by_day",
        {"id": "bigint", "data": "date"},
        layout=PartitionProfile.FEW,
    )
    for name, write in {
        "by_day": table.overwrite,
        "whole": lambda df: publish(df, "whole", lake.gold),
    }.items():
        write(valid_df)
        with pytest.raises(Exception, match="made-up fault"):
            write(failing_df)
        assert collect_sorted_rows(
            spark.read.parquet(f"{lake.gold}/{name}")
        ) == collect_sorted_rows(valid_df)


def test_default_setting_persists_until_last_context_exits(spark):
    first_context, second_context = (
        default_settings(spark, {"ridelake.made.up": value}) for value in "ab"
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("ridelake.made.up") == "a"
    assert spark.conf.get("ridelake.made.up", None) is None


def test_each_record_is_in_either_silver_or_quarantine(spark, data_dir, lake):
    rejected_df = silver.quarantine_rejects(spark, data_dir, lake.silver)
    for feed in (GPS, TAPS):
        valid_rows = collect_sorted_rows(
            silver_table(spark, lake.silver, feed).read(), "seq"
        )
        quarantined_rows = collect_sorted_rows(
            rejected_df.filter(rejected_df.source == feed.name), "seq"
        )
        assert valid_rows and sorted(
            valid_rows + quarantined_rows
        ) == collect_sorted_rows(read_input(spark, data_dir, feed.input_table), "seq")


@pytest.mark.parametrize("day", [None, MONDAY], ids=["full build", "build of one day"])
def test_build_then_incremental_merge_matches_full_build(spark, lake, day):
    invalid_taps = [
        tap(event_id="bad fare", fare_paid=-1.0),
        tap(event_id="bad time", timestamp="junk"),
    ]
    initial_df = make_input_df(
        spark, "gate_taps", [*invalid_taps, tap(event_id="kept")]
    )
    if day:
        silver.write_silver_day(initial_df, TAPS, day, lake.silver)
    else:
        silver.write_silver(initial_df, TAPS, lake.silver)
    incremental_taps = [
        tap(event_id=event_id, seq=10 + n)
        for n, event_id in enumerate(["bad fare", "bad time", "kept", "new"])
    ]
    incremental.merge_load(
        make_input_df(spark, "gate_taps", incremental_taps), TAPS, lake.silver, 1
    )
    assert collect_sorted_rows(
        silver_table(spark, lake.silver, TAPS).read(), "event_id", "seq"
    ) == [("kept", 2), ("new", 13)]


def test_sources_without_files_write_nothing_and_warn(spark, lake, caplog):
    with caplog.at_level(logging.WARNING):
        report = silver.clean_bronze(spark, lake.bronze, lake.silver)
    assert collect_sorted_rows(report.to_frame(spark)) == [
        (name, *[0] * 7, 0.0, False) for name in ("catracas", "gps_onibus")
    ]
    assert "gps_onibus has no readable records" in caplog.text
    assert not Path(lake.silver).exists()


def test_corrupt_and_rejected_records_are_quarantined_with_source_path(spark, lake):
    # The corrupt inputs are synthetic.
    file_contents = {
        "gps_onibus/a.json": make_document(
            reading(speed_kmh=1.0), reading(timestamp="junk")
        ),
        "gps_onibus/b.json": make_document(reading(speed_kmh=2.0)),
        "gps_onibus/c.json": '[{"speed_kmh": "n/d"}]',
        "gps_onibus/d.json": "",
    }
    report = silver.clean_bronze(
        spark,
        write_files(Path(lake.bronze), file_contents),
        lake.silver,
        feeds=[GPS],
        keep_rejects=True,
    )

    assert (report.sources[0].ilegiveis, report.quality_pct) == (
        2,
        pytest.approx(100 / 3),
    )
    quarantine_df = quarantine.quarantine_table(spark, lake.silver, GPS).read()
    assert collect_sorted_rows(
        quarantine_df,
        "reason",
        "file_path",
        "first_file_path",
        "timestamp",
        "damaged_text",
    ) == [
        ("bad_file", "gps_onibus/d.json", None, None, None),
        ("bad_record", "gps_onibus/c.json", None, None, '{"speed_kmh":"n/d"}'),
        ("bad_timestamp", "gps_onibus/a.json", None, "junk", None),
        (
            "duplicate",
            "gps_onibus/b.json",
            "gps_onibus/a.json",
            "2026-01-05T08:00:00Z",
            None,
        ),
    ]
    silver_files = read_data_files(lake.silver)
    with pytest.raises(ValueError, match="2 unreadable"):
        silver.clean_bronze(spark, lake.bronze, lake.silver, feeds=[GPS], strict=True)
    assert read_data_files(lake.silver) == silver_files


def test_medallion_pipeline_is_idempotent_and_gold_queries_are_read_only(spark, lake):
    file_contents = {
        "gps_onibus/a.json": make_document(reading(status="odd")),
        "catracas/a.json": make_document(tap(), tap(day=6)),
    }
    write_files(Path(lake.bronze), file_contents)
    for _ in range(2):
        run = medallion.run_medallion(spark, lake)
        assert run.checks.failed == ["stg_gps_onibus.status: accepted_values"]
        assert collect_sorted_rows(run.daily_summary()) == [
            (MONDAY, 1, 0, 1, 100.0, 1, 1, Decimal("5.50"), 1),
            (TUESDAY, 0, 0, 0, None, 1, 1, Decimal("5.50"), 1),
        ]

    assert len(adhoc.list_gold_tables(spark, lake.gold)) == 6
    gold_files = read_data_files(lake.gold)
    query = f"SELECT dia, {BUILD_TIME_COLUMN} IS NOT NULL FROM {DEMAND.name} ORDER BY dia DESC;"
    assert adhoc.query_gold(spark, lake.gold, query).collect() == [
        (TUESDAY, True),
        (MONDAY, True),
    ]
    with pytest.raises(ParseException):
        adhoc.query_gold(
            spark, lake.gold, f"INSERT INTO {KPIS.name} SELECT * FROM {KPIS.name}"
        )
    assert read_data_files(lake.gold) == gold_files


def test_reprocessing_overwrites_only_target_partition(spark, lake):
    initial_readings = [reading(day=4), reading(day=5), reading(day=6)]
    all_readings_df = make_input_df(
        spark,
        "gps_readings",
        [*initial_readings, reading("09:00"), reading("09:00", day=4), reading(day=7)],
    )
    silver.write_silver(
        make_input_df(spark, "gps_readings", initial_readings), GPS, lake.silver
    )
    sunday_files = read_data_files(f"{lake.silver}/gps_onibus_clean/data=2026-01-04")

    partition_counts_df = incremental.reprocess_gps_day(
        all_readings_df, MONDAY, lake.silver
    )
    assert collect_sorted_rows(partition_counts_df) == [
        (date(2026, 1, 4), 1, 1, 1, 0),
        (MONDAY, 1, 2, 1, 3),
        (TUESDAY, 1, 1, 1, 2),
    ]
    assert (
        read_data_files(f"{lake.silver}/gps_onibus_clean/data=2026-01-04")
        == sunday_files
    )

    invalid_first_duplicate_df = make_input_df(
        spark, "gps_readings", [*initial_readings, reading(day=6, seq=-1, lat=95.0)]
    )
    assert collect_sorted_rows(
        incremental.reprocess_gps_day(invalid_first_duplicate_df, TUESDAY, lake.silver)
    )[-1] == (
        TUESDAY,
        1,
        0,
        0,
        None,
    )


def test_merge_deduplicates_by_lowest_seq_across_loads(spark, lake):
    first_batch = [
        tap(event_id="repeated", seq=10),
        tap(event_id="blocked", seq=11, fare_paid=-1.0),
        tap(event_id="unblocked", seq=12, timestamp="junk"),
        tap(event_id="moved", seq=13, day=3),
        tap(event_id="withdrawn", seq=14),
    ]
    second_batch = [
        tap(event_id="repeated", seq=20, day=6),
        tap(event_id="blocked", seq=21),
        tap(event_id="unblocked", seq=2),
        tap(event_id="moved", seq=3, day=6),
        tap(event_id="withdrawn", seq=4, direction="sideways"),
    ]
    loads = {
        1: make_input_df(spark, "gate_taps", first_batch),
        2: make_input_df(spark, "gate_taps", second_batch),
    }
    incremental.merge_load(loads[1], TAPS, lake.silver, 1)
    with stopped_at(Table, "append"):
        incremental.merge_load(loads[2], TAPS, lake.silver, 2)
    incremental.merge_load(loads[2], TAPS, lake.silver, 2)

    silver_df = silver_table(spark, lake.silver, TAPS).read()
    assert collect_sorted_rows(silver_df, "event_id", "data", "load_no") == [
        ("moved", TUESDAY, 2),
        ("repeated", MONDAY, 1),
        ("unblocked", MONDAY, 2),
    ]
    merged_files = read_data_files(lake.silver)
    for load_no, load_df in loads.items():
        incremental.merge_load(load_df, TAPS, lake.silver, load_no)
    assert read_data_files(lake.silver) == merged_files


def test_incremental_mart_refresh_matches_full_build(spark, rough_data_dir, lake):
    readings_df, vehicles_df = (
        read_input(spark, rough_data_dir, name) for name in ("gps_readings", "vehicles")
    )
    before_cutoff = "landed_at < TIMESTAMP_NTZ '2026-01-06 12:00:00'"
    incremental.refresh_mart(
        KPIS, readings_df.filter(before_cutoff), lake.silver, lake.gold, 1, vehicles_df
    )
    initial_files = read_data_files(lake.gold)
    refreshed_df = incremental.refresh_kpis(
        readings_df.filter(f"NOT {before_cutoff}"),
        lake.silver,
        lake.gold,
        2,
        vehicles_df,
    )

    assert_same_rows(
        collect_sorted_rows(refreshed_df, *KPIS.columns),
        collect_sorted_rows(load_kpis(spark, rough_data_dir)),
    )
    initial_count = (
        clean(readings_df.filter(before_cutoff), GPS).filter("NOT is_outlier").count()
    )
    assert refreshed_df.selectExpr("sum(leituras_antes)").first()[0] == initial_count
    unaffected_files = {
        name: content
        for name, content in initial_files.items()
        if "dia=2025-12-1" in name
    }
    assert (
        unaffected_files
        and unaffected_files.items() <= read_data_files(lake.gold).items()
    )


def test_retried_refresh_clears_old_partition_of_moved_tap(spark, lake):
    higher_seq_df, lower_seq_df = (
        make_input_df(spark, "gate_taps", [tap(event_id="E", day=day, seq=-day)])
        for day in (5, 6)
    )
    incremental.refresh_mart(DEMAND, higher_seq_df, lake.silver, lake.gold, 1)
    with stopped_at(Table, "append"):
        incremental.refresh_mart(DEMAND, lower_seq_df, lake.silver, lake.gold, 2)
    incremental.refresh_mart(DEMAND, lower_seq_df, lake.silver, lake.gold, 2)
    assert collect_sorted_rows(DEMAND.read(spark, lake.gold), "data") == [
        (at("00:00", day=6),)
    ]


def test_day_failing_checks_keeps_previously_published_rows(spark, lake, caplog):
    release.release_days(
        DEMAND,
        DEMAND.stage(make_cleaned_df(spark, TAPS, [tap(day=5), tap(day=6)])),
        lake.gold,
    )
    updated_taps = [
        tap(day=5),
        tap("09:00", day=5, card_type="GOLD"),
        tap(day=6),
        tap("09:00", day=6),
    ]
    with caplog.at_level(logging.WARNING):
        result_df = release.release_days(
            DEMAND, DEMAND.stage(make_cleaned_df(spark, TAPS, updated_taps)), lake.gold
        )
    assert collect_sorted_rows(result_df.drop("mart")) == [
        (MONDAY, 1, False, 2, 1),
        (TUESDAY, 0, True, 2, 2),
    ]
    assert (
        "2026-01-05 is blocked by stg_catracas.card_type: accepted_values"
        in caplog.text
    )


def test_interrupted_extract_does_not_lose_or_duplicate_trips(spark, lake):
    source_df = make_input_df(
        spark, "trips", [make_trip(f"T{day}", day) for day in (4, 5, 6, 7)]
    )
    trips.extract_trips(source_df, lake.bronze, MONDAY)
    first_run_files = read_data_files(f"{lake.bronze}/viagens")
    with stopped_at(RunLog, "append"):
        trips.extract_trips(source_df, lake.bronze, TUESDAY)
    assert collect_sorted_rows(
        trips.read_extracted_trips(spark, lake.bronze), "trip_id"
    ) == [("T4",), ("T5",)]

    for cutoff in (date(2026, 1, 1), TUESDAY):
        trips.extract_trips(source_df, lake.bronze, cutoff)
    assert collect_sorted_rows(
        trips.read_extracted_trips(spark, lake.bronze), "trip_id", "run_no"
    ) == [("T4", 1), ("T5", 1), ("T6", 3)]
    assert first_run_files.items() < read_data_files(f"{lake.bronze}/viagens").items()


def test_trip_files_are_parsed_strictly_and_deduplicated_to_first_valid_record(
    spark, lake
):
    # The malformed records are synthetic.
    malformed_trips = [
        make_trip("too many", line_id="a,b"),
        make_trip("decimal comma", fare_paid='"5,50"'),
        make_trip("too dear", fare_paid="10000.00"),
        make_trip("day first", trip_date="05/01/2026"),
        make_trip("year only", trip_date="2026"),
        make_trip("half a cent", fare_paid="5.555"),
        make_trip("no time of day", departure_ts="2026-01-05"),
        make_trip("too long a ride", duration_min=40000),
        make_trip("open quote", line_id='"L1'),
    ]
    first_batch = [
        make_trip("T1", modal="balsa"),
        make_trip(None),
        make_trip("T2", line_id='"L7, ""x"""'),
        make_trip("T2"),
        make_trip("T3", line_id="x" * 21),
    ]
    second_batch = [
        make_trip("T2"),
        make_trip("T1", line_id=" L1 ", arrival_ts=at("07:00")),
    ]
    file_contents = {
        "viagens/a/1 +.csv": make_trips_csv(*malformed_trips, *first_batch)
        + "too,few\n",
        "viagens/b/_retry.csv": make_trips_csv(*second_batch, newline="\r\n"),
    }
    counters = trips.clean_trip_files(
        spark, write_files(Path(lake.bronze), file_contents), lake.silver
    )

    assert counters == silver.Counters(
        "viagens",
        ilegiveis=10,
        lidas=7,
        rejeitadas_nulos=1,
        rejeitadas_dedup=2,
        rejeitadas_outras=2,
        escritas=2,
    )
    silver_df = trips.get_trips_table(spark, lake.silver).read()
    assert collect_sorted_rows(
        silver_df, "trip_id", "line_id", "arrival_before_departure", "file_path"
    ) == [
        ("T1", " L1 ", True, "viagens/b/_retry.csv"),
        ("T2", 'L7, "x"', False, "viagens/a/1 +.csv"),
    ]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(quarantine.quarantine_folder(lake.silver, "viagens")),
        "reason",
        "raw_text",
    )
    assert len(quarantined_rows) == 13 and ("malformed", "too,few") in quarantined_rows


def test_extracted_trips_reach_silver_unchanged(spark, lake):
    source_df = make_input_df(
        spark,
        "trips",
        [
            make_trip("A", line_id="two\r\nlines"),
            make_trip("B", line_id=""),
            make_trip("C", line_id='"\n'),
        ],
    )
    trips.extract_trips(source_df, lake.bronze, MONDAY)
    trips.clean_trip_files(spark, lake.bronze, lake.silver)
    assert collect_sorted_rows(
        trips.get_trips_table(spark, lake.silver).read(), *TRIP_FIELDS
    ) == collect_sorted_rows(source_df)


def test_merge_changes_upserts_trips_idempotently_across_partitions(spark, lake):
    table = trips.get_trips_table(spark, lake.silver)
    table.overwrite(
        make_input_df(
            spark,
            "trips",
            [
                make_trip("kept", 3),
                make_trip("moved", 4),
                make_trip("changed", 5),
                make_trip("beside", 5),
            ],
        )
    )
    unaffected_files = read_data_files(f"{table.path}/trip_date=2026-01-03")
    changes = [
        make_trip("moved", 6, change_id=1),
        make_trip("changed", change_id=2, line_id="old"),
        *[make_trip("changed", change_id=3, line_id=None)] * 2,
        *[make_trip("changed", change_id=4, modal="Onibus")] * 2,
        make_trip("new", change_id=5),
    ]
    for batch in (changes, changes, changes[1:2]):
        trips.merge_changes(make_input_df(spark, "trip_changes", batch), lake.silver)
        assert collect_sorted_rows(
            table.read().selectExpr(
                "trip_id", "day(trip_date)", "line_id", "action", "change_id"
            )
        ) == [
            ("beside", 5, "L001", None, None),
            ("changed", 5, None, "updated", 3),
            ("kept", 3, "L001", None, None),
            ("moved", 6, "L001", "updated", 1),
            ("new", 5, "L001", "inserted", 5),
        ]
    assert read_data_files(f"{table.path}/trip_date=2026-01-03") == unaffected_files
    quarantine_df = spark.read.parquet(
        quarantine.quarantine_folder(lake.silver, "trip_changes")
    )
    assert collect_sorted_rows(quarantine_df, "change_id", "reason") == [
        (4, "modal_accepted_values")
    ]


def test_nightly_batch_resumes_after_failure_and_missing_partition_fails_only_its_day(
    spark, lake
):
    before_cutoff = at("02:59:59", day=6)
    at_cutoff = at("03:00", day=6)
    readings = [
        reading(),
        reading("09:00", landed_at=before_cutoff),
        reading("10:00", landed_at=at_cutoff),
        reading(day=6),
    ]
    input_dfs = (
        make_input_df(spark, "gps_readings", readings),
        make_input_df(spark, "gate_taps", [tap()]),
        make_input_df(spark, "trips", [make_trip("T")]),
    )
    batch = nightly.NightlyBatch(*input_dfs, vehicles=None, lake=lake)

    with stopped_at(type(KPIS), "rebuild"):
        batch.run(MONDAY)
    assert batch.status(MONDAY) == "failed"
    silver_files = read_data_files(lake.silver)
    batch.run(MONDAY)
    with pytest.raises(
        nightly.MissingPartitionError, match="catracas/ano=2026/mes=01/dia=06"
    ):
        batch.run(TUESDAY)

    assert read_data_files(lake.silver) == silver_files
    assert [entry["stage"] for entry in batch.history(MONDAY)] == [
        "bronze",
        "extract",
        "silver",
        "gold",
        "gold",
        "checks",
    ]
    assert collect_sorted_rows(batch.summary([MONDAY, TUESDAY])) == [
        (MONDAY, "done", 1, 2, 1, 1, 1),
        (TUESDAY, "missing_partition", *[0] * 5),
    ]
