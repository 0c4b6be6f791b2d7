"""End-to-end tests that run CLI commands in the order an operator would."""

from __future__ import annotations

import os
import shlex
from datetime import UTC

import pytest

from ridelake.cli import main
from ridelake.streaming.fleet import line_windows_table
from ridelake.streaming.rail import hourly_demand_table
from tests.builders import (
    at,
    bike,
    make_document,
    make_input_df,
    reading,
    tap,
    make_trip,
    write_files,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path``, checks the exit status and returns stdout."""

    def run_command(command_line, status=0):
        assert (
            main(shlex.split(command_line.replace("~", str(tmp_path))), spark) == status
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def inputs(spark, tmp_path):
    tables = {
        "gps_readings": [reading(), reading("08:01", speed_kmh=5.0, direction="odd")],
        "gate_taps": [tap()],
        "gate_buffer": [{**tap(), "card_id": "CARD-1", "sent_at": at("08:01")}],
        "trips": [make_trip("T", vehicle_id="BUS-0001")],
        "vehicles": [{"vehicle_id": "BUS-0001", "tipo": "micro"}],
    }
    for name, records in tables.items():
        make_input_df(spark, name, records).write.parquet(
            f"{tmp_path}/data/{name}.parquet"
        )
    write_files(tmp_path, {"salt": "made up for the test\n"})


def test_pipeline_from_landing_to_sql_query(run, inputs):
    run("land-gps --data ~/data --bronze ~/bronze")
    run("land-taps --data ~/data --bronze ~/bronze --salt-file ~/salt")
    assert "catracas" in run("inventory ~/bronze")
    run(
        "run --bronze ~/bronze --silver ~/silver --gold ~/gold --vehicles ~/data/vehicles.parquet --json-lines"
    )
    assert "accepted_values|1" in run("test --silver ~/silver --gold ~/gold", status=1)
    run("model otp_trend --data ~/silver --output ~/gold")
    assert "otp_trend" in run("tables --gold ~/gold")
    assert "micro 50.0" in run(
        """sql "SELECT tipo_veiculo || ' ' || otp_pct FROM kpi_operacional_diario" --gold ~/gold"""
    )


def test_nightly_exits_nonzero_for_missing_day(run, inputs):
    run(
        "nightly --data ~/data --bronze ~/bronze --silver ~/silver --gold ~/gold --day 2026-01-06",
        status=1,
    )


def test_builds_star_schema_after_nightly_run_and_compaction(
    spark, run, inputs, tmp_path
):
    weather_record = {
        "timestamp": "2026-01-05T08:00:00Z",
        "precip_mm": 1.5,
        "landed_at": at("08:01"),
    }
    for name, records in {
        "bike_readings": [bike(status="in_use")],
        "weather": [weather_record],
    }.items():
        make_input_df(spark, name, records).write.parquet(
            f"{tmp_path}/data/{name}.parquet"
        )
    for name in ("timetable", "stops", "trip_changes"):
        make_input_df(spark, name, []).write.parquet(f"{tmp_path}/data/{name}.parquet")
    for command in (
        "land-gps",
        "land-bikes",
        "land-weather",
        "land-taps --salt-file ~/salt",
    ):
        run(f"{command} --data ~/data --bronze ~/bronze")
    layer_args = "--data ~/data --silver ~/silver --gold ~/gold"
    run(f"nightly-files {layer_args} --bronze ~/bronze --day 2026-01-05", status=1)
    for path in (tmp_path / "bronze").rglob("*.json"):
        os.utime(path, (at("09:00").replace(tzinfo=UTC).timestamp(),) * 2)
    run(
        f"nightly-files {layer_args} --bronze ~/bronze --day 2026-01-05 --lines-from gps_onibus catracas bikes_iot"
    )
    run("merge-trips --data ~/data --silver ~/silver")
    run("clean-weather --bronze ~/bronze --silver ~/silver")
    run("compact ~/silver/gps_onibus_clean --max-rows 1")
    run(f"refresh-facts {layer_args}")
    run(f"build-star {layer_args} --day 2026-01-05")
    assert "|L001|" in run("line-service --data ~/data --gold ~/gold").replace(" ", "")
    assert "|B1 " in run('sql "SELECT bike_id FROM fct_trips_bikes" --gold ~/gold')
    assert "|2 " in run('sql "SELECT leituras FROM fct_posicoes_diarias" --gold ~/gold')
    assert "|1.5 " in run("model weather_gap_fill --data ~/silver")


def test_refresh_reads_one_landing_day_and_reprocess_reads_all(run, tmp_path):
    taps_by_day = {
        5: [tap("08:00")],
        6: [tap("08:00"), tap("08:10")],
        7: [tap("09:00")],
    }
    bodies = {
        f"bronze/catracas/ano=2026/mes=01/dia=0{day}/a.json": make_document(*taps)
        for day, taps in taps_by_day.items()
    }
    write_files(tmp_path, bodies)
    for day in ("2026-01-05", "2026-01-06"):
        run(f"refresh --bronze ~/bronze --silver ~/silver --gold ~/gold --day {day}")
    assert "|2 taps" in run(
        """sql "SELECT sum(total_validacoes) || ' taps' FROM agg_demanda_por_hora" --gold ~/gold"""
    )

    run(
        "reprocess --bronze ~/bronze --silver ~/silver --day 2026-01-05 --feed catracas"
    )
    release_output = run("release --silver ~/silver --gold ~/gold").replace(" ", "")
    assert "|agg_demanda_por_hora|2026-01-05|0|true|2|2|" in release_output


def test_live_table_updates_incrementally_from_streamed_silver(spark, run, tmp_path):
    for minute in (0, 1):
        name = f"bronze/gps_onibus/{minute}.json"
        write_files(tmp_path, {name: make_document(reading(f"08:0{minute}"))})
        landed_at = at(f"08:0{minute + 1}").replace(tzinfo=UTC).timestamp()
        os.utime(tmp_path / name, (landed_at, landed_at))
        run(
            "stream-silver --bronze ~/bronze --silver ~/silver --checkpoint ~/silver-progress"
        )
        run(
            "stream-live line-monitor --silver ~/silver --live ~/live --checkpoint ~/monitor-progress"
        )
    assert (
        collect_sorted_rows(
            line_windows_table(spark, f"{tmp_path}/live").read(), "readings"
        )
        == [(2,)] * 3
    )


def test_live_table_rejects_rewritten_silver_to_avoid_double_counting(
    spark, run, tmp_path
):
    write_files(
        tmp_path, {"bronze/catracas/a.json": make_document(tap("08:00"), tap("08:10"))}
    )
    stream_command = "stream-live hourly-demand --silver ~/silver --live ~/live --checkpoint ~/progress"
    run("clean --bronze ~/bronze --silver ~/silver --feeds catracas")
    run(stream_command)
    run(
        "reprocess --bronze ~/bronze --silver ~/silver --day 2026-01-05 --feed catracas"
    )
    run(stream_command, status=1)
    assert collect_sorted_rows(
        hourly_demand_table(spark, f"{tmp_path}/live").read(), "total_eventos"
    ) == [(2,)]


def test_model_applies_parameters_and_rejects_unknown_ones(run, inputs):
    assert "|inativo" in run(
        "model vehicle_status --data ~/data --set as_of=2026-01-12"
    )
    assert "|ativo" in run("model vehicle_status --data ~/data --set as_of=2026-01-11")
    assert "Sexta   |true" in run(
        "model dim_calendar --data ~/data --set holidays=12-25,2026-01-02 --rows 2"
    )
    with pytest.raises(SystemExit, match="It has: gold_dir, as_of"):
        run("model vehicle_status --data ~/data --set day=2026-01-11")
