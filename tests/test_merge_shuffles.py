"""Tests that merges shuffle once, adding a second shuffle only to avoid writing many small files."""

from __future__ import annotations

from unittest import mock

import pytest

from ridelake.jobs.incremental import merge_load
from ridelake.operators import dedup
from ridelake.plans.core.cleaning import silver_table
from ridelake.sources.feeds import GPS, TAPS
from ridelake.sources.tables import Table
from tests.builders import read_data_files, make_input_df, reading, tap
from tests.comparison import collect_sorted_rows


@pytest.fixture
def shuffles(capsys):
    """Record the number of exchanges in the physical plan of each table write."""
    exchange_counts = []

    def write_spy(table, df, mode, original_write=Table._write, **options):
        df.explain()
        exchange_counts.append(capsys.readouterr().out.count("Exchange"))
        original_write(table, df, mode, **options)

    with mock.patch.object(Table, "_write", write_spy):
        yield exchange_counts


def test_deduplicated_load_is_appended_without_repartitioning(
    spark, tmp_path, shuffles
):
    loads = [[reading(seq=1), reading(seq=2)], [reading(seq=3), reading(day=6, seq=4)]]
    for load_no, load in enumerate(loads):
        merge_load(
            make_input_df(spark, "gps_readings", load), GPS, str(tmp_path), load_no
        )
    assert shuffles == [1, 1], "only the fleet register is sent around"
    assert collect_sorted_rows(
        silver_table(spark, str(tmp_path), GPS).read(), "seq", "load_no"
    ) == [(1, 0), (4, 1)]


def test_merge_writes_one_file_per_day_when_keys_are_not_time_ordered(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dedup, "_MOST_ROWS", 30)
    taps = [tap(day=i % 30 + 1, event_id=f"{i:03d}") for i in range(300)]
    merge_load(make_input_df(spark, "gate_taps", taps), TAPS, str(tmp_path), 1)
    assert len(read_data_files(tmp_path / TAPS.silver_table)) == 30


def test_upsert_shuffles_once(spark, tmp_path, shuffles):
    table = Table(
        spark, f"{tmp_path}/rows", {"key": "int", "value": "string", "data": "int"}
    )
    schema = "key int, value string, data int"
    table.overwrite(
        spark.createDataFrame(
            [(1, "kept", 1), (2, "old", 1), (None, "old", 1), (3, "far", 3)], schema
        )
    )
    changes = [(2, "moved", 1, True), (2, "moved", 2, False), (None, "new", 1, False)]
    table.upsert(
        spark.createDataFrame(changes, f"{schema}, is_retired boolean"), ["key"]
    )
    assert shuffles[-1] == 1
    stored_rows = collect_sorted_rows(table.read(), "value", "key", "data")
    assert stored_rows == [
        ("far", 3, 3),
        ("kept", 1, 1),
        ("moved", 2, 2),
        ("new", None, 1),
    ]
