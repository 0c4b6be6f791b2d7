"""Taking in listed files evenly and in few passes. The odd and damaged texts are made up for the tests."""

from __future__ import annotations

from unittest import mock

import pytest

from ridelake.jobs.incremental import merge_documents
from ridelake.jobs.quarantine import quarantine_table
from ridelake.sources import files
from ridelake.sources.feeds import TAPS
from ridelake.sources.tables import Table, with_task_id
from tests.builders import make_document, make_input_df, tap, write_files
from tests.comparison import collect_sorted_rows


def test_file_splits_are_distributed_evenly_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_SPLIT_BYTES", 10)
    input_dir = write_files(tmp_path, {"a.txt": "\n".join(["line"] * 80)})
    lines_df = with_task_id(
        files.read_listed_lines(files.list_files(spark, input_dir), input_dir)
    )
    assert (
        collect_sorted_rows(lines_df.groupBy("_task").count(), "count") == [(20,)] * 4
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 100])
def test_quoted_newlines_are_preserved_across_block_boundaries(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(files, "_BATCH_BYTES", block_bytes)
    input_dir = write_files(tmp_path, {"a.csv": 'a\r\n\n"b\n\nc",d\ne\rf\n"open\nend'})
    lines_df = files.read_listed_lines(
        files.list_files(spark, input_dir), input_dir, has_quoted_breaks=True
    )
    assert collect_sorted_rows(lines_df, "offset", "content") == [
        (0, b"a"),
        (4, b'"b\n\nc",d'),
        (13, b"e\rf"),
        (17, b'"open\nend'),
    ]


def test_quarantine_write_plan_has_no_join(spark, tmp_path, capsys):
    bodies = {
        "a.json": make_document(
            tap(), tap(), tap("08:01", fare_paid=-1.0), tap(event_id=None)
        ),
        "b.json": "[{",
    }
    documents_df = make_input_df(
        spark,
        "bronze_files",
        [{"file_path": path, "body": body} for path, body in bodies.items()],
    )
    with mock.patch.object(
        Table, "replace_partitions", autospec=True, side_effect=Table.replace_partitions
    ) as write_spy:
        merge_documents(documents_df, TAPS, str(tmp_path), 1)
    write_spy.call_args.args[1].explain()
    assert "Join" not in capsys.readouterr().out
    assert collect_sorted_rows(
        quarantine_table(spark, str(tmp_path), TAPS).read(),
        "file_path",
        "pos",
        "reason",
        "timestamp",
    ) == [
        ("a.json", 1, "duplicate", "2026-01-05T08:00:00Z"),
        ("a.json", 2, "bad_fare", "2026-01-05T08:01:00Z"),
        ("a.json", 3, "null_required", "2026-01-05T08:00:00Z"),
        ("b.json", 0, "bad_file", None),
    ]
