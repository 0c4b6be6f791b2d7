"""Tests for how compaction distributes rows across tasks."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from ridelake.jobs import compaction
from tests.comparison import collect_sorted_rows


def test_task_count_scales_with_table_size_and_rows_per_task_stay_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "_TASK_ROWS", 25, raising=False)
    source_df = spark.range(0, 285, 1, 12).selectExpr(
        "id", "make_date(2026, 1, int(id % 3) + 1) AS data"
    )
    source_df.write.parquet(f"{tmp_path}/events", partitionBy="data")
    table = compaction.load_stored_table(spark, f"{tmp_path}/events")

    compaction.compact(table, max_rows=10)

    rows_by_task = Counter()
    for file in Path(table.path).rglob("part-*.parquet"):
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert sorted(rows_by_task.values()) == [15] * 3 + [20] * 12
    assert [
        count for _, count in collect_sorted_rows(compaction.count_files(table))
    ] == [10] * 3
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(source_df)
