"""Judging each record once for both Silver and the quarantine. The faulty records are made up for the tests."""

from __future__ import annotations

import re
from unittest import mock

from pyspark.sql import functions as F

from ridelake.jobs import silver
from ridelake.jobs.quarantine import quarantine_table
from ridelake.operators import dedup
from ridelake.plans.core.cleaning import (
    rejected_keys_table,
    silver_table,
    classify_records,
)
from ridelake.sources.feeds import GPS
from ridelake.sources.tables import Table, with_task_id
from tests.builders import make_input_df, reading, tap
from tests.comparison import collect_sorted_rows


def test_classify_records_uses_one_shuffle(spark, capsys):
    classify_records(
        make_input_df(spark, "gps_readings", [reading(), reading(), reading(lat=None)]),
        GPS,
    ).explain("formatted")
    assert (
        len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        == 1
    )


def test_valid_records_are_not_deduplicated_twice(spark, tmp_path):
    for name, records in {
        "gps_readings": [reading()] * 2,
        "gate_taps": [tap()],
        "vehicles": [],
    }.items():
        make_input_df(spark, name, records).write.parquet(f"{tmp_path}/{name}.parquet")
    with mock.patch.object(
        silver, "tally", side_effect=AssertionError("deduplicated again")
    ):
        rejected_df = silver.quarantine_rejects(
            spark, str(tmp_path), f"{tmp_path}/silver"
        )
    assert collect_sorted_rows(rejected_df, "seq", "reason", "first_seq") == [
        (1, "duplicate", 0)
    ]
    assert collect_sorted_rows(
        silver_table(spark, f"{tmp_path}/silver", GPS).read(), "seq"
    ) == [(0,)]


def test_silver_output_and_counters_match_with_and_without_quarantine(spark, tmp_path):
    records = [
        reading(lat=None),
        reading(speed_kmh=130.0),
        reading(speed_kmh=130.0, seq=1),
        reading(),
        reading("08:01", lat=95.0),
        reading("08:01"),
        reading(timestamp="junk"),
        reading(vehicle_id=None),
    ]
    input_df = make_input_df(spark, "gps_readings", records)
    silver_only_dir = f"{tmp_path}/plain"
    with_quarantine_dir = f"{tmp_path}/both"
    assert silver.write_silver_and_quarantine(
        input_df, GPS, with_quarantine_dir
    ) == silver.write_silver(input_df, GPS, silver_only_dir)
    for get_table in (silver_table, rejected_keys_table):
        actual, expected = (
            collect_sorted_rows(
                get_table(spark, path, GPS).read().drop("_processed_at")
            )
            for path in (with_quarantine_dir, silver_only_dir)
        )
        assert actual and actual == expected
    assert collect_sorted_rows(
        quarantine_table(spark, with_quarantine_dir, GPS).read(),
        "seq",
        "reason",
        "first_seq",
    ) == [
        (0, "null_required", None),
        (3, "duplicate", 1),
        (4, "bad_coordinates", None),
        (5, "duplicate", 4),
        (6, "bad_timestamp", None),
        (7, "null_required", None),
    ]


def test_hot_key_duplicates_are_distributed_across_tasks_of_bounded_size(
    spark, monkeypatch
):
    monkeypatch.setattr(dedup, "_MOST_ROWS", 10_000)
    skewed_df = spark.range(120_000).selectExpr(
        "IF(id % 4 = 0, id, NULL) AS key", "id AS seq"
    )
    flagged_df = with_task_id(
        dedup.flag_duplicates(skewed_df, ["key"], ["seq"], among=F.col("seq") != 1)
    )
    counts = {
        (is_first, seq): n
        for is_first, seq, n in flagged_df.groupBy("is_first", "repeat_of.seq")
        .count()
        .collect()
    }
    assert counts == {(True, None): 30_001, (False, None): 1, (False, 2): 89_998}
    assert max(n for _, n in flagged_df.groupBy("_task").count().collect()) < 20_000


def test_rows_are_clustered_only_if_each_task_holds_few_table_partitions(spark):
    is_clustered = Table(spark, "unused", {"data": "bigint"}).lie_gathered()
    for partition_expr, expected in [("id DIV 40", True), ("id % 40", False)]:
        df = spark.range(0, 1600, 1, 10).selectExpr(f"{partition_expr} AS data")
        assert with_task_id(df).agg(is_clustered).first()[0] is expected
