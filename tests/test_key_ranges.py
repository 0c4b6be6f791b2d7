"""Tests that key ranges cover every key in a load and that outlier keys do not widen them over unrelated history."""

from __future__ import annotations

import random

from ridelake.operators.frames import create_local_df
from ridelake.operators.key_ranges import compute_key_ranges, in_ranges
from tests.comparison import collect_sorted_rows


def make_keys_df(spark, keys):
    return create_local_df(spark, [(key,) for key in keys], "event_id string")


def make_event_ids(day):
    return [
        f"EVT-202601{day:02d}{hour:02d}{minute:02d}"
        for hour in range(24)
        for minute in range(0, 60, 5)
    ]


def test_outlier_and_late_keys_do_not_match_unrelated_history(spark, tmp_path):
    outlier_keys = ["", "?", "zzz", "EVT-20000101", make_event_ids(2)[7]]
    make_keys_df(
        spark, [key for day in range(1, 31) for key in make_event_ids(day)]
    ).write.parquet(f"{tmp_path}/history")
    ranges = compute_key_ranges(
        make_keys_df(spark, [*outlier_keys, None, *make_event_ids(20)]), "event_id"
    )
    matched_df = spark.read.parquet(f"{tmp_path}/history").filter(
        in_ranges("event_id", ranges)
    )
    assert collect_sorted_rows(matched_df) == [
        (key,) for key in [make_event_ids(2)[7], *make_event_ids(20)]
    ]
    assert (
        "PushedFilters: [Or("
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_random_keys_are_covered_by_bounded_number_of_disjoint_ranges(spark):
    rng = random.Random(0)
    keys = [
        "a" * rng.randint(0, 40) + "".join(rng.choices("0ab'%é😀", k=rng.randint(0, 4)))
        for _ in range(3000)
    ]
    keys_df = make_keys_df(spark, keys)
    ranges = compute_key_ranges(keys_df, "event_id")
    assert len(ranges) <= 50
    assert all(
        prev_range[1] < next_range[0]
        for prev_range, next_range in zip(ranges, ranges[1:])
    )
    assert keys_df.filter(in_ranges("event_id", ranges)).count() == len(keys)


def test_null_keys_yield_no_ranges_and_empty_ranges_match_no_rows(spark):
    assert compute_key_ranges(make_keys_df(spark, [None]), "event_id") == []
    assert make_keys_df(spark, ["a"]).filter(in_ranges("event_id", [])).collect() == []
