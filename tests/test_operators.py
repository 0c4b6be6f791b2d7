"""Tests comparing generic operators with brute-force results on skewed random data (a third of rows share one key)."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from ridelake.operators import checks, dedup, sequences
from ridelake.operators.additive import LOG_ODDS, fit_additive
from ridelake.operators.frames import create_local_df
from ridelake.operators.joins import BROADCAST_LIMIT_SETTING, join_dimension
from ridelake.operators.quantiles import compute_exact_median
from ridelake.operators.ranking import get_top_n
from ridelake.operators.spatial import with_nearest
from tests.comparison import assert_same_rows, collect_sorted_rows


def generate_skewed_key(rng):
    return "hot" if rng.random() < 1 / 3 else f"k{rng.randrange(25)}"


@pytest.fixture(scope="module")
def copies(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([generate_skewed_key(rng), None]), seq, rng.choice([None, seq]))
        for seq in rng.sample(range(-99, 99), 150)
    ]
    first_by_key = {
        key: (key, seq, payload)
        for key, seq, payload in sorted(rows, key=lambda row: -row[1])
    }
    return (
        create_local_df(
            spark, rows, "key string, seq bigint, payload bigint"
        ).repartition(5),
        rows,
        first_by_key,
    )


def test_keep_first(copies):
    df, _, first_by_key = copies
    assert_same_rows(
        collect_sorted_rows(dedup.keep_first(df, ["key"], ["seq"])),
        first_by_key.values(),
    )


def test_keep_first_and_count(copies):
    df, rows, first_by_key = copies
    key_counts = Counter(key for key, _, _ in rows)
    expected = [(*row, key_counts[key]) for key, row in first_by_key.items()]
    assert_same_rows(
        collect_sorted_rows(dedup.keep_first_and_count(df, ["key"], ["seq"])), expected
    )


def test_flag_duplicates(copies):
    df, rows, first_by_key = copies
    expected = [
        (seq, None if first_by_key[key][1] == seq else first_by_key[key][1])
        for key, seq, _ in rows
    ]
    assert_same_rows(
        collect_sorted_rows(
            dedup.flag_duplicates(df, ["key"], ["seq"]), "seq", "repeat_of.seq"
        ),
        expected,
    )


def test_join_dimension_avoids_skew_above_broadcast_limit(spark):
    session = spark.newSession()
    for name, value in {
        BROADCAST_LIMIT_SETTING: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    fact_df = session.range(4000).selectExpr("id", "IF(id % 10 < 9, 0, id) AS key")
    dimension_df = session.range(2000).selectExpr("id AS key", "-id AS label")
    joined_df = join_dimension(
        fact_df, dimension_df, ["key"], salt_by=["id"]
    ).withColumn("task", F.spark_partition_id())
    rows = collect_sorted_rows(joined_df, "id", "label", "task")
    assert [row[:2] for row in rows] == [
        (n, 0 if n % 10 < 9 else -n if n < 2000 else None) for n in range(4000)
    ]
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) < 4000 / 3


def test_get_top_n(spark):
    assert collect_sorted_rows(
        get_top_n(spark.range(0, 100, 1, 7), [F.desc("id")], 2)
    ) == [(1, 99), (2, 98)]


@pytest.fixture(scope="module")
def events(spark):
    """Return an event DataFrame with tied and pre-1970 timestamps, and the sorted events for each key."""
    rng = random.Random(2)
    rows = [
        (generate_skewed_key(rng), rng.randrange(-150, 150), seq, rng.choice("aaaaab"))
        for seq in range(700)
    ]
    df = create_local_df(
        spark, rows, "key string, second bigint, seq bigint, kind string"
    )
    timelines = [
        list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])
    ]
    return df.withColumn("at", F.timestamp_seconds("second")), timelines


def continues(before, after):
    return (after["second"] - before["second"] <= 12) & (
        before["kind"] == after["kind"]
    )


def brute_force_runs(timelines):
    runs = []
    for timeline in timelines:
        runs.append([timeline[0]])
        for before, after in pairwise(timeline):
            if after[1] - before[1] <= 12 and before[3] == after[3]:
                runs[-1].append(after)
            else:
                runs.append([after])
    return runs


@pytest.mark.parametrize("slice_seconds", [1, 20, 1000])
class TestSequences:
    def test_with_next_event(self, events, slice_seconds):
        df, timelines = events
        with_next_df = sequences.with_next_event(
            df, sequences.SequenceSpec(("key",), "at", ("seq",), slice_seconds)
        )
        expected = [
            pair
            for timeline in timelines
            for pair in pairwise([*(row[2] for row in timeline), None])
        ]
        assert_same_rows(
            collect_sorted_rows(
                with_next_df.selectExpr("seq", "next.seq AS following")
            ),
            expected,
        )

    def test_summarize_runs(self, events, slice_seconds):
        df, timelines = events
        spec = sequences.SequenceSpec(("key",), "at", ("seq",), slice_seconds)
        totals = {"zigzag": lambda before, after: F.abs(after.seq - before.seq)}
        runs_df = sequences.summarize_runs(
            df, spec, ("second", "kind"), continues, totals
        )
        expected = [
            (
                run[0][2],
                run[-1][2],
                len(run),
                sum(abs(b[2] - a[2]) for a, b in pairwise(run)) or None,
            )
            for run in brute_force_runs(timelines)
        ]
        assert_same_rows(
            collect_sorted_rows(
                runs_df.selectExpr(
                    "first.seq AS a", "last.seq AS b", "events", "zigzag"
                )
            ),
            expected,
        )

    def test_label_runs(self, events, slice_seconds):
        df, timelines = events
        spec = sequences.SequenceSpec(("key",), "at", ("seq",), slice_seconds)
        labelled_df = sequences.label_runs(df, spec, ("second", "kind"), continues)
        expected = [
            (seq, run[0][2], prev_seq)
            for run in brute_force_runs(timelines)
            for prev_seq, seq in pairwise([None, *(row[2] for row in run)])
        ]
        assert_same_rows(
            collect_sorted_rows(
                labelled_df.selectExpr("seq", "run_start.seq AS a", "previous.seq AS b")
            ),
            expected,
        )


@pytest.mark.parametrize("bucket_width", [1, 7, 10_000])
def test_compute_exact_median(spark, bucket_width):
    rng = random.Random(3)
    rows = [
        (
            generate_skewed_key(rng),
            rng.choice([None, 5, rng.randrange(-60, 60), rng.randrange(10**9)]),
        )
        for _ in range(300)
    ]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key] += [] if value is None else [value]
    counts_df = (
        create_local_df(spark, rows, "key string, value bigint")
        .groupBy("key", "value")
        .count()
    )
    expected = [
        (key, float(statistics.median(values)))
        for key, values in values_by_key.items()
        if values
    ]
    assert_same_rows(
        collect_sorted_rows(
            compute_exact_median(counts_df, ["key"], "value", bucket_width)
        ),
        expected,
    )


def test_run_checks_counts_failures_per_check(spark):
    values = ["a", "a", "a", "it's", "B", None, None, "🚌🚌🚌🚌", "12345", "12345"]
    model_df = create_local_df(
        spark, [(value, i // 5) for i, value in enumerate(values)], "x string, half int"
    )
    model_checks = [
        *checks.not_null("x"),
        checks.unique("x"),
        checks.accepted_values("x", ["it's", "b"]),
        checks.max_length("x", 4),
    ]

    results_df = checks.run_checks(
        {"full": model_df, "empty": model_df.limit(0)},
        {"full": model_checks, "empty": model_checks},
    )
    assert collect_sorted_rows(
        results_df, "model", "check_name", "failures", "passed"
    ) == [
        *(
            ("empty", name, 0, True)
            for name in ("accepted_values", "max_length", "not_null", "unique")
        ),
        ("full", "accepted_values", 4, False),
        ("full", "max_length", 2, False),
        ("full", "not_null", 2, False),
        ("full", "unique", 2, False),
    ]
    grouped_results_df = checks.run_checks(
        {"full": model_df}, {"full": model_checks[:1]}, by=["half"]
    )
    assert collect_sorted_rows(grouped_results_df, "half", "failures") == [
        (0, 0),
        (1, 2),
    ]


def distance_metres(a, b):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def test_with_nearest_in_city_at_pole_and_across_antimeridian(spark):
    rng = random.Random(4)

    def generate_position():
        return rng.choice(
            [
                (rng.uniform(-16.71, -16.7), rng.uniform(-49.31, -49.3)),
                (rng.uniform(89.995, 90), rng.uniform(-180, 180)),
                (
                    rng.uniform(-0.005, 0.005),
                    rng.choice([-1, 1]) * rng.uniform(179.995, 180),
                ),
            ]
        )

    places = [(f"p{i:02d}", *generate_position()) for i in range(45)]
    places.append(("a twin", *places[0][1:]))
    points = [(point_id, *generate_position()) for point_id in range(600)] + [
        (600, *places[0][1:])
    ]
    expected = []
    for point_id, *position in points:
        distance, name = min(
            (distance_metres(position, place[1:]), place[0]) for place in places
        )
        expected.append(
            (point_id, name, distance) if distance <= 150 else (point_id, None, None)
        )
    assert 100 < sum(name is None for _, name, _ in expected) < 500

    invalid_places = [
        ("nowhere", None, 0.0),
        ("not a number", math.nan, 0.0),
        ("past the pole", 90.0001, 0.0),
    ]
    matched_df = with_nearest(
        create_local_df(spark, points, "n int, lat double, lon double"),
        create_local_df(
            spark, places + invalid_places, "name string, lat double, lon double"
        ),
        "name",
        radius_m=150,
        salt_by=["n"],
    )
    assert_same_rows(
        collect_sorted_rows(matched_df, "n", "name", "distance_m"),
        expected,
        tolerance=1e-6,
    )


def test_additive_model_regularizes_effects_and_ignores_unseen_categories(spark):
    rows = [("often", 0.9, 990, 0.5), ("once", 1.0, 1, 0.5), (None, 0.0, 99, 0.5)]
    training_df = create_local_df(
        spark, rows, "line string, label double, weight bigint, guess double"
    )
    model = fit_additive(training_df, {"line": 10}, LOG_ODDS)
    scoring_df = create_local_df(
        spark,
        [(line, 0.5) for line in ("often", "once", "unseen", None)],
        "line string, guess double",
    )
    expected = [("often", 0.896), ("once", 6 / 11), ("unseen", 0.5), (None, 0.5)]
    assert_same_rows(
        collect_sorted_rows(model.predict(scoring_df, ["line"]), "line", "prediction"),
        expected,
    )
