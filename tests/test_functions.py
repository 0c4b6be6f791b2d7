"""Test column expressions on boundary values and edge cases."""

from __future__ import annotations

import hashlib
import math
from datetime import date, datetime
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from ridelake.functions import geo, labels, numeric, time
from ridelake.functions.privacy import hash_card_id
from ridelake.operators.frames import create_local_df
from tests.comparison import collect_sorted_rows


def evaluate(spark, data_type, values, expression):
    """Evaluate the expression over column ``x`` and return a dict mapping each input value to its result."""
    return dict(
        collect_sorted_rows(
            create_local_df(
                spark, [(value,) for value in values], f"x {data_type}"
            ).withColumn("y", expression)
        )
    )


def test_parse_iso_timestamp_accepts_supported_formats(spark):
    base_timestamps = [
        "2026-03-08T02:30:00",
        "2024-02-29 23:59:59",
        "1969-12-31T00:00:07",
    ]
    fractions = ["", ".5", ".00012", ".123456", ".1234567891234"]
    offsets = ["", "Z", "+00:00", "-03:00", "+05:45", "-00:30", "+23:59"]
    inputs = ["".join(parts) for parts in product(base_timestamps, fractions, offsets)]
    parsed = {text: datetime.fromisoformat(text) for text in inputs}
    expected = {
        text: (ts - ts.utcoffset()).replace(tzinfo=None) if ts.tzinfo else ts
        for text, ts in parsed.items()
    }
    assert evaluate(spark, "string", inputs, time.parse_iso_timestamp("x")) == expected


def test_parse_iso_timestamp_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "now",
        "2026-01-05",
        "2026-01-05T08:00",
        "2026-1-5T08:00:00",
        "05/01/2026 08:00:00",
        "2026-02-30T10:15:00Z",
        "0000-00-00T00:00:00Z",
        "2026-01-05T24:00:00",
        "2026-01-05T08:00:60",
        "2026-01-05T08:00:00.",
        "2026-01-05T08:00:00-0300",
        "2026-01-05T08:00:00 UTC",
        "2026-01-05t08:00:00z",
        " 2026-01-05T08:00:00",
        "2026-01-05T08:00:00\n",
        "２０２６-01-05T08:00:00",
    ]
    assert evaluate(
        spark, "string", inputs, time.parse_iso_timestamp("x")
    ) == dict.fromkeys(inputs)


@pytest.mark.parametrize(
    "moment",
    [datetime(2026, 3, 8, 2, 30, 0, 1), datetime(1969, 12, 31, 23, 59, 59, 999999)],
)
def test_time_functions_use_utc_regardless_of_session_time_zone(spark, moment):
    utc_ts = time.ntz_to_utc(time.timestamp_ntz_literal(moment))
    day = time.utc_date(utc_ts)
    columns = [
        utc_ts,
        time.utc_to_ntz(utc_ts),
        day,
        time.utc_hour(utc_ts),
        time.hour_start(utc_ts),
        time.utc_midnight(day),
    ]
    hour_start = moment.replace(minute=0, second=0, microsecond=0)
    assert collect_sorted_rows(spark.range(1).select(*columns).toDF(*"abcdef")) == [
        (
            moment,
            moment,
            moment.date(),
            moment.hour,
            hour_start,
            hour_start.replace(hour=0),
        )
    ]


def test_day_period_labels_every_hour(spark):
    expected = (
        ["noturno"] * 6
        + ["pico_manha"] * 4
        + ["fora_pico"] * 7
        + ["pico_tarde"] * 4
        + ["noturno"] * 3
    )
    assert evaluate(spark, "bigint", range(24), labels.day_period("x")) == dict(
        enumerate(expected)
    )


def test_otp_class_thresholds(spark):
    expected = {
        90.0: "BOM",
        89.99: "REGULAR",
        75.0: "REGULAR",
        74.99: "CRITICO",
        None: "CRITICO",
    }
    assert evaluate(spark, "double", expected, labels.otp_class("x")) == expected


def test_week_starts_on_sunday(spark):
    expected = {
        date(2024, 1, 7): "0 Domingo",
        date(2024, 1, 9): "2 Terça",
        date(2024, 1, 6): "6 Sábado",
    }
    assert (
        evaluate(
            spark,
            "date",
            expected,
            F.concat_ws(" ", time.weekday("x"), labels.weekday_name("x")),
        )
        == expected
    )


def test_rounds_half_away_from_zero(spark):
    expected = {
        0.25: 0.3,
        -0.25: -0.3,
        0.25 - 1e-12: 0.3,
        0.25 - 1e-7: 0.2,
        0.0: 0.0,
        -math.inf: -math.inf,
        None: None,
    }
    assert (
        evaluate(spark, "double", expected, numeric.round_half_away("x", 1)) == expected
    )


def test_percent_with_zero_denominator_is_null(spark):
    assert evaluate(spark, "bigint", [0, 8], numeric.percent(F.lit(1), "x")) == {
        0: None,
        8: 12.5,
    }


def test_correlation_with_constant_is_null(spark):
    df = spark.range(0, 50, 1, 7).selectExpr(
        "double(id) AS x", "0.1D AS constant", "-2D * id AS opposite"
    )
    result = df.agg(
        numeric.correlation("x", "constant"), numeric.correlation("x", "opposite")
    ).first()
    assert tuple(result) == (None, pytest.approx(-1))


def test_great_circle_distance(spark):
    km_from_antimeridian = geo.great_circle_km(
        F.lit(0.0), F.lit(180.0), F.lit(0.0), "x"
    )
    expected = {
        0.0: math.pi * 6371,
        -179.0: math.pi * 6371 / 180,
        180.0: 0.0,
        None: None,
    }
    assert evaluate(spark, "double", expected, km_from_antimeridian) == pytest.approx(
        expected
    )


def test_consecutive_hilbert_indices_map_to_adjacent_cells(spark):
    cells_df = create_local_df(spark, product(range(16), repeat=2), "x int, y int")
    centroids_df = cells_df.selectExpr(
        "x", "y", "(y + 0.5D) * 24 - 180 AS lat", "(x + 0.5D) * 24 - 180 AS lon"
    )
    path = collect_sorted_rows(
        centroids_df.select(geo.hilbert_index("lat", "lon", bits=4), "x", "y")
    )
    assert [index for index, _, _ in path] == list(range(256))
    assert all(
        math.dist(cell[1:], next_cell[1:]) == 1 for cell, next_cell in pairwise(path)
    )


def test_hash_card_id_does_not_normalize_input(spark):
    # The salt and card numbers are synthetic test values.
    cards = ["CARD-1", " card-1", "cartão", ""]
    expected = {
        card: hashlib.sha256(f"pepper{card}".encode()).hexdigest() for card in cards
    } | {None: None}
    assert evaluate(spark, "string", expected, hash_card_id("x", "pepper")) == expected
    with pytest.raises(ValueError, match="salt"):
        hash_card_id("x", "")
