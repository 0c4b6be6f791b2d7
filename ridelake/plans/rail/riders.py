"""Approximate card counts using sketches, whose size is bounded regardless of cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.core.loading import load_clean
from ridelake.sources.feeds import TAPS
from ridelake.sources.tables import publish

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14

# Enough counters to keep each card's count error below 0.05 percent of its station's entries.
_MAX_TRACKED_CARDS = 10_000


def build_daily_rider_sketches(taps: DataFrame) -> DataFrame:
    """Count taps and build a HyperLogLog sketch of cards per station and UTC date."""
    return taps.groupBy("station_id", "data").agg(
        F.expr("count(*) AS taps"),
        F.hll_sketch_agg(F.xxhash64("card_hash"), _SKETCH_BITS).alias("cards"),
    )


def estimate_riders_by_grain(sketches: DataFrame) -> DataFrame:
    """Roll up taps and estimated distinct riders to station-day, station-month, network-month and overall grains."""
    month = "trunc(data, 'month')"
    null_station = "CAST(NULL AS string)"
    null_period = "CAST(NULL AS date)"
    grains = {
        "station_day": ("station_id", "data"),
        "station_month": ("station_id", month),
        "network_month": (null_station, month),
        "network_all": (null_station, null_period),
    }
    stack_args = ", ".join(
        f"'{grain}', {station}, {period}" for grain, (station, period) in grains.items()
    )
    return (
        sketches.selectExpr(
            f"stack({len(grains)}, {stack_args}) AS (grain, station_id, period_start)",
            "taps",
            "cards",
        )
        .groupBy("grain", "station_id", "period_start")
        .agg(
            F.expr("sum(taps) AS taps"),
            F.expr("hll_sketch_estimate(hll_union_agg(cards)) AS riders"),
        )
    )


def find_frequent_cards(taps: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find cards estimated to have at least ``min_share`` of a station's entries, without shuffling by card."""
    top_k = int(1 / min_share) + 1
    return (
        taps.filter("direction = 'ENTRY'")
        .groupBy("station_id")
        .agg(
            F.expr("count(*) AS station_entries"),
            F.expr(
                f"approx_top_k(card_hash, {top_k}, {_MAX_TRACKED_CARDS}) AS leaders"
            ),
        )
        .selectExpr(
            "station_id", "inline(leaders) AS (card_hash, entries)", "station_entries"
        )
        .filter(F.col("entries") >= F.col("station_entries") * min_share)
    )


def approx_unique_riders(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Write the daily sketches to ``agg_cartoes_por_dia`` and use them to estimate distinct riders at each grain."""
    sketches = build_daily_rider_sketches(load_clean(spark, data_dir, TAPS))
    return estimate_riders_by_grain(publish(sketches, "agg_cartoes_por_dia", gold_dir))


def approx_frequent_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely shared or misused cards: all with at least 2% of a station's entries, and none below 1%."""
    return find_frequent_cards(load_clean(spark, data_dir, TAPS))
