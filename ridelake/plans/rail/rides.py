"""Rail rides built by matching entries to exits, and the resulting origin-destination (OD) flows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.labels import day_period
from ridelake.functions.time import (
    MINUTE_MICROS,
    SECOND_MICROS,
    micros_between,
    minutes_between,
    utc_hour,
)
from ridelake.operators.margins import fit_margins
from ridelake.operators.quantiles import compute_exact_median
from ridelake.operators.sequences import SequenceSpec, with_next_event
from ridelake.plans.core.loading import load_clean
from ridelake.sources.feeds import TAPS
from ridelake.workspace import materialize, store

# An exit more than this many minutes after an entry is left unmatched.
MAX_RIDE_MINUTES = 120

# Pseudocount added to every OD pair so that pairs with no observed rides can still be assigned flow.
PRIOR_RIDES = 0.1

CARD_SEQUENCE = SequenceSpec(
    ("card_hash",), "timestamp", ties=("seq",), slice_seconds=600
)


def with_exit(taps: DataFrame, carry: Sequence[str] = ("station_id",)) -> DataFrame:
    """Add ``exit`` to entries whose card's next tap is an exit within ``MAX_RIDE_MINUTES``. Other taps get null."""
    within_ride_limit = (
        minutes_between("timestamp", "next.timestamp") <= MAX_RIDE_MINUTES
    )
    is_ride = (
        F.expr("direction = 'ENTRY' AND next.direction = 'EXIT'") & within_ride_limit
    )
    taps_with_next = with_next_event(taps, CARD_SEQUENCE, ("direction", *carry))
    return taps_with_next.withColumn("exit", F.when(is_ride, F.col("next"))).drop(
        "next"
    )


def build_od_matrix(taps: DataFrame) -> DataFrame:
    """Aggregate rides, distinct cards and mean and median duration in minutes per OD pair and period of the day."""
    group_keys = ["origin", "destination", "periodo"]
    rides = materialize(
        with_exit(taps)
        .filter("exit IS NOT NULL")
        .select(
            F.expr("station_id AS origin"),
            F.expr("exit.station_id AS destination"),
            day_period(utc_hour("timestamp")).alias("periodo"),
            "card_hash",
            micros_between("timestamp", "exit.timestamp").alias("micros"),
        )
    )
    totals = rides.groupBy(*group_keys).agg(
        F.expr("count(*) AS rides"),
        F.expr("count(DISTINCT card_hash) AS cards"),
        F.expr(f"avg(micros) / {MINUTE_MICROS} AS mean_minutes"),
    )
    medians = compute_exact_median(
        rides.groupBy(*group_keys, "micros").count(),
        group_keys,
        "micros",
        SECOND_MICROS,
    )
    return totals.join(
        medians.selectExpr(*group_keys, f"median / {MINUTE_MICROS} AS median_minutes"),
        group_keys,
    )


def balance_od_flows(taps: DataFrame) -> DataFrame:
    """Scale observed OD flows to match each station's entry and exit totals per UTC date.

    Exits are first normalized to the day's total entries. Taps are aggregated per station before origins
    and destinations are joined, so the join produces exactly one row per output cell.
    """
    grouped_taps = with_exit(taps).groupBy(
        "data", "station_id", "direction", F.expr("exit.station_id AS destination")
    )
    tap_counts = store(grouped_taps.count(), "tap-counts")

    def compute_station_totals(
        direction: str, station_col: str, total_col: str
    ) -> DataFrame:
        by_station = tap_counts.filter(F.col("direction") == direction).groupBy(
            "data", F.col("station_id").alias(station_col)
        )
        daily_total = F.sum(total_col).over(Window.partitionBy("data"))
        return by_station.agg(F.sum("count").alias(total_col)).withColumn(
            f"all_{total_col}", daily_total
        )

    # A ride that crosses midnight has no OD cell if its destination has no exits on the entry date.
    rides = tap_counts.selectExpr(
        "data", "station_id AS origin", "destination", "count AS observed_rides"
    )
    join_keys = ["data", "origin", "destination"]
    od_cells = (
        compute_station_totals("ENTRY", "origin", "entries")
        .join(compute_station_totals("EXIT", "destination", "exits"), "data")
        .join(rides, join_keys, "left")
        .fillna(0, ["observed_rides"])
        .selectExpr(
            *join_keys,
            "observed_rides",
            f"observed_rides + {PRIOR_RIDES}D AS flow",
            "entries AS row_total",
            "exits / all_exits * all_entries AS column_total",
        )
    )
    return fit_margins(od_cells, *join_keys).select(
        *join_keys, "observed_rides", "flow"
    )


def rail_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ride counts and travel times per rail OD pair from matched entries and exits."""
    return build_od_matrix(load_clean(spark, data_dir, TAPS))


def od_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each day's matched rides to the total turnstile counts to compensate for missing taps."""
    return balance_od_flows(load_clean(spark, data_dir, TAPS))
