"""Rail network occupancy (concurrent riders) for train and platform capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.time import HOUR_SECONDS
from ridelake.plans.core.loading import load_clean
from ridelake.plans.rail.rides import with_exit
from ridelake.sources.feeds import TAPS


def compute_hourly_occupancy(taps: DataFrame) -> DataFrame:
    """Compute peak occupancy, the second it is first reached and mean occupancy for each UTC hour with a ride.

    Each ride covers the half-open interval [entry, exit) in seconds; entries without an exit are excluded.
    Rides are split at hour boundaries and aggregated to a net change per second, so each running total's
    window partition is bounded by the seconds in an hour, regardless of ride volume.
    """
    rides = with_exit(taps).selectExpr(
        "unix_seconds(timestamp) AS since", "unix_seconds(exit.timestamp) AS until"
    )
    hour_starts = F.expr(
        f"explode(sequence(since - pmod(since, {HOUR_SECONDS}), until - 1, {HOUR_SECONDS}))"
    )
    deltas_expr = f"stack(2, greatest(since, hour), 1, least(until, hour + {HOUR_SECONDS}), -1) AS (second, step)"
    return (
        rides.filter("since < until")
        .withColumn("hour", hour_starts)
        .selectExpr("hour", deltas_expr)
        .groupBy("hour", "second")
        .agg(F.expr("sum(step) AS change"))
        .withColumn(
            "inside", F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
        )
        .groupBy("hour")
        .agg(
            F.expr("max(inside) AS peak_riders"),
            F.expr(
                "timestamp_seconds(min_by(second, struct(-inside, second))) AS peak_at"
            ),
            F.expr(f"sum(change * (hour - second)) / {HOUR_SECONDS} AS mean_riders"),
        )
        .selectExpr(
            "timestamp_seconds(hour) AS hour_start",
            "peak_riders",
            "peak_at",
            "mean_riders",
        )
    )


def rail_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak and mean number of concurrent riders in the rail network per hour."""
    return compute_hourly_occupancy(load_clean(spark, data_dir, TAPS))
