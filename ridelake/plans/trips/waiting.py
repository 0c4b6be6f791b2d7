"""Excess passenger wait time caused by irregular headways and missed departures.

A passenger arriving at a random time is more likely to arrive during a long headway than a short one, and waits
half of it on average. Bus bunching therefore increases the mean wait even when the mean headway is as planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.time import MINUTE_MICROS, weekday
from ridelake.operators.joins import join_dimension
from ridelake.plans.core.loading import load_trips
from ridelake.plans.trips.punctuality import (
    compute_departure_gaps,
    explode_timetable_slots,
)
from ridelake.sources.schemas import read_input

# A departure counts as bunched if its headway is at most this many minutes.
BUNCHING_THRESHOLD_MINUTES = 2

_MEAN_WAIT = "sum(minutes * minutes) / sum(minutes) / 2"


def compute_planned_waits(timetable: DataFrame) -> DataFrame:
    """Compute the mean scheduled wait between the first and last slot, per line and weekday.

    Each window partition has at most one row per minute of the day.
    """
    next_slot = F.lead("slot").over(
        Window.partitionBy("line_id", "weekday").orderBy("slot")
    )
    headways = (
        explode_timetable_slots(timetable)
        .distinct()
        .withColumn("minutes", next_slot - F.col("slot"))
    )
    return headways.groupBy("line_id", "weekday").agg(
        F.expr(f"{_MEAN_WAIT} AS planned_wait_min")
    )


def compute_daily_waits(trips: DataFrame, timetable: DataFrame) -> DataFrame:
    """Compute the mean and excess wait between the first and last departure, per line and service day.

    Departures are inferred from tickets, so one with no boardings counts as missed. The wait is null
    when there are fewer than two departures.
    """
    headways = compute_departure_gaps(trips).withColumn(
        "minutes", F.col("gap") / MINUTE_MICROS
    )
    waits = headways.groupBy("line_id", "trip_date").agg(
        F.expr("count(*) AS departures"),
        F.expr(f"count_if(minutes <= {BUNCHING_THRESHOLD_MINUTES}) AS bunched"),
        F.expr(f"{_MEAN_WAIT} AS mean_wait_min"),
    )
    keyed_waits = waits.withColumn("weekday", weekday("trip_date"))
    return join_dimension(
        keyed_waits,
        compute_planned_waits(timetable),
        ["line_id", "weekday"],
        ["trip_date"],
    ).selectExpr(
        *waits.columns,
        "planned_wait_min",
        "mean_wait_min - planned_wait_min AS excess_wait_min",
    )


def excess_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passenger wait time in excess of the scheduled wait, per line and day."""
    return compute_daily_waits(
        load_trips(spark, data_dir), read_input(spark, data_dir, "timetable")
    )
