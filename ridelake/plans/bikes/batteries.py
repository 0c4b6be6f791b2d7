"""Battery drain rate per bike, used to identify worn batteries before they fail during a ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import HOUR_SECONDS, SECOND_MICROS, micros_between
from ridelake.operators.sequences import SequenceSpec, with_next_event
from ridelake.plans.core.loading import load_clean
from ridelake.sources.feeds import BIKES

# Bikes in use report every 30 minutes. Gaps longer than this are excluded because the bike's activity is unknown.
MAX_STEP_HOURS = 1

# At or below this charge level, a bike may not be able to complete a trip.
LOW_CHARGE_PCT = 10

_HOUR_MICROS = HOUR_SECONDS * SECOND_MICROS


def compute_battery_drain(readings: DataFrame) -> DataFrame:
    """Compute each bike's battery drain in percentage points per riding hour, and how often it ``ran_low``.

    Drain is measured from each in-use reading to the bike's next reading. An interval is valid if both
    charge levels are between 0 and 100 and the charge did not increase, as it does after a battery swap.
    Bikes with no valid interval are omitted.
    """
    intervals = (
        with_next_event(
            readings,
            SequenceSpec(("bike_id",), "timestamp", ties=("seq",)),
            ["battery_pct"],
        )
        .withColumn("micros", micros_between("timestamp", "next.timestamp"))
        .filter(f"status = 'in_use' AND micros <= {MAX_STEP_HOURS * _HOUR_MICROS}")
        .filter("battery_pct <= 100 AND next.battery_pct BETWEEN 0 AND battery_pct")
    )
    totals = intervals.groupBy("bike_id").agg(
        F.expr(f"sum(micros) / {_HOUR_MICROS} AS hours_ridden"),
        F.expr("sum(battery_pct - next.battery_pct) AS points_lost"),
        F.expr(
            f"count_if(battery_pct > {LOW_CHARGE_PCT} AND next.battery_pct <= {LOW_CHARGE_PCT}) AS ran_low"
        ),
    )
    return totals.withColumn(
        "points_per_hour", F.try_divide("points_lost", "hours_ridden")
    )


def bike_battery_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bike's battery drain per riding hour, to identify worn batteries."""
    return compute_battery_drain(load_clean(spark, data_dir, BIKES))
