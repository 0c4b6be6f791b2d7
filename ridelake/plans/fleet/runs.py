"""Sessionize GPS readings into runs: consecutive readings from one bus on the same line and direction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.geo import great_circle_km
from ridelake.functions.numeric import percent
from ridelake.functions.time import minutes_between, utc_date
from ridelake.operators.sequences import SequenceSpec, summarize_runs
from ridelake.plans.core.loading import load_clean
from ridelake.plans.trips.punctuality import IS_ON_TIME, with_delay
from ridelake.sources.feeds import GPS
from ridelake.sources.schemas import read_input

BUS_SEQUENCE = SequenceSpec(("vehicle_id",), "timestamp", ties=("seq",))
HAS_DIRECTION = "direction IN ('IDA', 'VOLTA')"

# A longer gap between consecutive readings ends the run.
MAX_GAP_MINUTES = 5

# A larger jump between consecutive readings is treated as a GPS error and excluded from the distance.
MAX_STEP_KM = 10


def same_run(before: Column, after: Column) -> Column:
    """Return whether two consecutive readings belong to the same run."""
    within_max_gap = (
        minutes_between(before.timestamp, after.timestamp) <= MAX_GAP_MINUTES
    )
    return (
        within_max_gap
        & (before.line_id == after.line_id)
        & (before.direction == after.direction)
    )


def consolidate_runs(readings: DataFrame) -> DataFrame:
    """Return one row per run with its start and end timestamps, reading count and distance in kilometres."""
    runs = summarize_runs(
        readings.filter(HAS_DIRECTION),
        BUS_SEQUENCE,
        carry=("line_id", "direction", "lat", "lon"),
        continues=same_run,
        totals={"distance_km": _driven_km},
    )
    return runs.selectExpr(
        "vehicle_id",
        "first.seq AS start_seq",
        "first.line_id",
        "first.direction",
        "first.timestamp AS start_ts",
        "last.timestamp AS end_ts",
        "events AS readings",
        "coalesce(distance_km, 0) AS distance_km",
    )


def compute_daily_departure_delay(runs: DataFrame, timetable: DataFrame) -> DataFrame:
    """Aggregate run departure delays against the timetable per line and UTC date."""
    return (
        with_delay(runs, "start_ts", timetable, salt_by=["start_ts"])
        .groupBy("line_id", utc_date("start_ts").alias("data"))
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("count(delay_minutes) AS matched"),
            F.expr("avg(delay_minutes) AS mean_delay_min"),
            F.expr("max(delay_minutes) AS max_delay_min"),
            percent(F.expr(f"count_if({IS_ON_TIME})"), F.count("delay_minutes")).alias(
                "on_time_pct"
            ),
        )
    )


def vehicle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each bus's GPS readings into runs, with start and end times and distance driven."""
    return consolidate_runs(load_clean(spark, data_dir, GPS))


def gps_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's daily delay against the timetable, with departures inferred from GPS alone."""
    return compute_daily_departure_delay(
        vehicle_runs(spark, data_dir), read_input(spark, data_dir, "timetable")
    )


def _driven_km(before: Column, after: Column) -> Column:
    step_km = great_circle_km(before.lat, before.lon, after.lat, after.lon)
    return F.when(step_km <= MAX_STEP_KM, step_km)
