"""Bike trips and station availability, reconstructed from status telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.time import hour_start, minutes_between, utc_date
from ridelake.operators.dedup import keep_first
from ridelake.operators.sequences import SequenceSpec, summarize_runs
from ridelake.plans.core.loading import load_clean
from ridelake.sources.feeds import BIKES
from ridelake.sources.tables import DailyTableSpec, PartitionProfile

BIKE_TRIPS_FACT = DailyTableSpec(
    "fct_trips_bikes",
    key={"bike_id": "string", "start_seq": "bigint"},
    values={
        "start_ts": "timestamp",
        "end_ts": "timestamp",
        "origin_station_id": "string",
        "dest_station_id": "string",
        "duration_min": "double",
        "readings": "bigint",
        "data": "date",
    },
    layout=PartitionProfile.MANY,
)


def reconstruct_trips(readings: DataFrame) -> DataFrame:
    """Return one trip per run of consecutive ``in_use`` readings.

    The first reading after the run ends the trip. If there is none, the trip stays open.
    """
    # A run continues after every in_use reading, so its last row is the reading that ends the trip.
    runs = summarize_runs(
        readings.withColumn("in_use", F.expr("status = 'in_use'")),
        SequenceSpec(("bike_id",), "timestamp", ties=("seq",)),
        carry=("in_use", "station_id"),
        continues=lambda previous, current: previous.in_use,
    )
    return (
        runs.filter("first.in_use")
        .withColumn("closing", F.expr("CASE WHEN NOT last.in_use THEN last END"))
        .select(
            "bike_id",
            F.expr("first.seq AS start_seq"),
            F.expr("first.timestamp AS start_ts"),
            F.expr("closing.timestamp AS end_ts"),
            F.expr("first.station_id AS origin_station_id"),
            F.expr("closing.station_id AS dest_station_id"),
            minutes_between("first.timestamp", "closing.timestamp").alias(
                "duration_min"
            ),
            F.expr("events - int(closing IS NOT NULL) AS readings"),
        )
    )


def with_start_day(trips: DataFrame) -> DataFrame:
    """Add the partition column ``data``, the UTC date on which the trip started."""
    return trips.withColumn("data", utc_date("start_ts"))


def get_latest_readings(readings: DataFrame, period_col: str) -> DataFrame:
    """Return the latest reading for each bike and value of ``period_col``."""
    return keep_first(
        readings, ["bike_id", period_col], [F.desc("timestamp"), F.desc("seq")]
    )


def compute_hourly_availability(readings: DataFrame) -> DataFrame:
    """Count the bikes at each station at the end of each hour.

    A negative ``rebalancing_score`` means availability is below the station's average.
    """
    avg_available = F.avg("available").over(Window.partitionBy("station_id"))
    return (
        get_latest_readings(
            readings.withColumn("hour_start", hour_start("timestamp")), "hour_start"
        )
        .filter("station_id IS NOT NULL")
        .groupBy("station_id", "hour_start")
        .agg(
            F.expr("count(*) AS bikes"),
            F.expr("count_if(status = 'available') AS available"),
        )
        .withColumn("rebalancing_score", F.col("available") - avg_available)
    )


def bike_trips(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Write ``fct_trips_bikes``: each bike trip with its origin, destination and duration."""
    trips = reconstruct_trips(load_clean(spark, data_dir, BIKES))
    return BIKE_TRIPS_FACT.publish(with_start_day(trips), gold_dir).select(
        *trips.columns
    )


def bike_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available bikes and a rebalancing score per station and hour."""
    return compute_hourly_availability(load_clean(spark, data_dir, BIKES))
