"""Daily service KPIs per line, combining ticketing and GPS data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.numeric import percent, sum_or_zero
from ridelake.functions.time import ntz_to_utc, minutes_between, weekday
from ridelake.operators.frames import union_all
from ridelake.plans.core.loading import load_trips
from ridelake.plans.fleet.performance import compute_otp_series
from ridelake.plans.fleet.runs import vehicle_runs
from ridelake.plans.trips.punctuality import (
    IS_ON_TIME,
    explode_timetable_slots,
    compute_trip_delays,
    with_delay,
)
from ridelake.sources.schemas import read_input
from ridelake.sources.tables import DailyTableSpec

LINE_SERVICE_FACT = DailyTableSpec(
    "kpi_servico_diario",
    key={"data": "date", "linha": "string"},
    values={
        "viagens": "bigint",
        "passageiros": "bigint",
        "atraso_medio_min": "double",
        "otp_pct": "double",
        "headway_medio_min": "double",
        "leituras": "bigint",
        "otp_gps_pct": "double",
    },
)


def line_service(
    trips: DataFrame, timetable: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute trips, passengers, punctuality, mean headway and GPS on-time performance (OTP) per day and line.

    Headways sum to the span between the first and last departure, so their mean can be computed without a sort.
    """
    departures = (
        compute_trip_delays(trips.filter("line_id IS NOT NULL"), timetable)
        .groupBy(
            F.expr("trip_date AS data"),
            F.expr("line_id AS linha"),
            "departure_ts",
            "delay_minutes",
        )
        .agg(F.expr("count(*) AS trips"), F.expr("sum(passengers) AS passengers"))
    )
    span_minutes = minutes_between(
        ntz_to_utc(F.min("departure_ts")), ntz_to_utc(F.max("departure_ts"))
    )
    ticket_metrics = departures.groupBy("data", "linha").agg(
        F.expr("sum(trips) AS viagens"),
        sum_or_zero("passengers").alias("passageiros"),
        F.expr(
            "sum(trips * delay_minutes) / sum(trips) FILTER (WHERE delay_minutes IS NOT NULL) AS atraso_medio_min"
        ),
        percent(F.expr(f"sum(IF({IS_ON_TIME}, trips, 0))"), F.sum("trips")).alias(
            "otp_pct"
        ),
        F.try_divide(span_minutes, F.count("departure_ts") - 1).alias(
            "headway_medio_min"
        ),
    )
    gps_metrics = compute_otp_series(readings).selectExpr(
        "data", "linha", "leituras", "otp_pct AS otp_gps_pct"
    )
    return ticket_metrics.join(gps_metrics, ["data", "linha"], "full").fillna(
        0, ["viagens", "passageiros", "leituras"]
    )


def compute_slot_fulfilment(
    timetable: DataFrame,
    runs: DataFrame,
    trips: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count the slots matched by a GPS run or ticket, and the longest missed streak, per scheduled line and date.

    Runs and trips are aggregated by slot first, which bounds each window partition to one row per minute of the day.
    """
    day_offsets = timetable.sparkSession.range((last_day - first_day).days + 1)
    days = day_offsets.select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day")
    )
    slots = explode_timetable_slots(timetable).join(
        days.withColumn("weekday", weekday("day")), "weekday"
    )
    slot_sources = [
        slots.selectExpr(
            "line_id",
            "CAST(day AS timestamp_ntz) + make_dt_interval(0, 0, slot) AS scheduled_ts",
        ),
        with_delay(runs, "start_ts", timetable, ["start_ts"]).selectExpr(
            "line_id", "scheduled_ts", "true AS gps"
        ),
        compute_trip_delays(trips, timetable).selectExpr(
            "line_id", "scheduled_ts", "true AS ticket"
        ),
    ]
    slot_window = Window.partitionBy("line_id", "data").orderBy("scheduled_ts")
    return (
        union_all(slot_sources)
        .withColumn("data", F.col("scheduled_ts").cast("date"))
        .filter(
            F.col("line_id").isNotNull() & F.col("data").between(first_day, last_day)
        )
        .groupBy("line_id", "data", "scheduled_ts")
        .agg(F.expr("count(gps) > 0 AS gps"), F.expr("count(ticket) > 0 AS ticket"))
        .withColumn("place", F.count("*").over(slot_window))
        .withColumn(
            "last_served", F.expr("max(IF(gps OR ticket, place, 0))").over(slot_window)
        )
        .groupBy("line_id", "data")
        .agg(
            F.expr("count(*) AS planned"),
            F.expr("count_if(gps) AS seen_by_gps"),
            F.expr("count_if(ticket) AS seen_by_tickets"),
            F.expr("count_if(gps OR ticket) AS served"),
            percent(F.expr("count_if(gps OR ticket)"), F.count("*")).alias(
                "fulfilment_pct"
            ),
            F.expr("max(place - last_served) AS longest_missed"),
        )
    )


def timetable_fulfilment(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 12, 14),
    last_day: date = date(2026, 1, 31),
) -> DataFrame:
    """Compare scheduled and actual departures per line, for reporting missed service to the regulator."""
    timetable = read_input(spark, data_dir, "timetable")
    runs = vehicle_runs(spark, data_dir)
    return compute_slot_fulfilment(
        timetable, runs, load_trips(spark, data_dir), first_day, last_day
    )
