"""Departure delays, on-time performance (OTP) and headways."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import ColumnLike, as_column
from ridelake.functions.numeric import percent
from ridelake.functions.time import (
    MINUTE_MICROS,
    SECOND_MICROS,
    ntz_to_utc,
    micros_between,
    utc_date,
    weekday,
)
from ridelake.operators.joins import join_dimension
from ridelake.operators.quantiles import compute_exact_median
from ridelake.operators.ranking import get_top_n
from ridelake.operators.sequences import SequenceSpec, with_next_event
from ridelake.plans.core.loading import load_trips
from ridelake.sources.schemas import read_input
from ridelake.sources.tables import DailyTableSpec
from ridelake.workspace import materialize

# A departure at most this many minutes after its scheduled slot is on time.
ON_TIME_MINUTES = 5
IS_ON_TIME = f"delay_minutes <= {ON_TIME_MINUTES}"

PUNCTUALITY_FACT = DailyTableSpec(
    "kpi_otp_diario",
    key={"trip_date": "date", "line_id": "string", "modal": "string"},
    values={
        "total_viagens": "bigint",
        "total_passageiros": "bigint",
        "atraso_medio_min": "double",
        "otp_pct": "double",
    },
    day="trip_date",
)

_DAY_MINUTES = 1440

# Size expansion factor: a day's slots take at least ~30 bytes on disk and ~3 KB as a per-minute lookup array.
_SLOT_TABLE_GROWTH = 100


def explode_timetable_slots(timetable: DataFrame) -> DataFrame:
    """Explode scheduled departures to one row per line, weekday and ``slot``, dropping slots outside the day."""
    slots = timetable.select(
        "line_id", "weekday", F.explode("departures").alias("slot")
    )
    return slots.filter(f"slot >= 0 AND slot < {_DAY_MINUTES}")


def build_slot_lookup(timetable: DataFrame) -> DataFrame:
    """Build ``slot_at`` per line and weekday, mapping each minute of the day to the latest slot at or before it.

    Minutes before the first slot map to -1. Looking up a departure's slot takes one array access,
    which avoids a range join and a sort of the fact table.
    """
    covered_minutes = f"coalesce(get(slots, i + 1), {_DAY_MINUTES}) - greatest(slot, 0)"
    return (
        explode_timetable_slots(timetable)
        .groupBy("line_id", "weekday")
        .agg(F.expr("array_prepend(sort_array(collect_set(slot)), -1) AS slots"))
        .selectExpr(
            "line_id",
            "weekday",
            f"flatten(transform(slots, (slot, i) -> array_repeat(smallint(slot), {covered_minutes}))) AS slot_at",
        )
    )


def with_delay(
    departures: DataFrame,
    departure_ts: ColumnLike,
    timetable: DataFrame,
    salt_by: Sequence[str],
) -> DataFrame:
    """Match each departure to its line's latest slot at or before ``departure_ts`` on the same UTC date.

    Adds ``scheduled_ts`` (the matched slot) and ``delay_minutes``. Both are null if no slot matches.
    """
    keyed_departures = departures.withColumn(
        "_left_at", as_column(departure_ts)
    ).withColumns(
        {
            "_day": utc_date("_left_at"),
            "weekday": weekday(utc_date("_left_at")),
            "_time": F.expr(
                f"pmod(unix_micros(_left_at), {_DAY_MINUTES * MINUTE_MICROS})"
            ),
        }
    )
    slot_lookup = build_slot_lookup(timetable)
    return (
        join_dimension(
            keyed_departures,
            slot_lookup,
            ["line_id", "weekday"],
            salt_by,
            growth=_SLOT_TABLE_GROWTH,
        )
        .withColumn(
            "_slot", F.expr(f"nullif(slot_at[int(_time DIV {MINUTE_MICROS})], -1)")
        )
        .selectExpr(
            *departures.columns,
            "CAST(_day AS timestamp_ntz) + make_dt_interval(0, 0, _slot) AS scheduled_ts",
            f"(_time - _slot * {MINUTE_MICROS}L) / {MINUTE_MICROS} AS delay_minutes",
        )
    )


def compute_trip_delays(trips: DataFrame, timetable: DataFrame) -> DataFrame:
    """Add the scheduled departure and delay to each trip, matching on calendar date rather than service day."""
    return with_delay(trips, ntz_to_utc("departure_ts"), timetable, salt_by=["trip_id"])


def compute_daily_punctuality(delays: DataFrame) -> DataFrame:
    """Compute OTP per service day, line and mode. Trips with no matching slot are counted, but not as on time."""
    return delays.groupBy("trip_date", "line_id", "modal").agg(
        F.expr("count(*) AS total_viagens"),
        F.expr("sum(passengers) AS total_passageiros"),
        F.expr("avg(delay_minutes) AS atraso_medio_min"),
        percent(F.expr(f"count_if({IS_ON_TIME})"), F.count("*")).alias("otp_pct"),
    )


def get_least_punctual_lines(
    punctuality: DataFrame, start_date: date, count: int
) -> DataFrame:
    """Return the lines with the lowest mean daily OTP, excluding days on which no trip matched the timetable."""
    mean_otp = (
        punctuality.filter(
            f"trip_date >= DATE '{start_date}' AND atraso_medio_min IS NOT NULL"
        )
        .groupBy("line_id")
        .agg(F.expr("avg(otp_pct) AS media_otp"))
    )
    return get_top_n(mean_otp, [F.round("media_otp", 6), "line_id"], count)


def compute_departure_gaps(trips: DataFrame) -> DataFrame:
    """Compute ``gap``, the microseconds to the next distinct departure per line and service day (null for the last)."""
    group_keys = ("line_id", "trip_date")
    departures = (
        trips.select(*group_keys, "departure_ts")
        .dropna()
        .distinct()
        .withColumn("at", ntz_to_utc("departure_ts"))
    )
    return with_next_event(departures, SequenceSpec(group_keys, "at")).select(
        *group_keys, micros_between("at", "next.at").alias("gap")
    )


def compute_headways(trips: DataFrame) -> DataFrame:
    """Compute mean, median and max headway between consecutive distinct departures per line and service day."""
    group_keys = ("line_id", "trip_date")
    gap_counts = materialize(
        compute_departure_gaps(trips).groupBy(*group_keys, "gap").count()
    )
    totals = gap_counts.groupBy(*group_keys).agg(
        F.expr("sum(count) AS departures"),
        F.expr("sum(gap * count) AS span"),
        F.expr("max(gap) AS longest"),
    )
    return totals.join(
        compute_exact_median(gap_counts, group_keys, "gap", SECOND_MICROS),
        list(group_keys),
        "left",
    ).selectExpr(
        *group_keys,
        "departures",
        f"try_divide(span, departures - 1) / {MINUTE_MICROS} AS mean_headway_min",
        f"median / {MINUTE_MICROS} AS median_headway_min",
        f"longest / {MINUTE_MICROS} AS max_headway_min",
    )


def load_trip_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_trip_delays(
        load_trips(spark, data_dir), read_input(spark, data_dir, "timetable")
    )


def schedule_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trip's scheduled departure and delay in minutes."""
    return load_trip_delays(spark, data_dir).select(
        "trip_id", "line_id", "departure_ts", "scheduled_ts", "delay_minutes"
    )


def trip_otp_daily(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Write ``kpi_otp_diario``: the percentage of trips at most five minutes late per day, line and mode."""
    return PUNCTUALITY_FACT.publish(
        compute_daily_punctuality(load_trip_delays(spark, data_dir)), gold_dir
    )


def worst_lines_30d(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 31), count: int = 10
) -> DataFrame:
    """Report the least punctual lines since 30 days before ``as_of``, lowest OTP first."""
    return get_least_punctual_lines(
        compute_daily_punctuality(load_trip_delays(spark, data_dir)),
        as_of - timedelta(days=30),
        count,
    )


def line_headway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean, median and max headway per line and service day."""
    return compute_headways(load_trips(spark, data_dir))
