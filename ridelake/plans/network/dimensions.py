"""Stop and calendar dimensions shared by all transport modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import ColumnLike, as_column
from ridelake.functions.labels import weekday_name
from ridelake.functions.time import is_weekend, weekday
from ridelake.operators.frames import union_all
from ridelake.plans.core.loading import load_clean, load_trips
from ridelake.sources.feeds import BIKES, TAPS
from ridelake.sources.schemas import read_input
from ridelake.sources.tables import publish

STOP_DIMENSION = "dim_paradas"
CALENDAR_DIMENSION = "dim_calendario"

# Fixed-date annual holidays, as MM-DD.
HOLIDAYS = ("01-01", "05-01", "12-25")


def build_stop_dimension(
    stops: DataFrame, trips: DataFrame, taps: DataFrame, bikes: DataFrame
) -> DataFrame:
    """Build one row per stop ID found in the stop registry, bike readings, taps or trips.

    The transport mode is the first non-null value in that order of precedence. Stops without registry
    coordinates fall back to the mean position of their bike readings.
    """
    has_coords = (
        "NOT isnan(lat) AND NOT isnan(lon) AND lat IS NOT NULL AND lon IS NOT NULL"
    )
    stop_sources = [
        stops.selectExpr(
            "stop_id",
            "1 AS trust",
            "stop_name",
            "modal",
            f"CASE WHEN {has_coords} THEN struct(lat, lon) END AS place",
        ),
        bikes.groupBy(F.expr("station_id AS stop_id")).agg(
            F.expr("2 AS trust"),
            F.expr("'bicicleta' AS modal"),
            F.expr("struct(avg(lat) AS lat, avg(lon) AS lon) AS place"),
        ),
        taps.selectExpr(
            "station_id AS stop_id", "3 AS trust", "'metro' AS modal"
        ).distinct(),
        trips.selectExpr(
            "explode(array(origin_stop_id, dest_stop_id)) AS stop_id",
            "4 AS trust",
            "modal",
        ).distinct(),
    ]
    return (
        union_all(stop_sources)
        .filter("stop_id IS NOT NULL")
        .groupBy("stop_id")
        .agg(
            F.expr("max(stop_name) AS stop_name"),
            F.expr(
                "min_by(modal, struct(trust, modal)) FILTER (WHERE modal IS NOT NULL) AS modal"
            ),
            F.expr("min_by(place, trust) FILTER (WHERE place IS NOT NULL) AS place"),
            F.expr("min(trust) = 1 AS registered"),
        )
        .select("stop_id", "stop_name", "modal", "place.lat", "place.lon", "registered")
    )


def is_holiday(day: ColumnLike, holidays: Sequence[str]) -> Column:
    """Return whether a date is in ``holidays``, given as ``MM-DD`` (annual) or ``YYYY-MM-DD`` (movable)."""
    date_str = as_column(day).cast("string")
    return date_str.isin(list(holidays)) | F.substring(date_str, 6, 5).isin(
        list(holidays)
    )


def build_calendar_dimension(
    trips: DataFrame, holidays: Sequence[str] = HOLIDAYS
) -> DataFrame:
    """Build one row per date for the full years spanned by ``trips``. ``pico`` flags working days."""
    holiday = is_holiday("data", holidays)
    return (
        trips.selectExpr(
            "sequence(year(min(trip_date)), year(max(trip_date))) AS years"
        )
        .selectExpr("explode(years) AS ano")
        .selectExpr(
            "ano",
            "explode(sequence(0, dayofyear(make_date(ano, 12, 31)) - 1)) AS days_in",
        )
        .withColumn("data", F.expr("date_add(make_date(ano, 1, 1), days_in)"))
        .select(
            "data",
            "ano",
            F.month("data").alias("mes"),
            F.dayofmonth("data").alias("dia"),
            weekday("data").alias("dia_da_semana"),
            weekday_name("data").alias("nome_dia"),
            holiday.alias("feriado"),
            (~holiday & ~is_weekend("data")).alias("pico"),
        )
    )


def load_stop_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    stops = read_input(spark, data_dir, "stops")
    trips = load_trips(spark, data_dir)
    return build_stop_dimension(
        stops,
        trips,
        load_clean(spark, data_dir, TAPS),
        load_clean(spark, data_dir, BIKES),
    )


def dim_stops(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Write ``dim_paradas``: the stops and stations of all three modes, with their locations."""
    return publish(load_stop_dimension(spark, data_dir), STOP_DIMENSION, gold_dir)


def dim_calendar(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Write ``dim_calendario``: every date in the years spanned by the trips, with holiday and peak flags."""
    return publish(
        build_calendar_dimension(load_trips(spark, data_dir), holidays),
        CALENDAR_DIMENSION,
        gold_dir,
    )
