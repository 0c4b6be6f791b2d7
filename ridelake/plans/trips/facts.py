"""Star schema fact tables built from paid trips, and the monthly regulatory report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.labels import OTP_CLASSES, day_period
from ridelake.functions.numeric import MONEY, sum_or_zero
from ridelake.functions.time import utc_date
from ridelake.operators.frames import union_all
from ridelake.operators.joins import join_dimension
from ridelake.plans.core.loading import load_trips
from ridelake.plans.core.marts import load_kpis
from ridelake.plans.core.staging import register_temp_view, load_staged_taps
from ridelake.sources.schemas import read_input
from ridelake.sources.tables import DailyTableSpec, publish

TRIPS_FACT = DailyTableSpec(
    "fct_viagens_diarias",
    key={
        "trip_date": "date",
        "line_id": "string",
        "modal": "string",
        "origin_stop_id": "string",
    },
    values={
        "viagens": "bigint",
        "passageiros": "bigint",
        "duracao_media_min": "double",
    },
    day="trip_date",
)

REVENUE_FACT = DailyTableSpec(
    "fct_receita_diaria",
    key={"data": "date", "modal": "string", "card_type": "string"},
    values={"pagamentos": "bigint", "receita": MONEY},
)

MONTHLY_REPORT = "rpt_regulatorio_mensal"


def enrich_trips(
    trips: DataFrame, routes: DataFrame, stops: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Left-join trips to their line, origin and destination stops, and vehicle. Unmatched IDs yield nulls."""
    stop_dims = [
        stops.selectExpr(
            f"stop_id AS {role}_stop_id",
            f"stop_name AS {role}_name",
            f"lat AS {role}_lat",
            f"lon AS {role}_lon",
        )
        for role in ("origin", "dest")
    ]
    vehicle_dim = vehicles.select("vehicle_id", "tipo", "capacidade", "linha_principal")
    for dimension in (routes.select("line_id", "line_name"), *stop_dims, vehicle_dim):
        trips = join_dimension(
            trips, dimension, dimension.columns[:1], salt_by=["trip_id"]
        )
    return trips.selectExpr(
        "trip_id",
        "modal",
        "trip_date",
        "line_id",
        "line_name",
        *(name for stop_dim in stop_dims for name in stop_dim.columns[1:]),
        "vehicle_id",
        "tipo AS vehicle_type",
        "capacidade AS vehicle_capacity",
        "line_id = linha_principal AS on_main_line",
        "fare_paid",
    )


def daily_trips(trips: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and mean duration per service day, line, mode and boarding stop."""
    return trips.groupBy("trip_date", "line_id", "modal", "origin_stop_id").agg(
        F.expr("count(*) AS viagens"),
        sum_or_zero("passengers").alias("passageiros"),
        F.expr(
            "avg(duration_min) FILTER (WHERE duration_min > 0) AS duracao_media_min"
        ),
    )


def aggregate_daily_revenue(staged_taps: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate revenue per day, mode and card type. Rail uses only turnstile taps to avoid double counting."""
    rail_fares = staged_taps.select(
        utc_date("event_date").alias("data"),
        F.lit("metro").alias("modal"),
        "card_type",
        "fare_paid",
    )
    non_rail_fares = trips.filter("modal != 'metro'").selectExpr(
        "trip_date AS data", "modal", "fare_paid"
    )
    return (
        union_all([rail_fares, non_rail_fares])
        .filter("fare_paid >= 0")
        .groupBy("data", "modal", "card_type")
        .agg(
            F.expr("count(*) AS pagamentos"),
            F.sum("fare_paid").cast(MONEY).alias("receita"),
        )
    )


def compute_segment_loads(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate trips and passengers per line, stop-to-stop segment, direction and period of the day.

    Trips are pre-aggregated by origin-destination pair so that only the totals are exploded into segments.
    """
    od_totals = (
        trips.filter("departure_ts IS NOT NULL AND origin_stop_id != dest_stop_id")
        .groupBy(
            "line_id",
            "origin_stop_id",
            "dest_stop_id",
            day_period(F.hour("departure_ts")).alias("periodo"),
        )
        .agg(F.expr("count(*) AS trips"), sum_or_zero("passengers").alias("passengers"))
    )
    route_stops = routes.select("line_id", "stop_ids")
    od_positions = join_dimension(
        od_totals,
        route_stops,
        ["line_id"],
        salt_by=["origin_stop_id", "dest_stop_id"],
        how="inner",
    ).selectExpr(
        "*",
        "int(array_position(stop_ids, origin_stop_id)) AS on",
        "int(array_position(stop_ids, dest_stop_id)) AS off",
    )
    return (
        od_positions.filter("on > 0 AND off > 0")
        .withColumn(
            "segment",
            F.expr("explode(sequence(least(on, off), greatest(on, off) - 1))"),
        )
        .groupBy(
            "line_id",
            F.expr("IF(on < off, 'IDA', 'VOLTA') AS direction"),
            "segment",
            "periodo",
            F.expr("element_at(stop_ids, segment + int(on > off)) AS from_stop_id"),
            F.expr("element_at(stop_ids, segment + int(on < off)) AS to_stop_id"),
        )
        .agg(F.expr("sum(trips) AS trips"), F.expr("sum(passengers) AS passengers"))
    )


def aggregate_monthly_service(kpis: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate OTP weighted by reading count, days in each OTP class, trips and revenue per month and line."""
    otp_class_cols = {name: f"dias_{name.lower()}" for name in OTP_CLASSES}
    daily_otp = kpis.groupBy(utc_date("data").alias("day"), "linha").agg(
        F.expr("sum(total_leituras) AS leituras"),
        F.expr("sum(otp_pct * total_leituras) AS weighted_otp"),
        *(
            F.expr(f"bool_or(classificacao_otp = '{name}') AS {column}")
            for name, column in otp_class_cols.items()
        ),
    )
    line_trips = trips.filter("line_id IS NOT NULL").selectExpr(
        "trip_date AS day",
        "line_id AS linha",
        "true AS is_trip",
        "passengers",
        "fare_paid",
    )
    return (
        union_all([daily_otp, line_trips])
        .groupBy(F.trunc("day", "month").alias("mes"), "linha")
        .agg(
            sum_or_zero("leituras").alias("leituras"),
            F.expr("sum(weighted_otp) / sum(leituras) AS otp_pct"),
            *(F.count_if(column).alias(column) for column in otp_class_cols.values()),
            F.expr("count(is_trip) AS viagens"),
            sum_or_zero("passengers").alias("passageiros"),
            sum_or_zero(F.expr("CASE WHEN fare_paid >= 0 THEN fare_paid END"))
            .cast(MONEY)
            .alias("receita"),
        )
    )


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its line, stops and vehicle, and register the ``int_viagens_enriquecidas`` temp view."""
    dimensions = (
        read_input(spark, data_dir, name) for name in ("routes", "stops", "vehicles")
    )
    return register_temp_view(
        enrich_trips(load_trips(spark, data_dir), *dimensions),
        "int_viagens_enriquecidas",
    )


def trips_daily(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Write ``fct_viagens_diarias``: trips and passengers per day, line, mode and boarding stop."""
    return TRIPS_FACT.publish(daily_trips(load_trips(spark, data_dir)), gold_dir)


def revenue_daily(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Write ``fct_receita_diaria``: daily revenue per mode and card type."""
    revenue = aggregate_daily_revenue(
        load_staged_taps(spark, data_dir), load_trips(spark, data_dir)
    )
    return REVENUE_FACT.publish(revenue, gold_dir)


def line_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passenger load per line and stop-to-stop segment to locate overcrowding."""
    return compute_segment_loads(
        load_trips(spark, data_dir), read_input(spark, data_dir, "routes")
    )


def regulatory_monthly(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Write ``rpt_regulatorio_mensal``: each line's monthly service report for the city's regulator."""
    report = aggregate_monthly_service(
        load_kpis(spark, data_dir), load_trips(spark, data_dir)
    )
    return publish(report, MONTHLY_REPORT, gold_dir)
