"""The two main marts: daily performance per bus line and hourly demand per rail station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.labels import day_period, is_operating, otp_class, weekday_name
from ridelake.functions.numeric import MONEY, percent, round_half_away
from ridelake.functions.time import utc_date, utc_hour, weekday
from ridelake.plans.core.loading import load_vehicle_totals
from ridelake.plans.core.staging import (
    VEHICLE_COLUMNS,
    register_temp_view,
    load_staged_taps,
    stage_gps,
)

KPI_MART = "kpi_operacional_diario"
DEMAND_MART = "agg_demanda_por_hora"
PASSENGERS_VIEW = "int_passageiros_por_hora"


def aggregate_vehicle_days(staged_gps: DataFrame) -> DataFrame:
    """Aggregate GPS metrics per bus, day and line. Outliers are counted separately and excluded from the metrics."""
    non_outlier_filter = "FILTER (WHERE NOT is_outlier)"
    return (
        staged_gps.groupBy("event_date", "line_id", "vehicle_id", "vehicle_type")
        .agg(
            F.expr("max(vehicle_capacity) AS vehicle_capacity"),
            F.expr(f"avg(speed_kmh) {non_outlier_filter} AS velocidade_media_kmh"),
            F.expr(f"avg(occupancy_pct) {non_outlier_filter} AS ocupacao_media_pct"),
            F.expr(f"max(occupancy_pct) {non_outlier_filter} AS ocupacao_maxima_pct"),
            F.expr("count_if(NOT is_outlier) AS leituras_gps"),
            F.count_if(~F.col("is_outlier") & is_operating()).alias(
                "leituras_em_operacao"
            ),
            F.expr("count_if(is_outlier) AS outliers_excluded"),
        )
        .filter("leituras_gps > 0")
    )


def line_day_kpis(staged_gps: DataFrame) -> DataFrame:
    """Build the KPI mart: one row per day, line and vehicle type, with unknown types in their own group.

    Speed and occupancy weight every bus equally, however often it reported. On-time performance
    (OTP) is the percentage of readings in operation; for punctuality against the timetable see
    :mod:`ridelake.plans.trips.punctuality`. ``total_outliers`` counts outliers among the readings used,
    so it is always 0; :func:`aggregate_vehicle_days` reports how many were excluded.
    """
    return _roll_up_to_lines(aggregate_vehicle_days(staged_gps))


def aggregate_hourly_passengers(staged_taps: DataFrame) -> DataFrame:
    """Aggregate taps, revenue, mean fare and distinct cards per station, hour, direction and card type."""
    hour = utc_hour("event_ts").alias("hora_do_dia")
    return staged_taps.groupBy(
        "station_id", "event_date", hour, "direction", "card_type"
    ).agg(
        F.expr("count(*) AS total_eventos"),
        F.expr(f"CAST(sum(fare_paid) AS {MONEY}) AS receita_total"),
        F.expr(
            "try_divide(CAST(sum(fare_paid) AS double), count(fare_paid)) AS ticket_medio"
        ),
        F.expr("count(DISTINCT card_hash) AS passageiros_unicos"),
    )


def station_hour_demand(staged_taps: DataFrame) -> DataFrame:
    """Build the demand mart by rolling up :func:`aggregate_hourly_passengers` to station and hour.

    Revenue includes fares recorded on exits, and a card that enters and exits within the hour counts
    twice in ``passageiros_unicos``. See :mod:`ridelake.plans.rail.demand` for a view that avoids both.
    """
    day = utc_date("data")
    return (
        aggregate_hourly_passengers(staged_taps)
        .withColumnsRenamed({"station_id": "estacao", "event_date": "data"})
        .groupBy("estacao", "data", "hora_do_dia")
        .agg(
            weekday(day).cast("bigint").alias("dia_da_semana"),
            weekday_name(day).alias("nome_dia"),
            F.expr("sum(total_eventos) AS total_validacoes"),
            F.expr("sum(IF(direction = 'ENTRY', total_eventos, 0)) AS entradas"),
            F.expr("sum(IF(direction = 'EXIT', total_eventos, 0)) AS saidas"),
            F.expr("sum(receita_total) AS receita_total"),
            F.expr("sum(passageiros_unicos) AS passageiros_unicos"),
            day_period("hora_do_dia").alias("periodo"),
        )
    )


def get_mart_sort_order(mart: str) -> list[Column]:
    """Return a mart's sort order: date descending, then the remaining key columns ascending."""
    secondary_keys = {
        KPI_MART: ("linha", "tipo_veiculo"),
        DEMAND_MART: ("estacao", "hora_do_dia"),
    }[mart]
    return [F.desc("data"), *map(F.asc_nulls_last, secondary_keys)]


def load_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _roll_up_to_lines(vehicle_day_stats(spark, data_dir))


def load_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_hour_demand(load_staged_taps(spark, data_dir))


def vehicle_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI mart's drill-down: speed, occupancy and readings in operation per bus, day and line."""
    return load_vehicle_totals(
        spark,
        data_dir,
        lambda silver: aggregate_vehicle_days(stage_gps(silver)),
        VEHICLE_COLUMNS,
    )


def passengers_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register hourly taps by station, direction and card type as the view ``int_passageiros_por_hora``."""
    return register_temp_view(
        aggregate_hourly_passengers(load_staged_taps(spark, data_dir)), PASSENGERS_VIEW
    )


def _roll_up_to_lines(vehicle_days: DataFrame) -> DataFrame:
    return (
        vehicle_days.withColumnsRenamed(
            {"event_date": "data", "line_id": "linha", "vehicle_type": "tipo_veiculo"}
        )
        .groupBy("data", "linha", "tipo_veiculo")
        .agg(
            F.expr("count(*) AS veiculos_ativos"),
            round_half_away(F.avg("velocidade_media_kmh"), 1).alias(
                "velocidade_media_kmh"
            ),
            round_half_away(F.avg("ocupacao_media_pct"), 1).alias("ocupacao_media_pct"),
            F.expr("max(ocupacao_maxima_pct) AS ocupacao_pico_pct"),
            F.expr("sum(leituras_gps) AS total_leituras"),
            F.expr("0L AS total_outliers"),
            round_half_away(
                percent(F.sum("leituras_em_operacao"), F.sum("leituras_gps")), 2
            ).alias("otp_pct"),
        )
        .withColumn("classificacao_otp", otp_class("otp_pct"))
    )
