"""Station demand analysis: local-time aggregates, weekly profiles and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.labels import day_period
from ridelake.functions.numeric import MONEY, percent, sum_or_zero
from ridelake.functions.time import utc_date, utc_hour
from ridelake.plans.core.marts import load_demand
from ridelake.plans.core.staging import load_staged_taps, to_local_time
from ridelake.workspace import materialize


def compute_local_hourly_demand(staged_taps: DataFrame, zone: str) -> DataFrame:
    """Aggregate taps, distinct cards and entry fares per station and local hour. ``zone`` is a name or UTC offset."""
    entry_fare = F.expr("CASE WHEN direction = 'ENTRY' THEN fare_paid END")
    return (
        to_local_time(staged_taps, zone)
        .withColumns(
            {"data": utc_date("event_ts"), "hora_do_dia": utc_hour("event_ts")}
        )
        .groupBy(F.expr("station_id AS estacao"), "data", "hora_do_dia")
        .agg(
            day_period("hora_do_dia").alias("periodo"),
            F.expr("count(*) AS total_validacoes"),
            F.expr("count(DISTINCT card_hash) AS cartoes_unicos"),
            sum_or_zero(entry_fare).cast(MONEY).alias("receita_entradas"),
        )
    )


def build_weekly_profile(demand: DataFrame) -> DataFrame:
    """Compute mean entries, peak entries and share of station entries per station, weekday and hour.

    The mean's denominator is the number of dates for that weekday with a tap at any station.
    """
    hourly_entries = materialize(
        demand.select("estacao", "data", "dia_da_semana", "hora_do_dia", "entradas")
    )
    days_per_weekday = hourly_entries.groupBy("dia_da_semana").agg(
        F.expr("count(DISTINCT data) AS dias")
    )
    return (
        hourly_entries.groupBy("estacao", "dia_da_semana", "hora_do_dia")
        .agg(
            F.expr("sum(entradas) AS entradas"),
            F.expr("max(entradas) AS pico_entradas"),
        )
        .join(F.broadcast(days_per_weekday), "dia_da_semana")
        .select(
            "estacao",
            "dia_da_semana",
            "hora_do_dia",
            "dias",
            "entradas",
            F.expr("entradas / dias AS media_entradas"),
            "pico_entradas",
            percent(
                "entradas", F.sum("entradas").over(Window.partitionBy("estacao"))
            ).alias("participacao_pct"),
        )
    )


def score_demand_anomalies(demand: DataFrame, threshold: float) -> DataFrame:
    """Score each station-hour's entries against the same hour across days, in median absolute deviations.

    Medians keep past spikes from inflating the baseline. Each window partition has one row per day.
    """
    station_hour_window = Window.partitionBy("estacao", "hora_do_dia")
    return (
        demand.select("estacao", "data", "hora_do_dia", "entradas")
        .withColumn("baseline", F.median("entradas").over(station_hour_window))
        .withColumn(
            "spread",
            F.expr("median(abs(entradas - baseline))").over(station_hour_window),
        )
        .withColumn("score", F.expr("(entradas - baseline) / greatest(spread, 1)"))
        .withColumn("is_anomaly", F.col("score") > threshold)
    )


def demand_hourly_local(
    spark: SparkSession, data_dir: str, zone: str = "-03:00"
) -> DataFrame:
    """Report hourly station demand in a time zone, with distinct card counts and revenue from entry fares only."""
    return compute_local_hourly_demand(load_staged_taps(spark, data_dir), zone)


def demand_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's mean and peak entries per weekday and hour over the full history."""
    return build_weekly_profile(load_demand(spark, data_dir))


def demand_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 5
) -> DataFrame:
    """Report a demand anomaly score for each station-hour and flag scores above ``threshold``."""
    return score_demand_anomalies(load_demand(spark, data_dir), threshold)
