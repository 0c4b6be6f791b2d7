"""The vehicle dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.core.cleaning import build_default_registry
from ridelake.plans.core.loading import load_clean, load_trips
from ridelake.sources.feeds import GPS
from ridelake.sources.schemas import read_input
from ridelake.sources.tables import publish

VEHICLE_DIMENSION = "dim_veiculos"


def with_reading_counts(vehicles: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the number of matching ``readings`` to each vehicle in the registry."""
    counts = readings.groupBy("vehicle_id").agg(F.expr("count(*) AS readings"))
    return vehicles.join(counts, "vehicle_id", "left").fillna(0, ["readings"])


def with_service_status(
    vehicles: DataFrame, trips: DataFrame, as_of: date, active_days: int = 7
) -> DataFrame:
    """Add each vehicle's trip stats up to ``as_of`` and a status based on trips in the last ``active_days``."""
    trip_stats = (
        trips.filter(f"trip_date <= DATE '{as_of}'")
        .groupBy("vehicle_id")
        .agg(F.expr("count(*) AS viagens"), F.expr("max(trip_date) AS ultima_viagem"))
    )
    idle_days = F.datediff(F.lit(as_of), "ultima_viagem")
    status = (
        F.when(idle_days < active_days, "ativo")
        .when(idle_days.isNotNull(), "inativo")
        .otherwise("sem_viagens")
    )
    return (
        vehicles.join(trip_stats, "vehicle_id", "left")
        .fillna(0, ["viagens"])
        .withColumn("status", status)
    )


def default_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default vehicle registry, used when callers supply none, with reading counts per vehicle."""
    return with_reading_counts(
        build_default_registry(spark), load_clean(spark, data_dir, GPS)
    )


def vehicle_status(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    as_of: date = date(2026, 1, 31),
) -> DataFrame:
    """Write ``dim_veiculos``: the fleet with a service status that flags inactive buses for maintenance."""
    fleet = with_service_status(
        read_input(spark, data_dir, "vehicles"), load_trips(spark, data_dir), as_of
    )
    return publish(fleet, VEHICLE_DIMENSION, gold_dir)
