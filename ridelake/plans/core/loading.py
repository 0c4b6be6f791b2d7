"""Load clean records for entry points: from Silver if it exists in the data directory, otherwise from raw tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.core.cleaning import (
    clean,
    silver_table,
    get_trips_table,
    enrich_with_registry,
)
from ridelake.sources.feeds import GPS, Feed
from ridelake.sources.schemas import TRIP_FIELDS, read_input


def load_clean(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Load a feed's valid records from its Silver table, falling back to cleaning its raw table."""
    silver = silver_table(spark, data_dir, feed)
    return (
        silver.read()
        if silver.exists()
        else clean(read_input(spark, data_dir, feed.input_table), feed)
    )


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load paid trips from the cleaned and corrected Silver table, falling back to the ticketing table."""
    silver = get_trips_table(spark, data_dir)
    return (
        silver.read().select(*TRIP_FIELDS)
        if silver.exists()
        else read_input(spark, data_dir, "trips")
    )


def load_enriched_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid GPS readings enriched with vehicle type and capacity."""
    readings = load_clean(spark, data_dir, GPS)
    return (
        readings
        if _is_enriched(readings)
        else enrich_with_registry(
            readings, GPS, read_input(spark, data_dir, "vehicles")
        )
    )


def load_vehicle_totals(
    spark: SparkSession,
    data_dir: str,
    aggregate: Callable[[DataFrame], DataFrame],
    registry_exprs: Sequence[str],
) -> DataFrame:
    """Compute ``aggregate(load_enriched_gps(...))`` for per-vehicle totals without joining every reading.

    The registry grows with the fleet, and joining it requires a shuffle above the broadcast threshold. So
    readings are aggregated first, then joined to the columns selected by the SQL expressions ``registry_exprs``.
    """
    readings = load_clean(spark, data_dir, GPS)
    if _is_enriched(readings):
        return aggregate(readings)
    totals = aggregate(
        readings.withColumns(
            {
                name: F.lit(None).cast(dtype)
                for name, dtype in GPS.register_columns.items()
            }
        )
    )
    registry = read_input(spark, data_dir, "vehicles").selectExpr(
        "vehicle_id", *registry_exprs
    )
    return (
        totals.drop(*registry.columns[1:])
        .join(registry, "vehicle_id", "left")
        .select(*totals.columns)
    )


def _is_enriched(readings: DataFrame) -> bool:
    return set(GPS.register_columns) <= set(readings.columns)
