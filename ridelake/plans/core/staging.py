"""Staging views that rename and cast Silver columns for the downstream marts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import utc_midnight, utc_date
from ridelake.plans.core.cleaning import silver_table
from ridelake.plans.core.loading import load_clean, load_enriched_gps
from ridelake.session import run_concurrently
from ridelake.sources.feeds import GPS, TAPS, Feed
from ridelake.sources.schemas import TRIP_FIELDS
from ridelake.workspace import store

GPS_VIEW = "stg_gps_onibus"
TAPS_VIEW = "stg_catracas"
TRIPS_VIEW = "stg_viagens"
BIKES_VIEW = "stg_bikes"

VEHICLE_COLUMNS = (
    "tipo AS vehicle_type",
    "try_cast(capacidade AS int) AS vehicle_capacity",
)


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view and return it, without materializing it."""
    df.createOrReplaceTempView(name)
    return df


def stage_gps(silver: DataFrame) -> DataFrame:
    """Stage bus positions with their event date. Values that overflow a 32-bit int become null; the row is kept."""
    return silver.select(
        "vehicle_id",
        "line_id",
        "direction",
        "lat",
        "lon",
        "speed_kmh",
        F.expr("try_cast(occupancy_pct AS int) AS occupancy_pct"),
        "is_outlier",
        "status",
        F.expr("timestamp AS event_ts"),
        utc_midnight("data").alias("event_date"),
        *map(F.expr, VEHICLE_COLUMNS),
        *_audit_columns(silver),
    )


def stage_taps(silver: DataFrame) -> DataFrame:
    """Stage taps with their event date and the fare cast to decimal. Fares of 10000 or more become null."""
    return silver.select(
        "event_id",
        "gate_id",
        "station_id",
        "direction",
        "card_type",
        "card_hash",
        F.expr("try_cast(fare_paid AS decimal(6,2)) AS fare_paid"),
        F.expr("timestamp AS event_ts"),
        utc_midnight("data").alias("event_date"),
        *_audit_columns(silver),
    )


def stage_trips(silver: DataFrame) -> DataFrame:
    """Stage trips with the ticketing table's columns and the ``arrival_before_departure`` flag."""
    return silver.select(
        *TRIP_FIELDS, "arrival_before_departure", *_audit_columns(silver)
    )


def stage_bikes(silver: DataFrame) -> DataFrame:
    """Stage bike readings with their event date. Battery levels that overflow a 32-bit int become null."""
    return silver.select(
        "bike_id",
        "station_id",
        "status",
        "lat",
        "lon",
        F.expr("try_cast(battery_pct AS int) AS battery_pct"),
        "lock_status",
        F.expr("timestamp AS event_ts"),
        utc_midnight("data").alias("event_date"),
        *_audit_columns(silver),
    )


def to_local_time(staged: DataFrame, timezone: str) -> DataFrame:
    """Convert a staging view to ``timezone`` (a name or offset) so that downstream marts use local dates and hours."""
    local_ts = F.from_utc_timestamp("event_ts", timezone)
    return staged.withColumns(
        {"event_ts": local_ts, "event_date": utc_midnight(utc_date(local_ts))}
    )


def load_staged_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_gps(load_enriched_gps(spark, data_dir)).drop("_processed_at")


def load_staged_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_taps(load_clean(spark, data_dir, TAPS)).drop("_processed_at")


def materialize_gps_and_taps(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return staged GPS readings and taps for jobs that read them several times.

    Raw tables are cleaned once and materialized as Parquet, so later scans benefit from column pruning.
    """

    def load(loader: Callable[[SparkSession, str], DataFrame], feed: Feed) -> DataFrame:
        staged = loader(spark, data_dir)
        return (
            staged
            if silver_table(spark, data_dir, feed).exists()
            else store(staged, f"staged-{feed.name}")
        )

    return run_concurrently(
        spark,
        partial(load, load_staged_gps, GPS),
        partial(load, load_staged_taps, TAPS),
    )


def stg_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging view of bus positions as ``stg_gps_onibus``."""
    return register_temp_view(load_staged_gps(spark, data_dir), GPS_VIEW)


def stg_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging view of turnstile taps as ``stg_catracas``."""
    return register_temp_view(load_staged_taps(spark, data_dir), TAPS_VIEW)


def _audit_columns(silver: DataFrame) -> list[str]:
    """Return the audit columns present. Rows cleaned on the fly and never stored have no ``_processed_at``."""
    return [name for name in ("_processed_at", "_source") if name in silver.columns]
