"""Explicit schemas for all lakehouse inputs. Schemas are never inferred from the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Ordered mapping of column names to Spark SQL types.
Columns = Mapping[str, str]

GPS_FIELDS = {
    "vehicle_id": "string",
    "line_id": "string",
    "direction": "string",
    "lat": "double",
    "lon": "double",
    "speed_kmh": "double",
    "occupancy_pct": "bigint",
    "engine_on": "boolean",
    "door_open": "boolean",
    "status": "string",
    "timestamp": "string",
    "schema_version": "string",
}

TAP_FIELDS = {
    "event_id": "string",
    "gate_id": "string",
    "station_id": "string",
    "direction": "string",
    "card_type": "string",
    "card_hash": "string",
    "fare_paid": "double",
    "timestamp": "string",
    "schema_version": "string",
}

# Tap schema at the gate, with the plaintext card number instead of its pseudonymized hash.
CLEAR_TAP_FIELDS = {
    ("card_id" if name == "card_hash" else name): dtype
    for name, dtype in TAP_FIELDS.items()
}

BIKE_FIELDS = {
    "bike_id": "string",
    "station_id": "string",
    "status": "string",
    "lat": "double",
    "lon": "double",
    "battery_pct": "bigint",
    "lock_status": "string",
    "timestamp": "string",
}

WEATHER_FIELDS = {"timestamp": "string", "precip_mm": "double"}

TRIP_FIELDS = {
    "trip_id": "string",
    "modal": "string",
    "line_id": "string",
    "origin_stop_id": "string",
    "dest_stop_id": "string",
    "card_hash": "string",
    "fare_paid": "decimal(6,2)",
    "trip_date": "date",
    "departure_ts": "timestamp_ntz",
    "arrival_ts": "timestamp_ntz",
    "duration_min": "smallint",
    "vehicle_id": "string",
    "passengers": "smallint",
    "created_at": "timestamp_ntz",
}


def add_landing_fields(fields: Columns) -> Columns:
    """Add the arrival order (``seq``) and Bronze ingestion time (``landed_at``) to an event schema."""
    return {"seq": "bigint", **fields, "landed_at": "timestamp_ntz"}


# Input table schemas. Each table is stored in the data directory as <name>.parquet.
INPUT_TABLES: Mapping[str, Columns] = {
    "gps_readings": add_landing_fields(GPS_FIELDS),
    "gate_taps": add_landing_fields(TAP_FIELDS),
    "bike_readings": add_landing_fields(BIKE_FIELDS),
    "weather": add_landing_fields(WEATHER_FIELDS),
    "gate_buffer": {**CLEAR_TAP_FIELDS, "sent_at": "timestamp_ntz"},
    "trips": TRIP_FIELDS,
    "trip_changes": {
        "change_id": "bigint",
        **TRIP_FIELDS,
        "extracted_at": "timestamp_ntz",
    },
    "bronze_files": {
        "file_path": "string",
        "landed_at": "timestamp_ntz",
        "body": "string",
    },
    "vehicles": {
        "vehicle_id": "string",
        "tipo": "string",
        "capacidade": "bigint",
        "linha_principal": "string",
    },
    "stops": {
        "stop_id": "string",
        "stop_name": "string",
        "modal": "string",
        "lat": "double",
        "lon": "double",
    },
    "routes": {
        "line_id": "string",
        "line_name": "string",
        "modal": "string",
        "stop_ids": "array<string>",
    },
    "timetable": {"line_id": "string", "weekday": "int", "departures": "array<int>"},
    "bike_stations": {
        "station_id": "string",
        "station_name": "string",
        "lat": "double",
        "lon": "double",
    },
    "bike_docks": {"dock_id": "bigint", "station_id": "string"},
}


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{col}`" for col, dtype in columns.items())
        )
        .limit(0)
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the :data:`INPUT_TABLES` from ``data_dir``."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
