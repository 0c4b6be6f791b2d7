"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ridelake.session import MOUNTED_CHECKPOINT_SETTINGS, build_session
from ridelake.sources.schemas import INPUT_TABLES
from tests.comparison import connect_duckdb

# Synthetic data quality issues added to those already in the tables: arrival order inconsistent with landing
# time, key skew (a third of the rows on one card, bus, bike or line), and more nulls and extreme values.
_DIRTY_DATA_SQL = {
    "gps_readings": """
        if(hash(seq) % 7 = 0, -seq - 1, seq) AS seq,
        if(hash(vehicle_id) % 3 = 0, 'BUS-0001', vehicle_id) AS vehicle_id,
        if(hash(seq, 1) % 400 = 0, 5000000000, occupancy_pct) AS occupancy_pct,
        if(hash(seq, 2) % 3000 = 0, NULL, status) AS status
    """,
    "gate_taps": """
        if(hash(seq) % 7 = 0, -seq - 1, seq) AS seq,
        if(hash(seq, 1) % 25 = 0, 'EVT-' || hash(seq, 2) % 40, event_id) AS event_id,
        if(hash(card_hash) % 3 = 0, 'shared pass', card_hash) AS card_hash,
        if(hash(seq, 3) % 50 = 0,
           [1.005, 9999.995, 9999.994, 'inf'::double][1 + (hash(seq) % 4)::int], fare_paid) AS fare_paid
    """,
    "bike_readings": """
        if(hash(seq) % 7 = 0, -seq - 1, seq) AS seq, if(hash(bike_id) % 3 = 0, 'BIKE-0001', bike_id) AS bike_id
    """,
    "trips": """
        if(hash(trip_id) % 3 = 0, 'L007', line_id) AS line_id,
        if(hash(card_hash) % 3 = 0, 'shared pass', card_hash) AS card_hash,
        if(hash(trip_id, 1) % 60 = 0, 'balsa', modal) AS modal,
        if(hash(trip_id, 2) % 60 = 0, 'two' || chr(10) || 'lines', dest_stop_id) AS dest_stop_id,
        if(hash(trip_id, 3) % 20 = 0, NULL, departure_ts + to_microseconds((hash(trip_id) % 3)::int)) AS departure_ts
    """,
    "vehicles": "if(hash(vehicle_id) % 9 = 0, NULL, tipo) AS tipo",
    "stops": """
        if(hash(stop_id) % 30 = 0, 'nan'::double, lat) AS lat, if(hash(stop_id, 1) % 9 = 0, NULL, modal) AS modal
    """,
    "routes": "if(hash(line_id) % 9 = 0, stop_ids || [NULL] || stop_ids, stop_ids) AS stop_ids",
    "timetable": "if(hash(line_id) % 4 = 0, departures || [NULL, -5, 0, 1440], departures) AS departures",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with a half-hour UTC offset and DST, to catch results that depend on the time zone."""
    settings = {
        **MOUNTED_CHECKPOINT_SETTINGS,
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def rough_data_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    with connect_duckdb(data_dir) as connection:
        for name in INPUT_TABLES:
            replace_clause = (
                f"REPLACE ({_DIRTY_DATA_SQL[name]})" if name in _DIRTY_DATA_SQL else ""
            )
            connection.sql(
                f"COPY (SELECT * {replace_clause} FROM {name}) TO '{output_dir}/{name}.parquet'"
            )
    return str(output_dir)
