"""Device feed definitions: schemas, Bronze locations and Silver validation rules.

All feeds share the same cleaning logic. To add a field or rule, derive a feed with
``dataclasses.replace`` and pass it to the same jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from ridelake.functions.geo import VALID_COORDINATES_SQL
from ridelake.sources.schemas import (
    BIKE_FIELDS,
    GPS_FIELDS,
    TAP_FIELDS,
    WEATHER_FIELDS,
    Columns,
)

# Readings above this speed are kept but flagged as outliers.
MAX_PLAUSIBLE_SPEED_KMH = 120


@dataclass(frozen=True, kw_only=True)
class Source:
    """A producer of JSON events."""

    name: str
    """Folder name in the Bronze layer."""
    input_table: str
    """Table in the data directory that holds the decoded records."""
    fields: Columns
    hourly: bool = False
    """Whether Bronze is partitioned by arrival hour rather than arrival day."""


@dataclass(frozen=True, kw_only=True)
class Feed(Source):
    """A source with a Silver table and its validation rules."""

    silver_table: str
    required: tuple[str, ...]
    """Fields that must not be null or NaN."""
    key: tuple[str, ...]
    """Deduplication key fields, compared on their raw values."""
    rules: Mapping[str, str]
    """Rejection reasons in evaluation order, each mapped to the SQL predicate that valid records satisfy."""
    outlier: str | None = None
    """SQL predicate for records that are kept but flagged as outliers."""
    register_columns: Columns = field(default_factory=dict)
    """Columns added to the Silver table from the fleet register."""


GPS = Feed(
    name="gps_onibus",
    input_table="gps_readings",
    fields=GPS_FIELDS,
    hourly=True,
    silver_table="gps_onibus_clean",
    required=("vehicle_id", "line_id", "lat", "lon", "speed_kmh", "timestamp"),
    key=("vehicle_id", "timestamp"),
    rules={"bad_coordinates": VALID_COORDINATES_SQL},
    outlier=f"speed_kmh > {MAX_PLAUSIBLE_SPEED_KMH}",
    register_columns={"tipo": "string", "capacidade": "bigint"},
)

TAPS = Feed(
    name="catracas",
    input_table="gate_taps",
    fields=TAP_FIELDS,
    silver_table="catracas_clean",
    required=("event_id", "station_id", "direction", "card_hash", "timestamp"),
    key=("event_id",),
    rules={
        "bad_direction": "direction IN ('ENTRY', 'EXIT')",
        "bad_fare": "fare_paid >= 0 AND NOT isnan(fare_paid)",
    },
)

BIKES = Feed(
    name="bikes_iot",
    input_table="bike_readings",
    fields=BIKE_FIELDS,
    silver_table="bikes_status_clean",
    required=("bike_id", "status", "lat", "lon", "timestamp"),
    key=("bike_id", "timestamp"),
    rules={"bad_coordinates": VALID_COORDINATES_SQL},
)

WEATHER = Source(
    name="clima", input_table="weather", fields=WEATHER_FIELDS, hourly=True
)

FEEDS = (GPS, TAPS, BIKES)
SOURCES = (*FEEDS, WEATHER)
