"""Builders for synthetic test input. Records are valid by default; tests override the relevant fields."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.frames import create_local_df
from ridelake.plans.core.cleaning import clean
from ridelake.sources.feeds import Feed
from ridelake.sources.schemas import INPUT_TABLES, TRIP_FIELDS, to_ddl

MONDAY = date(2026, 1, 5)


def at(clock: str, day: int = 5) -> datetime:
    """Return the datetime for the given time and day in January 2026."""
    return datetime.fromisoformat(f"2026-01-{day:02d} {clock}")


def _event(defaults: Mapping, clock: str, day: int, changes: Mapping) -> dict:
    return {
        **defaults,
        "timestamp": f"{at(clock, day).isoformat()}Z",
        "landed_at": at(clock, day),
        **changes,
    }


def reading(clock: str = "08:00", day: int = 5, **changes: object) -> dict:
    defaults = {
        "vehicle_id": "BUS-0001",
        "line_id": "L001",
        "direction": "IDA",
        "lat": -16.7,
        "lon": -49.3,
        "speed_kmh": 30.0,
        "occupancy_pct": 50,
        "status": "on_route",
    }
    return _event(defaults, clock, day, changes)


def tap(clock: str = "08:00", day: int = 5, **changes: object) -> dict:
    defaults = {
        "event_id": f"E{day}-{clock}",
        "station_id": "EST-01",
        "direction": "ENTRY",
        "card_type": "SINGLE",
        "card_hash": "card-a",
        "fare_paid": 5.5,
    }
    return _event(defaults, clock, day, changes)


def bike(clock: str = "08:00", day: int = 5, **changes: object) -> dict:
    defaults = {
        "bike_id": "B1",
        "station_id": "ST-1",
        "status": "available",
        "lat": -16.7,
        "lon": -49.3,
    }
    return _event(defaults, clock, day, changes)


def make_trip(trip_id: str | None, day: int = 5, **changes: object) -> dict:
    defaults = {
        "trip_id": trip_id,
        "modal": "onibus",
        "line_id": "L001",
        "origin_stop_id": "A",
        "dest_stop_id": "B",
        "fare_paid": Decimal("5.50"),
        "trip_date": date(2026, 1, day),
        "departure_ts": at("08:00", day),
        "duration_min": 20,
        "passengers": 1,
    }
    return {**defaults, **changes}


def make_input_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with an input table's schema. Missing fields are null; ``seq`` defaults to the row index."""
    columns = INPUT_TABLES[table_name]
    rows = [
        [{"seq": index, **record}.get(name) for name in columns]
        for index, record in enumerate(records)
    ]
    return create_local_df(spark, rows, to_ddl(columns))


def make_cleaned_df(
    spark: SparkSession, feed: Feed, records: Iterable[Mapping]
) -> DataFrame:
    return clean(make_input_df(spark, feed.input_table, records), feed)


def make_document(*records: Mapping) -> str:
    """Serialize records as a device's JSON upload, omitting ``landed_at``."""
    return json.dumps(
        [
            {name: value for name, value in record.items() if name != "landed_at"}
            for record in records
        ]
    )


def make_trips_csv(*records: Mapping, newline: str = "\n") -> str:
    """Serialize trips in the ticketing database's CSV export format, without quoting."""
    lines = [
        ",".join(str(record.get(name) or "") for name in TRIP_FIELDS)
        for record in records
    ]
    return newline.join([",".join(TRIP_FIELDS), *lines, ""])


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def read_data_files(folder: str | Path) -> dict[str, bytes]:
    """Return the contents of all non-hidden files under a folder, keyed by relative path."""
    paths = (path for path in Path(folder).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}
