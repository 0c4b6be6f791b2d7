"""Validation, deduplication and gap filling of hourly weather observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import (
    DAY_SECONDS,
    HOUR_SECONDS,
    ntz_to_utc,
    hour_start,
    parse_iso_timestamp,
)
from ridelake.operators.dedup import keep_first
from ridelake.operators.joins import join_dimension
from ridelake.operators.sequences import SequenceSpec, with_next_event
from ridelake.plans.core.cleaning import get_arrival_order_columns
from ridelake.plans.core.staging import register_temp_view
from ridelake.sources import files
from ridelake.sources.feeds import WEATHER
from ridelake.sources.schemas import read_input

WEATHER_TABLE = "clima_clean"
WEATHER_VIEW = "stg_clima"

_HOUR_COLUMNS = ("hour_start", "precip_mm", "is_rain")

# Fill gaps in chunks of this many hours, so a timestamp that is off by centuries does not create a huge array.
_FILL_HOURS = 10_000


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Keep weather responses with a valid timestamp and precipitation, adding ``hour_start`` and ``is_rain``."""
    return (
        responses.filter("precip_mm >= 0 AND NOT isnan(precip_mm)")
        .withColumns(
            {
                "hour_start": hour_start(parse_iso_timestamp("timestamp")),
                "is_rain": F.expr("precip_mm > 0"),
            }
        )
        .filter("hour_start IS NOT NULL")
    )


def deduplicate_hourly_weather(responses: DataFrame) -> DataFrame:
    """Keep the first valid weather response for each UTC hour, dropping duplicates and later revisions."""
    order_cols = get_arrival_order_columns(responses)
    return keep_first(
        filter_valid_responses(responses), ["hour_start"], order_cols
    ).select(*_HOUR_COLUMNS, *order_cols)


def forward_fill_hours(weather: DataFrame) -> DataFrame:
    """Return one row per hour from the first observation to the last, forward-filling missing hours."""
    sequence_spec = SequenceSpec(
        key=(), time="hour_start", slice_seconds=30 * DAY_SECONDS
    )
    hours_valid = f"coalesce((unix_seconds(next.hour_start) - unix_seconds(hour_start)) DIV {HOUR_SECONDS}, 1)"
    return (
        with_next_event(weather, sequence_spec)
        .withColumn("oldest", F.expr(f"{hours_valid} - 1"))
        .withColumn("since", F.expr(f"explode(sequence(0, oldest, {_FILL_HOURS}))"))
        .withColumn(
            "age_hours",
            F.expr(
                f"explode(sequence(since, least(since + {_FILL_HOURS - 1}, oldest)))"
            ),
        )
        .selectExpr(
            f"timestamp_seconds(unix_seconds(hour_start) + age_hours * {HOUR_SECONDS}) AS hour_start",
            "precip_mm",
            "hour_start AS observed_hour",
            "age_hours",
            "age_hours > 0 AS is_fallback",
        )
    )


def with_weather(
    trips: DataFrame, weather: DataFrame, at: str = "departure_ts", how: str = "inner"
) -> DataFrame:
    """Add ``precip_mm`` and ``is_rain`` to each trip, joining on the hour of the timezone-naive column ``at``."""
    keyed_trips = trips.withColumn("hour_start", hour_start(ntz_to_utc(at)))
    return join_dimension(
        keyed_trips,
        weather.select("hour_start", "precip_mm", "is_rain"),
        ["hour_start"],
        ["trip_id"],
        how,
    )


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly weather from the stored table if it exists, otherwise derive it from the raw responses."""
    if files.exists(spark, f"{data_dir}/{WEATHER_TABLE}"):
        return spark.read.parquet(f"{data_dir}/{WEATHER_TABLE}").select(
            *_HOUR_COLUMNS, "seq"
        )
    return deduplicate_hourly_weather(read_input(spark, data_dir, WEATHER.input_table))


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``stg_clima`` temp view, with one clean weather row per observed hour."""
    return register_temp_view(load_weather(spark, data_dir), WEATHER_VIEW)


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly weather, forward-filling weather service outages with the last valid response."""
    return forward_fill_hours(load_weather(spark, data_dir))
