"""Append-only ingestion of device events into Bronze, without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.numeric import nan_to_null
from ridelake.functions.privacy import hash_card_id
from ridelake.functions.time import ntz_to_utc
from ridelake.sources.bronze import append_lines, read_lines
from ridelake.sources.feeds import BIKES, GPS, TAPS
from ridelake.sources.schemas import add_landing_fields


def land_readings(readings_df: DataFrame, bronze_dir: str) -> None:
    """Append raw bus telemetry and its ``seq`` to Bronze, partitioned by arrival hour."""
    append_lines(readings_df.select(*add_landing_fields(GPS.fields)), bronze_dir, GPS)


def land_bike_readings(readings_df: DataFrame, bronze_dir: str) -> None:
    """Append raw bike telemetry and its ``seq`` to Bronze, partitioned by arrival date."""
    append_lines(
        readings_df.select(*add_landing_fields(BIKES.fields)), bronze_dir, BIKES
    )


def summarize_landed_readings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Summarize the records stored in each hourly folder, for reconciliation with what the buses sent."""
    return (
        read_lines(spark, bronze_dir, GPS)
        .groupBy("folder")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count(DISTINCT vehicle_id) AS vehicles"),
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
            F.count(nan_to_null("speed_kmh")).alias("speeds"),
        )
    )


def pseudonymize(raw_taps_df: DataFrame, salt: str) -> DataFrame:
    """Replace each tap's card number with a salted hash. Only declared fields are kept, so raw IDs cannot leak.

    Turnstiles send no sequence number. The derived ``seq`` orders batches by send time, to the second,
    and gives the taps within a batch an arbitrary but deterministic order.
    """
    payload_columns = [name for name in TAPS.fields if name != "card_hash"]
    derived_columns = {
        "seq": F.shiftleft(F.unix_seconds(ntz_to_utc("sent_at")), 24)
        + F.pmod(F.hash(*payload_columns), F.lit(1 << 24)),
        "card_hash": hash_card_id("card_id", salt),
        "fare_paid": nan_to_null("fare_paid"),
        "landed_at": F.col("sent_at"),
    }
    return raw_taps_df.withColumns(derived_columns).select(
        *add_landing_fields(TAPS.fields)
    )


def land_taps(raw_taps_df: DataFrame, bronze_dir: str, salt: str) -> None:
    """Pseudonymize taps and append them to Bronze, partitioned by send date."""
    append_lines(pseudonymize(raw_taps_df, salt), bronze_dir, TAPS)
