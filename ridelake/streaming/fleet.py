"""Live bus positions and per-line performance metrics, computed from a stream of Silver readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.labels import is_operating
from ridelake.functions.numeric import percent
from ridelake.functions.time import utc_date
from ridelake.sources.schemas import GPS_FIELDS
from ridelake.sources.tables import PartitionProfile, Table
from ridelake.streaming.keyed import KeyedTable
from ridelake.streaming.runner import WATERMARK_DELAY, is_timely, start

_POSITION_FIELDS = {
    name: GPS_FIELDS[name]
    for name in ("line_id", "lat", "lon", "speed_kmh", "occupancy_pct", "status")
}


def positions_table(spark: SparkSession, live_dir: str) -> KeyedTable:
    columns = {
        "vehicle_id": "string",
        "event_ts": "timestamp",
        "seq": "bigint",
        **_POSITION_FIELDS,
        "readings": "bigint",
    }
    return KeyedTable(spark, f"{live_dir}/fleet_positions", "vehicle_id", columns)


def start_fleet_positions(
    readings: DataFrame, live_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest reading for each bus. Late readings are counted but never overwrite newer ones."""
    latest = F.max(F.struct(F.expr("timestamp AS event_ts"), "seq", *_POSITION_FIELDS))
    positions = readings.groupBy("vehicle_id").agg(
        latest.alias("latest"), F.expr("count(*) AS readings")
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        updates = batch_df.select("vehicle_id", "latest.*", "readings")
        positions_table(batch_df.sparkSession, live_dir).upsert(updates, batch_no)

    return start(positions, write_batch, checkpoint_dir, interval)


def line_windows_table(spark: SparkSession, live_dir: str) -> Table:
    columns = {
        "line_id": "string",
        "window_start": "timestamp",
        "readings": "bigint",
        "mean_speed_kmh": "double",
        "max_occupancy_pct": "bigint",
        "otp_pct": "double",
        "data": "date",
    }
    return Table(
        spark, f"{live_dir}/line_windows", columns, layout=PartitionProfile.SMALL
    )


def start_line_monitor(
    readings: DataFrame, live_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate timely readings into per-line speed, occupancy and OTP over 15-minute windows sliding by 5 minutes.

    A window is written as soon as it has a reading and is evicted from state once the watermark passes it.
    """
    window_metrics = (
        readings.filter(~F.col("is_outlier") & is_timely("timestamp"))
        .withWatermark("timestamp", WATERMARK_DELAY)
        .groupBy("line_id", F.window("timestamp", "15 minutes", "5 minutes"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("avg(speed_kmh) AS mean_speed_kmh"),
            F.expr("max(occupancy_pct) AS max_occupancy_pct"),
            percent(F.count_if(is_operating()), F.count("*")).alias("otp_pct"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        updates = batch_df.withColumns(
            {"window_start": F.col("window.start"), "data": utc_date("window.start")}
        )
        line_windows_table(batch_df.sparkSession, live_dir).upsert(
            updates, ["line_id", "window_start"]
        )

    return start(window_metrics, write_batch, checkpoint_dir, interval)
