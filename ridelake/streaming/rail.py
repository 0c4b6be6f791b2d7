"""Streaming rail jobs over Silver taps: hourly demand and rides in progress."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.numeric import MONEY
from ridelake.functions.time import (
    HOUR_SECONDS,
    MINUTE_MICROS,
    ntz_to_utc,
    time_bucket,
    utc_date,
)
from ridelake.operators.frames import union_all
from ridelake.plans.core.staging import stage_taps
from ridelake.plans.rail.rides import MAX_RIDE_MINUTES, with_exit
from ridelake.session import run_concurrently
from ridelake.sources.schemas import to_ddl
from ridelake.sources.tables import PartitionProfile, Table
from ridelake.streaming.runner import MAX_LATENESS_MINUTES, is_timely, start
from ridelake.workspace import materialize

_DEMAND_GROUP_FIELDS = {
    "station_id": "string",
    "direction": "string",
    "card_type": "string",
}

_CARD_TOTALS_FIELDS = {
    **_DEMAND_GROUP_FIELDS,
    "hour": "bigint",
    "card_hash": "string",
    "taps": "bigint",
    "fares": "bigint",
    "paid": MONEY,
    "data": "date",
    "batch_no": "int",
}

_RECENT_TAP_FIELDS = {
    "event_id": "string",
    "card_hash": "string",
    "station_id": "string",
    "direction": "string",
    "timestamp": "timestamp",
    "seq": "bigint",
    "landed_at": "timestamp_ntz",
}

# Partition of the rides table for entries whose matching exit may still arrive or change.
_UNSETTLED = -1


def hourly_demand_table(spark: SparkSession, live_dir: str) -> Table:
    columns = {
        **_DEMAND_GROUP_FIELDS,
        "window_start": "timestamp",
        "total_eventos": "bigint",
        "receita_total": MONEY,
        "ticket_medio": "double",
        "passageiros_unicos": "bigint",
        "data": "date",
    }
    return Table(
        spark, f"{live_dir}/hourly_demand", columns, layout=PartitionProfile.SMALL
    )


def start_hourly_demand(
    taps: DataFrame, live_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain tap counts, revenue and exact distinct card counts per station, hour, direction and card type.

    Late taps are always counted, and the set of cards for a busy hour would not fit in one state entry.
    Per-card totals are therefore partitioned by hour, and each batch re-aggregates only the affected hours.
    A batch's own totals stay separate until the next merge, so a retry of that batch can exclude them.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        card_totals = Table(
            spark,
            f"{checkpoint_dir}/cards",
            _CARD_TOTALS_FIELDS,
            partition_by=("hour",),
        )
        bucketed = batch_df.withColumns(
            {
                "hour": time_bucket("event_ts", HOUR_SECONDS),
                "data": utc_date("event_ts"),
            }
        )
        hours, days = bucketed.agg(
            card_totals.partitions_seen(), F.collect_set("data").cast("array<string>")
        ).first()
        if not hours:
            return
        previous = (
            card_totals.read(hours)
            .filter(f"batch_no < {batch_id}")
            .withColumn("batch_no", F.lit(batch_id - 1))
        )
        incoming = bucketed.selectExpr(
            "*",
            "1L AS taps",
            "nvl2(fare_paid, 1L, 0L) AS fares",
            "fare_paid AS paid",
            f"{batch_id} AS batch_no",
        )
        merged = materialize(_aggregate_by_card(union_all([previous, incoming])))

        demand = hourly_demand_table(spark, live_dir)
        is_affected = F.expr(f"hour IN ({', '.join(hours)})")
        unchanged = (
            demand.read(days)
            .withColumn("hour", time_bucket("window_start", HOUR_SECONDS))
            .filter(~is_affected)
        )
        run_concurrently(
            spark,
            partial(card_totals.replace_partitions, merged),
            partial(
                demand.replace_partitions,
                union_all([unchanged, _aggregate_by_hour(merged)]),
            ),
        )

    staged = stage_taps(taps).select(
        *_DEMAND_GROUP_FIELDS, "card_hash", "fare_paid", "event_ts"
    )
    return start(staged, write_batch, checkpoint_dir, interval)


def rides_table(spark: SparkSession, live_dir: str) -> Table:
    """Return the rides table: one row per entry, partitioned by the batch that finalized its match."""
    columns = {
        "entry_event_id": "string",
        "card_hash": "string",
        "origin": "string",
        "entry_ts": "timestamp",
        "exit_event_id": "string",
        "destination": "string",
        "exit_ts": "timestamp",
        "settled_in": "int",
    }
    return Table(
        spark,
        f"{live_dir}/rides",
        columns,
        partition_by=("settled_in",),
        layout=PartitionProfile.FEW,
    )


def start_entry_exit_match(
    taps: DataFrame, live_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Match each on-time entry to its card's next on-time tap, if that is an exit within the ride time limit.

    State holds the taps recent enough for a match to still change. It is stored as a table rather than
    per-card state, so a hot key such as a shared pass can be split across tasks. Each batch reads the
    previous batch's state and writes to a separate directory, leaving the previous state intact for retries.
    """
    retention_micros = (MAX_RIDE_MINUTES + MAX_LATENESS_MINUTES) * MINUTE_MICROS

    def write_batch(taps_df: DataFrame, batch_id: int) -> None:
        spark = taps_df.sparkSession
        previous_state_dir = f"{checkpoint_dir}/recent_taps/{(batch_id - 1) % 2}"
        current_state_dir = f"{checkpoint_dir}/recent_taps/{batch_id % 2}"
        if batch_id > 0:
            taps_df = taps_df.unionByName(
                spark.read.schema(to_ddl(_RECENT_TAP_FIELDS)).parquet(
                    previous_state_dir
                )
            )
        max_landed_micros = (
            taps_df.agg(F.unix_micros(ntz_to_utc(F.max("landed_at")))).first()[0] or 0
        )
        is_recent = F.unix_micros("timestamp") >= max_landed_micros - retention_micros
        matched = with_exit(taps_df, carry=("station_id", "event_id"))
        entries = matched.filter("direction = 'ENTRY'").select(
            F.expr("event_id AS entry_event_id"),
            "card_hash",
            F.expr("station_id AS origin"),
            F.expr("timestamp AS entry_ts"),
            F.expr("exit.event_id AS exit_event_id"),
            F.expr("exit.station_id AS destination"),
            F.expr("exit.timestamp AS exit_ts"),
            F.when(is_recent, _UNSETTLED).otherwise(batch_id).alias("settled_in"),
        )
        run_concurrently(
            spark,
            partial(
                rides_table(spark, live_dir).replace_partitions, entries, [_UNSETTLED]
            ),
            partial(
                taps_df.filter(is_recent).write.parquet,
                current_state_dir,
                mode="overwrite",
            ),
        )

    return start(
        taps.filter(is_timely("timestamp")).select(*_RECENT_TAP_FIELDS),
        write_batch,
        checkpoint_dir,
        interval,
    )


def _aggregate_by_card(subtotals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("taps", "fares", "paid"))
    return subtotals.groupBy(
        *_DEMAND_GROUP_FIELDS, "data", "hour", "card_hash", "batch_no"
    ).agg(*sums)


def _aggregate_by_hour(card_totals: DataFrame) -> DataFrame:
    window_start = F.expr(f"timestamp_seconds(hour * {HOUR_SECONDS}) AS window_start")
    return card_totals.groupBy(*_DEMAND_GROUP_FIELDS, "data", window_start).agg(
        F.expr("sum(taps) AS total_eventos"),
        F.expr("sum(paid) AS receita_total"),
        F.expr("try_divide(double(sum(paid)), sum(fares)) AS ticket_medio"),
        F.expr("count(DISTINCT card_hash) AS passageiros_unicos"),
    )
