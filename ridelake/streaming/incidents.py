"""Detect sustained bus delays and report them while they are ongoing.

An arbitrarily late reading can extend a delay episode or merge two, so a watermark cannot finalize one.
Episodes are therefore stored in a table, in every date partition they span, and each batch reads only the
partitions that its readings can affect.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.time import minutes_between, time_bucket, utc_date
from ridelake.operators.frames import union_all
from ridelake.session import run_concurrently
from ridelake.sources.tables import PartitionProfile, Table
from ridelake.streaming.runner import start

# Maximum gap between delayed readings in one episode, and minimum duration for an episode to be an incident.
MAX_GAP_MINUTES = 2
MIN_INCIDENT_MINUTES = 5

_BUS_KEY = ["vehicle_id", "line_id"]
_EPISODE_KEY = [*_BUS_KEY, "start_ts"]
_EPISODE_COLUMNS = {
    "vehicle_id": "string",
    "line_id": "string",
    "start_ts": "timestamp",
    "end_ts": "timestamp",
    "readings": "bigint",
    "max_occupancy_pct": "bigint",
    "data": "date",
}


def incidents_table(spark: SparkSession, live_dir: str) -> Table:
    return Table(spark, f"{live_dir}/delay_incidents", _EPISODE_COLUMNS)


def start_delay_incidents(
    readings: DataFrame, live_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of ``delayed`` episodes lasting at least ``MIN_INCIDENT_MINUTES``, including ongoing ones."""

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        spark = batch_df.sparkSession
        episodes = Table(spark, f"{checkpoint_dir}/episodes", _EPISODE_COLUMNS)
        changes = _load_or_journal_changes(
            batch_df, episodes, f"{checkpoint_dir}/journal", batch_no
        )
        incident_changes = changes.filter(
            minutes_between("start_ts", "end_ts") >= MIN_INCIDENT_MINUTES
        )
        changes_by_date = changes.withColumn(
            "data", F.explode(_utc_date_range(F.col("start_ts"), F.col("end_ts")))
        )
        run_concurrently(
            spark,
            partial(episodes.upsert, changes_by_date, _EPISODE_KEY),
            partial(
                incidents_table(spark, live_dir).upsert, incident_changes, _EPISODE_KEY
            ),
        )

    delayed_df = readings.filter("status = 'delayed'").select(
        *_BUS_KEY, "timestamp", "occupancy_pct"
    )
    return start(delayed_df, write_batch, checkpoint_dir, interval)


def compute_episode_changes(delayed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return new and updated episodes, plus the stored episodes they supersede, flagged ``is_retired``.

    Readings are pre-aggregated into time buckets the size of the maximum gap, since readings in one bucket always
    share an episode. This bounds the window input per bus and day, regardless of reporting frequency.
    """
    buckets = delayed_df.groupBy(
        *_BUS_KEY, time_bucket("timestamp", MAX_GAP_MINUTES * 60).alias("slot")
    ).agg(
        F.expr("min(timestamp) AS start_ts"),
        F.expr("max(timestamp) AS end_ts"),
        F.expr("count(*) AS readings"),
        F.expr("max(occupancy_pct) AS max_occupancy_pct"),
    )
    candidate_episodes = stored_df.join(
        delayed_df.select(*_BUS_KEY).distinct(), _BUS_KEY, "left_semi"
    )
    bus_window = Window.partitionBy(*_BUS_KEY).orderBy("start_ts")
    prev_max_end_ts = F.max("end_ts").over(
        bus_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = (
        union_all([buckets, candidate_episodes])
        .withColumn(
            "opens", minutes_between(prev_max_end_ts, "start_ts") > MAX_GAP_MINUTES
        )
        .withColumn("episode", F.count_if("opens").over(bus_window))
        .withColumn(
            "new_pieces", F.count("slot").over(Window.partitionBy(*_BUS_KEY, "episode"))
        )
        .filter("new_pieces > 0")
    )
    # Every segment contributes to its merged episode. Stored episodes also emit a separate tombstone row.
    stored_start_sql = "explode(IF(slot IS NULL, array(NULL, start_ts), array(NULL)))"
    return (
        segments.withColumn("stored_start", F.expr(stored_start_sql))
        .groupBy(*_BUS_KEY, "episode", "stored_start")
        .agg(
            F.expr("min(start_ts) AS start_ts"),
            F.expr("max(end_ts) AS end_ts"),
            F.expr("sum(readings) AS readings"),
            F.expr("max(max_occupancy_pct) AS max_occupancy_pct"),
        )
        .withColumn("data", utc_date("end_ts"))
        .selectExpr(*_EPISODE_COLUMNS, "stored_start IS NOT NULL AS is_retired")
    )


def _load_or_journal_changes(
    batch_df: DataFrame, episodes: Table, journal_dir: str, batch_no: int
) -> DataFrame:
    """Return a batch's changes, persisting them to a write-ahead journal before any are applied.

    A replayed batch reuses the journaled changes, so its readings are not double-counted.
    """
    columns = {
        **_EPISODE_COLUMNS,
        "is_retired": "boolean",
        "batch_no": "int",
        "turn": "int",
    }
    journal = Table(
        batch_df.sparkSession, journal_dir, columns, ("turn",), PartitionProfile.FEW
    )
    slot = batch_no % 2
    is_current_batch = F.col("batch_no") == batch_no
    if journal.read([slot]).filter(is_current_batch).isEmpty():
        gap = F.expr(f"INTERVAL {MAX_GAP_MINUTES} MINUTES")
        dates = batch_df.select(
            F.explode(
                _utc_date_range(F.col("timestamp") - gap, F.col("timestamp") + gap)
            ).alias("data")
        )
        stored_df = (
            episodes.read(dates.agg(episodes.partitions_seen()).first()[0])
            .drop("data")
            .distinct()
        )
        changes = compute_episode_changes(batch_df, stored_df)
        journal.replace_partitions(
            changes.withColumns({"batch_no": F.lit(batch_no), "turn": F.lit(slot)})
        )
    return journal.read([slot]).filter(is_current_batch)


def _utc_date_range(start_ts: Column, end_ts: Column) -> Column:
    """Return an array of the UTC dates from ``start_ts`` to ``end_ts``, inclusive."""
    days = F.sequence(F.unix_date(utc_date(start_ts)), F.unix_date(utc_date(end_ts)))
    return F.transform(days, lambda day: F.date_from_unix_date(day))
