"""Shared helpers for streaming jobs: sources, late-data handling and query startup."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions import ColumnLike
from ridelake.functions.time import ntz_to_utc, minutes_between
from ridelake.session import default_settings
from ridelake.sources.files import RunLog
from ridelake.sources.schemas import Columns, to_ddl
from ridelake.sources.tables import Table

# Jobs that evict state only process records that land within this many minutes of their event time.
MAX_LATENESS_MINUTES = 10

# Spark also drops records exactly at the watermark, so the delay slightly exceeds the allowed lateness.
WATERMARK_DELAY = f"{MAX_LATENESS_MINUTES * 60 + 1} seconds"

# A query copies the session config at startup. These defaults apply to keys the session has not set.
_QUERY_DEFAULTS = {
    # A no-data batch only evicts state, which the next batch with data does anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Lets a restarted query reuse previously generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


class RewrittenTableError(RuntimeError):
    """Raised when files a streaming job already read were replaced by new files with the same rows."""


def read_parquet_stream(
    spark: SparkSession, path: str, columns: Columns, **options: str
) -> DataFrame:
    """Stream the Parquet files added to a directory. ``options`` are passed to Spark's file source."""
    return spark.readStream.schema(to_ddl(columns)).options(**options).parquet(path)


def read_table_stream(table: Table, checkpoint_dir: str) -> DataFrame:
    """Stream a table's existing and newly appended rows for the job that owns ``checkpoint_dir``.

    A file source cannot distinguish rewritten rows from new ones, so the job fails once the table is
    rebuilt, reprocessed or compacted.
    """
    offset_log = RunLog(table.spark, f"{checkpoint_dir}/followed")
    if not offset_log.size():
        offset_log.append(
            journal=table.journal.folder, entries_read=table.journal.size()
        )
    _raise_if_rewritten(table.spark, checkpoint_dir)
    return read_parquet_stream(table.spark, table.path, table.columns)


def is_timely(event_time: ColumnLike) -> Column:
    """Return whether a record landed within the allowed lateness, and not before its event time.

    This depends only on the record. In a stream ordered by landing time, an on-time record is
    never behind the watermark, so results do not depend on batch boundaries.
    """
    return minutes_between(event_time, ntz_to_utc("landed_at")).between(
        0, MAX_LATENESS_MINUTES
    )


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``write_batch``.

    With a trigger ``interval`` such as ``"30 seconds"``, the query keeps running. Without one, it
    processes the available data and stops.
    """
    spark = stream.sparkSession

    def write_unless_rewritten(batch_df: DataFrame, batch_id: int) -> None:
        _raise_if_rewritten(spark, checkpoint_dir)
        write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_unless_rewritten)
        .trigger(**trigger)
    )
    with default_settings(spark, _QUERY_DEFAULTS):
        return writer.option("checkpointLocation", f"{checkpoint_dir}/progress").start()


def _raise_if_rewritten(spark: SparkSession, checkpoint_dir: str) -> None:
    """Raise if the source table's journal has a new rewrite. Rewrites are logged before their files appear."""
    offset_log = RunLog(spark, f"{checkpoint_dir}/followed")
    if offset := offset_log.last():
        new_entries = RunLog(spark, offset["journal"]).entries(offset["entries_read"])
        if any(entry["rewrites"] for entry in new_entries):
            raise RewrittenTableError(
                f"The table of {offset['journal']} was rewritten, and this job would count its rows twice. "
                "Start it afresh, with a new checkpoint and a new folder for its live table."
            )
        if new_entries:
            offset_log.append(
                journal=offset["journal"],
                entries_read=offset["entries_read"] + len(new_entries),
            )
