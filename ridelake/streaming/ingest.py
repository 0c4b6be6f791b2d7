"""Streaming ingestion: clean Bronze documents into Silver and deduplicate the live tap feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.time import parse_iso_timestamp, utc_date
from ridelake.jobs.incremental import merge_documents
from ridelake.operators.frames import rebalance_scan, with_column_once
from ridelake.sources.bronze import find_skipped_documents, stream_documents
from ridelake.sources.feeds import GPS, TAPS, Feed
from ridelake.sources.schemas import add_landing_fields
from ridelake.sources.tables import PartitionProfile, Table
from ridelake.streaming.runner import WATERMARK_DELAY, is_timely, start

# Sentinel batch number for files ingested outside of a micro-batch.
_SWEEP_BATCH_NO = -1


def start_silver_stream(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    checkpoint_dir: str,
    feed: Feed = GPS,
    vehicles: DataFrame | None = None,
    interval: str | None = None,
    **source_options: str,
) -> StreamingQuery:
    """Clean and merge new Bronze documents into Silver, quarantining all rejected records.

    Duplicates can arrive at any time and late records are always accepted, so a state store would grow without
    bound. Each batch instead deduplicates against Silver itself, reading only the batch's date partitions.
    """

    def write_batch(documents: DataFrame, batch_no: int) -> None:
        merge_documents(
            rebalance_scan(documents, "file_path"), feed, silver_dir, batch_no, vehicles
        )

    return start(
        stream_documents(spark, bronze_dir, feed, **source_options),
        write_batch,
        checkpoint_dir,
        interval,
    )


def ingest_skipped_files(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    feed: Feed = GPS,
    vehicles: DataFrame | None = None,
) -> None:
    """Ingest the empty and hidden files that the streaming source skips. Run only while the stream is stopped."""
    merge_documents(
        find_skipped_documents(spark, bronze_dir, feed),
        feed,
        silver_dir,
        _SWEEP_BATCH_NO,
        vehicles,
    )


def unique_taps_table(spark: SparkSession, live_dir: str) -> Table:
    """Return the deduplicated taps table, partitioned by batch start date (UTC) and then by batch number."""
    columns = {
        **add_landing_fields(TAPS.fields),
        "event_ts": "timestamp",
        "received_on": "date",
        "batch_no": "int",
    }
    return Table(
        spark,
        f"{live_dir}/unique_taps",
        columns,
        ("received_on", "batch_no"),
        PartitionProfile.FEW,
    )


def start_tap_dedup(
    raw_taps: DataFrame, live_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate timely taps, appending the earliest arrival of each. State expires with the watermark.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, so an aggregation selects the earliest. It
    also tracks batch timestamps, so a tap is written only by the first batch in which it appears.
    """
    key_cols = ["event_id", "event_ts"]
    value_cols = [name for name in raw_taps.columns if name not in key_cols]
    deduplicated_df = (
        with_column_once(
            raw_taps.filter("event_id IS NOT NULL"),
            "event_ts",
            parse_iso_timestamp("timestamp"),
        )
        .filter(is_timely("event_ts"))
        .withWatermark("event_ts", WATERMARK_DELAY)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min_by(F.struct(*value_cols), F.struct("landed_at", "seq")).alias("copy"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
            utc_date(F.min("batch_time")).alias("received_on"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_df = batch_df.filter("is_new").select(
            *key_cols, "copy.*", "received_on", F.lit(batch_no).alias("batch_no")
        )
        unique_taps_table(batch_df.sparkSession, live_dir).replace_partitions(new_df)

    return start(deduplicated_df, write_batch, checkpoint_dir, interval)
