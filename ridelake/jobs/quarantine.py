"""Quarantine tables that store raw rejected records by source and reason, for audit and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.core.cleaning import LINEAGE_COLUMNS, get_arrival_order_columns
from ridelake.sources.feeds import Feed
from ridelake.sources.tables import PartitionProfile, Table

QUARANTINE = "quarantine"

# Rejection reasons for files and records that could not be decoded.
CORRUPTION_REASONS = ("bad_file", "bad_record")


def quarantine_folder(silver_dir: str, source_name: str) -> str:
    return f"{silver_dir}/{QUARANTINE}/{source_name}"


def quarantine_table(spark: SparkSession, silver_dir: str, feed: Feed) -> Table:
    """Return a feed's quarantine table. For duplicates, the ``first_`` columns identify the record that was kept."""
    columns = {
        **feed.fields,
        **LINEAGE_COLUMNS,
        **{
            f"first_{name}": LINEAGE_COLUMNS[name]
            for name in ("seq", "file_path", "pos")
        },
        "damaged_text": "string",
        "reason": "string",
        "load_no": "int",
    }
    return Table(
        spark,
        quarantine_folder(silver_dir, feed.name),
        columns,
        partition_by=("reason", "load_no"),
        layout=PartitionProfile.FEW,
    )


def unreadable(decoded_df: DataFrame) -> DataFrame:
    """Return the corrupt files and records from decoded documents as quarantine rows."""
    return decoded_df.filter("error IS NOT NULL").withColumnRenamed("error", "reason")


def get_rejected_records(classified_df: DataFrame) -> DataFrame:
    """Return the records rejected during cleaning, with their raw values and the first rule that each failed."""
    first_occurrence_columns = {
        f"first_{name}": F.col("repeat_of")[name]
        for name in get_arrival_order_columns(classified_df)
    }
    rejected_df = classified_df.filter("reason IS NOT NULL")
    return rejected_df.withColumns(
        {"timestamp": F.col("raw_timestamp"), **first_occurrence_columns}
    )


def set_aside(rejected: DataFrame, feed: Feed, silver_dir: str) -> int:
    """Overwrite a feed's quarantine table with rows that have a ``reason``, and return the corrupt row count."""
    observation = Observation()

    def observe_corrupt_count(df: DataFrame) -> DataFrame:
        return df.observe(
            observation,
            F.count_if(F.col("reason").isin(*CORRUPTION_REASONS)).alias("damaged"),
        )

    table = quarantine_table(rejected.sparkSession, silver_dir, feed)
    table.overwrite(
        rejected.withColumn("load_no", F.lit(0)), last_step=observe_corrupt_count
    )
    return observation.get["damaged"]
