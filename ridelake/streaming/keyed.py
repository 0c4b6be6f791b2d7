"""A merge-on-read table with one row per key, where each micro-batch writes only its changed rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.dedup import keep_first
from ridelake.sources.schemas import Columns
from ridelake.sources.tables import Table


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as a ring buffer of partitions. For each key, the row with the highest ``batch_no`` is current.

    The first batch of each cycle also compacts earlier rows into its partition, which frees the
    others for reuse. Writes are idempotent: a replayed batch sees the same prior state and writes the same rows.
    """

    spark: SparkSession
    path: str
    key: str
    columns: Columns
    ring: int = 32

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally considering only batches earlier than ``before``."""
        return self._latest(before).select(*self.columns)

    def upsert(self, updates: DataFrame, batch_no: int) -> None:
        df = updates.select(*self.columns, F.lit(batch_no).alias("batch_no"))
        if batch_no % self.ring == 0:
            df = df.unionByName(self._latest(batch_no).drop("turn"))
        self._stored.replace_partitions(
            df.withColumn("turn", F.lit(batch_no % self.ring))
        )

    @property
    def _stored(self) -> Table:
        return Table(
            self.spark,
            self.path,
            {**self.columns, "batch_no": "bigint", "turn": "int"},
            ("turn",),
        )

    def _latest(self, before: int | None) -> DataFrame:
        df = self._stored.read().filter(
            "true" if before is None else f"batch_no < {before}"
        )
        return keep_first(df, [self.key], [F.desc("batch_no")])
