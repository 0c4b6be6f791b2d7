"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

A *count* is a row with ``source``, ``lang``, ``tokenizer_version`` and one document's ``n_tokens``.
An insert adds to its group's totals, a delete subtracts from them, and an update does both.
Totals are additive, so the cost of a batch depends only on its size and batches can be applied in any order.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tokenizing import ID_BYTES, token_ids, tokenizer_version
from ridelake.operators.frames import create_local_df
from ridelake.sources.files import RunLog

GROUP_KEYS = ("source", "lang", "tokenizer_version")
ESTIMATE_VERSION = "estimate"

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each document's token count, without truncation, along with its ``doc_id`` and group keys.

    Null and empty texts have zero tokens. Duplicate rows are counted separately, other columns are dropped,
    and empty input returns no rows.
    """
    n_tokens = F.length(token_ids(docs.sparkSession, tokenizer_path)) / ID_BYTES
    return _select_counts(docs, tokenizer_version(tokenizer_path), n_tokens)


def estimate_tokens(docs: DataFrame, chars_per_token: float = 4.0) -> DataFrame:
    """Estimate token counts from ``n_chars`` without reading the text. The tokenizer version is ``estimate``."""
    return _select_counts(
        docs, ESTIMATE_VERSION, F.ceil(F.col("n_chars") / chars_per_token)
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas for inserts. Duplicate rows each count, and a null ``n_tokens`` adds a document but no tokens."""
    return _to_signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas for deletes. The counts must match those originally inserted."""
    return _to_signed_deltas(counts, -1)


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas for updates, including those that move a document to another group."""
    return delete_deltas(old_counts).union(insert_deltas(new_counts))


@dataclass(frozen=True)
class TokenLedger:
    """Token totals stored in a directory and updated with batches of deltas. Supports one writer at a time.

    Each batch is aggregated by group, written to a new path, and committed atomically with a single log
    entry, so a run that fails midway leaves the totals unchanged and is safe to retry. Once there are
    ``max_parts`` parts, the next commit compacts them, which limits read amplification.
    """

    spark: SparkSession
    folder: str
    max_parts: int = 16

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Commit a batch idempotently. Return True if applied, or False if ``batch_id`` was already committed."""
        entries = self._log.entries()
        if any(entry["batch"] == str(batch_id) for entry in entries):
            return False
        parts = entries[-1]["parts"] if entries else []
        if len(parts) >= self.max_parts:
            deltas = deltas.unionByName(self._read(parts))
            parts = []
        new_part = f"parts/{uuid.uuid4().hex}"
        _aggregate_deltas(deltas).write.parquet(f"{self.folder}/{new_part}")
        if self._log.last() != (entries[-1] if entries else None):
            raise RuntimeError(
                f"Another writer committed to {self.folder} meanwhile; commit the batch again."
            )
        self._log.append(batch=str(batch_id), parts=[*parts, new_part])
        return True

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per group. A null source or language is a valid group key.

        Groups whose deltas net to zero are omitted, and a new ledger returns no rows. A delete committed
        before its matching insert appears as a negative total until the insert is committed.
        """
        last_entry = self._log.last()
        return _aggregate_deltas(self._read(last_entry["parts"] if last_entry else []))

    @property
    def _log(self) -> RunLog:
        return RunLog(self.spark, f"{self.folder}/log")

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], _TOTALS_SCHEMA)
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )


def _select_counts(docs: DataFrame, version: str, n_tokens: Column) -> DataFrame:
    count_cols = [
        F.lit(version).alias("tokenizer_version"),
        n_tokens.cast("long").alias("n_tokens"),
    ]
    return docs.select("doc_id", "source", "lang", *count_cols)


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.selectExpr(
        *(f"string({name}) AS {name}" for name in GROUP_KEYS),
        f"{sign}L AS n_documents",
        f"{sign}L * coalesce(bigint(n_tokens), 0) AS n_tokens",
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    return (
        deltas.groupBy(*GROUP_KEYS)
        .agg(*sums)
        .filter("n_documents != 0 OR n_tokens != 0")
    )
