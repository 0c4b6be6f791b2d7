"""Read the input tables of the corpus jobs and sample labelled examples for classifier training."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.batches import sanitize_text


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet input table from ``data_dir``.

    ``documents`` has ``doc_id, text, lang, source, n_chars``, ``labels`` has ``doc_id, quality, toxic``
    for a subset of the documents, and ``embeddings`` has ``vec_id, embedding``.
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` documents, sampled by id hash.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate ids resolve
    to the highest label and the first text in sort order.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(
        F.min(sanitize_text("text")).alias("text")
    )


def filter_preserving_columns(
    docs: DataFrame,
    input_cols: list[str],
    filter_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``filter_func`` to ``input_cols`` and return the matching rows of ``docs`` unchanged.

    Each original row is wrapped in a struct, so columns added by ``filter_func`` cannot collide with its columns.
    """
    return filter_func(
        docs.select(*input_cols, F.struct("*").alias("_original"))
    ).select("_original.*")
