"""Turn raw documents into packed training sequences: quality and toxicity filters, deduplication, packing.

Each stage consumes the full output of the previous one. Outputs are materialized as Parquet in shared
storage and read back, so losing an executor only recomputes part of a single stage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.cli import main
from ridelake.llm.corpus import read_table
from ridelake.llm.packing import assemble_sequences, pack_pieces
from ridelake.llm.quality_rules import drop_low_quality
from ridelake.llm.queries import (
    build_packing_plan,
    train_toxicity_model,
    build_training_pieces,
)
from ridelake.llm.simhash import drop_near_duplicates
from ridelake.llm.toxicity import drop_toxic
from ridelake.workspace import store_with_metrics

log = logging.getLogger(__name__)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id from each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long one, a position in a 4,096-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Filters preserve extra columns; empty input yields no rows."""
    return _apply_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sequences planned by :func:`run`, one row per sequence with its token ids."""
    return assemble_sequences(
        pack_pieces(build_training_pieces(_apply_stages(STAGES[:-1], spark, sf_dir)))
    )


def _apply_stages(
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
    spark: SparkSession,
    sf_dir: str,
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs, (row_count,) = store_with_metrics(
            stage(spark, docs, sf_dir), name, F.count("*")
        )
        log.info("%s gave %d rows", name, row_count)
    return docs


if __name__ == "__main__":
    main([run, training_sequences])
