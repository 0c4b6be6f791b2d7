"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="ridelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for output with no caller-specified location."""
    return f"{get_shared_folder(spark)}/ridelake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for column pruning and accurate size statistics in joins."""
    path = new_output_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Run :func:`materialize` and collect bounded-size aggregates in the same pass."""
    return _persist_with_metrics(materialize, rows, aggregates)


def store_with_metrics(
    rows: DataFrame, prefix: str, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Run :func:`store` and collect bounded-size aggregates in the same pass."""
    return _persist_with_metrics(
        lambda observed_df: store(observed_df, prefix), rows, aggregates
    )


def _persist_with_metrics(
    persist: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    aggregates: Sequence[Column],
) -> tuple[DataFrame, list[Any]]:
    observation = Observation()
    metrics = {
        f"measure_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    persisted_df = persist(
        rows.observe(
            observation, *(aggregate.alias(name) for name, aggregate in metrics.items())
        )
    )
    metric_values = observation.get
    return persisted_df, [metric_values[name] for name in metrics]
