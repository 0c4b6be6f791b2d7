"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SMALL_SPLIT_BYTES = 1 << 20
_TASK_BYTES = 32 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Spark inlines a projected expression into every filter that references it, but does not inline
    generator output.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on its source files, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the files and other sources that ``rows`` reads."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def rebalance_scan(scan: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has fewer splits than cores, or very small splits."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    num_splits = scan.rdd.getNumPartitions()
    size_bytes = estimated_bytes(scan)
    if cores <= num_splits <= size_bytes // _SMALL_SPLIT_BYTES:
        return scan
    return scan.repartition(
        max(cores, min(num_splits, size_bytes // _TASK_BYTES)), partition_col
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
