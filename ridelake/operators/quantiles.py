"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Whether the ranks from _below + 1 to _below + _size include one of the group's two middle ranks.
_COVERS_MIDDLE = "_below < _total DIV 2 + 1 AND _below + _size >= (_total + 1) DIV 2"


def compute_exact_median(
    counts: DataFrame, key: Sequence[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Compute the ``median`` for each non-null key: the middle value, or the mean of the middle two.

    ``counts`` has one row per key and integer ``value_col`` with its ``count``; null values are
    ignored. It is read twice, so pass a materialized DataFrame.

    Spark's ``median`` holds all distinct values of a group in one task. This function instead uses a
    histogram to find the buckets containing the middle ranks, and sorts only those buckets, each of
    which has at most ``bucket_width`` rows.
    """
    values = counts.filter(F.col(value_col).isNotNull()).select(
        *key,
        value_col,
        F.col("count").alias("_size"),
        F.floor(F.col(value_col) / bucket_width).alias("_bucket"),
    )
    key_window = Window.partitionBy(*key).orderBy("_bucket")
    median_buckets = (
        values.groupBy(*key, "_bucket")
        .agg(F.sum("_size").alias("_size"))
        .withColumns(
            {
                "_below": F.sum("_size").over(key_window) - F.col("_size"),
                "_total": F.sum("_size").over(Window.partitionBy(*key)),
            }
        )
        .filter(_COVERS_MIDDLE)
        .drop("_size")
    )
    bucket_window = Window.partitionBy(*key, "_bucket").orderBy(value_col)
    return (
        values.join(median_buckets, [*key, "_bucket"])
        .withColumn(
            "_below",
            F.col("_below") + F.sum("_size").over(bucket_window) - F.col("_size"),
        )
        .filter(_COVERS_MIDDLE)
        .groupBy(*key)
        .agg(F.avg(value_col).alias("median"))
    )
