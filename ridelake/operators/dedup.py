"""Deterministic deduplication: keep the first row per key according to a given sort order.

``order`` must break ties between any two non-identical rows of a key. Null keys are treated as equal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import ColumnLike
from ridelake.operators.joins import null_safe_join_condition

# Hot key detection: sampling interval (1 in N rows) and minimum sampled count. Affects partitioning only.
_PROBE_STEP, _HOT_SIGHTINGS = 1_000, 20

# Rows per task: the minimum that justifies using an idle core, and the approximate maximum.
_FEWEST_ROWS, _MOST_ROWS = 10_000, 500_000


def keep_first(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnLike],
    hash_only_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the first row for each key.

    Spark also applies the rank limit before the shuffle, so each input task emits at most one row per
    key regardless of the number of duplicates. Leading with the key hash lets both sorts compare numbers.

    ``hash_only_cols`` are additional key columns with low cardinality within a key. They are compared
    only through the 64-bit hash, so they are not shuffled unless the output needs them.
    """
    key_window = Window.partitionBy("_key_hash", *key).orderBy(*order)
    hashed = rows.withColumn("_key_hash", F.xxhash64(*key, *hash_only_cols))
    return (
        hashed.withColumn("_rank", F.row_number().over(key_window))
        .filter("_rank = 1")
        .drop("_key_hash", "_rank")
    )


def keep_first_and_count(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, with the key's row count in ``copies``.

    Each row is shuffled as a single struct, so prefer :func:`keep_first` when only some columns are needed.
    """
    value_cols = [name for name in rows.columns if name not in key]
    return (
        rows.groupBy(F.xxhash64(*key), *key)
        .agg(
            F.min_by(F.struct(*value_cols), F.struct(*order)).alias("_first"),
            F.count("*").alias("copies"),
        )
        .select(*key, "_first.*", "copies")
    )


def flag_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    among: Column | bool = True,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Flag duplicates without dropping any rows.

    Adds ``repeat_of``, the ``order`` columns of the key's first row (null for that row), and ``is_first``,
    which is true for exactly one row per key. Rows that do not satisfy ``among`` are neither first nor
    duplicates. ``metadata`` holds the key and extra columns, whose minimums are added to the key's first row.

    Rows are range-partitioned by key in a single shuffle and returned in key order. An eager first pass
    sizes the partitions and detects hot keys. Duplicates of a hot key are matched to their first row before
    the shuffle, so they can be salted across many tasks.
    """
    sort_key = F.struct(*order)
    metadata_cols = (
        [name for name in metadata.columns if name not in key] if metadata else []
    )
    prepared, row_count = _with_hot_key_first_position(
        rows.withColumn("_competes", F.lit(among)), key, order
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    row_count += metadata.count() if metadata else 0
    num_partitions = max(
        min(row_count // _FEWEST_ROWS + 1, cores), math.ceil(row_count / _MOST_ROWS)
    )
    salted = prepared.withColumn(
        "_salt",
        F.when(~F.col("_competes") | (sort_key != F.col("_first")), F.hash(*order)),
    )
    combined = (
        salted.unionByName(metadata, allowMissingColumns=True) if metadata else salted
    )

    # Metadata rows have a null _competes, so they sort before the data rows of their key.
    key_window = Window.partitionBy(*key, "_salt").orderBy("_competes", *order)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first = F.coalesce(
        "_first",
        F.first(F.when(F.col("_competes"), sort_key), ignorenulls=True).over(
            running_window
        ),
    )
    added_cols = {
        "repeat_of": F.when(F.col("_competes") & (sort_key != first), first),
        "is_first": F.col("_salt").isNull()
        & (F.count("_competes").over(running_window) == 1),
        **{name: F.min(name).over(running_window) for name in metadata_cols},
    }
    flagged = combined.repartitionByRange(num_partitions, *key, "_salt").withColumns(
        added_cols
    )
    return flagged.filter("_competes IS NOT NULL").select(*rows.columns, *added_cols)


def _with_hot_key_first_position(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return ``rows`` with a ``_first`` column, and the total row count.

    ``_first`` is the minimum sort key for hot keys (tens of thousands of rows) and null for all others.
    """
    sort_key = F.struct(*order)
    key_hash = F.xxhash64(*key)
    is_sampled = F.col("_competes") & (F.xxhash64(*order) % _PROBE_STEP == 0)
    sample_counts = rows.groupBy(F.when(is_sampled, key_hash).alias("_sighted")).count()
    is_hot = F.col("_sighted").isNotNull() & (F.col("count") >= _HOT_SIGHTINGS)
    row_count, has_hot_keys = sample_counts.agg(
        F.sum("count"), F.bool_or(is_hot)
    ).first()
    if not has_hot_keys:
        return rows.withColumn("_first", F.when(F.lit(False), sort_key)), row_count or 0
    hot_keys = F.broadcast(sample_counts.filter(is_hot).select("_sighted"))
    hot_rows = rows.filter("_competes").join(
        hot_keys, key_hash == F.col("_sighted"), "left_semi"
    )
    first_positions = F.broadcast(
        hot_rows.groupBy(*key).agg(F.min(sort_key).alias("_first"))
    )
    joined = rows.alias("copy").join(
        first_positions.alias("first"),
        null_safe_join_condition("copy", "first", key),
        "left",
    )
    return joined.select("copy.*", "_first"), row_count
