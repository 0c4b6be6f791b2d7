"""Compact the small files that frequent loads leave in a table, without changing its data."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.frames import create_local_df
from ridelake.operators.joins import join_dimension
from ridelake.sources import files
from ridelake.sources.tables import Table, new_staging_path, promote_staging_path
from ridelake.workspace import store

# Target rows per task. Each task writes as many full files as fit in this count, and at least one.
_TASK_ROWS = 1_000_000


def load_stored_table(spark: SparkSession, path: str) -> Table:
    """Load a table with a single partition column from ``path``, merging the schemas of all its files."""
    (partition_col,) = {
        name.partition("=")[0] for name in files.list_child_names(spark, path)
    }
    return Table(
        spark,
        path,
        dict(spark.read.parquet(path, mergeSchema=True).dtypes),
        (partition_col,),
        is_followed=True,
    )


def count_files(table: Table) -> DataFrame:
    """Return the number of data ``files`` in each partition of a table, including empty files."""
    partition_col = table.partition_by[0]
    data_files = files.list_files(table.spark, table.path).filter(
        F.col("file_path").rlike(rf"^{partition_col}=[^/]+/[^._]")
    )
    partition = (
        F.regexp_extract("file_path", "=([^/]+)/", 1)
        .cast(table.columns[partition_col])
        .alias(partition_col)
    )
    return data_files.groupBy(partition).agg(F.expr("count(*) AS files"))


def compact(table: Table, max_rows: int = 1_000_000) -> list[str]:
    """Compact each partition into the fewest files of at most ``max_rows`` rows; return the rewritten partitions.

    Partitions that are already compact are skipped. The rest are written to a staging directory and
    swapped in one at a time. If a run is interrupted mid-swap, the next run completes that swap.
    The number of tasks scales with the table size, so rows per task stay bounded.
    """
    if not table.exists():
        return []
    _recover_partition_swap(table)
    partition_col = table.partition_by[0]
    file_sizes = store(
        table.read()
        .groupBy(partition_col, F.col("_metadata.file_path").alias("_file"))
        .count(),
        "file-sizes",
    )
    stats = file_sizes.groupBy(partition_col).agg(
        F.expr("sum(count) AS total"), F.expr("max(count) AS largest")
    )
    to_compact = stats.join(count_files(table), partition_col).filter(
        f"files > ceil(total / {max_rows}) OR largest > {max_rows}"
    )
    row_counts = dict(to_compact.select(partition_col, "total").collect())
    if not row_counts:
        return []
    partitions = sorted(map(str, row_counts))
    rows_per_task = max_rows * max(_TASK_ROWS // max_rows, 1)
    *first_task_ids, num_tasks = accumulate(
        (math.ceil(count / rows_per_task) for count in row_counts.values()), initial=0
    )
    task_offsets = create_local_df(
        table.spark,
        zip(row_counts, first_task_ids),
        f"`{partition_col}` {table.columns[partition_col]}, _first_task int",
    )

    # Number rows across a partition's files to assign each an output file, so a large partition can span many tasks.
    row_offset = F.sum("count").over(
        Window.partitionBy(partition_col).orderBy("_file")
    ) - F.col("count")
    file_offsets = file_sizes.join(F.broadcast(task_offsets), partition_col).select(
        "_file", "_first_task", row_offset.alias("_before")
    )
    source_df = table.read(partitions).selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    repartitioned_df = (
        join_dimension(
            source_df, store(file_offsets, "file-starts"), ["_file"], ["_row"]
        )
        .select(
            *table.columns,
            F.expr(f"_first_task * {rows_per_task}L + _before + _row AS _place"),
        )
        .repartitionById(num_tasks, F.expr(f"int(_place DIV {rows_per_task})"))
        .sortWithinPartitions(partition_col, "_place")
    )
    staging_path = new_staging_path(table.path)
    writer = repartitioned_df.select(*table.columns).write.option(
        "maxRecordsPerFile", max_rows
    )
    writer.parquet(staging_path, partitionBy=partition_col, compression="snappy")
    table.journal.append(partitions=[], rewrites=True, draft=staging_path)
    for value in partitions:
        promote_staging_path(
            table.spark,
            f"{staging_path}/{partition_col}={value}",
            table.path,
            f"{partition_col}={value}",
        )
    return partitions


def _recover_partition_swap(table: Table) -> None:
    """Complete an interrupted swap by moving in any staged partition whose original files were already removed."""
    staging_path = (table.journal.last() or {}).get("draft")
    for name in (
        files.list_child_names(table.spark, staging_path) if staging_path else []
    ):
        if not files.exists(table.spark, f"{table.path}/{name}"):
            files.move(table.spark, f"{staging_path}/{name}", f"{table.path}/{name}")
