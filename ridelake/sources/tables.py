"""Partitioned Parquet tables, stored as plain directories that any engine can read.

A rebuild is staged under ``_drafts`` in the table's layer and promoted once it is complete. The
previous version is archived under ``_replaced`` until a retention policy deletes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.joins import null_safe_join_condition
from ridelake.session import batched_listing, parallel_writes
from ridelake.sources import files
from ridelake.sources.files import RunLog
from ridelake.sources.schemas import Columns, to_ddl, create_empty_df
from ridelake.workspace import materialize_with_metrics, new_output_path

# Rebalancing yields about one file per task or partition. Up to this multiple of that count, skip the shuffle.
_FILES_PER_GATHERED = 3


def publish(rows: DataFrame, name: str, gold_dir: str | None = None) -> DataFrame:
    """Overwrite an unpartitioned table in ``gold_dir`` (default: a new directory) and read it back."""
    spark = rows.sparkSession
    path = f"{gold_dir or new_output_path(spark, 'gold')}/{name}"
    staging_path = new_staging_path(path)
    rows.write.parquet(staging_path, compression="snappy")
    promote_staging_path(spark, staging_path, path)
    return spark.read.schema(rows.schema).parquet(path)


def new_staging_path(table_path: str) -> str:
    """Return a unique staging path for a new version of a table."""
    return f"{_sibling_path(table_path, '_drafts')}-{uuid.uuid4().hex}"


def promote_staging_path(
    spark: SparkSession, staging_path: str | None, table_path: str, subdir: str = ""
) -> None:
    """Archive a table, or one ``subdir`` of it, and move the staged data, if any, into its place."""
    target = f"{table_path}/{subdir}".rstrip("/")
    if files.exists(spark, target):
        files.move(
            spark,
            target,
            f"{_sibling_path(table_path, '_replaced')}-{uuid.uuid4().hex}/{subdir}".rstrip(
                "/"
            ),
        )
    if staging_path and files.exists(spark, staging_path):
        files.move(spark, staging_path, target)


def with_task_id(rows: DataFrame) -> DataFrame:
    """Add a ``_task`` column with each row's Spark partition ID."""
    return rows.withColumn("_task", F.spark_partition_id())


def _sibling_path(table_path: str, folder: str) -> str:
    layer, _, name = table_path.rstrip("/").rpartition("/")
    return f"{layer or '.'}/{folder}/{name}"


class PartitionProfile(Enum):
    """Size and number of a table's partitions, which determine how rows are distributed to write tasks."""

    MANY = auto()
    """Partitions of any size. Rows are rebalanced to limit the file count and split large partitions across tasks."""
    SMALL = auto()
    """Partitions bounded by the size of the transit network, so a single task can write each one."""
    FEW = auto()
    """Few enough partitions per write that every task can write to each of them without a shuffle."""


@dataclass(frozen=True)
class Table:
    """A Snappy-compressed Parquet table with an explicit schema. Concurrent writers are not supported.

    Here, "partition" means a value of the first ``partition_by`` column. It is a date or a small number,
    so partition lists are bounded by the date range rather than the data volume.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: tuple[str, ...] = ("data",)
    layout: PartitionProfile = PartitionProfile.MANY
    is_followed: bool = False
    """Whether downstream jobs consume the table incrementally and therefore need its :attr:`journal`."""

    @property
    def journal(self) -> RunLog:
        """Change log of the ``partitions`` each write affects and whether it ``rewrites`` files.

        An entry without a partition list applies to all partitions. Each write is logged before it starts,
        in case it is interrupted, and again on completion, for jobs that read the journal during the write.
        """
        return RunLog(self.spark, _sibling_path(self.path, "_journals"))

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, or only ``partitions`` without listing the others. A missing table reads as empty."""
        paths = (
            [self.path]
            if partitions is None
            else [self._folder(value) for value in partitions]
        )
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return create_empty_df(self.spark, self.columns)
        with batched_listing(self.spark):
            return (
                self.spark.read.schema(to_ddl(self.columns))
                .option("basePath", self.path)
                .parquet(*existing_paths)
            )

    def partitions_seen(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values."""
        return (
            F.collect_set(self.partition_by[0])
            .cast("array<string>")
            .alias("partitions")
        )

    def lie_gathered(self) -> Column:
        """Return an aggregate that is true if an unshuffled write yields few files. Requires :func:`with_task_id`."""
        task = F.col("_task")
        partition = F.xxhash64(*self.partition_by)
        n_tasks, n_partitions, n_files = map(
            F.approx_count_distinct, (task, partition, F.xxhash64(task, partition))
        )
        return n_files <= _FILES_PER_GATHERED * (n_tasks + n_partitions)

    def taking(self, gathered: bool) -> Table:
        """Return this table, configured to write without a shuffle if ``gathered`` (see :meth:`lie_gathered`)."""
        return replace(self, layout=PartitionProfile.FEW) if gathered else self

    def overwrite(
        self,
        rows: DataFrame,
        last_step: Callable[[DataFrame], DataFrame] | None = None,
        divert: tuple[Column, Table] | None = None,
        only_if: Callable[[], bool] = lambda: True,
    ) -> None:
        """Overwrite the whole table. Existing data is kept if staging fails or ``only_if`` then returns false.

        ``last_step`` runs in the write tasks, after the final shuffle. With ``divert``, rows matching the
        condition overwrite a second table instead, in the same pass. Both tables must have the same partitioning.
        """
        distributed_df = self._arranged(rows)
        is_diverted, divert_table = divert or (F.lit(False), None)
        flagged_df = (
            last_step(distributed_df) if last_step else distributed_df
        ).withColumn("is_diverted", is_diverted)
        columns = {**self.columns, "is_diverted": "boolean"}
        partition_cols = ("is_diverted", *self.partition_by)
        staging_table = replace(
            self,
            path=new_staging_path(self.path),
            columns=columns,
            partition_by=partition_cols,
        )
        staging_table._write(flagged_df, "errorifexists")
        if only_if():
            if divert_table:
                promote_staging_path(
                    self.spark, staging_table._folder("true"), divert_table.path
                )
            files.make_folder(self.spark, staging_table._folder("false"))
            with self._noted(None, rewrites=self.exists()):
                promote_staging_path(
                    self.spark, staging_table._folder("false"), self.path
                )

    def append(
        self, rows: DataFrame, partitions: Iterable[object] | None = None
    ) -> None:
        """Append rows. ``partitions`` lists the affected partitions, if known."""
        with self._noted(partitions, rewrites=False):
            self._write(self._arranged(rows), "append")

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[object] = ()
    ) -> None:
        """Overwrite the partition directories present in ``rows`` and drop any ``partitions`` that get no rows.

        New files are staged and committed only after all tasks succeed, so ``rows`` may read from this table.
        """
        requested = {str(value) for value in partitions}
        observation = Observation()
        paths = map(self._folder, requested) if requested else [self.path]
        observed_df = self._arranged(rows).observe(observation, self.partitions_seen())
        with self._noted(
            requested or None,
            rewrites=any(files.exists(self.spark, path) for path in paths),
        ):
            self._write(observed_df, "overwrite", partitionOverwriteMode="dynamic")
            for value in requested - set(observation.get["partitions"]):
                promote_staging_path(
                    self.spark, None, self.path, f"{self.partition_by[0]}={value}"
                )

    def upsert(self, changes: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert rows by ``key_cols``, rewriting only the affected partitions.

        A change whose optional ``is_retired`` column is true deletes the existing row. Moving a row to
        another partition takes two changes: a delete from the old partition and an insert into the new one.
        """
        changes, (affected,) = materialize_with_metrics(changes, self.partitions_seen())
        if affected and self.layout is PartitionProfile.MANY:
            self.taking(gathered=True).replace_partitions(
                self._merged(self.read(affected), changes, key_cols), affected
            )
        elif affected:
            stored_df = self.read(affected).alias("stored")
            changed_keys = changes.select(*key_cols).alias("outdated")
            unchanged_df = stored_df.join(
                changed_keys,
                null_safe_join_condition("stored", "outdated", key_cols),
                "left_anti",
            )
            upserts_df = (
                changes.filter("NOT is_retired")
                if "is_retired" in changes.columns
                else changes
            )
            self.replace_partitions(
                unchanged_df.unionByName(self._conformed(upserts_df)), affected
            )

    def _merged(
        self, stored: DataFrame, changes: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Merge ``changes`` into ``stored``. A single shuffle both matches keys and clusters rows by partition."""
        delete_sql = (
            "is_retired IS NOT FALSE" if "is_retired" in changes.columns else "false"
        )
        table = replace(self, columns={**self.columns, "_retires": "boolean"})
        union_df = table._conformed(stored).union(
            table._conformed(changes.withColumn("_retires", F.expr(delete_sql)))
        )
        keys = list(dict.fromkeys([self.partition_by[0], *key_cols]))
        is_kept = F.coalesce(
            ~F.col("_retires"), F.count("_retires").over(Window.partitionBy(*keys)) == 0
        )
        return (
            union_df.repartitionByRange(*keys)
            .withColumn("_is_kept", is_kept)
            .filter("_is_kept")
            .select(*self.columns)
        )

    @contextmanager
    def _noted(
        self, partitions: Iterable[object] | None, rewrites: bool
    ) -> Iterator[None]:
        entry = {
            "partitions": partitions and sorted(map(str, partitions)),
            "rewrites": rewrites,
        }
        if self.is_followed:
            self.journal.append(**entry)
        yield
        if self.is_followed:
            self.journal.append(**entry)

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.partition_by[0]}={value}"

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Select and cast to the table schema. Missing columns, such as unused lineage columns, become null."""
        input_cols = set(rows.columns)
        exprs = {
            name: f"`{name}`" if name in input_cols else "NULL" for name in self.columns
        }
        return rows.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        if self.layout is PartitionProfile.SMALL:
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        return (
            rows.hint("rebalance", *self.partition_by)
            if self.layout is PartitionProfile.MANY
            else rows
        )

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        writer = (
            self._conformed(rows)
            .write.mode(mode)
            .partitionBy(*self.partition_by)
            .options(**options)
        )
        with (
            parallel_writes(rows)
            if self.layout is PartitionProfile.MANY
            else nullcontext()
        ):
            writer.parquet(self.path, compression="snappy")


@dataclass(frozen=True)
class DailyTableSpec:
    """Location-independent definition of a Gold table partitioned by day."""

    name: str
    key: Columns
    values: Columns
    day: str = "data"
    layout: PartitionProfile = PartitionProfile.SMALL

    def at(self, spark: SparkSession, gold_dir: str) -> Table:
        return Table(
            spark,
            f"{gold_dir}/{self.name}",
            {**self.key, **self.values},
            (self.day,),
            self.layout,
        )

    def publish(self, rows: DataFrame, gold_dir: str | None = None) -> DataFrame:
        """Overwrite the table in ``gold_dir`` (default: a new directory) and read it back."""
        table = self.at(
            rows.sparkSession, gold_dir or new_output_path(rows.sparkSession, "gold")
        )
        table.overwrite(rows)
        return table.read().select(*table.columns)
