"""Spark session setup, scoped configuration and concurrent execution of actions."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.frames import input_bytes

T = TypeVar("T")

# Results do not depend on these settings; the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Opt-in settings for streaming checkpoints on a mounted disk, where Hadoop already keeps checksums and renames
# are atomic. On such disks, Spark's own checksum and rename mechanisms spawn several processes per state file.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Bounds on the shuffle bytes per write task, and the approximate ratio of shuffle size to Parquet size.
_SMALLEST_WRITE = 2 << 20
_LARGEST_WRITE = 128 << 20
_SHUFFLE_GROWTH = 6

# Number of active contexts using each temporary override, per session and setting.
_OVERRIDE_REF_COUNTS: WeakKeyDictionary[SparkSession, Counter[str]] = (
    WeakKeyDictionary()
)
_OVERRIDE_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("ridelake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to settings that are unset in the session.

    Overrides are reference-counted across threads: the first context to enter sets one and the last to exit unsets it.
    """
    with _OVERRIDE_LOCK:
        ref_counts = _OVERRIDE_REF_COUNTS.setdefault(spark, Counter())
        override_keys = [
            key
            for key in defaults
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in override_keys:
            if not ref_counts[key]:
                spark.conf.set(key, defaults[key])
        ref_counts.update(override_keys)
    try:
        yield
    finally:
        with _OVERRIDE_LOCK:
            ref_counts.subtract(override_keys)
            for key in override_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that Spark cannot size from its input rows.

    This is the larger of the explicitly configured shuffle partition count and the default parallelism.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
        spark.sparkContext.defaultParallelism,
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that makes Spark list files with one task per core rather than one per path."""
    cores = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )


def parallel_writes(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that spreads a rebalanced write of ``df`` across all cores, even for small inputs.

    AQE sizes tasks by bytes alone, but many small partitions add per-file overhead, and a skewed
    partition leaves the other cores idle well before it is large enough to be split.
    """
    bytes_per_core = (
        input_bytes(df)
        * _SHUFFLE_GROWTH
        // df.sparkSession.sparkContext.defaultParallelism
    )
    aqe_settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            min(max(bytes_per_core, _SMALLEST_WRITE), _LARGEST_WRITE)
        ),
    }
    return default_settings(df.sparkSession, aqe_settings)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
