"""Utilities for folders and small files on any file system that Spark is configured for."""

from __future__ import annotations

import io
import json
import math
import sys
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, compress
from pathlib import PurePosixPath
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import get_parallelism
from ridelake.sources.schemas import to_ddl

# Pickle this module by value so its listing and reading functions ship with tasks and executors need only PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_COLUMNS = {
    "file_path": "string",
    "bytes": "bigint",
    "landed_at": "timestamp_ntz",
}
_LISTING_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("bytes", pa.int64()),
        ("landed_at", pa.timestamp("us")),
    ]
)

# Approximate size of the batches that tasks emit, and the input split size for line-delimited files.
_BATCH_BYTES, _SPLIT_BYTES = 8 << 20, 4 << 20

# Depth of a day partition below the layer root: source, year, month, day.
_DAY_DEPTH = 4

# Hadoop file system schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the form Spark uses to report file paths."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    (file_system, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    file_system.mkdirs(dst_path.getParent())
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(
            f"{source} could not be moved to {target}; is another run writing there?"
        )


def resolve_arrow_path(
    spark: SparkSession, folder: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path that Python tasks use to access a folder."""
    scheme, _, location = qualify_path(spark, folder).partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), location
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}"
    )


def list_files(spark: SparkSession, root: str, below: str = "") -> DataFrame:
    """List ``file_path`` (relative to ``root``), ``bytes`` and ``landed_at`` for every file in a layer or subfolder.

    Spark's built-in readers skip empty and hidden files and hold the listing on the driver. Here, one task
    discovers the day partitions, which are then listed in parallel. No files are opened.
    """
    file_system, base = resolve_arrow_path(spark, root)

    def expand_folders(
        entries: pa.RecordBatch, levels: float
    ) -> Iterator[pa.RecordBatch]:
        """Replace folders (entries with a null size) with their contents, up to ``levels`` deep."""
        if levels == 0:
            yield entries
            return
        yield entries.filter(entries["bytes"].is_valid())
        for folder in (
            entries["file_path"].filter(entries["bytes"].is_null()).to_pylist()
        ):
            path = f"{base}/{folder}".rstrip("/")
            selector = arrow_fs.FileSelector(
                path, allow_not_found=True, recursive=levels == math.inf
            )
            rows = [
                (info.path[len(base) + 1 :], info.size, info.mtime)
                for info in file_system.get_file_info(selector)
            ]
            if rows:
                child_entries = pa.record_batch(
                    list(zip(*rows)), schema=_LISTING_SCHEMA
                )
                yield from expand_folders(
                    child_entries, 0 if selector.recursive else levels - 1
                )

    def expand_listing(listing: DataFrame, levels: float) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from expand_folders(batch.cast(_LISTING_SCHEMA), levels)

        return listing.mapInArrow(expand_partition, to_ddl(LISTING_COLUMNS))

    null_metadata = [
        F.expr("bigint(NULL) AS bytes"),
        F.expr("CAST(NULL AS timestamp_ntz) AS landed_at"),
    ]
    seed_listing = spark.range(0, 1, 1, 1).select(
        F.lit(below).alias("file_path"), *null_metadata
    )
    days = expand_listing(
        seed_listing, levels=max(_DAY_DEPTH - len(PurePosixPath(below).parts), 1)
    )
    return expand_listing(
        days.repartition(get_parallelism(spark), "file_path"), levels=math.inf
    ).filter("bytes IS NOT NULL")


def read_listed_files(listing: DataFrame, root: str) -> DataFrame:
    """Read files from a :func:`list_files` listing, returning ``file_path``, ``landed_at`` and binary ``content``."""
    file_system, base = resolve_arrow_path(listing.sparkSession, root)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{base}/{entry['file_path']}") as file:
                yield {**entry, "content": file.read()}

    files_df = listing.select("file_path", "landed_at").repartition(
        get_parallelism(listing.sparkSession), "file_path"
    )
    schema = "file_path string, landed_at timestamp_ntz, content binary"
    return files_df.mapInArrow(
        lambda batches: _iter_record_batches(read_files(batches)), schema
    )


def read_listed_lines(
    listing: DataFrame, root: str, has_quoted_breaks: Column | bool = False
) -> DataFrame:
    """Like :func:`read_listed_files`, but return one row per non-empty line, with its byte ``offset``.

    Line endings are stripped. Large files are split, and the splits are distributed round-robin across tasks.
    Files matching ``has_quoted_breaks`` are not split, and line breaks inside double quotes do not end a row.
    """
    file_system, base = resolve_arrow_path(listing.sparkSession, root)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            metadata = {
                name: pa.scalar(split[name], _LISTING_SCHEMA.field(name).type)
                for name in ("file_path", "landed_at")
            }
            with file_system.open_input_file(f"{base}/{split['file_path']}") as file:
                line_batches = _iter_line_batches(
                    io.BufferedReader(file),
                    split["start"],
                    split["stop"],
                    split["is_whole"],
                )
                for offsets, lines in line_batches:
                    columns = {
                        "offset": pa.array(offsets, pa.int64()),
                        "content": pa.array(lines, pa.binary()),
                    }
                    yield pa.record_batch(
                        {
                            name: pa.repeat(metadata[name], len(lines))
                            for name in metadata
                        }
                        | columns
                    )

    splits = (
        listing.select(
            "file_path",
            "landed_at",
            "bytes",
            F.lit(has_quoted_breaks).alias("is_whole"),
        )
        .withColumn("step", F.expr(f"IF(is_whole, bytes + 1, {_SPLIT_BYTES})"))
        .withColumn("start", F.expr("explode(sequence(0L, bytes, step))"))
        .withColumn("stop", F.expr("start + step"))
        .repartition(get_parallelism(listing.sparkSession))
    )
    schema = "file_path string, landed_at timestamp_ntz, offset bigint, content binary"
    return splits.mapInArrow(read_splits, schema)


def _iter_line_batches(
    file: BinaryIO, start: int, stop: int, has_quoted_breaks: bool
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield batches of offsets and contents for the non-empty lines that begin in the byte range ``[start, stop)``."""
    if start:
        file.seek(start - 1)
        start += len(file.readline()) - 1
    while start < stop and (block := file.read(min(stop - start, _BATCH_BYTES))):
        block += b"" if block.endswith(b"\n") else file.readline()
        raw_lines = io.BytesIO(block).readlines()
        if has_quoted_breaks and b'"' in block:
            raw_lines = list(_join_quoted_lines(iter(raw_lines), file))
        *offsets, start = accumulate(map(len, raw_lines), initial=start)
        lines = [line.removesuffix(b"\n").removesuffix(b"\r") for line in raw_lines]
        yield list(compress(offsets, lines)), list(filter(None, lines))


def _join_quoted_lines(lines: Iterator[bytes], file: BinaryIO) -> Iterator[bytes]:
    """Join lines until their double quotes are balanced, reading more from ``file`` to complete the last record."""
    for line in lines:
        parts, quote_count = [line], line.count(b'"')
        while quote_count % 2 and (line := next(lines, None) or file.readline()):
            parts.append(line)
            quote_count += line.count(b'"')
        yield b"".join(parts)


def _iter_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row["content"]) + len(row["file_path"])
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


@dataclass(frozen=True)
class RunLog:
    """Job state persisted between runs as numbered JSON entries in a folder, each written atomically."""

    spark: SparkSession
    folder: str

    def size(self) -> int:
        return len(list_child_names(self.spark, self.folder))

    def entries(self, skip: int = 0) -> list[dict[str, Any]]:
        return [
            self._read(name)
            for name in list_child_names(self.spark, self.folder)[skip:]
        ]

    def last(self) -> dict[str, Any] | None:
        names = list_child_names(self.spark, self.folder)
        return self._read(names[-1]) if names else None

    def append(self, **entry: Any) -> None:
        entry_number = self.size() + 1
        temp_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        file_system, path = _resolve_hadoop_path(self.spark, temp_path)
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(entry, default=str).encode())
        finally:
            stream.close()
        move(self.spark, temp_path, f"{self.folder}/{entry_number:09d}.json")

    def _read(self, name: str) -> dict[str, Any]:
        file_system, path = _resolve_hadoop_path(self.spark, f"{self.folder}/{name}")
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
