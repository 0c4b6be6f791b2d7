"""Helpers for vectorized text processing inside Spark tasks, in size-bounded slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Maximum slice size, unless a single text is larger. The per-row overhead also bounds the rows per slice.
_SLICE_BYTES = 2 << 20
_ROW_BYTES = 1 << 10


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, mapping null to the empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def text_function(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as an Arrow UDF. Its first argument must contain non-null strings.

    Explode the UDF call directly rather than a named column holding its result. Spark checks such a column for
    emptiness by re-evaluating it in a second Python worker per task, and those workers stay in executor memory.
    """

    def apply_in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_text_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))
                # Arrow's pool retains freed memory, which the worker would otherwise hold through all later stages.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_in_slices, return_type)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a text array, each small enough to process at once."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, _SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(key value, batch)`` pairs with one key per batch. The input must be sorted by the integer ``key``."""
    for batch in batches:
        keys, starts, counts = np.unique(
            batch[key].to_numpy(), return_index=True, return_counts=True
        )
        for value, start, count in zip(keys.tolist(), starts.tolist(), counts.tolist()):
            yield value, batch.slice(start, count)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Invert :func:`flatten` without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """Whitespace-tokenized texts, dictionary-encoded so that each distinct token is processed only once."""

    spellings: pa.Array
    spelling_of: np.ndarray
    text_of: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            pc.list_parent_indices(tokens).filter(non_empty).to_numpy(),
        )


def broadcast(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size to the executors, together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


@dataclass(frozen=True)
class _PickleByValue:
    content: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.content),)
