"""Storage for a tokenized corpus in binary shards that support full scans and search without decoding tokens.

A store is a directory of ``.wm`` files plus a Parquet ``manifest`` that records their order. Each file is
a single checksummed Zstandard frame with the following little-endian layout:

    header      magic bytes, then the token, document and bit plane counts as 64-bit integers
    documents   document ids, then their token offsets, as 64-bit integers
    planes      the 64-bit words of each wavelet matrix bit plane, then each plane's 32-bit rank counts
    null flags  one byte per document, 1 if its id is null

Each task attempt writes to unique file names, and a file belongs to the store only once it is listed in
the manifest. Losing an executor therefore leaves at worst some orphan files that are never read.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.batches import (
    sizes_to_offsets,
    broadcast,
    unflatten,
    split_batches_by_key,
    iter_text_slices,
    sanitize_text,
)
from ridelake.llm.tokenizing import ID_BYTES, ID_TYPE, Encoder
from ridelake.llm.wavelet import BLOCK_WORDS, BitPlane, WaveletMatrix, num_blocks
from ridelake.session import get_parallelism
from ridelake.sources.files import resolve_arrow_path
from ridelake.workspace import store

_MAGIC = b"WAVEMAT1"
_HEADER = "<8sQQQ"

# Bin size, in tokens, for the range join between positions and shards.
_RANGE_SIZE = 1 << 20


@dataclass(frozen=True)
class Shard:
    """The document ids, token offsets and tokens of a group of complete documents."""

    doc_ids: pa.Int64Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        planes = self.tokens.planes
        arrays = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.bounds.astype("<i8"),
            *(plane.words for plane in planes),
            *(plane.ones_before for plane in planes),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        header = struct.pack(
            _HEADER, _MAGIC, len(self.tokens), len(self.doc_ids), len(planes)
        )
        payload = b"".join([header, *(array.tobytes() for array in arrays)])
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(payload)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> Shard:
        stream = io.BytesIO(zstandard.decompress(compressed))
        magic, n_tokens, n_docs, n_planes = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        if magic != _MAGIC:
            raise ValueError("This is not a shard of a token store.")

        def read_array(dtype: str, *shape: int) -> np.ndarray:
            return np.frombuffer(
                stream.read(np.dtype(dtype).itemsize * np.prod(shape)), dtype
            ).reshape(shape)

        doc_ids = read_array("<i8", n_docs)
        offsets = read_array("<i8", n_docs + 1)
        words = read_array("<u8", n_planes, num_blocks(n_tokens), BLOCK_WORDS)
        ranks = read_array("<u4", n_planes, num_blocks(n_tokens) + 1)
        tokens = WaveletMatrix(
            [BitPlane(*plane, n_tokens) for plane in zip(words, ranks)]
        )
        return cls(pa.array(doc_ids, mask=read_array("?", n_docs)), offsets, tokens)


@dataclass(frozen=True)
class TokenStore:
    """Sharded token ids of a corpus, sorted by ``doc_id``. A position is a token offset from the corpus start."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 22,
    ) -> TokenStore:
        """Tokenize each ``text`` in full, append ``end_id``, and write shards of about ``shard_tokens`` tokens.

        Null and empty texts encode to just ``end_id``, and documents are never split across shards. Null ids
        sort first. Rows with duplicate ids are all written, ordered by text hash. Other columns are
        ignored, and empty input creates an empty store. The directory must not already contain a store.
        """
        encoder = broadcast(self.spark, Encoder(tokenizer_path))
        file_system, base_path = resolve_arrow_path(self.spark, self.folder)
        file_system.create_dir(base_path)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for partition_id, group in groupby(
                split_batches_by_key(batches, "part"), itemgetter(0)
            ):
                start = 0
                for index, shard in enumerate(
                    _encode_shards(
                        map(itemgetter(1), group), encoder.value, end_id, shard_tokens
                    )
                ):
                    file_name = f"shard-{partition_id:06d}-{index:05d}-{uuid.uuid4().hex[:12]}.wm"
                    with file_system.open_output_stream(
                        f"{base_path}/{file_name}"
                    ) as file:
                        file.write(shard.to_bytes())
                    stats = {
                        "n_documents": len(shard.doc_ids),
                        "n_tokens": len(shard.tokens),
                    }
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                "part": partition_id,
                                "file": file_name,
                                "start": start,
                                **stats,
                            }
                        ]
                    )
                    start += len(shard.tokens)

        sort_keys = ["doc_id", F.xxhash64("text")]
        shards = (
            docs.select(
                F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("part", F.spark_partition_id())
            .mapInArrow(
                write_shards,
                "part long, file string, start long, n_documents long, n_tokens long",
            )
        )
        _assign_global_offsets(store(shards, "shards")).write.parquet(
            f"{self.folder}/manifest"
        )
        return self

    def manifest(self) -> DataFrame:
        """Return the ``file``, ``start``, ``n_documents`` and ``n_tokens`` of every shard."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed 32-bit token ids)."""

        def decode_shard(shard: Shard, start: int) -> dict:
            ids = unflatten(
                shard.tokens.decode().astype(ID_TYPE).view(np.uint8),
                shard.bounds * ID_BYTES,
            )
            spans = {
                "start": start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
            }
            return {"doc_id": shard.doc_ids, **spans, "ids": ids.cast(pa.binary())}

        return self._ask_shards(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` in a short list. An empty store returns no rows."""
        unique_ids = np.unique(np.array(tokens, np.int64))

        def count_in_shard(shard: Shard, start: int) -> dict:
            return {
                "token": unique_ids,
                "occurrences": np.fromiter(
                    map(shard.tokens.count, unique_ids.tolist()), np.int64
                ),
            }

        counts = self._ask_shards(count_in_shard, "token long, occurrences long")
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and within-document ``offset`` of every occurrence of a token."""

        def find_in_shard(shard: Shard, start: int) -> dict:
            positions = shard.tokens.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            offsets = positions - shard.bounds[doc_indices]
            return {
                "position": start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return self._ask_shards(
            find_in_shard, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each distinct in-range ``position``, reading only the matching shards."""
        read_shard = self._opener()

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard, shard_start = None, None
            for start, batch in split_batches_by_key(batches, "start"):
                if start != shard_start:
                    shard = read_shard(batch["file"][0].as_py())
                    shard_start = start
                tokens = shard.tokens.access(batch["position"].to_numpy() - start)
                yield pa.record_batch({"position": batch["position"], "token": tokens})

        bins_expr = f"explode(sequence(start DIV {_RANGE_SIZE}, (start + n_tokens - 1) DIV {_RANGE_SIZE})) AS stretch"
        return (
            positions.selectExpr(
                "bigint(position) AS position",
                f"bigint(position) DIV {_RANGE_SIZE} AS stretch",
            )
            .distinct()
            .join(self.manifest().selectExpr("*", bins_expr), "stretch")
            .filter("position >= start AND position < start + n_tokens")
            .repartition("start")
            .sortWithinPartitions("start")
            .mapInArrow(look_up_tokens, "position long, token long")
        )

    def _ask_shards(
        self, shard_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        read_shard = self._opener()

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield pa.record_batch(
                        shard_fn(read_shard(entry["file"]), entry["start"])
                    )

        # Each manifest row represents a whole file, so partitions must not be coalesced based on row size.
        entries = self.manifest().select("file", "start")
        return entries.repartitionByRange(
            get_parallelism(self.spark), "start"
        ).mapInArrow(map_shards, schema)

    def _opener(self) -> Callable[[str], Shard]:
        file_system, base_path = resolve_arrow_path(self.spark, self.folder)

        def read_shard(file_name: str) -> Shard:
            with file_system.open_input_file(f"{base_path}/{file_name}") as file:
                return Shard.from_bytes(file.read())

        return read_shard


def _encode_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    """Encode documents in order, yielding a shard whenever the buffer reaches ``shard_tokens`` or the input ends."""
    doc_ids, documents, n_buffered_tokens = [], [], 0

    def build_shard() -> Shard:
        offsets = sizes_to_offsets(np.fromiter(map(len, documents), np.int64))
        return Shard(
            pa.array(doc_ids, pa.int64()),
            offsets,
            WaveletMatrix.of(np.concatenate(documents)),
        )

    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][rows], end_id)
            for doc_id, document in zip(
                batch["doc_id"][rows].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                doc_ids.append(doc_id)
                documents.append(document)
                n_buffered_tokens += len(document)
                if n_buffered_tokens >= shard_tokens:
                    yield build_shard()
                    doc_ids, documents, n_buffered_tokens = [], [], 0
    if documents:
        yield build_shard()


def _assign_global_offsets(shards: DataFrame) -> DataFrame:
    """Convert partition-local offsets to global offsets. The unpartitioned window has only one row per partition."""
    window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    offsets = totals.select(
        "part", (F.sum("tokens").over(window) - F.col("tokens")).alias("before")
    )
    return shards.join(offsets, "part").selectExpr(
        "file", "start + before AS start", "n_documents", "n_tokens"
    )
