"""Best-fit packing of documents into training sequences, splitting only documents longer than a sequence.

Implements Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Spark hash-partitions
the chunks into pools of bounded size and sorts each by decreasing length. Best fit then places them in
one streaming pass, so a task tracks only the remaining capacity of its sequences. Each pool is a random
sample of the chunks and, apart from its last sequence, packs about as tightly as the full dataset would.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import split_batches_by_key
from ridelake.llm.tokenizing import ID_BYTES, token_ids
from ridelake.session import get_parallelism
from ridelake.workspace import store

SEQUENCE_TOKENS = 4096

# Bit offset of the pool index within a sequence id.
_POOL_SHIFT = 32


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of ``capacity`` tokens.

    A document's last chunk may be shorter. Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``
    (token offset in the document), ``length`` and the binary ``ids``; other columns are dropped. Null or empty
    text yields one chunk containing only ``end_id``. Duplicate rows and rows with a null id are chunked too.
    """
    tokenized = docs.select(
        "doc_id", token_ids(docs.sparkSession, tokenizer_path, end_id).alias("ids")
    )
    chunk_bytes = capacity * ID_BYTES
    starts = F.sequence(F.lit(1), F.length("ids"), F.lit(chunk_bytes))
    chunks = F.transform(starts, lambda start: F.substring("ids", start, chunk_bytes))
    return tokenized.select(
        "doc_id", F.posexplode(chunks).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = 32_768
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, replacing any such columns.

    ``chunks`` must have ``doc_id``, ``piece`` and ``length``; other columns pass through. Ties in
    length are broken by ``doc_id`` and ``piece``, so the result does not depend on input
    partitioning. Duplicate rows are packed separately. A chunk whose length is null, negative or
    over ``capacity`` gets nulls in both columns. Empty input yields no rows.
    """
    stored = store(chunks.drop("sequence_id", "offset"), "pieces")
    num_pools = max(1, math.ceil(stored.count() / pool_pieces))
    has_valid_length = F.coalesce(F.col("length").between(0, capacity), F.lit(False))
    pooled = (
        stored.filter(has_valid_length)
        .select(
            F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_pools)).alias(
                "pool"
            ),
            F.struct("*").alias("row"),
        )
        .repartition(min(num_pools, get_parallelism(chunks.sparkSession)), "pool")
        .sortWithinPartitions("pool", F.desc("row.length"), "row.doc_id", "row.piece")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool, pool_batches in groupby(
            split_batches_by_key(batches, "pool"), itemgetter(0)
        ):
            sequences = OpenSequences(capacity)
            for _, batch in pool_batches:
                indices, offsets = np.array(
                    [
                        sequences.place(n)
                        for n in batch["row"].field("length").to_pylist()
                    ]
                ).T
                sequence_ids = (pool << _POOL_SHIFT) + indices
                yield pa.record_batch(
                    {
                        "row": batch["row"],
                        "sequence_id": sequence_ids,
                        "offset": offsets,
                    }
                )

    null_cols = ["bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"]
    packed = pooled.mapInArrow(
        pack_partition, pooled.selectExpr("row", *null_cols).schema
    )
    return packed.select("row.*", "sequence_id", "offset").union(
        stored.filter(~has_valid_length).selectExpr("*", *null_cols)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, the binary ``ids`` and chunk metadata in ``pieces``."""
    chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), chunks.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
            ).alias("ids"),
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )


class OpenSequences:
    """The sequences of one pool, indexed by remaining capacity.

    A segment tree has one leaf per remaining capacity, and each node records whether its subtree
    contains any sequence. A best-fit lookup therefore takes O(log capacity) time.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.opened = 0
        self.first_leaf = 1 << capacity.bit_length()
        self.occupied = [False] * (2 * self.first_leaf)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Add a chunk to the fullest sequence it fits in, or to a new one. Return the sequence index and offset."""
        remaining = self._least_room(length)
        if remaining is None:
            index, remaining = self.opened, self.capacity
            self.opened += 1
        else:
            index = self.by_room[remaining].pop()
            self._update(remaining)
        self.by_room[remaining - length].append(index)
        self._update(remaining - length)
        return index, self.capacity - remaining

    def _least_room(self, length: int) -> int | None:
        node = self.first_leaf + length
        while not self.occupied[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.first_leaf:
            node = 2 * node if self.occupied[2 * node] else 2 * node + 1
        return node - self.first_leaf

    def _update(self, remaining: int) -> None:
        node = self.first_leaf + remaining
        occupied = bool(self.by_room[remaining])
        while node and self.occupied[node] != occupied:
            self.occupied[node] = occupied
            node, occupied = node >> 1, occupied or self.occupied[node ^ 1]
