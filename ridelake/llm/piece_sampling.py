"""SentencePiece sampling and decoding for subword regularisation (Kudo, ACL 2018).

All piece matches in a text form a lattice, which is sampled by forward filtering and backward sampling.
The forward pass sums the path weights into each node, and the backward pass uses those sums to sample
one piece at a time. The probability of a segmentation is therefore proportional to the product of its
piece probabilities raised to the power ``alpha``.

The lattice splits into short, independent chunks wherever a pair of adjacent bytes occurs in no piece.
The forward pass runs once per distinct chunk in a batch, and the backward pass once per occurrence.
Random numbers depend only on the seed, the row key and the byte offset in the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ridelake.llm.batches import (
    sizes_to_offsets,
    broadcast,
    unflatten,
    flatten,
    slice_by_size,
    text_function,
    sanitize_text,
)

_SPACE_MARK = "▁"
_ID_BATCH_SIZE = 1 << 20


def sample_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``piece_ids``, a sampled segmentation of each text, and the ``lossless`` round-trip flag.

    Results are deterministic for a given seed, key and text, regardless of partitioning or retries; use
    a new ``seed`` for each epoch. An ``alpha`` of 0 samples segmentations uniformly, and a large value
    selects the most likely one. Null text yields null, empty text yields an empty array, and long text is
    not truncated. Null keys are valid, duplicate rows get identical ids, other columns are preserved, and
    empty input yields empty output.

    Text is not normalised and out-of-vocabulary characters are encoded as bytes, so the model must support
    byte fallback. Each sample is decoded immediately, and only invalid UTF-8 fails the round trip.
    """
    vocabulary = broadcast(docs.sparkSession, Vocabulary.load(model_path))

    def sample_and_decode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = vocabulary.value.sample(texts, seeds.to_numpy(), alpha)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.value.decode(ids)], ["ids", "decoded"]
        )

    row_seed = F.xxhash64(F.lit(seed).cast("long"), F.col(key_col).cast("string"))
    sample = text_function(sample_and_decode, "ids array<int>, decoded binary")(
        sanitize_text(text_col), row_seed
    )
    original = F.col(text_col).cast("string").cast("binary")
    return docs.withColumn("piece_ids", sample).withColumns(
        {
            "piece_ids": F.when(original.isNotNull(), F.col("piece_ids.ids")),
            "lossless": original.isNull() | (F.col("piece_ids.decoded") == original),
        }
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add or replace ``decoded``, which restores the original text for ids from :func:`sample_pieces`.

    A null array yields null. Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    vocabulary = broadcast(df.sparkSession, Vocabulary.load(model_path))

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        batches = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE
        )
        return pa.concat_arrays(
            [vocabulary.value.decode(id_lists[batch]) for batch in batches]
        )

    return df.withColumn(
        "decoded", F.make_valid_utf8(decode(F.col(ids_col)).cast("string"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary, with each piece's surface form stored as bytes.

    State 0 is the root of the trie. The transition ``256 * state + byte`` at index ``n`` of
    ``trie_steps`` leads to state ``n + 1``.
    """

    surfaces: pa.LargeBinaryArray
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    trie_steps: pd.Index
    piece_of_state: np.ndarray
    joinable: np.ndarray
    prefix: str

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        model = SentencePieceProcessor(model_file=model_path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                "Only a model with byte fallback can encode every text without loss."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        surfaces = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in normal_ids
        }

        transitions: dict[int, int] = {}
        final_states = []
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for surface in surfaces.values():
            state = 0
            for byte in surface:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            final_states.append(state)
            joinable[list(surface[:-1]), list(surface[1:])] = True
        piece_of_state = np.full(len(transitions) + 1, -1, np.int32)
        piece_of_state[final_states] = normal_ids

        scores = _log_probabilities(np.array(model.get_score(normal_ids)))
        log_probabilities = np.full(len(model), scores.min())
        log_probabilities[normal_ids] = scores
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        return cls(
            pa.array(
                [surfaces.get(piece, b"") for piece in range(len(model))],
                pa.large_binary(),
            ),
            log_probabilities,
            np.array(byte_ids, np.int32),
            pd.Index(list(transitions)),
            piece_of_state,
            joinable.ravel(),
            " " if model.normalize("a").startswith(_SPACE_MARK) else "",
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, using that text's 64-bit seed."""
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self.prefix),
        )
        data, text_offsets = flatten(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = unflatten(data, chunk_offsets).dictionary_encode()
        lattice = Lattice.filter_forward(self, chunks.dictionary, alpha)

        base_seeds = np.repeat(
            seeds - text_offsets[:-1],
            np.diff(np.searchsorted(chunk_offsets, text_offsets)),
        )
        piece_ending_at = lattice.sample_backward(
            chunks.indices.to_numpy(), chunk_offsets, base_seeds
        )
        ends = np.flatnonzero(piece_ending_at >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, text_offsets).astype(np.int32), piece_ending_at[ends]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces))),
            ids,
            None,
        )
        data, piece_offsets = flatten(self.surfaces.take(valid_ids).fill_null(b""))
        joined = unflatten(
            data,
            piece_offsets[
                sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        ).cast(pa.binary())
        unprefixed = pc.binary_replace_slice(joined, 0, len(self.prefix), "")
        return pc.if_else(
            id_lists.is_valid(),
            pc.if_else(pc.starts_with(joined, self.prefix), unprefixed, joined),
            None,
        )

    def matches(
        self, data: np.ndarray, bytes_left: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return matches grouped as ``(length, starts, piece_ids)``, longest first and byte fallback last."""
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = np.diff(starts, append=len(data))
        char_width_at = np.repeat(char_widths, char_widths)
        needs_fallback = np.ones(len(data), bool)
        match_groups = []
        active_starts = starts
        states = np.zeros(len(starts), np.int64)
        while len(active_starts):
            length = len(match_groups) + 1
            states = (
                self.trie_steps.get_indexer(
                    256 * states + data[active_starts + length - 1]
                )
                + 1
            )
            pieces = self.piece_of_state[states]
            hits = np.flatnonzero(pieces >= 0)
            match_starts = active_starts[hits]
            match_groups.append((length, match_starts, pieces[hits]))
            needs_fallback[match_starts[char_width_at[match_starts] == length]] = False
            extendable = np.flatnonzero(
                (states > 0) & (bytes_left[active_starts] > length)
            )
            active_starts = active_starts[extendable]
            states = states[extendable]
        fallback_starts = np.flatnonzero(np.repeat(needs_fallback[starts], char_widths))
        return [
            *reversed(match_groups),
            (1, fallback_starts, self.byte_ids[data[fallback_starts]]),
        ]


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice for a batch of chunks, with piece matches as edges indexed by target node.

    There is one node after every byte; nodes inside a character covered by a piece have no edges. Node -1
    is the start of every chunk. An edge's ``chance`` is its fraction of the total path weight into its target.
    """

    last_node: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    chance: np.ndarray

    @classmethod
    def filter_forward(
        cls, vocabulary: Vocabulary, chunks: pa.Array, alpha: float
    ) -> Lattice:
        data, offsets = flatten(chunks)
        sizes = np.diff(offsets)
        depth = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        matches = vocabulary.matches(data, np.repeat(sizes, sizes) - depth)

        # Number the nodes in depth order so that each iteration advances all chunks by one byte.
        level_offsets = sizes_to_offsets(np.bincount(depth))
        node_after = level_offsets[depth] + np.repeat(
            np.argsort(np.argsort(-sizes)), sizes
        )
        node_before = np.where(depth > 0, np.roll(node_after, 1), -1)
        targets = [node_after[starts + size - 1] for size, starts, _ in matches]
        in_degree = np.bincount(np.concatenate(targets), minlength=len(data))
        first_edge = sizes_to_offsets(in_degree)
        source, piece, length = np.empty((3, first_edge[-1]), np.int32)
        next_edge = first_edge.copy()
        for nodes, (size, starts, pieces) in zip(targets, matches):
            edges = next_edge[nodes]
            source[edges], piece[edges], length[edges], next_edge[nodes] = (
                node_before[starts],
                pieces,
                size,
                edges + 1,
            )

        log_weight = alpha * vocabulary.log_probabilities[piece]
        log_sum = np.zeros(len(data) + 1)
        for start, stop in zip(level_offsets[:-1], level_offsets[1:]):
            nodes = start + np.flatnonzero(in_degree[start:stop])
            edges = slice(first_edge[start], first_edge[stop])
            log_weight[edges] += log_sum[source[edges]]
            log_sum[nodes] = np.logaddexp.reduceat(
                log_weight[edges], first_edge[nodes] - edges.start
            )
        probability = np.exp(log_weight - np.repeat(log_sum[:-1], in_degree))
        # Each node's last edge absorbs any probability mass lost to rounding.
        probability[first_edge[1:] - 1] = np.inf
        return cls(
            node_after[offsets[1:] - 1], first_edge, source, piece, length, probability
        )

    def sample_backward(
        self, chunk_indices: np.ndarray, offsets: np.ndarray, base_seeds: np.ndarray
    ) -> np.ndarray:
        """Return the id of the sampled piece ending at each byte of the concatenated chunks, or -1 if none."""
        piece_ending_at = np.full(offsets[-1], -1, np.int32)
        nodes = self.last_node[chunk_indices]
        positions = offsets[1:] - 1
        while len(nodes):
            edges = self.first_edge[nodes]
            residual = _uniform(base_seeds + positions) - self.chance[edges]
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edges[pending] += 1
                residual[pending] -= self.chance[edges[pending]]
                pending = pending[residual[pending] >= 0]
            piece_ending_at[positions] = self.piece[edges]
            nodes = self.source[edges]
            positions = positions - self.length[edges]
            unfinished = np.flatnonzero(nodes >= 0)
            nodes = nodes[unfinished]
            positions = positions[unfinished]
            base_seeds = base_seeds[unfinished]
        return piece_ending_at


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert integer BPE merge ranks to log probabilities with Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    frequencies = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
    return np.log(frequencies / frequencies.sum())


def _uniform(counters: np.ndarray) -> np.ndarray:
    """Map each 64-bit counter to a uniform value in [0, 1), using the SplitMix64 constants."""
    bits = counters.view(np.uint64) * 0x9E3779B97F4A7C15
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return ((bits ^ bits >> 31) >> 11).view(np.int64) * 2.0**-53
