"""Encode text with a Hugging Face ``tokenizers`` file into a column of packed little-endian uint32 token ids.

The library spends nearly all its time re-encoding repeated words. If a tokenizer never merges across word
boundaries, texts are split into chunks at those boundaries and each worker caches the token ids per chunk.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from ridelake.llm.batches import (
    sizes_to_offsets,
    broadcast,
    unflatten,
    flatten,
    text_function,
    sanitize_text,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# A plain word is an optional space followed by Latin letters. Byte-level vocabularies map bytes to printable symbols.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_BYTE_CODEPOINT_OVERRIDES = {
    byte: 256 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_BYTE_SYMBOLS = np.array(
    [_BYTE_CODEPOINT_OVERRIDES.get(byte, byte) for byte in range(256)], "<u2"
)

# The split pattern and normalizers known to be safe to apply to each chunk independently.
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": _WORD_PATTERN,
    "behavior": "Removed",
    "invert": True,
}
_LOWER_CASE = {"type": "Lowercase"}
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    _LOWER_CASE,
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / file_name)


def tokenizer_version(path: str) -> str:
    """Return a version string made of the tokenizer file's stem and content hash."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


def token_ids(
    spark: SparkSession,
    tokenizer_path: str,
    end_id: int | None = None,
    text_col: str = "text",
) -> Column:
    """Return each text's untruncated token ids, followed by ``end_id`` if given. Null texts are treated as empty."""
    encoder = broadcast(spark, Encoder(tokenizer_path))

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.encode(texts, end_id)
        return unflatten(ids.view(np.uint8), offsets * ID_BYTES).cast(pa.binary())

    return text_function(encode, "binary")(sanitize_text(text_col))


class Encoder:
    """Caching encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_path: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(self.tokenizer.to_str())
        normalizers = _get_component_steps(config["normalizer"], "normalizers")
        pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
        self.reserved = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        self.stops_at_words = _supports_word_chunking(
            config, normalizers, pre_tokenizers, self.reserved
        )
        self.lowers_case = _LOWER_CASE in normalizers
        self.drops_spaces = _WORD_SPLITTER in pre_tokenizers
        self.memo: ChunkCache | None = None

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten(texts)
        is_boundary = (
            _find_word_boundaries(data, self.reserved)
            if self.stops_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        self.memo = self.memo or ChunkCache()
        packed, packed_offsets = flatten(
            self.memo.look_up(data, chunk_offsets, self._encode_chunks)
        )
        ids = packed.view(ID_TYPE)
        offsets = (
            packed_offsets[np.searchsorted(chunk_offsets, text_offsets)] // ID_BYTES
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), sizes_to_offsets(
            np.diff(offsets) + 1
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.cast(pa.large_string())
        is_plain = (
            pc.match_substring_regex(texts, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            & self.stops_at_words
        )
        strings = texts.to_numpy(zero_copy_only=False)
        ids = array("I")
        offsets = [0]
        for chunk_ids in chain(
            self._encode_words(strings[is_plain]),
            self._encode_texts(strings[~is_plain]),
        ):
            ids.fromlist(chunk_ids)
            offsets.append(len(ids))
        result_indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return unflatten(
            np.array(ids, ID_TYPE).view(np.uint8), np.array(offsets) * ID_BYTES
        ).take(result_indices)

    def _encode_words(self, words: np.ndarray) -> Iterator[list[int]]:
        """Preprocess plain words in bulk and pass them directly to the model, as pre-tokenization never splits them."""
        lines = "\n".join([*words, ""])
        lines = lines.lower() if self.lowers_case else lines
        lines = lines.replace(" ", "") if self.drops_spaces else lines
        symbols = (
            _BYTE_SYMBOLS[np.frombuffer(lines.encode(), np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        for tokens in map(
            self.tokenizer.model.tokenize,
            symbols.split(chr(_BYTE_CODEPOINT_OVERRIDES[ord("\n")]))[:-1],
        ):
            yield [token.id for token in tokens]

    def _encode_texts(self, texts: np.ndarray) -> Iterator[list[int]]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for text in texts:
            yield self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids


class ChunkCache:
    """Memory-bounded, direct-mapped cache of results for short UTF-8 chunks, with vectorized lookups.

    A key is the chunk's bytes padded with 0xFF, which never occurs in valid UTF-8. Each key hashes to one
    slot, which stores the most recently inserted key and the index of its result.
    """

    _KEY_BYTES = 24
    _KEYS_AT_ONCE = 1 << 13
    _FILLING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
        np.int64
    )
    _MULTIPLIERS = np.array(
        [0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x369DEA0F31A53F85]
    )

    def __init__(self, slot_bits: int = 20, max_result_bytes: int = 32 << 20) -> None:
        self.slot_bits = slot_bits
        self.max_result_bytes = max_result_bytes
        self._forget()

    def look_up(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        compute: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the result for each chunk delimited by ``offsets``, calling ``compute`` on distinct cache misses."""
        if self.results.nbytes > self.max_result_bytes:
            self._forget()
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), self._KEY_BYTES)
        windows = np.ndarray(
            len(data),
            f"V{self._KEY_BYTES}",
            np.pad(data, (0, self._KEY_BYTES)),
            strides=1,
        )
        result_indices = np.empty(len(sizes), np.int64)
        # Process keys in batches small enough to fit in the CPU cache.
        for batch_start in range(0, len(sizes), self._KEYS_AT_ONCE):
            batch = slice(batch_start, batch_start + self._KEYS_AT_ONCE)
            keys, slots = self._keys_and_slots(windows[starts[batch]], sizes[batch])
            entries = self.table.take(slots, axis=0)
            is_hit = np.all(
                [cached == requested for cached, requested in zip(entries.T, keys.T)],
                axis=0,
            )
            result_indices[batch] = np.where(is_hit, entries[:, -1], -1)
        misses = np.flatnonzero(result_indices < 0)

        uncached_chunks = unflatten(data, offsets).take(misses).dictionary_encode()
        result_indices[misses] = len(self.results) + uncached_chunks.indices.to_numpy()
        self.results = pa.concat_arrays(
            [self.results, compute(uncached_chunks.dictionary)]
        )
        cacheable = misses[sizes[misses] < self._KEY_BYTES]
        keys, slots = self._keys_and_slots(windows[starts[cacheable]], sizes[cacheable])
        self.table[slots] = np.column_stack([keys, result_indices[cacheable]])
        return self.results.take(result_indices)

    def _keys_and_slots(
        self, windows: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = windows[:, None].view(np.int64) | self._FILLING.take(sizes, axis=0)
        return keys, (keys @ self._MULTIPLIERS) >> (64 - self.slot_bits) & (
            len(self.table) - 1
        )

    def _forget(self) -> None:
        self.table = np.full((1 << self.slot_bits, len(self._MULTIPLIERS) + 1), -1)
        self.results = pa.array([], pa.large_binary())


def _find_word_boundaries(data: np.ndarray, reserved: bytes) -> np.ndarray:
    """Return a boolean mask of the UTF-8 byte offsets that are guaranteed word boundaries.

    A boundary occurs where a space or line feed follows a non-whitespace character, or where ASCII punctuation
    or a digit follows a Latin letter, unless that byte is ``reserved`` for added tokens. A single line feed
    before a letter is a separate word. All non-ASCII whitespace has the lead byte 0xC2, 0xE1, 0xE2 or 0xE3.
    """
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    is_non_space = is_visible_ascii.copy()
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_non_space[2:] |= (data[:-2] == 0xE0) | (
        (data[:-2] >= 0xE4) & (data[:-2] <= 0xED)
    )
    next_bytes = data[1:]
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # All characters with lead byte 0xC3 are letters, except the multiplication and division signs.
    is_accented = (data[:-1] == 0xC3) & ((next_bytes | 0x20) != 0xB7)
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[2:-1] |= (
        is_non_space[:-2] & (next_bytes[:-1] == ord("\n")) & is_letter[2:]
    )
    symbol_offsets = (
        np.flatnonzero(is_letter[:-1] & is_visible_ascii[1:] & ~is_letter[1:]) + 1
    )
    is_boundary[symbol_offsets] = ~np.isin(
        data[symbol_offsets], np.frombuffer(reserved, np.uint8)
    )
    return is_boundary


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _supports_word_chunking(
    config: dict, normalizers: list[dict], pre_tokenizers: list[dict], reserved: bytes
) -> bool:
    """Return whether the tokenizer is byte-level and splitting at :func:`_find_word_boundaries` preserves its ids."""

    def is_chunk_safe(token: dict) -> bool:
        has_boundary = _find_word_boundaries(
            np.frombuffer(b"a" + token["content"].encode(), np.uint8), reserved
        ).any()
        has_match_options = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return not (
            has_boundary
            or has_match_options
            or re.fullmatch(_PLAIN_WORD, token["content"])
        )

    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    return (
        pre_tokenizers[:-1]
        == ([] if pre_tokenizers[-1]["use_regex"] else [_WORD_SPLITTER])
        and all(step in _LOCAL_NORMALISERS for step in normalizers)
        and all(map(is_chunk_safe, config["added_tokens"]))
        and not config["model"].get("dropout")
    )
