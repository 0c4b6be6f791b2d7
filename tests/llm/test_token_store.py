"""Tests for the wavelet matrix against NumPy arrays, and for the token store against tokenizer output."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from ridelake.llm.token_store import Shard, TokenStore
from ridelake.llm.tokenizing import resolve_tokenizer_path
from ridelake.llm.wavelet import WaveletMatrix
from ridelake.operators.frames import create_local_df
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)

ROWS = [
    *((100 - 3 * seed, generate_text(seed, 40)) for seed in range(60)),
    *make_edge_case_rows(5000),
]


@pytest.fixture(scope="module")
def tokens(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = with_conflicting_columns(documents(session, ROWS), "part", "start")
    store = TokenStore(session, str(tmp_path_factory.mktemp("tokens")))
    return store.write(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2, shard_tokens=700
    )


@pytest.fixture(scope="module")
def stored(tokens):
    return sorted(tokens.documents().collect(), key=lambda row: row.start)


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 40_000])
@pytest.mark.parametrize("largest", [0, 1, 255, 256, 50_256, 2**32 - 1])
def test_wavelet_matrix_queries_match_numpy(length, largest):
    rng = np.random.default_rng(length)
    alphabet = np.append(rng.integers(0, largest + 1, 6), largest)
    ids = rng.choice(alphabet, length).astype(np.uint32)
    matrix = Shard.from_bytes(
        Shard(pa.array([1]), np.array([0, length]), WaveletMatrix.of(ids)).to_bytes()
    ).tokens
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {*alphabet[-3:].tolist(), -1, 3, 2**33}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert (
            matrix.count(token, length // 3, length // 2)
            == (ids[length // 3 : length // 2] == token).sum()
        )


def test_large_matrix_builds_and_decodes_within_memory_budget():
    ids = np.random.default_rng(0).zipf(1.2, 1_000_003) % 50_257
    tracemalloc.start()
    try:
        matrix = WaveletMatrix.of(ids)
        decoded = matrix.decode()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * len(ids)
    assert np.array_equal(decoded, ids)
    assert np.array_equal(matrix.access(np.arange(0, len(ids), 997)), ids[::997])


def test_documents_round_trip_in_order(tokens, stored):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = Counter(
        (doc_id, (*tokenizer.encode(text or "").ids, 2)) for doc_id, text in ROWS
    )
    assert (
        Counter((row.doc_id, tuple(unpack_token_ids(row.ids))) for row in stored)
        == expected
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0, *(row.n_tokens for row in stored[:-1])]
    ).tolist()
    assert tokens.manifest().count() > 8


def test_counts_occurrences_and_access_across_shards(tokens, stored):
    stream = [
        (token, row.doc_id, offset)
        for row in stored
        for offset, token in enumerate(unpack_token_ids(row.ids))
    ]
    counts = Counter(token for token, _, _ in stream)
    assert collect_sorted_rows(tokens.count([13, 2, 2, 70_000])) == [
        (2, counts[2]),
        (13, counts[13]),
        (70_000, 0),
    ]
    assert collect_sorted_rows(tokens.occurrences(13)) == [
        (pos, *location) for pos, (token, *location) in enumerate(stream) if token == 13
    ]
    positions = range(0, len(stream), 7)
    positions_df = create_local_df(
        tokens.spark,
        [(pos,) for pos in (*positions, 0, -1, None, len(stream))],
        "position long",
    )
    assert collect_sorted_rows(tokens.tokens_at(positions_df)) == [
        (pos, stream[pos][0]) for pos in positions
    ]


def test_serialized_shard_is_smaller_than_16_bit_ids_and_detects_corruption():
    ids = np.array(
        Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
        .encode(generate_text(1, 20_000))
        .ids
    )
    content = bytearray(
        Shard(pa.array([1]), np.array([0, len(ids)]), WaveletMatrix.of(ids)).to_bytes()
    )
    assert len(content) < 2 * len(ids)
    # Simulate corruption by flipping one bit.
    content[len(content) // 2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(content))


def test_empty_store_ignores_orphan_file_from_failed_task(spark, tmp_path):
    (tmp_path / "shard-000000-00000-lost.wm").write_bytes(b"cut off")
    empty_store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"), 2
    )
    assert empty_store.documents().collect() == empty_store.count([2]).collect() == []
