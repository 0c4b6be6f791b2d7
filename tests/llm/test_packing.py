"""Tests that best-fit packing matches a linear search and that packed sequences preserve the documents."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelake.llm.packing import (
    OpenSequences,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from ridelake.llm.queries import build_packing_plan
from ridelake.llm.tokenizing import resolve_tokenizer_path
from ridelake.operators.frames import create_local_df
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    unpack_token_ids,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, tuple(ids[start : start + capacity])


def check_and_count_sequence_tokens(packed):
    """Assert that each sequence's pieces are contiguous and return the token count per sequence."""
    token_counts = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


@pytest.mark.parametrize("capacity", [1, 7, 8, 100])
def test_best_fit_tree_matches_linear_search(capacity):
    rng, sequences, free_space = random.Random(capacity), OpenSequences(capacity), []
    for _ in range(500):
        length = rng.randint(1, capacity)
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        bin_index, offset = sequences.place(length)
        free_space += [capacity] * (bin_index == len(free_space))
        assert free_space[bin_index] == best_fit == capacity - offset
        free_space[bin_index] -= length


def test_pooled_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(3)
    lengths = [min(1 + int(rng.lognormvariate(4, 1)), 512) for _ in range(4000)]
    pieces = create_local_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    packed = pack_pieces(pieces, capacity=512, pool_pieces=1000)
    token_counts = check_and_count_sequence_tokens(packed)
    assert max(token_counts) <= 512 and sum(token_counts) == sum(lengths)
    assert len(token_counts) <= math.ceil(sum(lengths) / 512) + 4
    assert collect_sorted_rows(packed) == collect_sorted_rows(
        pack_pieces(pieces.repartition(3), capacity=512, pool_pieces=1000)
    )


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows(3000)), "ids", "piece", "length"
    )
    pieces = with_conflicting_columns(
        chunk_documents(
            docs, resolve_tokenizer_path("word_bpe_49k.json"), 1, capacity=64
        ),
        "offset",
    )
    actual = Counter()
    for sequence in assemble_sequences(
        pack_pieces(pieces, capacity=64, pool_pieces=50)
    ).collect():
        ids = unpack_token_ids(sequence.ids)
        assert len(ids) == sequence.n_tokens <= 64
        actual.update(
            (p.doc_id, p.piece, tuple(ids[p.offset : p.offset + p.length]))
            for p in sequence.pieces
        )
    assert actual == Counter(expected_pieces(make_edge_case_rows(3000), 64))


def test_splits_only_documents_exceeding_sequence_length(spark):
    rows = [(1, "a " * 4095), (2, "a " * 4096), (3, None)]
    plan = build_packing_plan(documents(spark, rows))
    assert sorted(check_and_count_sequence_tokens(plan)) == [2, 4096, 4096]
    assert collect_sorted_rows(
        plan, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (doc_id, piece, 4096 * piece, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, piece, ids in expected_pieces(rows, 4096)
    ]


def test_pieces_with_invalid_length_get_null_offset(spark):
    pieces = create_local_df(
        spark, [(1, 0, None), (2, 0, 9), (3, 0, -1), (4, 0, 8)], PIECES_SCHEMA
    )
    assert collect_sorted_rows(pack_pieces(pieces, capacity=8), "doc_id", "offset") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 0),
    ]


def test_handles_empty_input(spark):
    assert build_packing_plan(documents(spark, [])).collect() == []
