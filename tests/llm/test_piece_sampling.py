"""Tests that sampled segmentations follow the lattice distribution, are deterministic per key and are lossless."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ridelake.llm.piece_sampling import Vocabulary, decode_pieces, sample_pieces
from ridelake.llm.queries import sampled_segmentations
from ridelake.llm.tokenizing import resolve_tokenizer_path
from ridelake.operators.frames import create_local_df
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return Vocabulary.load(model_path)


def generate_seeds(count):
    return np.random.default_rng(1).integers(-(2**63), 2**63, count)


def all_segmentations(model, text):
    if not text:
        return [()]
    heads = [
        (model.piece_to_id(text[:end]), text[end:]) for end in range(1, len(text) + 1)
    ]
    return [
        (head, *tail)
        for head, rest in heads
        if head != model.unk_id()
        for tail in all_segmentations(model, rest)
    ]


@pytest.mark.parametrize("alpha", [0.0, 0.1, 0.5, 40.0])
def test_samples_follow_exact_distribution(vocabulary, model_path, alpha):
    paths = all_segmentations(
        SentencePieceProcessor(model_file=model_path), "▁thé▁ones."
    )
    scores = np.array(
        [alpha * vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )
    expected = np.exp(scores - np.logaddexp.reduce(scores))
    num_samples = 60_000
    counts = Counter(
        map(
            tuple,
            vocabulary.sample(
                pa.array(["thé ones."] * num_samples),
                generate_seeds(num_samples),
                alpha,
            ).to_pylist(),
        )
    )
    assert counts.keys() <= set(paths)
    assert all(
        abs(counts[path] - num_samples * p) <= 5 * np.sqrt(num_samples * p) + 2
        for path, p in zip(paths, expected)
    )


def test_repeated_words_are_sampled_independently(vocabulary):
    (ids,) = vocabulary.sample(
        pa.array(["in " * 400]), generate_seeds(1), 0.0
    ).to_pylist()
    whole_word_count = sum(
        vocabulary.surfaces[piece_id].as_py() == b" in" for piece_id in ids
    )
    assert 60 < whole_word_count < 140


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" ▁\nthe")),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text_round_trips(vocabulary, texts):
    sampled = vocabulary.sample(pa.array(texts), generate_seeds(len(texts)), 0.2)
    assert [
        content.decode() for content in vocabulary.decode(sampled).to_pylist()
    ] == texts


def test_edge_case_rows_decode_losslessly_and_match_sentencepiece(spark, model_path):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "piece_ids", "decoded"
    )
    rows = decode_pieces(sample_pieces(docs, model_path), model_path).collect()
    processor = SentencePieceProcessor(model_file=model_path)
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (row.decoded, row.lossless, row.group) == (row.text, True, "mine")
        assert (
            row.piece_ids is None
            if row.text is None
            else processor.decode(row.piece_ids) == row.text
        )


def test_sample_depends_only_on_seed_key_and_text(spark, model_path):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id % 2, 60)) for doc_id in range(12)]
    )
    baseline = collect_sorted_rows(
        sample_pieces(docs.coalesce(1), model_path), "doc_id", "piece_ids"
    )
    assert baseline == collect_sorted_rows(
        sample_pieces(docs.repartition(3), model_path), "doc_id", "piece_ids"
    )
    reseeded = collect_sorted_rows(
        sample_pieces(docs, model_path, seed=1), "doc_id", "piece_ids"
    )
    assert len({tuple(ids) for _, ids in baseline + reseeded}) == 24


def test_decode_skips_non_text_ids_and_replaces_invalid_bytes(
    spark, vocabulary, model_path
):
    letter_id, invalid_byte_id = vocabulary.byte_ids[[ord("a"), 0xFF]].tolist()
    df = create_local_df(
        spark,
        [([1, None, letter_id, -5, 10**6, invalid_byte_id, 2],)],
        "piece_ids array<int>",
    )
    assert decode_pieces(df, model_path).first().decoded == "a�"


def test_handles_empty_input(spark, model_path):
    assert (
        decode_pieces(
            sample_pieces(documents(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_sampling_is_lossless_on_full_table(spark, data_dir):
    assert collect_sorted_rows(
        sampled_segmentations(spark, data_dir).select("lossless").distinct()
    ) == [(True,)]
