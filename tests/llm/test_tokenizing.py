"""Tests that the chunked encoder produces the same token IDs as the tokenizers library."""

from __future__ import annotations

from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ridelake.llm.tokenizing import (
    ChunkCache,
    Encoder,
    token_ids,
    resolve_tokenizer_path,
)
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, unpack_token_ids

FRAGMENTS = [
    *" \n\t.,'!aZé×ß1  ́Σ한",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "\x00" * 24,
    "long" * 7,
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(resolve_tokenizer_path(request.param))


def assert_same_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_texts_match_tokenizer(encoder):
    assert encoder.stops_at_words
    assert_same_ids(encoder, [text or "" for text in EDGE_CASE_TEXTS])
    assert_same_ids(encoder, [""])


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_random_fragment_combinations_match_tokenizer(encoder, texts):
    assert_same_ids(encoder, texts)


def test_all_short_combinations_of_letters_punctuation_and_newlines_match_tokenizer(
    encoder,
):
    assert_same_ids(
        encoder, ["".join(chars) for chars in product("sÉ÷×' \n1!|", repeat=4)]
    )


def test_cached_word_is_not_reencoded_before_a_suffix(encoder, monkeypatch):
    suffixes = [":", "?!", ")", "'s", ".", "42"]
    monkeypatch.setattr(encoder, "memo", ChunkCache())
    encoder.encode(pa.array([" harbour", " café", *suffixes]))
    texts = [f" harbour{suffix} café{suffix}" for suffix in suffixes]
    monkeypatch.setattr(encoder, "tokenizer", Mock(wraps=encoder.tokenizer))
    encoder.encode(pa.array(texts))
    assert encoder.tokenizer.mock_calls == []
    assert_same_ids(encoder, texts)


def test_words_at_line_start_bypass_tokenizer_pipeline(encoder, monkeypatch):
    texts = ["\n".join(generate_text(5, 200).split())]
    monkeypatch.setattr(encoder, "tokenizer", Mock(wraps=encoder.tokenizer))
    encoder.encode(pa.array(texts))
    assert {
        text
        for call in encoder.tokenizer.encode_batch_fast.mock_calls
        for text in call.args[0]
    } <= {".", "\n"}
    assert_same_ids(encoder, texts)


@pytest.mark.parametrize("added", ["[MASK]", "<extra_id_0>", "</s>", "a.b", "END"])
def test_added_token_is_not_split(added, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_special_tokens([added])
    tokenizer.save(str(tmp_path / "added.json"))
    assert_same_ids(
        Encoder(str(tmp_path / "added.json")),
        [added, f"one{added}two {added}!\n{added}"],
    )


def test_cache_eviction_bounds_memory_and_preserves_results():
    encoder = Encoder(resolve_tokenizer_path("byte_bpe_50k.json"))
    encoder.memo = ChunkCache(slot_bits=3, max_result_bytes=3000)
    for seed in range(10):
        assert_same_ids(encoder, [generate_text(seed, 100), generate_text(0, 100)])
        assert encoder.memo.results.nbytes < 10_000


def test_unrecognized_tokenizer_falls_back_to_unchunked_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = Encoder(str(tmp_path / "prefixed.json"))
    assert not encoder.stops_at_words
    assert_same_ids(encoder, ["Hello, world.\nBye", " word", ""])


def test_invalid_utf8_is_tokenized_as_replacement_characters(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    ids = (
        spark.sql("SELECT string(x'61ff62') AS text")
        .select(token_ids(spark, path))
        .first()[0]
    )
    assert unpack_token_ids(ids) == Tokenizer.from_file(path).encode("a�b").ids
