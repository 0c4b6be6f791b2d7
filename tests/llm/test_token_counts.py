"""Tests that token ledger totals match a full recount, even when batches are replayed or interrupted."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from ridelake.llm.queries import token_totals
from ridelake.llm.token_counts import (
    TokenLedger,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from ridelake.llm.tokenizing import resolve_tokenizer_path, tokenizer_version
from ridelake.operators.frames import create_local_df
from ridelake.sources.files import RunLog
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import documents, make_edge_case_rows, with_conflicting_columns


def counts(spark, rows):
    return create_local_df(
        spark,
        rows,
        "source string, lang string, tokenizer_version string, n_tokens long",
    )


def reference_token_counts(rows):
    sizes = Counter(row[:3] for row in rows)
    return [
        (*group, size, sum(row[3] or 0 for row in rows if row[:3] == group))
        for group, size in sizes.items()
    ]


def test_inserts_deletes_and_updates_with_replays_and_compaction(spark, tmp_path):
    rng = random.Random(0)
    ledger = TokenLedger(spark, str(tmp_path), max_parts=2)
    current_rows = []

    def generate_rows(count):
        choices = (
            ["web", "books", None],
            ["en", None],
            ["v1", "v2"],
            [None, 0, 7, 2**40],
        )
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    for batch_id in range(5):
        rng.shuffle(current_rows)
        deleted = current_rows[:4]
        before_update = current_rows[4:8]
        inserted = generate_rows(15)
        after_update = generate_rows(len(before_update))
        current_rows = current_rows[8:] + after_update + inserted
        deltas_df = insert_deltas(counts(spark, inserted)).union(
            delete_deltas(counts(spark, deleted))
        )
        deltas_df = deltas_df.union(
            update_deltas(counts(spark, before_update), counts(spark, after_update))
        )
        assert ledger.commit(batch_id, deltas_df)
        assert not ledger.commit(batch_id, deltas_df) and not ledger.commit(
            0, deltas_df
        )
        assert_same_rows(
            collect_sorted_rows(ledger.totals()), reference_token_counts(current_rows)
        )


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    deltas_df = insert_deltas(counts(spark, [("web", "en", "v1", 5)]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RunLog, "append", lambda *_, **__: 1 / 0)
        ledger.commit("first", deltas_df)
    assert collect_sorted_rows(ledger.totals()) == []
    assert ledger.commit("first", deltas_df)
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v1", 1, 5)]


def test_handles_out_of_order_deletes_and_empty_batches(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    counts_df = counts(spark, [("web", "en", "v1", 5)])
    ledger.commit("nothing", insert_deltas(counts(spark, [])))
    ledger.commit("second", delete_deltas(counts_df))
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v1", -1, -5)]
    ledger.commit("first", insert_deltas(counts_df))
    assert collect_sorted_rows(ledger.totals()) == []


def test_token_totals_is_idempotent_on_edge_case_rows(spark, tmp_path):
    rows = [
        (doc_id, text, None if doc_id == 3 else "en", "web")
        for doc_id, text in make_edge_case_rows()
    ]
    with_conflicting_columns(documents(spark, rows), "n_tokens").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    version = tokenizer_version(path)
    expected = reference_token_counts(
        [
            (source, lang, version, len(tokenizer.encode(text or "")))
            for _, text, lang, source in rows
        ]
    )
    for _ in range(2):
        assert_same_rows(
            collect_sorted_rows(
                token_totals(spark, str(tmp_path), str(tmp_path / "ledger"))
            ),
            expected,
        )
