"""Tests for lookup table balance and stability, and for assigning rows to shards."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from ridelake.llm.sharding import (
    TABLE_SLOTS,
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.comparison import collect_sorted_rows
from tests.llm.samples import documents, make_edge_case_rows, with_conflicting_columns


def test_slots_are_assigned_round_robin_in_preference_order():
    names = ["a", "b", "c"]
    slots = 31
    shard_by_slot = {}
    hashes = {
        name: [xxhash.xxh64_intdigest(name.encode(), seed) for seed in (0, 1)]
        for name in names
    }
    for turn in range(slots):
        offset_hash, skip_hash = hashes[names[turn % 3]]
        preferences = [
            (offset_hash + i * (skip_hash % (slots - 1) + 1)) % slots
            for i in range(slots)
        ]
        assert sorted(preferences) == list(range(slots))
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = names[turn % 3]
    assert build_lookup_table(["c", "a", "b", "a"], slots) == [
        shard_by_slot[slot] for slot in range(slots)
    ]


def test_lookup_table_is_balanced_and_adding_a_shard_remaps_few_slots():
    before = build_lookup_table(shard_names(64))
    after = build_lookup_table(shard_names(65))
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(map(str.__ne__, before, after)) < 1.5 * TABLE_SLOTS / 65


@pytest.mark.parametrize(
    ("shards", "slots"), [(["a"], 100), ([], 7), (list("abc"), 2), (["a"], 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_edge_case_rows_are_assigned_without_shuffle_and_written_unchanged(
    spark, tmp_path
):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "slot", "shard"
    )
    assigned_df = assign_shards(docs, shard_names(5), slots=101)
    table = build_lookup_table(shard_names(5), 101)
    assert (
        "hashpartitioning"
        not in assigned_df._jdf.queryExecution().executedPlan().toString()
    )
    written_df = write_shards(assigned_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.drop("slot", "shard")) == collect_sorted_rows(
        docs.drop("slot", "shard")
    )
    for doc_id, shard in collect_sorted_rows(written_df, "doc_id", "shard"):
        key_hash = (
            42
            if doc_id is None
            else int.from_bytes(
                xxhash.xxh64_digest(str(doc_id).encode(), 42), signed=True
            )
        )
        assert shard == table[key_hash % 101]


def test_empty_input(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, []), ["a"], slots=7),
            str(tmp_path / "shards"),
        ).collect()
        == []
    )
