"""Tests for SimHash fingerprints and near-duplicate grouping against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import combinations_with_replacement

import numpy as np
import pytest
import xxhash

from ridelake.llm.corpus import read_table
from ridelake.llm.queries import simhash_groups
from ridelake.llm.simhash import (
    PopcountGrid,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from ridelake.operators.frames import create_local_df
from ridelake.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def brute_force_groups(rows, max_distance=3):
    bits = np.array([fingerprint for _, fingerprint in rows], np.int64).view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.array([np.inf if doc_id is None else doc_id for doc_id, _ in rows])
    while (
        (min_labels := np.where(adjacency, labels, np.inf).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return [
        (*row, None if np.isinf(label) else int(label))
        for row, label in zip(rows, labels)
    ]


def generate_fingerprints(count):
    """Generate fingerprints that are either random or within Hamming distance 5 of an earlier one."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints[-8:]) ^ flip_mask
        )
    return [
        (doc_id, to_signed_int64(bits))
        for doc_id, bits in zip(rng.sample(range(count), count), fingerprints)
    ]


def test_edge_case_rows_match_brute_force(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows(70_000)), "fingerprint", "component_id"
    )
    expected = brute_force_groups(
        [
            (doc_id, reference_fingerprint(text))
            for doc_id, text in make_edge_case_rows(70_000)
        ]
    )
    assert_same_rows(collect_sorted_rows(near_duplicate_groups(docs)), expected)


def test_full_table_matches_brute_force(spark, data_dir):
    texts = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = brute_force_groups(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in texts]
    )
    assert collect_sorted_rows(simhash_groups(spark, data_dir)) == [
        (doc_id, f"{bits % 2**64:016x}", label) for doc_id, bits, label in expected
    ]


@pytest.mark.parametrize(
    "grid",
    [
        PopcountGrid(),
        PopcountGrid(overlap=1),
        PopcountGrid(4, segment_bits=16, tile_rows=8),
    ],
    ids=repr,
)
def test_grid_grouping_matches_brute_force(spark, grid):
    rows = generate_fingerprints(900)
    groups_df = group_fingerprints(
        create_local_df(spark, rows, "doc_id long, fingerprint long"), grid
    )
    assert_same_rows(
        collect_sorted_rows(groups_df), brute_force_groups(rows, grid.max_distance)
    )


@pytest.mark.parametrize("overlap", range(3))
@pytest.mark.parametrize("max_distance", range(5))
def test_pairs_within_max_distance_are_neighbours_in_at_least_one_grid(
    max_distance, overlap
):
    grids = [set(axes) for axes in PopcountGrid(max_distance, overlap=overlap).grids]
    for changed_axes in combinations_with_replacement(range(0, 64, 2), max_distance):
        assert any(sum(axis in axes for axis in changed_axes) <= 1 for axes in grids)


def test_collision_probability_matches_simulation():
    grid = PopcountGrid(segment_bits=8, overlap=1)
    sample_size = 400_000
    probe_points, build_points = np.random.default_rng(0).binomial(
        8, 0.5, (2, sample_size, 8)
    )
    offsets = [
        (build_points - probe_points)[:, np.array(axes) // 8] for axes in grid.grids
    ]
    collisions = sum(
        ((offset.min(axis=1) >= 0) & (offset.sum(axis=1) <= 1)).sum()
        for offset in offsets
    )
    assert collisions / sample_size == pytest.approx(grid.meeting_chance, rel=0.1)


def test_grid_is_refined_only_for_large_corpora():
    default_grid = PopcountGrid()
    assert default_grid.sized_for(0) == default_grid.sized_for(10**8) == default_grid
    # For two random 2-bit segments, P(equal popcounts) = 3/8 and P(second popcount is one higher) = 2/8.
    expected = 2 * sum(
        (3 / 8) ** num_axes * (1 + num_axes * 2 / 3) for num_axes in (22, 21, 21)
    )
    assert default_grid.sized_for(5 * 10**10).meeting_chance == pytest.approx(expected)


def test_skewed_group_is_tiled_and_yields_few_edges_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    cluster = sorted(
        {
            to_signed_int64(0x0123456789ABCDEF ^ 1 << a ^ 1 << b)
            for a in range(64)
            for b in range(64)
        }
    )
    rows = list(enumerate(cluster + cluster[:1] * 1000))
    fingerprints_df = create_local_df(session, rows, "doc_id long, fingerprint long")
    grid = PopcountGrid(tile_rows=32)
    assert grid.links(
        fingerprints_df.select("fingerprint").distinct()
    ).count() < 4 * len(cluster)
    assert_same_rows(
        collect_sorted_rows(group_fingerprints(fingerprints_df, grid)),
        brute_force_groups(rows),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 5000)
    other_text = generate_text(2, 100)
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (9, long_text.upper()),
        (4, other_text),
        (4, other_text),
        (6, ""),
        (5, None),
        (None, "x"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "mine") for doc_id in (3, 4, 5, None)
    ]


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
