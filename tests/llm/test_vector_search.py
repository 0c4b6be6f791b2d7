"""Tests for the pivot index against brute-force search."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm.queries import nearest_vectors
from ridelake.llm.vector_search import PivotIndex, QueryBlock, Segment, quantise
from ridelake.operators.frames import create_local_df
from ridelake.statements import load_statement
from tests.comparison import collect_sorted_rows
from tests.llm.samples import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(vectors, k):
    for query_id, query in vectors:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def assert_matches_brute_force(spark, rows, k=5):
    vectors_df = quantise(
        with_conflicting_columns(create_local_df(spark, rows, EMBEDDINGS_SCHEMA))
    )
    top_k_df = PivotIndex.build(vectors_df, pivots=6, segment_rows=40).top_k(
        vectors_df, k, annulus_rows=8
    )
    assert collect_sorted_rows(top_k_df) == list(
        brute_force_top_k(collect_sorted_rows(vectors_df), k)
    )


def test_full_table_matches_duckdb(spark, data_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = sorted(connection.sql(load_statement("nearest_vectors")).fetchall())
    assert collect_sorted_rows(nearest_vectors(spark, data_dir)) == expected


def test_clusters_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5, 4))[rng.integers(0, 5, 450)] * rng.choice(
        [0.2, 1, 3], (450, 1)
    )
    points += rng.normal(0, 0.05, points.shape)
    points[::3] = points[0]
    assert_matches_brute_force(spark, list(enumerate(points.tolist(), -200)))


def test_ragged_empty_and_large_norm_vectors_with_fewer_than_k_rows(spark):
    assert_matches_brute_force(
        spark,
        [
            (1, [1.0, -2.0, 3.0]),
            (2, [-0.5]),
            (3, []),
            (4, [4e6, 0.3]),
            (5, [-4e6, 0.7, 0.1]),
        ],
        k=9,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_inputs_with_no_neighbours(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_quantise_drops_invalid_rows_and_deduplicates_ids(spark):
    invalid_embeddings = [None, [0.1, None], [float("nan")], [float("-inf")], [1e30]]
    rows = [
        *enumerate(invalid_embeddings),
        (None, [1.0]),
        (7, [0.5, -0.001]),
        (7, [0.5, -0.001]),
        (7, [0.6, 0.0]),
    ]
    assert collect_sorted_rows(
        quantise(create_local_df(spark, rows, EMBEDDINGS_SCHEMA))
    ) == [(7, [128, -1])]


def test_bounds_prune_most_annuli():
    angles = np.linspace(0, np.pi, 4000)
    points = np.floor(1e5 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    radii = np.linalg.norm(points - points[0], axis=1)
    entries = pa.table(
        {"vec_id": np.arange(4000), "vector": list(points), "radius": radii}
    ).sort_by("radius")
    segment = Segment(entries, points[0].astype(float), annulus_rows=20)
    queries = points[100:3000:100]
    _, scores = segment.best(
        QueryBlock(
            np.full(len(queries), -1), queries, np.zeros(len(queries), np.int64)
        ),
        5,
    )
    assert scores.tolist() == (-np.sort(-queries @ points.T)[:, :5]).tolist()
    assert segment.compared < 0.05 * len(queries) * len(points)
