"""Tests for the k-NN quality classifier: agreement with brute force and accuracy on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from ridelake.llm.corpus import labelled_sample, read_table
from ridelake.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from ridelake.llm.queries import quality_scores
from ridelake.operators.frames import create_local_df
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_blockwise_voting_matches_brute_force():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(500, 6))
    examples, queries = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [200]
    )
    labels = rng.integers(0, 2, 200)
    expected = []
    for similarities in queries @ examples.T:
        nearest = np.argsort(-similarities)[:5]
        expected.append(np.average(labels[nearest], weights=similarities[nearest]))
    assert QualityModel(np.eye(6), examples, labels, 5).vote(queries) == pytest.approx(
        expected, abs=1e-3
    )


def test_vote_includes_all_tied_neighbours():
    model = QualityModel(
        np.eye(2),
        np.array([[1.0, 0]] * 4 + [[0, 1.0]]),
        np.array([1, 0, 0, 0, 1]),
        neighbours=1,
    )
    assert model.vote(np.array([[1.0, 0]])) == pytest.approx([0.25], abs=1e-3)


def test_held_out_accuracy(spark, data_dir):
    scores = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    labels, predicted = np.array(collect_sorted_rows(scores, "quality", "predicted")).T
    assert (predicted[labels == 1] == 1).mean() > 0.97
    assert (predicted[labels == 0] == 0).mean() > 0.85


def test_labelled_sample_respects_limit_and_drops_invalid_labels(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = create_local_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    assert collect_sorted_rows(labelled_sample(docs, labels, "quality", 10)) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]
    assert labelled_sample(docs, labels, "quality", 1).count() == 1


def test_scores_edge_case_rows(spark):
    train_docs = documents(
        spark,
        [
            (
                n,
                (
                    generate_text(n, 80)
                    if n % 4
                    else generate_text(n, 80).replace(" ", "### ")
                ),
            )
            for n in range(60)
        ],
    )
    labels = create_local_df(
        spark, [(n, int(n % 4 > 0)) for n in range(60)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        with_conflicting_columns(train_docs, "label", "quality"), labels
    )
    rows = [*make_edge_case_rows(), (99, generate_text(99, 80).replace(" ", "### "))]
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows), "score"), model
    )
    scores = collect_sorted_rows(scored, "doc_id", "score")
    scores_by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert scores_by_id[0] == scores_by_id[1] == pytest.approx(46 / 62)
    assert scores_by_id[99] < 0.5 < scores_by_id[None]


def test_handles_empty_labels_and_empty_input(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs, create_local_df(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(score_quality(docs, model), "score") == [(0.5,), (0.5,)]
    assert score_quality(documents(spark, []), model).collect() == []
