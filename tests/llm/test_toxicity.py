"""Tests for toxicity features, boosted trees, calibration and accuracy on held-out labels.

The abusive phrases here are synthetic test data.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm.batches import text_function
from ridelake.llm.boosting import BoostedTrees, IsotonicCalibrator
from ridelake.llm.corpus import read_table
from ridelake.llm.queries import toxicity_scores
from ridelake.llm.toxicity import (
    FEATURES,
    LEXICONS,
    Lexicon,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from ridelake.operators.frames import create_local_df
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def extract_features(text):
    lexicon = Lexicon(
        dict.fromkeys(LEXICONS, []) | {"insults": ["idiot"], "learnt_sure": ["blor "]}
    )
    return dict(zip(FEATURES, lexicon.features(pa.array(["idiot", text, "you"]))[1]))


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 100).split(" ")
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)), rng.choice(["blorg", "zumpf", "grozzle"])
        )
    return " ".join(words)


def test_features_match_hand_computed_values():
    assert extract_features("YOU are an 1d10t, idiooot blorgs too ?!") == pytest.approx(
        dict.fromkeys(FEATURES, 0)
        | {
            "abuse_density": (3 / 8) ** 0.5,
            "abuse_words": 3,
            "insults_density": (2 / 8) ** 0.5,
            "learnt_sure_density": (1 / 8) ** 0.5,
            "second_person_proximity": 1 / 3,
            "second_person_rate": 1 / 8,
            "capital_letter_rate": 3 / 32,
            "capital_word_rate": 1 / 8,
            "emphatic_punctuation_rate": 2 / 8,
            "punctuation_rate": 3 / 32,
            "masked_word_rate": 1 / 8,
            "stretched_word_rate": 1 / 8,
        }
    )
    assert set(extract_features("").values()) == {0}


def test_trees_learn_interaction_and_respect_monotonic_constraint():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.5) & (features[:, 1] < 0.4)).astype(int)
    unconstrained = BoostedTrees.fit(
        features[:2000], labels[:2000], np.ones(2000), np.zeros(3, bool)
    )
    assert ((unconstrained.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.98
    constrained = BoostedTrees.fit(
        features[:, [1]], labels, np.ones(3000), np.ones(1, bool)
    )
    assert (np.diff(constrained.margins(np.linspace(0, 1, 50)[:, None])) >= 0).all()


def test_isotonic_calibration_matches_min_max_formula():
    rng = np.random.default_rng(1)
    margins = np.arange(40.0)
    weights = rng.random(40) + 0.1
    labels = rng.random(40) < margins / 40

    def weighted_mean(start, stop):
        return np.average(labels[start:stop], weights=weights[start:stop])

    expected = [
        max(min(weighted_mean(a, b) for b in range(n + 1, 41)) for a in range(n + 1))
        for n in range(40)
    ]
    assert IsotonicCalibrator.fit(margins, labels, weights)(margins) == pytest.approx(
        expected
    )


def test_held_out_accuracy_and_calibration(spark, large_data_dir):
    scores_df = toxicity_scores(spark, large_data_dir).join(
        read_table(spark, large_data_dir, "labels"), "doc_id"
    )
    labels, predicted, scores = np.array(
        collect_sorted_rows(scores_df.filter("held_out"), "toxic", "predicted", "score")
    ).T
    assert predicted[labels == 1].mean() > 0.9
    assert predicted[labels == 0].mean() < 0.01
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_learns_new_abusive_terms_without_overfitting_to_near_duplicates(spark):
    duplicated_text = generate_toxic_text(999) + " lighthouse"
    rows = [
        (
            n,
            generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 100),
            int(n % 4 == 0),
        )
        for n in range(300)
    ]
    rows += [(1000 + n, f"{duplicated_text} {n}", 1) for n in range(150)] + [
        (2000, None, 0),
        (2001, "", None),
    ]
    training_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows]), "weight", "fold", "toxic"
    )
    model = fit_toxicity_model(
        training_df, create_local_df(spark, [row[::2] for row in rows], LABELS_SCHEMA)
    )
    assert "zumpf" in model.lexicon.terms["learnt_sure"]
    assert "lighthouse" not in model.lexicon.terms["learnt_likely"]

    toxic_rows = [
        (500, generate_toxic_text(500)),
        (501, generate_text(501, 100) + " BL0RG! zuuumpf, gr0zzl3"),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + toxic_rows), "score"
    )
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id IS NULL OR doc_id < 500")
    )


def test_empty_labels_and_empty_input(spark):
    docs = documents(spark, [(1, "you idiot"), (2, None)])
    model = fit_toxicity_model(docs, create_local_df(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(score_toxicity(docs, model), "score") == [(0.0,), (0.0,)]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_each_training_step_processes_each_example_once(spark, monkeypatch):
    counters = []

    def counting_text_function(compute, returns):
        counter = spark.sparkContext.accumulator(0)
        counters.append(counter)

        def count_and_compute(texts, *args):
            counter.add(len(texts))
            return compute(texts, *args)

        return text_function(count_and_compute, returns)

    monkeypatch.setattr("ridelake.llm.toxicity.text_function", counting_text_function)
    texts = [
        None,
        "",
        *(generate_text(n, 60) for n in range(10)),
        *(generate_toxic_text(n) for n in range(10, 18)),
    ]
    labels_df = create_local_df(
        spark, [(n, int(n >= 12)) for n in range(20)], LABELS_SCHEMA
    )
    fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    assert [counter.value for counter in counters] == [20, 20, 20]
