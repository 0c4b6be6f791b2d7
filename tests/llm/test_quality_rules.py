"""Tests that text statistics match brute force and that the robust covariance estimate resists outlier masking."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ridelake.llm.corpus import read_table
from ridelake.llm.quality_rules import (
    BASE_COUNTS,
    drop_low_quality,
    apply_quality_rules,
    measure,
)
from ridelake.llm.queries import quality_verdicts
from ridelake.llm.robust_covariance import (
    chi_square_quantile,
    fit_ellipsoids,
    with_mahalanobis_distance,
)
from ridelake.operators.frames import create_local_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "ab ", "# ", "\n", "a\n", " \n", "\r\n", "é"]
    random_rows = [
        (100 + n, "".join(rng.choices(fragments, k=n % 40))) for n in range(300)
    ]
    rows = [
        *make_edge_case_rows(),
        *random_rows,
        (50, "go " * 50_000),
        (51, "a a a"),
        (52, "a a a a"),
    ]
    stats = measure(
        with_conflicting_columns(documents(spark, rows), "n_words", "text_hash")
    )
    assert_same_rows(
        collect_sorted_rows(stats, "doc_id", *BASE_COUNTS),
        [(n, *reference_counts(text)) for n, text in rows],
    )


def test_chi_square_quantiles_match_published_values():
    actual = [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.5, 2),
        chi_square_quantile(0.999, 6),
    ]
    assert actual == pytest.approx([3.841, 1.386, 22.458], abs=1e-3)


def test_robust_estimate_detects_outliers_masked_by_sample_covariance(spark):
    rng = np.random.default_rng(4)
    covariance = np.array([[10_000, 9_500], [9_500, 10_000]])
    samples = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 2000),
            rng.normal([130, -130], 25, (1000, 2)),
        ]
    )
    centred = samples - samples.mean(axis=0)
    threshold = chi_square_quantile(0.999, 2)
    assert (
        np.median(
            (centred @ np.linalg.inv(np.cov(samples.T)) * centred).sum(axis=1)[2000:]
        )
        < threshold
    )

    groups = {"as is": samples, "mirrored and moved": samples * [1, -1] + 5000}
    rows = [
        (name, key, vector)
        for name, vectors in groups.items()
        for key, vector in enumerate(vectors.tolist())
    ]
    points = create_local_df(
        spark,
        [*rows, ("alone", 0, [1.0, 2.0])],
        "group string, key long, vector array<double>",
    )
    distances = with_mahalanobis_distance(
        points, fit_ellipsoids(points, 2, support=0.6), 2
    )
    singleton_distance, *actual = (
        row[-1]
        for row in collect_sorted_rows(distances, "group", "key", "squared_distance")
    )
    expected = (samples @ np.linalg.inv(covariance) * samples).sum(axis=1)
    assert singleton_distance == 0
    for squared_distances in np.reshape(actual, (2, -1)):
        assert (squared_distances[2000:] > threshold).all()
        assert np.sqrt(squared_distances) == pytest.approx(
            np.sqrt(expected), rel=0.08, abs=0.15
        )


def test_evaluates_quality_per_language_and_source(spark):
    def generate_table_text(seed):
        return generate_text(seed, 120).replace(" ", " | ")

    unique_words = [
        f"word{first}{second}" for first in "abcde" for second in "abcdefghij"
    ]
    rows = [
        *((n, generate_text(n, 150), "en", "news") for n in range(40)),
        *((100 + n, generate_table_text(n), "en", "tables") for n in range(40)),
        *((200 + n, generate_text(n, 150), None, f"blog {n}") for n in range(40)),
        *[(300, generate_table_text(50), "en", "news")] * 100,
        (301, generate_text(51, 150), "en", "tables"),
        (302, generate_text(52, 150).upper(), None, None),
        (303, " ".join(unique_words[:49]), "de", "news"),
        (304, " ".join(unique_words[:38] + unique_words[:13]), "de", "news"),
        (305, None, "en", "news"),
        (-1, " ".join(unique_words), "de", "news"),
        (-2, " ".join(unique_words[:39] + unique_words[:13]), "de", "news"),
        (-3, generate_text(53, 20_000), "en", "news"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "distance", "n_words"
    )
    filtered_docs = drop_low_quality(docs)
    assert filtered_docs.columns == docs.columns
    assert collect_sorted_rows(filtered_docs, "doc_id", "kept") == sorted(
        (row[0], "mine") for row in rows if row[0] < 300
    )


def test_full_table_matches_labels_without_python_udfs(spark, data_dir):
    results = quality_verdicts(spark, data_dir)
    labelled = results.join(read_table(spark, data_dir, "labels"), "doc_id").where(
        "NOT base_failed"
    )
    confusion_matrix = Counter(collect_sorted_rows(labelled, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    for df in (results, measure(read_table(spark, data_dir, "documents"))):
        assert not re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no documents", "none to estimate from"]
)
def test_handles_input_without_valid_documents(spark, rows):
    results = apply_quality_rules(measure(documents(spark, rows)))
    assert collect_sorted_rows(results, "base_failed", "distance", "kept") == [
        (True, None, False)
    ] * len(rows)
