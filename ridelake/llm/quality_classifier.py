"""Document quality scoring with k-nearest neighbours in a latent semantic space.

Words and word shapes are hashed into a fixed number of features. The top singular vectors of the
labelled examples' TF-IDF matrix span the latent space (Deerwester et al., JASIS 1990). The example
vectors are broadcast, and each task runs an exact brute-force search over them, one block of
documents at a time, so scoring needs no shuffle.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridelake.llm.batches import (
    TokenizedTexts,
    broadcast,
    unflatten,
    flatten,
    text_function,
    sanitize_text,
)
from ridelake.llm.corpus import labelled_sample

_WORD_COLUMNS = 1024
_SHAPE_COLUMNS = 509
_COLUMNS = _WORD_COLUMNS + _SHAPE_COLUMNS

# Character classes for the first and last byte in a word shape. Non-alphanumeric ASCII bytes map to themselves.
_BYTE_CLASSES = np.arange(256)
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")

_BLOCK_ROWS = 128

# Weight of the base-rate prior, small enough to matter only when a text has no similar examples.
_BASE_RATE_WEIGHT = 1e-3

# Cosine similarities within this tolerance are treated as equal, so rounding errors cannot break ties.
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: the projection from term weights to the latent space, plus example unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.vote(_normalize_rows(term_weights(texts) @ self.projection))

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean label of each unit vector's nearest neighbours, weighted by cosine similarity."""
        base_rate = (self.labels.sum() + 1) / (len(self.labels) + 2)
        scores = np.full(len(vectors), base_rate)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(vectors) if k else 0, _BLOCK_ROWS):
            cosines = vectors[start : start + _BLOCK_ROWS] @ self.examples.T
            cutoff = np.partition(cosines, -k, axis=1)[:, [-k]]
            rows, nearest = np.divmod(
                np.flatnonzero(cosines > np.maximum(cutoff - _TIE_TOLERANCE, 0)),
                len(self.labels),
            )
            weights = cosines[rows, nearest]
            weighted_sum = (
                np.bincount(rows, weights * self.labels[nearest], len(cosines))
                + _BASE_RATE_WEIGHT * base_rate
            )
            total_weight = np.bincount(rows, weights, len(cosines)) + _BASE_RATE_WEIGHT
            scores[start : start + _BLOCK_ROWS] = weighted_sum / total_weight
        return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dimensions: int = 48,
    neighbours: int = 9,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` documents that have a ``quality`` label in ``labels``.

    The limit bounds both driver memory (3 KB per example) and the model size.
    """

    def serialize_weights(texts: pa.Array) -> pa.Array:
        weights = _normalize_rows(term_weights(texts)).astype(np.float16)
        return unflatten(
            weights.view(np.uint8), np.arange(len(texts) + 1) * weights[0].nbytes
        ).cast(pa.binary())

    sample_df = labelled_sample(docs, labels, "quality", max_examples)
    features_df = sample_df.select(
        "doc_id",
        "label",
        text_function(serialize_weights, "binary")("text").alias("weights"),
    )
    table = features_df.toArrow().sort_by("doc_id")
    tf = np.frombuffer(b"".join(table["weights"].to_pylist()), np.float16).reshape(
        -1, _COLUMNS
    )
    idf = (1 + np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)))).astype(
        np.float32
    )
    tfidf = _normalize_rows(tf * idf)
    components = _top_singular_vectors(tfidf, dimensions)
    return QualityModel(
        idf[:, None] * components,
        _normalize_rows(tfidf @ components),
        table["label"].to_numpy(),
        neighbours,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 computed from the ``text`` column alone.

    Null or empty text scores the base rate, and a model with no examples scores every text 0.5. Long text
    is not truncated, and all examples tied with the k-th neighbour are included. Duplicate rows are each
    scored, other columns are preserved regardless of content, and empty input yields empty output.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    score_udf = text_function(
        lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )
    return docs.withColumn("score", score_udf(sanitize_text("text")))


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the hashed term counts, with one row per text.

    A word shape encodes the class of the first and last byte, whether the word is uppercase, and whether
    it repeats the previous word. Unlike words, shapes generalise across languages.
    """
    words = TokenizedTexts.split(texts)
    normalized = pc.utf8_lower(pc.ascii_trim(words.spellings, string.punctuation)).cast(
        pa.large_binary()
    )
    word_column = (
        np.fromiter(
            map(zlib.crc32, normalized.to_numpy(zero_copy_only=False)), np.int64
        )
        % _WORD_COLUMNS
    )

    data, offsets = flatten(words.spellings)
    is_upper = pc.utf8_is_upper(words.spellings).to_numpy(zero_copy_only=False)
    shape = (
        _BYTE_CLASSES[data[offsets[:-1]]] << 10
        | _BYTE_CLASSES[data[offsets[1:] - 1]] << 2
        | is_upper << 1
    )
    is_repeat = (np.diff(words.spelling_of, prepend=-1) == 0) & (
        np.diff(words.text_of, prepend=-1) == 0
    )
    shape_column = (
        _WORD_COLUMNS + (shape[words.spelling_of] | is_repeat) % _SHAPE_COLUMNS
    )

    flat_indices = _COLUMNS * words.text_of + np.stack(
        [word_column[words.spelling_of], shape_column]
    )
    counts = np.bincount(flat_indices.ravel(), minlength=len(texts) * _COLUMNS).reshape(
        -1, _COLUMNS
    )
    return np.sqrt(counts, dtype=np.float32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using subspace iteration (Halko et al., SIAM Review 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], n_components + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    projected = matrix @ basis
    eigenvalues, eigenvectors = np.linalg.eigh(projected.T @ projected)
    return (
        basis
        @ eigenvectors[:, np.argsort(-eigenvalues)[: min(n_components, len(matrix))]]
    )
