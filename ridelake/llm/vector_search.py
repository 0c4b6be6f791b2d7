"""Exact top-k inner product search over a pivot-distance index (Jagadish et al., "iDistance", TODS 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Sorted by this key, a pivot's vectors
form annuli around it. By the triangle inequality, a query at distance *gap* outside an annulus is at least
that far from every vector in it. Since ``2 q·x = |q|² + |x|² - |q - x|²``, this gives an upper bound on
their scores, and the annulus is scanned only if that bound is at least the query's current k-th best score.

The first pass probes each query's nearest pivot to get a lower bound on its k-th best score. The second
pass routes the query only to pivots that could match that bound. Large pivots are hash-partitioned into
segments of bounded size, so a task holds one segment in memory while streaming its queries in blocks.
Only the pivots are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.batches import sizes_to_offsets, broadcast, split_batches_by_key
from ridelake.session import get_parallelism
from ridelake.workspace import store, store_with_metrics

_BLOCK_ROWS = 1024
_PROBE_BATCH_SIZE = 1 << 15
_SAMPLE_PER_PIVOT = 64
_KMEANS_ITERATIONS = 8

# Below this squared norm, every inner product fits in a 64-bit integer.
_MAX_SQUARED_NORM = 2.0**62

# Bounds are computed in floating point and widened by this relative tolerance, well above any rounding error.
_BOUND_TOLERANCE = 1e-6

_NO_SCORE = -(2**63) + 1


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` to an integer ``vector`` by mapping each component x to ``floor(scale * x)``.

    Rows are dropped if the id or embedding is null, a component is null or non-finite, or the norm is
    large enough that scores could overflow 64 bits. Rows are deduplicated by ``vec_id``, keeping the
    lexicographically smallest vector. Only ``vec_id`` and ``vector`` are returned.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings.filter(
            F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.transform(scaled, lambda x: F.floor(x))).alias("vector"))
    )


@dataclass(frozen=True)
class PivotIndex:
    """Materialized index ``entries`` with their ``pivot`` and ``radius``, plus per-pivot statistics."""

    entries: DataFrame
    pivots: Pivots

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 64, segment_rows: int = 16_384
    ) -> PivotIndex:
        """Build an index from the output of :func:`quantise`. Shorter vectors are treated as zero-padded.

        Pivots are k-means centroids fitted on a sample of 64 vectors per pivot. They affect speed, not results.
        """
        vectors, (dimensions,) = store_with_metrics(
            vectors, "vectors", F.max(F.size("vector"))
        )
        sample = (
            vectors.orderBy(F.xxhash64("vec_id"))
            .limit(pivots * _SAMPLE_PER_PIVOT)
            .toArrow()
        )
        centroids = _fit_centroids(
            _to_matrix(sample["vector"], dimensions or 0).astype(float), pivots
        )

        def assign_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches, _BLOCK_ROWS):
                points = _to_matrix(block["vector"], centroids.shape[1]).astype(float)
                nearest = _pairwise_distances(points, centroids).argmin(axis=1)
                index_columns = [
                    nearest,
                    np.linalg.norm(points - centroids[nearest], axis=1),
                    (points**2).sum(axis=1),
                ]
                yield pa.record_batch(
                    [*block.columns, *index_columns],
                    [*block.schema.names, "pivot", "radius", "square"],
                )

        schema = (
            "vec_id long, vector array<long>, pivot long, radius double, square double"
        )
        entries = store(
            vectors.select("vec_id", "vector").mapInArrow(assign_pivots, schema),
            "pivot-index",
        )
        pivot_stats = np.zeros((len(centroids), 4))
        aggregations = [
            F.min("radius"),
            F.max("radius"),
            F.max("square"),
            F.ceil(F.count("*") / segment_rows),
        ]
        for pivot, *values in entries.groupBy("pivot").agg(*aggregations).collect():
            pivot_stats[pivot] = values
        return cls(
            entries,
            Pivots(
                centroids,
                Annuli(*pivot_stats.T[:3]),
                pivot_stats[:, 3].astype(np.int64),
            ),
        )

    def top_k(self, queries: DataFrame, k: int, annulus_rows: int = 256) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

        Queries come from :func:`quantise` and never match the entry with their own id. Ties are broken by ascending
        ``vec_id``. If there are fewer than ``k`` other entries, all are returned; if there are none, no rows are.
        """
        broadcast_pivots = broadcast(queries.sparkSession, self.pivots)

        def run_search_pass(
            queries_df: DataFrame, route: Callable, build_output: Callable, schema: str
        ) -> DataFrame:
            def route_to_segments(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for block in _iter_blocks(
                    batches,
                    max(
                        1,
                        _PROBE_BATCH_SIZE
                        // max(1, broadcast_pivots.value.segments.sum()),
                    ),
                ):
                    query_indices, segment_ids = route(
                        broadcast_pivots.value,
                        QueryBlock.of(block, broadcast_pivots.value.centres.shape[1]),
                    )
                    yield block.take(query_indices).append_column(
                        "segment", pa.array(segment_ids)
                    )

            def search_segments(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for segment, block in _segments_with_queries(
                    batches, broadcast_pivots.value, annulus_rows
                ):
                    yield build_output(
                        block,
                        *segment.best(QueryBlock.of(block, len(segment.centre)), k),
                    )

            queries_df = queries_df.select("vec_id", "vector", "floor")
            probes = queries_df.mapInArrow(
                route_to_segments,
                "vec_id long, vector array<long>, floor long, segment long",
            )
            return (
                self._segmented()
                .unionByName(probes, allowMissingColumns=True)
                .repartition(get_parallelism(queries_df.sparkSession), "segment")
                .sortWithinPartitions("segment", F.asc_nulls_last("radius"), "vec_id")
                .mapInArrow(search_segments, schema)
            )

        unbounded_queries = queries.withColumn("floor", F.lit(_NO_SCORE))
        bounded_queries = run_search_pass(
            unbounded_queries,
            Pivots.home_segments,
            _build_lower_bound_batch,
            "vec_id long, vector array<long>, floor long",
        )
        candidates = run_search_pass(
            bounded_queries,
            Pivots.promising_segments,
            _build_result_batch,
            "query_id long, vec_id long, score long",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def _segmented(self) -> DataFrame:
        segment_counts = self.pivots.segments
        pivot = F.col("pivot").cast("int")
        first_segment, n_segments = (
            F.lit(values.tolist())[pivot]
            for values in (sizes_to_offsets(segment_counts), segment_counts)
        )
        segment_id = first_segment + F.pmod(F.xxhash64("vec_id"), n_segments)
        return self.entries.select(
            segment_id.alias("segment"), "radius", "vec_id", "vector"
        )


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries, each with a ``floor``: a known lower bound on its k-th best score."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch, dimensions: int) -> QueryBlock:
        return cls(
            block["vec_id"].to_numpy(),
            _to_matrix(block["vector"], dimensions),
            block["floor"].to_numpy(),
        )


@dataclass(frozen=True)
class Annuli:
    """Per-annulus statistics: minimum and maximum distance to the pivot, and maximum squared norm."""

    inner: np.ndarray
    outer: np.ndarray
    square: np.ndarray

    def score_bounds(self, queries: QueryBlock, centroids: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each (query, annulus) pair."""
        points = queries.vectors.astype(float)
        distances = _pairwise_distances(points, centroids)
        gaps = np.maximum(0, np.maximum(self.inner - distances, distances - self.outer))
        squared_norm_sums = (points**2).sum(axis=1, keepdims=True) + self.square
        return (squared_norm_sums - gaps**2) / 2 + _BOUND_TOLERANCE * (
            1 + squared_norm_sums + (centroids**2).sum(axis=1)
        )


@dataclass(frozen=True)
class Pivots:
    """Per-pivot metadata: the centroid, the annulus enclosing all its vectors, and the number of ``segments``."""

    centres: np.ndarray
    extents: Annuli
    segments: np.ndarray

    def home_segments(self, queries: QueryBlock) -> tuple[np.ndarray, np.ndarray]:
        """Route each query to one segment of its nearest non-empty pivot."""
        distances = _pairwise_distances(queries.vectors.astype(float), self.centres)
        nearest = np.where(self.segments > 0, distances, np.inf).argmin(axis=1)
        id_hashes = queries.ids * 0x2545F4914F6CDD1D >> 32
        return np.arange(len(nearest)), sizes_to_offsets(self.segments)[
            nearest
        ] + id_hashes % self.segments[nearest].clip(1)

    def promising_segments(self, queries: QueryBlock) -> tuple[np.ndarray, np.ndarray]:
        """Route each query to all segments of the pivots whose upper bound is at least the query's lower bound."""
        is_candidate = (
            self.extents.score_bounds(queries, self.centres) >= queries.floors[:, None]
        )
        return np.nonzero(np.repeat(is_candidate, self.segments, axis=1))

    def centre_of(self, segment_id: int) -> np.ndarray:
        return self.centres[
            np.searchsorted(np.cumsum(self.segments), segment_id, side="right")
        ]


class Segment:
    """A partition of one pivot's vectors, sorted by radius and split into annuli. ``compared`` counts scored pairs."""

    def __init__(
        self, entries: pa.Table, centre: np.ndarray, annulus_rows: int
    ) -> None:
        self.centre = centre
        self.ids = entries["vec_id"].to_numpy()
        self.vectors = _to_matrix(entries["vector"], len(centre))
        self.bounds = np.append(np.arange(0, len(entries), annulus_rows), len(entries))
        radii = entries["radius"].to_numpy()
        squared_norms = (self.vectors.astype(float) ** 2).sum(axis=1)
        starts = self.bounds[:-1]
        self.annuli = Annuli(
            radii[starts],
            radii[self.bounds[1:] - 1],
            np.maximum.reduceat(squared_norms, starts),
        )
        self.compared = 0

    def best(self, queries: QueryBlock, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` ids and scores. Only results at or above its lower bound are exact.

        Each query scans the annuli in descending order of upper bound and stops at the first one it can prune.
        """
        ids = np.zeros((len(queries.ids), k), np.int64)
        scores = np.full((len(queries.ids), k), _NO_SCORE)
        upper_bounds = self.annuli.score_bounds(queries, self.centre[None])
        active_queries = np.arange(len(queries.ids))
        for next_annulus in np.argsort(-upper_bounds, axis=1).T:
            thresholds = np.maximum(queries.floors, scores[:, -1])[active_queries]
            active_queries = active_queries[
                upper_bounds[active_queries, next_annulus[active_queries]] >= thresholds
            ]
            for annulus in np.unique(next_annulus[active_queries]):
                query_indices = active_queries[next_annulus[active_queries] == annulus]
                annulus_slice = slice(self.bounds[annulus], self.bounds[annulus + 1])
                new_scores = _exact_inner_products(
                    queries.vectors[query_indices], self.vectors[annulus_slice]
                )
                new_scores[
                    queries.ids[query_indices, None] == self.ids[annulus_slice]
                ] = _NO_SCORE
                self.compared += new_scores.size
                _merge_top_k(
                    ids,
                    scores,
                    query_indices,
                    self.ids[annulus_slice],
                    new_scores,
                    queries.floors[query_indices],
                )
        return ids, scores


def _merge_top_k(
    ids: np.ndarray,
    scores: np.ndarray,
    query_indices: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
    lower_bounds: np.ndarray,
) -> None:
    """Merge new scores into the given queries' sorted top-k lists in place, sorting only scores that could qualify."""
    k = ids.shape[1]
    row, column = np.nonzero(
        new_scores >= np.maximum(lower_bounds, scores[query_indices, -1])[:, None]
    )
    query_keys = np.concatenate([np.repeat(np.arange(len(query_indices)), k), row])
    all_ids = np.concatenate([ids[query_indices].ravel(), new_ids[column]])
    all_scores = np.concatenate(
        [scores[query_indices].ravel(), new_scores[row, column]]
    )
    order = np.lexsort([all_ids, -all_scores, query_keys])
    top_indices = order[
        sizes_to_offsets(np.bincount(query_keys))[:-1, None] + np.arange(k)
    ]
    ids[query_indices], scores[query_indices] = (
        all_ids[top_indices],
        all_scores[top_indices],
    )


def _segments_with_queries(
    batches: Iterator[pa.RecordBatch], pivots: Pivots, annulus_rows: int
) -> Iterator[tuple[Segment, pa.RecordBatch]]:
    """Yield (segment, query block) pairs. Query rows have a null radius and follow the segment's index entries."""
    for segment_id, segment_batches in groupby(
        split_batches_by_key(batches, "segment"), itemgetter(0)
    ):
        segment_batches = map(itemgetter(1), segment_batches)
        entry_batches = []
        for batch in segment_batches:
            entry_batches.append(batch[: len(batch) - batch["radius"].null_count])
            if batch["radius"].null_count and len(entry_batches[0]):
                segment = Segment(
                    pa.Table.from_batches(entry_batches),
                    pivots.centre_of(segment_id),
                    annulus_rows,
                )
                query_batches = chain(
                    [batch[len(entry_batches[-1]) :]], segment_batches
                )
                yield from (
                    (segment, block)
                    for block in _iter_blocks(query_batches, _BLOCK_ROWS)
                )


def _build_lower_bound_batch(
    block: pa.RecordBatch, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"vec_id": block["vec_id"], "vector": block["vector"], "floor": scores[:, -1]}
    )


def _build_result_batch(
    block: pa.RecordBatch, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    hits = np.nonzero(
        (scores >= block["floor"].to_numpy()[:, None]) & (scores > _NO_SCORE)
    )
    return pa.record_batch(
        {
            "query_id": block["vec_id"].take(hits[0]),
            "vec_id": ids[hits],
            "score": scores[hits],
        }
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``dimensions``. Dropped components would only be multiplied by 0."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute integer inner products, using the faster floating-point routines when no rounding can occur."""
    max_magnitude = (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
    )
    dtype = np.float64 if max_magnitude < 2**53 else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)


def _pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to ``n_clusters`` k-means centroids on a shuffled sample. Return the origin if the sample is empty."""
    centroids = (
        sample[:n_clusters].copy() if len(sample) else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _pairwise_distances(sample, centroids).argmin(axis=1)
        for cluster_id in np.unique(nearest):
            centroids[cluster_id] = sample[nearest == cluster_id].mean(axis=0)
    return centroids
