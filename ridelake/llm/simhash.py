"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and a segment-popcount embedding.

Each 64-bit fingerprint is split into segments, whose popcounts are the coordinates of a grid point.
Flipping a bit changes one coordinate by 1, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints.

The range join distributes the axes across just enough grids to guarantee that points within the distance
threshold fall in the same or adjacent cells of at least one grid. Candidate pairs are filtered by full
Manhattan distance, then verified by Hamming distance. Three things keep the cost linear in the number of
duplicates: fingerprints are deduplicated before the join, skewed cells are split into tiles of bounded
size, and tiles emit only the edges needed to preserve connectivity.

Unrelated fingerprints also collide by chance, and these false candidates grow quadratically with corpus
size. Larger inputs therefore use more axes per grid, at the cost of more grids.

Each popcount is unary-encoded within its segment, so a point fits in one 64-bit integer and the
Manhattan distance between two points is the popcount of their XOR.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.batches import (
    sizes_to_offsets,
    slice_by_size,
    text_function,
    sanitize_text,
)
from ridelake.operators.graph import component_roots
from ridelake.operators.joins import join_dimension
from ridelake.session import get_parallelism
from ridelake.workspace import store, store_with_metrics

_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 20

# Approximate cost of shuffling one fingerprint to one cell, measured in pair comparisons.
_PAIRS_PER_VISIT = 100


def fingerprint(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash of each text as a signed 64-bit integer.

    Text is split on ASCII whitespace, with ASCII letters lowercased. Every shingle, including repeats, is
    hashed with XXH64 (seed 42), and a bit is set if it is set in more than half of the hashes. A text with
    fewer than ``shingle_words`` words forms a single shingle, and long texts are not truncated. Null texts
    and texts without words have fingerprint 0.
    """

    def compute_simhash_bits(content: bytes) -> np.ndarray:
        words = content.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        )
        digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(42))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
            bit_counts += (
                np.unpackbits(np.frombuffer(batch, np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(batch) // 8
        return 2 * bit_counts > n_shingles

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [
                compute_simhash_bits(content)
                for content in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
        return pa.array(np.packbits(bits).view(">i8").astype(np.int64))

    return text_function(compute_fingerprints, "long")(sanitize_text(text_col))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all texts
    without words share a component. Repeated rows are treated as ordinary duplicates. Rows with a null id
    join their component but do not determine its id. Other columns are dropped, and empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, PopcountGrid(max_distance))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicate_groups` group, preserving all columns.

    Rows with the same id and text are deduplicated. Distinct texts that share the smallest id are all kept.
    """
    dedup_key = F.concat_ws(":", F.xxhash64("text"), "doc_id").alias("identity")
    fingerprints = docs.select(
        "doc_id", dedup_key, fingerprint("text", shingle_words).alias("fingerprint")
    )
    canonical_docs = group_fingerprints(
        fingerprints, PopcountGrid(max_distance)
    ).filter("doc_id <=> component_id")
    return (
        docs.select(dedup_key, F.struct("*").alias("row"))
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("identity").orderBy("identity")),
        )
        .filter("copy = 1")
        .join(canonical_docs.select("identity").distinct(), "identity", "left_semi")
        .select("row.*")
    )


def group_fingerprints(df: DataFrame, grid: PopcountGrid) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``doc_id`` and ``fingerprint`` columns."""
    df = store(df, "fingerprints")
    counts = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    distinct_df, (n_distinct,) = store_with_metrics(counts, "classes", F.count("*"))
    roots = component_roots(
        grid.sized_for(n_distinct).links(distinct_df)
    ).withColumnRenamed("id", "fingerprint")
    duplicates = distinct_df.join(roots, "fingerprint", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    members = store(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )
    min_ids = members.groupBy("root").agg(F.min("first").alias("name"))
    labels = store(
        join_dimension(members, min_ids, ["root"], ["fingerprint"]).select(
            "fingerprint", "name"
        ),
        "components",
    )
    labeled_df = join_dimension(df, labels, ["fingerprint"], ["doc_id"])
    return labeled_df.select(
        *df.columns, F.coalesce("name", "doc_id").alias("component_id")
    )


@dataclass(frozen=True)
class PopcountGrid:
    """Grid-based range join that matches fingerprints within a Hamming distance threshold.

    ``segment_bits`` must divide 64. Narrow segments are more selective, because the popcounts of wide ones
    cluster around the mean and fall into few cells. ``tile_rows`` is the target row count for each side of
    a tile. ``overlap`` is the number of axis groups that each grid adds from the other grids.
    These three settings affect performance only, not the resulting connected components.
    """

    max_distance: int = 3
    segment_bits: int = 2
    tile_rows: int = 512
    overlap: int = 0

    @property
    def grids(self) -> list[list[int]]:
        """The axes of each grid. Points within ``max_distance`` are at most distance 1 apart in some grid.

        Axes are assigned round-robin to enough bands that at least one band has distance at most 1. The other
        axes are split into groups; omitting the right ``max_distance - 1`` groups keeps the distance at most 1.
        """
        n_bands = self.max_distance // 2 + 1
        n_groups = self.overlap + max(self.max_distance - 1, 0)
        grids = []
        for band in range(n_bands):
            band_axes = self._segments[band::n_bands]
            other_axes = [
                offset for offset in self._segments if offset not in band_axes
            ]
            for groups in combinations(range(n_groups), self.overlap):
                grids.append(
                    [
                        *band_axes,
                        *(
                            offset
                            for group in groups
                            for offset in other_axes[group::n_groups]
                        ),
                    ]
                )
        return grids

    @property
    def meeting_chance(self) -> float:
        """The expected number of times a random fingerprint probes another's cell, summed over all grids."""
        counts = np.array(
            [
                math.comb(self.segment_bits, popcount)
                for popcount in range(self.segment_bits + 1)
            ],
            float,
        )
        probs = counts / counts.sum()
        p_equal = probs @ probs
        p_next = probs[1:] @ probs[:-1]
        return sum(
            p_equal ** (len(axes) - 1) * (p_equal + len(axes) * p_next)
            for axes in self.grids
        )

    def sized_for(self, n_fingerprints: int) -> PopcountGrid:
        """Return a grid tuned to the distinct fingerprint count, raising ``overlap`` while estimated cost falls."""

        def estimate_cost(grid: PopcountGrid) -> float:
            return (
                _PAIRS_PER_VISIT * sum(map(len, grid.grids))
                + n_fingerprints * grid.meeting_chance
            )

        candidate = replace(self, overlap=self.overlap + 1)
        return (
            candidate.sized_for(n_fingerprints)
            if estimate_cost(candidate) < estimate_cost(self)
            else self
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``src``/``dst`` edges between distinct fingerprints, with the same connectivity as all near pairs."""
        max_distance = self.max_distance

        def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                build_sizes, probe_sizes = (
                    batch[side].value_lengths().to_numpy()
                    for side in ("residents", "probes")
                )
                for rows in slice_by_size(
                    build_sizes.astype(np.int64) * probe_sizes, _PAIR_BATCH_SIZE
                ):
                    yield pa.record_batch(
                        _to_star_edges(_find_near_pairs(batch[rows], max_distance)),
                        ["src", "dst"],
                    )

        return self._tiles(self._visits(fingerprints)).mapInArrow(
            build_edges, "src long, dst long"
        )

    def embed(self, bits: Column) -> Column:
        """Map a fingerprint to its grid point of unary-encoded segment popcounts."""
        counts = {
            offset: F.bit_count(bits.bitwiseAND(self._mask([offset])))
            for offset in self._segments
        }
        unary = {
            offset: F.call_function("shiftleft", F.lit(1).cast("long"), n) - 1
            for offset, n in counts.items()
        }
        return sum(F.shiftleft(code, offset) for offset, code in unary.items())

    def _visits(self, fingerprints: DataFrame) -> DataFrame:
        """Explode fingerprints into build-side (``resides``) and probe-side rows keyed by ``cell``.

        In each grid, a fingerprint is indexed in its own cell and probes that cell and the next one on each
        axis. Preceding cells need no probe, because their fingerprints already probe this one.
        """
        structs = []
        for grid_id, axes in enumerate(self.grids):
            steps = [
                ("true", 0, 0),
                ("false", 0, 0),
                *(("false", self._mask([offset]), offset) for offset in axes),
            ]
            structs += [
                f"struct({grid_id}, {self._mask(axes)}L, {is_build}, {mask}L, {offset})"
                for is_build, mask, offset in steps
            ]
        # Repartition first: each row explodes into dozens, which Spark cannot account for when sizing scan tasks.
        df = fingerprints.select("fingerprint").repartition(
            get_parallelism(fingerprints.sparkSession), "fingerprint"
        )
        return (
            df.withColumn("point", self.embed(F.col("fingerprint")))
            .selectExpr(
                "*",
                f"inline(array({', '.join(structs)})) AS (grid, axes, resides, axis, low)",
            )
            .withColumn(
                "step",
                F.expr("(shiftleft(point, 1) | shiftleft(1L, low)) & axis & ~point"),
            )
            .filter("axis = 0 OR step != 0")
            .selectExpr(
                "xxhash64(grid, (point | step) & axes) AS cell",
                "resides",
                "fingerprint",
            )
        )

    def _tiles(self, cell_rows: DataFrame) -> DataFrame:
        """Split each cell into tiles of ``residents`` (build side) and ``probes`` that cover every pair once."""
        sizes = [
            f"ceil(count_if({condition}) / {self.tile_rows})"
            for condition in ("resides", "NOT resides")
        ]
        tile_counts = cell_rows.groupBy("cell").agg(
            F.expr(f"{sizes[0]} AS height"), F.expr(f"{sizes[1]} AS width")
        )
        skewed_cells = store(
            tile_counts.filter("height > 1 OR width > 1"), "crowded-cells"
        )

        def collect_side(condition: str) -> Column:
            return F.collect_list(F.when(F.expr(condition), F.col("fingerprint")))

        def with_points(name: str) -> Column:
            return F.transform(
                name,
                lambda bits: F.struct(
                    bits.alias("bits"), self.embed(bits).alias("point")
                ),
            )

        return (
            join_dimension(cell_rows, skewed_cells, ["cell"], ["fingerprint"])
            .fillna(1, ["height", "width"])
            .filter("height > 0")
            .withColumn(
                "own", F.expr("pmod(xxhash64(fingerprint), if(resides, height, width))")
            )
            .withColumn(
                "other", F.expr("explode(sequence(0L, if(resides, width, height) - 1))")
            )
            .groupBy(
                "cell",
                F.expr("if(resides, own * width + other, other * width + own) AS tile"),
            )
            .agg(
                collect_side("resides").alias("residents"),
                collect_side("NOT resides").alias("probes"),
            )
            .filter(
                "size(residents) > 0 AND size(probes) > 0 AND (size(probes) > 1 OR probes != residents)"
            )
            .select(
                *(with_points(name).alias(name) for name in ("residents", "probes"))
            )
        )

    @property
    def _segments(self) -> range:
        """The offset of each segment's least significant bit."""
        return range(0, 64, self.segment_bits)

    def _mask(self, segments: range | list[int]) -> int:
        mask = sum(((1 << self.segment_bits) - 1) << offset for offset in segments)
        return int.from_bytes(mask.to_bytes(8), signed=True)


def _find_near_pairs(tiles: pa.RecordBatch, max_distance: int) -> np.ndarray:
    """Return each tile's build/probe pairs in one 2 x N array, filtered by Manhattan and then Hamming distance."""
    build_side = tiles["residents"].flatten()
    probe_side = tiles["probes"].flatten()
    build_sizes, probe_sizes = (
        tiles[side].value_lengths().to_numpy() for side in ("residents", "probes")
    )
    fanout = np.repeat(probe_sizes, build_sizes)
    probe_starts = np.repeat(sizes_to_offsets(probe_sizes)[:-1], build_sizes)
    left = np.repeat(np.arange(len(build_side)), fanout)
    right = np.arange(len(left)) + np.repeat(
        probe_starts - sizes_to_offsets(fanout)[:-1], fanout
    )
    for field in ("point", "bits"):
        build_values = build_side.field(field).to_numpy()
        probe_values = probe_side.field(field).to_numpy()
        matches = np.flatnonzero(
            np.bitwise_count((build_values[left] ^ probe_values[right]).view(np.uint64))
            <= max_distance
        )
        left, right = left[matches], right[matches]
    return np.stack([build_values[left], probe_values[right]])


def _to_star_edges(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce pairs to one edge from each non-root vertex to the smallest vertex in its connected component."""
    vertices, edges = np.unique(pairs, return_inverse=True)
    parent = np.arange(len(vertices))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    is_non_root = parent != np.arange(len(vertices))
    return [vertices[is_non_root], vertices[parent[is_non_root]]]
