"""Weighted k-means implemented with aggregations, giving the same result for any partitioning of the input.

Sampling uses hashes of the points and sums use decimals, so row order does not affect the result. Multiple
initializations share each pass, and the one with the lowest cost is kept. Only centroids are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.frames import with_column_once

Centres = Sequence[Sequence[float]]


def fit_centres(
    points: DataFrame, n_clusters: int, n_init: int = 8, tolerance: float = 1e-3
) -> Centres:
    """Fit ``n_clusters`` sorted centroids to rows with ``point`` and ``weight``, or fewer if there are too few points.

    Centroids are initialized with k-means++ (Arthur and Vassilvitskii, SODA 2007). Lloyd's algorithm then runs
    until the relative improvement in the best trial's cost (weighted sum of squared distances) is within ``tolerance``.
    """
    trial_centroids: list[list] = [[] for _ in range(n_init)]
    for centroid_index in range(n_clusters):
        # Weighted sampling: taking the minimum of exponential variates picks each point in proportion to its rate.
        uniform_sql = f"(shiftrightunsigned(xxhash64(point, trial, {centroid_index}), 11) + 1) / pow(2, 53)"
        sampling_key = (
            f"struct(-ln({uniform_sql}) / weight / nvl(nearest.distance, 1), point)"
        )
        candidates = _assign_clusters(points, trial_centroids).filter(
            "nearest.distance IS DISTINCT FROM 0"
        )
        for trial, point in (
            candidates.groupBy("trial")
            .agg(F.expr(f"min({sampling_key}).point"))
            .collect()
        ):
            trial_centroids[trial].append(point)
    if not trial_centroids[0]:
        return []

    means = F.array(
        *(
            _weighted_sum(f"point[{axis}]") / F.sum("weight")
            for axis in range(len(trial_centroids[0][0]))
        )
    )
    best_cost = float("inf")
    while True:
        clusters = _assign_clusters(points, trial_centroids).groupBy(
            "trial", "nearest.number"
        )
        trial_centroids, trial_costs = [[] for _ in range(n_init)], [0.0] * n_init
        for trial, _, centroid, cost in sorted(
            clusters.agg(means, _weighted_sum("nearest.distance")).collect()
        ):
            trial_centroids[trial].append(centroid)
            trial_costs[trial] += cost
        if min(trial_costs) >= best_cost * (1 - tolerance):
            return sorted(trial_centroids[trial_costs.index(min(trial_costs))])
        best_cost = min(trial_costs)


def nearest_centre(point: Column, centroids: Column) -> Column:
    """Return the nearest centroid's squared ``distance`` and index (``number``), or null if there are no centroids."""

    def compute_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda x, y: (x - y) * (x - y))
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(squared_distance.alias("distance"), index.alias("number"))

    return F.array_min(
        F.transform(centroids.cast("array<array<double>>"), compute_distance)
    )


def _assign_clusters(
    points: DataFrame, trial_centroids: Sequence[Centres]
) -> DataFrame:
    centroids_col = F.from_json(
        F.lit(json.dumps(trial_centroids)), "array<array<array<double>>>"
    )
    exploded_df = points.select(
        "*", F.posexplode(centroids_col).alias("trial", "centres")
    )
    return with_column_once(
        exploded_df, "nearest", nearest_centre(F.col("point"), F.col("centres"))
    )


def _weighted_sum(value_sql: str) -> Column:
    return F.expr(f"double(sum(CAST(weight * {value_sql} AS decimal(28, 12))))")
