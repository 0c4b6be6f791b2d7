"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrame and SQL functions.

The MCD estimate is the mean and covariance of the subset, a given fraction of a group's points, with
the smallest covariance determinant. It is found with concentration steps, or C-steps (Rousseeuw and
Van Driessen, Technometrics 1999): select the points closest to the current estimate, then refit.
Three deterministic initialisations run in parallel: the points closest to the median, those closest to
the mean, and, since a dense cluster of outliers can bias both, those furthest from the median. The
best candidate is iterated to convergence, followed by one reweighting step.

Each C-step is a single pass. It aggregates moments by group and by narrow distance bucket (*shell*),
then accumulates the innermost shells until they cover the support fraction. A group's points are never
sorted or collected, regardless of its size.

*Points* have a ``group``, a ``vector`` and a ``key`` that varies within the group. Vectors must be scaled
by their minimum standard deviations, and each covariance is regularised by adding the identity to keep
it invertible (Boudt et al., Statistics and Computing 2020). An *ellipsoid* is a row with the ``group``,
its ``centre`` and the ``inverse`` of its covariance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.frames import with_column_once
from ridelake.operators.joins import join_dimension
from ridelake.workspace import store, store_with_metrics

# Shells are log-spaced: each extends about 1% further in squared distance than the previous one.
_SHELLS_PER_LOG_UNIT = 100

# C-steps per initialisation. The best candidate continues until its log determinant falls by less than the tolerance.
_TRIAL_STEPS = 3
_TOLERANCE = 0.01

_REWEIGHTED_SHARE = 0.975

_TRIAL_KEYS = ("group", "start")

# Gauss-Jordan elimination in place, for a positive definite matrix. The determinant is the product of the pivots.
_INVERSION = """
    aggregate(
        sequence(0, size(covariance) - 1),
        struct(covariance AS inverse, 0D AS log_det),
        (s, k) -> struct(
            transform(s.inverse, (line, i) -> transform(line, (x, j) -> CASE
                WHEN i = k THEN if(j = k, 1, x) / s.inverse[k][k]
                WHEN j = k THEN -x / s.inverse[k][k]
                ELSE x - line[k] * s.inverse[k][j] / s.inverse[k][k]
            END)) AS inverse,
            s.log_det + ln(s.inverse[k][k]) AS log_det))
"""


def fit_ellipsoids(points: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Fit one ellipsoid per group, robust to an outlier fraction of up to ``1 - support``."""
    trial_points = points.selectExpr(
        "group",
        "key",
        "vector",
        "explode(array('median', 'mean', 'outskirts')) AS start",
    )
    shells = _aggregate_shell_moments(
        trial_points,
        store(_initial_diagonal_estimates(points, dimensions), "ellipsoids"),
        dimensions,
        support,
    )
    shells = shells.withColumn(
        "weight", F.expr("if(start = 'outskirts', 1 - weight, weight)")
    )
    trial_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.round("log_det", 6), "start")
    )
    for step in count(1):
        estimates = _update_estimates(shells, dimensions, support)
        if step == _TRIAL_STEPS:
            estimates = estimates.withColumn("place", trial_rank).filter("place = 1")
        estimates, (n_improving,) = store_with_metrics(
            estimates, "ellipsoids", F.count_if("improving")
        )
        if step >= _TRIAL_STEPS and not n_improving:
            break
        # A converged group never counts as improving again, which guarantees termination.
        log_det_threshold = F.expr(
            f"if(improving OR {step < _TRIAL_STEPS}, log_det - {_TOLERANCE}, double('-infinity'))"
        )
        shells = _aggregate_shell_moments(
            trial_points,
            estimates.withColumn("to_beat", log_det_threshold),
            dimensions,
            support,
        )

    inliers = with_mahalanobis_distance(points, estimates, dimensions).filter(
        F.col("squared_distance") <= chi_square_quantile(_REWEIGHTED_SHARE, dimensions)
    )
    moment_sums = inliers.groupBy("group").agg(_summed_moments(dimensions))
    reweighted_df = _with_ellipsoid(moment_sums, dimensions, _REWEIGHTED_SHARE)
    return store(reweighted_df.select("group", "centre", "inverse"), "ellipsoids")


def with_mahalanobis_distance(
    points: DataFrame,
    ellipsoids: DataFrame,
    dimensions: int,
    join_keys: Sequence[str] = ("group",),
) -> DataFrame:
    """Add each point's Mahalanobis ``squared_distance`` from its group's ellipsoid, or null if there is none."""
    quadratic_form = " + ".join(
        f"{1 + (i != j)} * inverse[{i}][{j}] * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
        for i, j in _dimension_pairs(dimensions)
    )
    return with_column_once(
        join_dimension(points, ellipsoids, join_keys, ["key"]),
        "squared_distance",
        F.abs(F.expr(quadratic_form)),
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile, the squared distance enclosing that fraction of normally distributed points."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + i for i in range(int(value) + 50))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _initial_diagonal_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Build an axis-aligned ellipsoid per initialisation, from mean and standard deviation or median and IQR."""
    axes = range(dimensions)
    # Rounding reduces cardinality, which bounds the aggregation state of the exact percentiles.
    quartiles = _sql_array(
        f"percentile(rint(10 * vector[{i}]) / 10, array(0.25, 0.5, 0.75))" for i in axes
    )
    robust_stats = f"transform({quartiles}, q -> struct(q[1] AS middle, (q[2] - q[0]) / 1.349 AS spread))"
    classical_stats = _sql_array(
        f"struct(avg(vector[{i}]) AS middle, stddev_pop(vector[{i}]) AS spread)"
        for i in axes
    )
    diagonal = "transform(axes, (a, i) -> transform(axes, (b, j) -> if(i = j, 1 / (1 + pow(a.spread, 2)), 0)))"
    return (
        points.groupBy("group")
        .agg(F.expr(f"{robust_stats} AS robust"), F.expr(f"{classical_stats} AS plain"))
        .selectExpr(
            "group",
            "stack(3, 'median', robust, 'outskirts', robust, 'mean', plain) AS (start, axes)",
        )
        .selectExpr(
            *_TRIAL_KEYS,
            "axes.middle AS centre",
            f"{diagonal} AS inverse",
            "double('infinity') AS to_beat",
        )
    )


def _aggregate_shell_moments(
    points: DataFrame, estimates: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Sum moments per shell. ``weight`` is 1 inside the support, 0 outside and fractional at the boundary."""
    partition_clause = f"PARTITION BY {', '.join(_TRIAL_KEYS)}"
    group_size = f"sum(sums[0]) OVER ({partition_clause})"
    running_count = f"sum(sums[0]) OVER ({partition_clause} ORDER BY shell)"
    support_size = (
        f"greatest(ceil({support}D * size), floor((size + {dimensions + 1}) / 2))"
    )
    return (
        with_mahalanobis_distance(points, estimates, dimensions, _TRIAL_KEYS)
        .filter("centre IS NOT NULL")
        .groupBy(
            *_TRIAL_KEYS,
            F.expr(f"floor({_SHELLS_PER_LOG_UNIT} * log1p(squared_distance)) AS shell"),
        )
        .agg(F.expr("max(to_beat) AS to_beat"), _summed_moments(dimensions))
        .selectExpr("*", f"{group_size} AS size", f"{running_count} AS reached")
        .selectExpr(
            "*",
            f"greatest(0, least(1, 1 + ({support_size} - reached) / sums[0])) AS weight",
        )
    )


def _update_estimates(shells: DataFrame, dimensions: int, support: float) -> DataFrame:
    weighted_sums = _sql_array(
        f"sum(weight * sums[{i}])" for i in range(len(_moment_expressions(dimensions)))
    )
    support_by_trial = shells.filter("weight > 0").groupBy(*_TRIAL_KEYS)
    moment_sums = support_by_trial.agg(
        F.expr("max(to_beat) AS to_beat"), F.expr(f"{weighted_sums} AS sums")
    )
    return _with_ellipsoid(moment_sums, dimensions, support).selectExpr(
        *_TRIAL_KEYS, "centre", "inverse", "log_det", "log_det < to_beat AS improving"
    )


def _with_ellipsoid(
    moment_sums: DataFrame, dimensions: int, fraction: float
) -> DataFrame:
    """Add the ellipsoid and its ``log_det``, computed from the moment sums of a group's innermost ``fraction``."""
    # Truncating a normal distribution underestimates its covariance; this factor corrects the bias.
    consistency_factor = fraction / _chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )
    axes = range(dimensions)
    pair_index = {
        pair: 1 + dimensions + n for n, pair in enumerate(_dimension_pairs(dimensions))
    }
    index_matrix = _sql_array(
        _sql_array(pair_index[min(i, j), max(i, j)] for j in axes) for i in axes
    )
    entry = f"double(i = j) + {consistency_factor}D * (sums[place] - sums[1 + i] * sums[1 + j] / sums[0]) / sums[0]"
    return moment_sums.selectExpr(
        "*",
        f"transform(slice(sums, 2, {dimensions}), total -> total / sums[0]) AS centre",
        f"transform({index_matrix}, (line, i) -> transform(line, (place, j) -> {entry})) AS covariance",
    ).selectExpr("*", f"inline(array({_INVERSION}))")


def _moment_expressions(dimensions: int) -> list[str]:
    """Return SQL expressions for a point's moment terms: 1, its coordinates and their pairwise products."""
    products = (f"vector[{i}] * vector[{j}]" for i, j in _dimension_pairs(dimensions))
    return ["1D", *(f"vector[{i}]" for i in range(dimensions)), *products]


def _summed_moments(dimensions: int) -> Column:
    return F.expr(
        _sql_array(f"sum({term})" for term in _moment_expressions(dimensions))
    ).alias("sums")


def _dimension_pairs(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _sql_array(elements: Iterable[object]) -> str:
    return f"array({', '.join(map(str, elements))})"
