"""PageRank, shortest paths and connected components, implemented as joins and aggregations run to convergence.

Edges are ``src``, ``dst`` pairs of non-null node ids. Messages to a high-degree node are combined
map-side, and its outgoing edges are split across tasks. Iterations are checkpointed to shared storage,
so losing an executor requires recomputing only part of one iteration.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.frames import cached, union_all
from ridelake.operators.joins import join_dimension
from ridelake.workspace import materialize_with_metrics, store, store_with_metrics

_STEPS_PER_CHECKPOINT = 6

# A node's outgoing edges are hashed into buckets of about this size.
_EDGES_PER_PART = 100_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return the ``id`` and ``rank`` of every node, given distinct edges with a ``weight``. Ranks sum to 1.

    A dangling node distributes its rank uniformly over all nodes. This only scales the solution, so its
    contribution is dropped while iterating and restored by normalising. Iteration stops when no value has
    a relative change above ``tolerance``.

    Each checkpoint restarts from the combination of its iterates with the smallest residual, which saves
    most steps on graphs of loosely connected clusters. Falls back to power iteration if this stops helping.
    """
    out_totals = edges.groupBy(F.expr("src AS id")).agg(
        F.expr("sum(weight) AS leaving"), F.expr("count(*) AS degree")
    )
    parts_sql = f"int(nvl(degree, 0) DIV {_EDGES_PER_PART} + 1) AS parts"
    sources = store(
        nodes.select("id")
        .join(out_totals, "id", "left")
        .selectExpr("id AS src", "leaving", parts_sql),
        "nodes",
    )
    transitions = join_dimension(edges, sources, ["src"], ["dst"]).selectExpr(
        "src",
        "pmod(hash(dst), parts) AS part",
        "dst",
        f"{damping}D * weight / leaving AS share",
    )
    # Zero-weight self-loops preserve each node's row and state from one step to the next.
    self_loops = sources.selectExpr(
        "src", "0 AS part", "src AS dst", "0D AS share", "parts"
    )
    links = (
        store(union_all([transitions, self_loops]), "links")
        .repartition("src", "part")
        .sortWithinPartitions("src", "part")
    )

    steps = range(_STEPS_PER_CHECKPOINT)
    deltas = [f"(value{step + 1} - value{step})" for step in steps]
    latest_col = f"value{len(steps)}"
    metrics = [
        f"count_if(abs({deltas[-1]}) > {tolerance}D * {latest_col})",
        f"sum({latest_col})",
        f"sum(abs({deltas[-1]}))",
        *(f"sum({left} * {right})" for left in deltas for right in deltas),
    ]
    values = sources.selectExpr("src", "parts", "1D AS value0")
    residual_bound = math.inf
    with cached(links):
        while True:
            for step in steps:
                values = _propagate_ranks(values, links, step)
            stored, (num_unconverged, total, residual, *inner_products) = (
                materialize_with_metrics(values, *map(F.expr, metrics))
            )
            if not num_unconverged:
                return stored.select(
                    F.expr("src AS id"),
                    (F.col(latest_col) / F.lit(total)).alias("rank"),
                )
            residual_bound = damping * residual if residual < residual_bound else 0
            extrapolated = " + ".join(
                f"{weight}D * value{step + 1}"
                for step, weight in enumerate(
                    _solve_extrapolation_weights(inner_products)
                )
            )
            values = stored.selectExpr(
                "src",
                "parts",
                f"{extrapolated if residual_bound else latest_col} AS value0",
            )


def shortest_paths(edges: DataFrame, source: object) -> DataFrame:
    """Return the minimum ``cost``, and the fewest ``hops`` at that cost, for each ``id`` reachable from ``source``.

    Edges must have a non-negative integer ``weight``. Each iteration relaxes only the edges leaving the
    frontier: the nodes whose path improved in the previous iteration.
    """
    start = (
        edges.selectExpr("explode(array(src, dst)) AS id")
        .filter(F.col("id") == F.lit(source))
        .distinct()
    )
    reached = start.selectExpr(
        "id", "struct(0L AS cost, 0 AS hops, true AS improved) AS path"
    )
    while True:
        paths, (num_improved,) = store_with_metrics(
            reached, "paths", F.count_if("path.improved")
        )
        if not num_improved:
            return paths.select("id", "path.cost", "path.hops")
        frontier = paths.filter("path.improved").selectExpr("id AS src", "path")
        candidate_paths = join_dimension(
            edges, frontier, ["src"], ["dst"], how="inner"
        ).selectExpr(
            "dst AS id",
            "struct(path.cost + bigint(weight) AS cost, path.hops + 1 AS hops, true AS improved) AS path",
        )
        current_paths = paths.withColumn(
            "path", F.col("path").withField("improved", F.lit(False))
        )
        reached = (
            current_paths.union(candidate_paths)
            .groupBy("id")
            .agg(F.min("path").alias("path"))
        )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map the ``id`` of each non-isolated node to ``root``, an arbitrary representative of its component.

    Each iteration contracts every node into the minimum of itself and its neighbours under a random ordering.
    The graph shrinks by a constant factor, so even a long chain takes O(log n) iterations (Bögeholz
    et al., "In-database connected component analysis", ICDE 2020). Each ordering is used for two
    iterations, which fully contracts any star.
    """
    merges = []
    for iteration in count():
        canonical_edges = edges.filter("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, (num_edges,) = store_with_metrics(
            canonical_edges.distinct(), "edges", F.count("*")
        )
        if not num_edges:
            break
        min_endpoint = F.least(
            *(
                F.expr(f"struct(xxhash64({iteration // 2}, {name}), {name} node)")
                for name in edges.columns
            )
        )
        endpoints = edges.select(
            F.expr("explode(array(src, dst)) AS id"), min_endpoint.alias("first")
        )
        merges.append(
            store(
                endpoints.groupBy("id").agg(F.min("first")["node"].alias("root")),
                "merges",
            )
        )
        edges = _remap_merged_nodes(
            _remap_merged_nodes(edges, "src", merges[-1], salt_by="dst"),
            "dst",
            merges[-1],
            salt_by="src",
        )

    roots = merges.pop() if merges else edges.selectExpr("src AS id", "dst AS root")
    while merges:
        roots = store(
            _remap_merged_nodes(merges.pop(), "root", roots, salt_by="id"), "roots"
        )
    return roots


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` (the smallest ``id`` in the connected component) and ``component_size`` to ``nodes``."""
    with_roots = nodes.join(component_roots(edges), "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    members = store(with_roots, "components")
    components = members.groupBy("root").agg(
        F.expr("min(id) AS component"), F.expr("count(*) AS component_size")
    )
    return join_dimension(members, components, ["root"], ["id"]).drop("root")


def _propagate_ranks(values: DataFrame, links: DataFrame, step: int) -> DataFrame:
    """Run one PageRank step: keep each node's earlier values and append 1 plus its incoming contributions."""
    value_cols = [f"value{index}" for index in range(step + 1)]
    messages = values.selectExpr(
        "src", *value_cols, "explode(sequence(0, parts - 1)) AS part"
    )
    state_aggs = [
        "max(parts) AS parts",
        *(f"max(nvl2(parts, {name}, NULL)) AS {name}" for name in value_cols),
    ]
    rank_agg = f"1 + sum(share * value{step}) AS value{step + 1}"
    return (
        links.join(messages, ["src", "part"])
        .groupBy(F.expr("dst AS src"))
        .agg(*map(F.expr, [*state_aggs, rank_agg]))
    )


def _solve_extrapolation_weights(inner_products: list[float]) -> list[float]:
    """Compute reduced rank extrapolation weights, which sum to 1, from the inner products of the step deltas."""
    gram = np.reshape(inner_products, (_STEPS_PER_CHECKPOINT, -1))
    weights = np.linalg.solve(
        gram / np.trace(gram) + 1e-14 * np.eye(len(gram)), np.ones(len(gram))
    )
    return (weights / weights.sum()).tolist()


def _remap_merged_nodes(
    rows: DataFrame, node_col: str, merges: DataFrame, salt_by: str
) -> DataFrame:
    """Replace each id in ``node_col`` with the id of the node it was merged into, if any."""
    targets = merges.selectExpr(f"id AS {node_col}", "root AS target")
    return (
        join_dimension(rows, targets, [node_col], [salt_by])
        .withColumn(node_col, F.coalesce("target", node_col))
        .select(rows.columns)
    )
