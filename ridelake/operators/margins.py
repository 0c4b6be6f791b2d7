"""Iterative proportional fitting of many matrices at once, stored as a single table of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.joins import join_dimension
from ridelake.workspace import store_with_metrics

_SWEEPS_PER_ROUND = 6


def fit_margins(
    cells: DataFrame,
    matrix_key: str,
    row_key: str,
    column_key: str,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Scale each matrix's rows and columns until its positive ``flow`` values match the marginal totals.

    Every cell has a ``row_total`` and a ``column_total``; both margins must have the same sum per matrix.
    A sweep scales all rows and then all columns, so a task holds at most one row or column at a time.
    Sweeps alone converge slowly on nearly block-diagonal matrices (e.g. two separate rail lines), so
    every few sweeps each matrix takes a damped Newton step along its remaining drift.
    """
    row_window = Window.partitionBy(matrix_key, row_key)
    column_window = Window.partitionBy(matrix_key, column_key)
    flow, output_cols = F.col("flow"), cells.columns
    row_scaled = flow * F.col("row_total") / F.sum(flow).over(row_window)
    column_scaled = flow * F.col("column_total") / F.sum(flow).over(column_window)
    drift = F.col("gap") - F.sum(flow * F.col("gap")).over(column_window) / F.col(
        "column_total"
    )
    newton_step = "try_divide(sum(flow * gap * expm1(gap)), sum(flow * drift * drift))"
    damped_step = f"nvl(least({newton_step}, try_divide(1, max(abs(drift)))), 0)"
    while True:
        cells = cells.withColumn("flow", column_scaled)
        for _ in range(_SWEEPS_PER_ROUND):
            cells = cells.withColumn("flow", row_scaled).withColumn(
                "flow", column_scaled
            )
        residuals = cells.withColumn(
            "gap", F.log(F.col("row_total") / F.sum(flow).over(row_window))
        )
        stored, (num_unconverged,) = store_with_metrics(
            residuals.withColumn("drift", drift),
            "cells",
            F.count_if(F.abs("gap") > tolerance),
        )
        if not num_unconverged:
            return stored.select(*output_cols)
        step_sizes = stored.groupBy(matrix_key).agg(
            F.expr(f"IF(max(abs(gap)) > {tolerance}D, {damped_step}, 0) AS step")
        )
        updated = join_dimension(
            stored, step_sizes, [matrix_key], [row_key, column_key]
        ).withColumn("flow", F.expr("flow * exp(step * drift)"))
        cells = updated.select(*output_cols)
