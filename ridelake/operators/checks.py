"""Declarative data quality checks, evaluated in a single scan of each model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.frames import union_all


class FailureCountMode(Enum):
    """The number of failures each flagged value contributes, as a SQL expression over its row ``count``."""

    ROWS = "count"
    VALUES = "1"
    REPEATED_VALUES = "CAST(count > 1 AS int)"


@dataclass(frozen=True)
class Check:
    """A column check: a SQL predicate that flags rows (``suspect``) and a mode for counting failures (``tally``)."""

    name: str
    column: str
    suspect: str
    tally: FailureCountMode = FailureCountMode.ROWS
    value: str | None = None
    """SQL expression for the value to check. Defaults to the column itself."""


def not_null(*columns: str) -> list[Check]:
    """Build a check for each column that counts one failure per null row."""
    return [Check("not_null", column, f"`{column}` IS NULL") for column in columns]


def unique(column: str) -> Check:
    """Build a check that counts one failure per duplicated non-null value."""
    return Check("unique", column, "true", FailureCountMode.REPEATED_VALUES)


def unique_together(*columns: str) -> Check:
    """Build a check that counts one failure per duplicated composite key. Nulls compare as equal."""
    composite_key = f"to_json(struct({', '.join(f'`{column}`' for column in columns)}))"
    return Check(
        "unique",
        ", ".join(columns),
        "true",
        FailureCountMode.REPEATED_VALUES,
        composite_key,
    )


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Build a check that counts one failure per distinct non-null value not in ``values``."""
    values_sql = ", ".join(map(_quote_sql_string, values))
    return Check(
        "accepted_values",
        column,
        f"`{column}` NOT IN ({values_sql})",
        FailureCountMode.VALUES,
    )


def max_length(column: str, max_chars: int) -> Check:
    """Build a check that counts one failure per row whose text exceeds ``max_chars`` code points."""
    return Check("max_length", column, f"length(`{column}`) > {max_chars}")


def run_checks(
    models: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per check with ``model``, ``column_name``, ``check_name``, ``failures`` and ``passed``.

    If ``by`` is given, each group of a model's rows is checked separately. Only flagged values are shuffled,
    after map-side aggregation; the rows that a check does not flag collapse into a single row.
    """
    all_checks = [
        (model, check)
        for model, model_checks in checks.items()
        for check in model_checks
    ]
    flagged_df = union_all(
        _flag_suspect_values(models[model], model, all_checks, by) for model in checks
    )
    when_clauses = " ".join(
        f"WHEN {check_index} THEN {check.tally.value}"
        for check_index, (_, check) in enumerate(all_checks)
    )
    failures_df = (
        (flagged_df if by else flagged_df.filter("value IS NOT NULL"))
        .groupBy(*by, "number", "value")
        .count()
        .selectExpr(
            *by,
            "number",
            f"IF(value IS NULL, 0L, CASE number {when_clauses} END) AS failures",
        )
    )
    if not by:
        check_indices_df = flagged_df.sparkSession.range(0, len(all_checks), 1, 1)
        failures_df = failures_df.unionByName(
            check_indices_df.selectExpr("int(id) AS number", "0L AS failures")
        )
    return (
        failures_df.groupBy(*by, "number")
        .agg(F.sum("failures").alias("failures"))
        .select(
            *by,
            _lookup_check_label([model for model, _ in all_checks]).alias("model"),
            _lookup_check_label([check.column for _, check in all_checks]).alias(
                "column_name"
            ),
            _lookup_check_label([check.name for _, check in all_checks]).alias(
                "check_name"
            ),
            "failures",
            F.expr("failures = 0 AS passed"),
        )
    )


def _flag_suspect_values(
    df: DataFrame,
    model: str,
    all_checks: Sequence[tuple[str, Check]],
    by: Sequence[str],
) -> DataFrame:
    """Return one row per (input row, check) pair for the model. ``value`` is null unless the check flags the row."""
    stack_args = []
    for check_index, (check_model, check) in enumerate(all_checks):
        if check_model == model:
            value_sql = (
                "''"
                if check.tally is FailureCountMode.ROWS
                else check.value or f"CAST(`{check.column}` AS string)"
            )
            stack_args.append(
                f"{check_index}, CASE WHEN {check.suspect} THEN {value_sql} END"
            )
    return df.selectExpr(
        *by, f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, value)"
    )


def _lookup_check_label(labels: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(map(_quote_sql_string, labels))})[number]")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
