"""Helpers to compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.sources.schemas import INPUT_TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        # Parquet statistics exclude NaN, so DuckDB would otherwise assume the data has none.
        source = f"read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM {source}")
    return connection


def strip_timezones(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC, as used by the SQL statements and the tests."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    return sorted(
        to_tuples(strip_timezones(df.select(*columns or "*").toArrow())),
        key=_nulls_last_key,
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual = sorted(actual, key=_float_tolerant_sort_key)
    expected = sorted(expected, key=_float_tolerant_sort_key)
    for left, right in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = strip_timezones(df.toArrow())
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def _nulls_last_key(row: Sequence) -> list:
    return [(value is None, value) for value in row]


def _float_tolerant_sort_key(row: Sequence) -> tuple:
    """Return a sort key that tolerates small floating-point differences."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
