"""Top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import ColumnLike


def get_top_n(df: DataFrame, order: Sequence[ColumnLike], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, ranked from 1 in a leading ``posicao`` column.

    Each task keeps only its local top ``n``, and row numbers are assigned after the limit.
    """
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("posicao"), "*"
    )
