"""Cover a set of string keys with a few ranges, so that scans can skip files using min/max statistics."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum prefix length used to group keys, which limits the result to 50 ranges.
_PREFIX_CHARS = 24


def compute_key_ranges(df: DataFrame, key: str) -> list[tuple[str, str]]:
    """Return sorted, disjoint ``(min, max)`` ranges that cover every non-null ``key``.

    Keys are grouped by the length of their common prefix with a sampled pivot key, and by whether they
    sort below it. Outliers and very old keys thus get their own ranges instead of widening the others.
    """
    keys = df.select(F.col(key).alias("key")).dropna()
    pivot = keys.agg(F.min_by("key", F.xxhash64("key"))).first()[0]
    if pivot is None:
        return []
    prefixes = (pivot[:length] for length in range(min(len(pivot), _PREFIX_CHARS) + 1))
    prefix_matches = sum(
        F.col("key").startswith(prefix).cast("int") for prefix in prefixes
    )
    grouped = keys.groupBy(
        prefix_matches.alias("shared"), (F.col("key") < pivot).alias("is_below")
    )
    return sorted(
        (min_key, max_key)
        for *_, min_key, max_key in grouped.agg(F.min("key"), F.max("key")).collect()
    )


def in_ranges(key: str, ranges: Iterable[tuple[str, str]]) -> Column:
    """Build a predicate that ``key`` is in any of ``ranges``, in a form that Spark pushes down to Parquet."""
    return reduce(
        or_,
        (F.col(key).between(min_key, max_key) for min_key, max_key in ranges),
        F.lit(False),
    )
