"""Rounding, ratios and statistics with consistent edge-case handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions import ColumnLike, as_column

MONEY = "decimal(38,2)"

# Sums of doubles vary by about this much depending on the order in which partitions are aggregated.
FLOAT_TOLERANCE = 1e-9


def round_half_away(value: ColumnLike, scale: int) -> Column:
    """Round half away from zero, including values just short of a half due to floating-point error."""
    value = as_column(value)
    return F.round(value + F.signum(value) * FLOAT_TOLERANCE, scale)


def snap_to_zero(value: ColumnLike) -> Column:
    """Replace values within floating-point tolerance of zero with 0."""
    return F.when(F.abs(value) <= FLOAT_TOLERANCE, 0.0).otherwise(as_column(value))


def nan_to_null(value: ColumnLike) -> Column:
    return F.when(~F.isnan(value), as_column(value))


def percent(part: ColumnLike, total: ColumnLike) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is 0."""
    return F.try_divide(as_column(part) * 100.0, as_column(total))


def sum_or_zero(value: ColumnLike) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_multiple_values(value: ColumnLike) -> Column:
    """Aggregate: return whether the group has more than one distinct value. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnLike, y: ColumnLike) -> Column:
    """Aggregate: return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )
