"""Joins of large, skewed fact tables to dimensions of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.frames import estimated_bytes

BROADCAST_LIMIT_SETTING = "spark.ridelake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024

_NUM_SALT_BUCKETS = 32


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.`{name}` <=> {right_alias}.`{name}`" for name in join_keys
        )
    )


def can_broadcast(df: DataFrame, growth: int = 1) -> bool:
    """Return whether the estimated size of ``df``, multiplied by ``growth``, is within the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return estimated_bytes(df) * growth <= limit


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    growth: int = 1,
) -> DataFrame:
    """Join a fact table to a dimension that has one row per join key.

    A dimension within the size limit is broadcast, which avoids shuffling the facts. A larger one uses a
    sort-merge join with the facts salted on ``salt_by`` (columns that vary within a key), to spread hot
    keys across tasks. Each dimension row is replicated only for the salts that its facts use, at the cost
    of a second pass over the facts' key and salt columns.

    ``growth`` bounds the dimension's size relative to its source files, in case it explodes or widens rows.
    """
    if can_broadcast(dimension, growth):
        return facts.join(F.broadcast(dimension), list(join_keys), how)
    salted = facts.withColumn(
        "_salt", F.pmod(F.hash(*salt_by), F.lit(_NUM_SALT_BUCKETS))
    )
    replicated = replicate_for_salts(dimension, salted, join_keys)
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def replicate_for_salts(
    dimension: DataFrame, salted: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Replicate each dimension row once per distinct ``_salt`` that its key has in ``salted``."""
    # Force a sort-merge join: the dimension is known to be large, but Spark may underestimate and broadcast it.
    return dimension.hint("merge").join(
        salted.select(*join_keys, "_salt").distinct(), list(join_keys)
    )
