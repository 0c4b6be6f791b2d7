"""Pseudonymization of travel card IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions import ColumnLike


def hash_card_id(card_id: ColumnLike, salt: str) -> Column:
    """Return the hex SHA-256 of the salt followed by the unnormalized card ID, or null if the ID is null."""
    if not salt:
        raise ValueError(
            "A salt is required: unsalted card numbers are easy to recover by trial."
        )
    return F.sha2(F.concat(F.lit(salt), card_id), 256)
