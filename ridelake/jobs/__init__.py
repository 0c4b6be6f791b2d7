"""Idempotent batch jobs that move data between the lakehouse layers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Paths of the Bronze, Silver and Gold layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Lake:
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")
