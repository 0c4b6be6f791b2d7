"""Stage-level checkpointing, so that an interrupted run resumes from the first incomplete stage."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from ridelake.sources.files import RunLog


class MissingPartitionError(RuntimeError):
    """Raised when no data landed for a source on the day being processed."""


@dataclass(frozen=True)
class StagedRun:
    """An ordered run of named stages. Each stage is safe to rerun and may return details to log with its status."""

    log: RunLog
    stages: Mapping[str, Callable[[], dict[str, Any] | None]]

    def run(self, until: str | None = None) -> None:
        """Run the incomplete stages in order, up to and including ``until`` if set."""
        stage_names = list(self.stages)
        completed_stages = {
            entry["stage"] for entry in self.log.entries() if entry["status"] == "done"
        }
        for name in stage_names[: stage_names.index(until or stage_names[-1]) + 1]:
            if name in completed_stages:
                continue
            try:
                details = self.stages[name]() or {}
            except Exception as error:
                status = (
                    "missing_partition"
                    if isinstance(error, MissingPartitionError)
                    else "failed"
                )
                self.log.append(
                    stage=name, status=status, at=datetime.now(UTC), error=str(error)
                )
                raise
            self.log.append(stage=name, status="done", at=datetime.now(UTC), **details)

    def status(self) -> str:
        """Return ``done``, ``missing_partition``, ``failed`` or ``pending`` (not started, or stopped partway)."""
        last_entry = self.log.last()
        if last_entry and (
            last_entry["status"] != "done"
            or last_entry["stage"] == list(self.stages)[-1]
        ):
            return last_entry["status"]
        return "pending"
