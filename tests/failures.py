"""Fault injection for testing jobs that fail mid-run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest


class SimulatedFailure(Exception):
    """Injected error that simulates a job failing before completion."""


@contextmanager
def stopped_at(owner: type, method: str) -> Iterator[None]:
    """Patch ``method`` to raise :class:`SimulatedFailure` and assert that the enclosed block fails with it."""
    with mock.patch.object(owner, method, side_effect=SimulatedFailure), pytest.raises(
        SimulatedFailure
    ):
        yield
