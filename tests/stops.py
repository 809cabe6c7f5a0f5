"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopped_at(target: str) -> Iterator[None]:
    """Patch the function at dotted path ``target`` to raise, and expect that error in the block."""
    failure_patch = patch(target, side_effect=RuntimeError("stopped by the test"))
    with failure_patch, pytest.raises(Exception, match="stopped by the test"):
        yield
