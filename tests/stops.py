"""Helpers for injecting a failure at a given job step and inspecting the stored state afterwards."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

from barograph.sources.store import ForecastStore


class Stop(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping(owner: object, step: str, afterwards: bool = False) -> Iterator[None]:
    """Patch a function or method to raise `Stop`, calling the original first if `afterwards` is true."""
    original = getattr(owner, step)

    def simulate_crash(*args, **kwargs):
        if afterwards:
            original(*args, **kwargs)
        raise Stop(step)

    with patch.object(owner, step, simulate_crash):
        yield


def reopen_store(store: ForecastStore) -> ForecastStore:
    """Reopen the same storage under a new table name, simulating a new application with an empty catalog."""
    return ForecastStore(store.spark, store.root, f"forecasts_{uuid4().hex}")


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def read_stored_files(location: str, pattern: str = "*") -> dict[str, bytes]:
    """Return the contents of matching files under `location`, keyed by relative path."""
    root = local_path(location)
    files = [path for path in root.rglob(pattern) if path.is_file()]
    return {str(path.relative_to(root)): path.read_bytes() for path in files}
