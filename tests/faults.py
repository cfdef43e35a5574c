"""Fault injection helpers that simulate a job crash at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class Stop(Exception):
    pass


@contextmanager
def stopped_at(
    owner: object, method: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Patch a method to raise `Stop` when its positional arguments satisfy `when`, and assert the block fails with it."""
    original = getattr(owner, method)

    def inject_fault(*args, **kwargs):
        if when(*args):
            raise Stop
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception
    ) as exc_info:
        monkeypatch.setattr(owner, method, inject_fault)
        yield
    # A streaming query wraps the exception and preserves only its text.
    assert exc_info.type is Stop or "faults.Stop" in str(exc_info.value), exc_info.value
