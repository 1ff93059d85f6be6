"""Fault injection helpers for simulating a crash partway through a job."""

from contextlib import contextmanager
from itertools import count


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at(
    monkeypatch, owner: object, name: str, call: int = 1, after_it: bool = False
):
    """Raise ``SimulatedCrash`` instead of, or just after, the given call to ``owner.name``."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after_it:
            original(*args, **kwargs)
        raise SimulatedCrash

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, inject_crash)
        yield
