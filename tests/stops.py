"""Fault injection for simulating a job crash at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock


class Stopped(Exception):
    pass


@contextmanager
def stop_at(
    owner: object, step: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Raise `Stopped` just before call number `call` of `owner.step`, or just after it if `after` is set."""
    original = getattr(owner, step)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped(step)

    with mock.patch.object(owner, step, inject_crash):
        yield
