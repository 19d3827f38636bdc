"""Fault injection helpers that simulate a job crashing at a given step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class InjectedFailure(Exception):
    """Raised in place of the targeted call to simulate a crash."""


@contextmanager
def stop_before(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Patch a module or class function to fail on the nth call, and expect the block to raise."""
    original = getattr(owner, function)
    call_counter = count(1)
    message = "stopped by the test"

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise InjectedFailure(message)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=message):
        patch.setattr(owner, function, fail_on_nth_call)
        yield
