"""Inject failures at critical points in a job to verify that it recovers."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count


class InjectedFailure(RuntimeError):
    """A simulated crash. The job stops without cleanup, as if its process had been killed."""


def fail_at(failure_point: int | str, visit: int = 1) -> Callable[[int | str], None]:
    """Return an `after_write` or `after_step` hook that fails at the given batch ID or step.

    For a step that runs in every batch, `visit` is the first occurrence to fail, counting from 1.
    """
    visit_counter = count(1)

    def maybe_fail(current_point: int | str) -> None:
        if current_point == failure_point and next(visit_counter) >= visit:
            raise InjectedFailure(f"Stopped on purpose at {failure_point!r}")

    return maybe_fail
