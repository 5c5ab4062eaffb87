"""Fault injection: crash a job at the point where it publishes an output."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from visitmill.sources.paths import SharedPath

_CRASH_MESSAGE = "crash made up for the test"


class Crashes:
    """Inject each scheduled crash once, on the first output that matches its path prefix."""

    def __init__(self) -> None:
        self._planned: set[tuple[str, str]] = set()

    @contextmanager
    def expect(self, phase: str, output: SharedPath) -> Iterator[None]:
        """Schedule a crash just ``before`` or ``after`` publishing ``output`` and assert that the block raises it."""
        self._planned.add((phase, str(output)))
        with pytest.raises(Exception, match=_CRASH_MESSAGE):
            yield

    @contextmanager
    def installed(self) -> Iterator["Crashes"]:
        original_move_to = SharedPath.move_to

        def patched_move_to(path: SharedPath, target: SharedPath) -> None:
            self._strike("before", target)
            original_move_to(path, target)
            self._strike("after", target)

        with patch.object(SharedPath, "move_to", patched_move_to):
            yield self

    def _strike(self, current_phase: str, target: SharedPath) -> None:
        for phase, path_prefix in list(self._planned):
            if phase == current_phase and str(target).startswith(path_prefix):
                self._planned.remove((phase, path_prefix))
                raise RuntimeError(_CRASH_MESSAGE)
