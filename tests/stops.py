"""Fault injection that crashes a job just before or after it writes a commit marker."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pointmill.sources.folders import Folder
from pointmill.sources.tables import COMMIT_MARKER


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at_commit(number: int, after_marking: bool = False) -> Iterator[None]:
    """Raise `SimulatedCrash` on the `number`th commit within the block."""
    commit_counter = itertools.count(1)
    original_mark = Folder.mark

    def mark_or_crash(folder: Folder, name: str) -> None:
        should_crash = name == COMMIT_MARKER and next(commit_counter) == number
        if after_marking or not should_crash:
            original_mark(folder, name)
        if should_crash:
            raise SimulatedCrash(folder.path)

    with mock.patch.object(Folder, "mark", mark_or_crash):
        yield
