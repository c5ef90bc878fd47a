"""A bounded memo of what was computed from words."""

from __future__ import annotations

from typing import ClassVar


class Memo(dict):
    """Base of dicts whose ``__missing__`` computes a word's value; it calls ``make_room`` before it stores one.

    Spark keeps Python workers for the tasks of later jobs.  So that they don't hold what every job has
    remembered, only one memo of a process is filled at a time: when another one grows, it is emptied.
    A task should therefore use a single memo.
    """

    LIMIT = 500_000
    _filled: ClassVar[Memo | None] = None

    def make_room(self) -> None:
        if Memo._filled is not self:
            if Memo._filled is not None:
                Memo._filled.clear()
            Memo._filled = self
        if len(self) >= self.LIMIT:
            self.clear()
