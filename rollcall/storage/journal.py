"""An append-only log for small job state, such as a watermark or the list of published tables."""

from __future__ import annotations

import json
from collections.abc import Iterator

from rollcall.storage.location import Location


class Journal:
    """A folder of JSON entries numbered from 1. The latest entry is the current state.

    Entries are only appended, never overwritten, so a crash at any point leaves either the
    old or the new state. Assumes a single writer.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        self._seen = 0

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:010d}.json"

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Probes for files because listing a long journal is slow."""
        number, stride = self._seen, 1
        while stride:
            if self._file(number + stride).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        self._seen = number
        return number

    def entry(self, number: int) -> dict:
        return json.loads(self._file(number).read_text())

    def newest_first(self) -> Iterator[dict]:
        return (self.entry(number) for number in range(self.last_number(), 0, -1))

    def latest(self) -> dict | None:
        return next(self.newest_first(), None)

    def append(self, entry: dict) -> int:
        """Append an entry and return its number."""
        number = self.last_number() + 1
        self._file(number).create_text(json.dumps(entry))
        return number
