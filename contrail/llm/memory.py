"""What a worker remembers of the words it has met, within bounds."""

from __future__ import annotations

from typing import Any


class Memory:
    """New entries, and older ones until as many again have come; each may hold ``size`` characters of keys."""

    def __init__(self, size: int):
        self.new: dict[str, Any] = {}
        self.old: dict[str, Any] = {}
        self.size = self.room = size

    def recall(self, words: set[str]) -> set[str]:
        """Makes the known ones of some words new again; gives the others."""
        if self.room < 0:
            self.new, self.old, self.room = {}, self.new, self.size
        unknown = words.difference(self.new)
        again = {w: self.old[w] for w in unknown if w in self.old}
        self.keep(again)
        return unknown.difference(again)

    def keep(self, found: dict[str, Any]) -> None:
        self.new.update(found)
        self.room -= sum(map(len, found))
