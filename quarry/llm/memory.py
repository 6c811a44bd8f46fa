"""Remembering what was computed for frequent words."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """``function`` by key, remembering the results of at most ``2 * size`` recent keys.

    Keys move from an old generation to a new one when they are used; when the new one is
    full, the old one is forgotten.  Words follow a steep frequency curve, so nearly all
    look-ups are plain dictionary hits while memory stays bounded.
    """

    def __init__(self, function: Callable, size: int = 600_000):
        super().__init__()
        self.function = function
        self.size = size
        self.old: dict = {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
