"""SentencePiece encoding and decoding as a weighted finite-state transducer.

Three machines are composed with each input:

* the normaliser rewrites spaces to marks and puts one before the text;
* the pieces read their characters and write their id, at a weight of minus their score;
* byte fallback reads a character that no piece covers and writes the ids of its bytes.

The encoding is the path of least weight in the tropical semiring, where weights add up along
a path and the smallest sum wins.  The pieces of a unigram model are free to follow each
other.  Those of a model learned by merging pairs are not: a path is accepted only if no merge
would have crossed the seam of two neighbours.  Checking neighbours is enough, and leaves
exactly one path, the one that merging pair by pair gives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from quarry.llm.memory import Remembered
from quarry.llm.pieces import MARK, Vocabulary, read_vocabulary
from quarry.llm.rows import map_rows

UNKNOWN_WEIGHT = 10.0


class Transducer:
    """Encoder and decoder compiled from a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        worst = min(vocabulary.scores.values(), default=0.0)
        self.unknown_weight = UNKNOWN_WEIGHT - worst
        self.weights = {p: 0.0 if vocabulary.merges else -s for p, s in vocabulary.scores.items()}
        if vocabulary.merges:
            self.weights = {p: 0.0 for p in self.weights if self.merged(p) == [p]}
        self.fits = lru_cache(1 << 19)(lambda a, b: self.merged(a + b) == [a, b]) if vocabulary.merges else None
        # No piece goes on past a mark or a line end, so the path splits there.
        splits = not any(MARK in p.lstrip(MARK) or "\n" in p and len(p) > 1 for p in self.weights)
        self.parts = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n" if splits else r"(?s).+")
        self.known = Remembered(self.shortest_path)
        surface = {i: p.replace(MARK, " ").encode() for p, i in vocabulary.ids.items()}
        surface.update({i: bytes([b]) for b, i in vocabulary.bytes.items()})
        surface[vocabulary.unknown] = " ⁇ ".encode()
        self.pieces = ahocorasick.Automaton()
        for piece in self.weights:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        size = max(surface) + 1
        pieces = [surface.get(i, b"") for i in range(size)]
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def merged(self, text: str) -> list[str]:
        """Merge neighbours pair by pair: the best-scored piece first, the leftmost of equals."""
        scores = self.vocabulary.scores
        parts = list(text)
        while True:
            best, at = -math.inf, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and score > best:
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def shortest_path(self, text: str) -> bytes:
        """Ids of the lightest accepted path, as little-endian signed 32-bit integers."""
        weights, fits, n = self.weights, self.fits, len(text)
        cost = [0.0] + [math.inf] * n
        last = [""] * (n + 1)
        # The pieces that end at each place, the longest first; a character without one is unknown.
        arriving: list[list[str]] = [[] for _ in range(n + 1)]
        for at, piece in self.pieces.iter(text):
            arriving[at + 1].append(piece)
        for end in range(1, n + 1):
            if text[end - 1] not in weights:
                arriving[end].append(text[end - 1])
            for piece in arriving[end]:
                start, weight = end - len(piece), weights.get(piece, self.unknown_weight)
                if cost[start] + weight < cost[end] and (fits is None or start == 0 or fits(last[start], piece)):
                    cost[end], last[end] = cost[start] + weight, piece
                    if fits is not None:
                        break  # only one path reaches each end
        path = []
        while n:
            path.append(last[n])
            n -= len(last[n])
        return np.array([i for piece in reversed(path) for i in self.output(piece)], "<i4").tobytes()

    def output(self, piece: str) -> list[int]:
        found = self.vocabulary.ids.get(piece)
        if found is not None:
            return [found]
        return [self.vocabulary.bytes.get(b, self.vocabulary.unknown) for b in piece.encode("utf-8", "replace")] \
            if self.vocabulary.bytes else [self.vocabulary.unknown]

    def normalise(self, text: str) -> str:
        if self.vocabulary.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        return (MARK * self.vocabulary.prefix + text.replace(" ", MARK)) if text else ""

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text; none for null and empty texts."""
        parts = self.parts.findall(self.normalise(text or ""))
        return np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; control pieces are silent."""
        ids = ids[(ids >= 0) & (ids < len(self.offsets) - 1)]
        ends = self.offsets[ids + 1]
        sizes = ends - self.offsets[ids]
        source = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        text = self.bytes[source].tobytes().decode("utf-8", "replace")
        return text[1:] if self.vocabulary.prefix and text.startswith(" ") else text


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default ``doc_id``) of every row with ``ids array<int>`` and
    ``restored``, whether decoding the ids gives the text back.

    Texts that hold the mark ``▁`` itself are not restored: it stands for a space.  Null
    texts have no ids and count as restored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))

    def setup() -> Callable[[str | None], tuple]:
        machine = _compiled(shared)

        def encode(text: str | None) -> tuple:
            ids = machine.encode(text)
            return ids, machine.decode(ids) == (text or "")
        return encode

    return map_rows(docs, [text_col], "ids array<int>, restored boolean", setup, keep=keep or ["doc_id"])


def decode_texts(encoded: DataFrame, model_path: str, ids_col: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default ``doc_id``) of every row with the ``text`` of its ids;
    null where the ids are null."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))

    def setup() -> Callable[[list[int] | None], tuple]:
        machine = _compiled(shared)
        return lambda ids: (None if ids is None else machine.decode(np.array(ids, int)),)

    return map_rows(encoded, [ids_col], "text string", setup, keep=keep or ["doc_id"])


_machines: dict[int, Transducer] = {}


def _compiled(shared: Broadcast) -> Transducer:
    """The transducer of a broadcast vocabulary, compiled once per Python process."""
    vocabulary = shared.value
    key = hash(frozenset(vocabulary.ids.items()))
    if key not in _machines:
        _machines.clear()
        _machines[key] = Transducer(vocabulary)
    return _machines[key]
