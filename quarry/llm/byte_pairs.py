"""Byte-level BPE encoding in linear time, and decoding.

A BPE tokenizer is defined by repeated merging, but its result can be recognised without
merging: a sequence of tokens is the encoding of its text exactly if every two neighbours are
compatible, that is, if merging the text of the two alone gives the same two tokens.  So a word
is encoded from left to right.  An Aho-Corasick automaton finds the longest token that starts
at each byte; the encoder takes it if it is compatible with the token before, else the next
shorter one, and steps back where none is.  A position that it stepped back from is never
entered again, which keeps the time proportional to the length of the word.

Ids are turned back into text by a table of offsets into the joined bytes of all tokens.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache
from itertools import count

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from quarry.llm.memory import Remembered
from quarry.llm.rows import map_slices

#: How byte-level tokenizers split a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 40  # a rank after all merges
LONG_WORD = 64   # longer words are rare, and are encoded anew each time


def letter_bytes() -> dict[str, int]:
    """The byte that each letter of a vocabulary file stands for: printable bytes stand for
    themselves, the others for letters from code point 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = count(256)
    return {chr(b if b in printable else next(spare)): b for b in range(256)}


class BytePairs:
    """The tables of a byte-level BPE tokenizer, from the text of its ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str):
        file = json.loads(tokenizer_json)
        model, splitter = file["model"], file["pre_tokenizer"] or {}
        if (model["type"], splitter.get("type")) != ("BPE", "ByteLevel") or file["normalizer"] \
                or splitter["add_prefix_space"] or not splitter["use_regex"] or model.get("ignore_merges") \
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in file["added_tokens"]):
            raise ValueError("only plain byte-level BPE tokenizers can be used")
        byte = letter_bytes()
        vocabulary = model["vocab"]
        text = {i: "".join(chr(byte[c]) for c in token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        size = max([*text, *self.special.values()]) + 1

        # Each token's parts, and the rank of the merge that makes it (-1 for single bytes).
        self.left, self.right, self.made = [-1] * size, [-1] * size, [-1] * size
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocabulary[a], vocabulary[b]), vocabulary[a + b]
            if self.made[whole] >= 0 or max(self.made[i] for i in pair) >= rank:
                raise ValueError("merges must each make a new token, from tokens made before it")
            self.merges[pair] = rank
            self.left[whole], self.right[whole] = pair
            self.made[whole] = rank

        usable = {t: i for i, t in text.items() if len(t) == 1 or (
            self.made[i] >= 0 and self.stay_apart(self.left[i], self.right[i], self.made[i]))}
        self.length = [len(text.get(i, "")) for i in range(size)]
        self.shorter = [-1] * size  # the longest token that a token starts with
        self.automaton = ahocorasick.Automaton()
        for token, i in usable.items():
            self.automaton.add_word(token, i)
            self.shorter[i] = next((usable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in usable), -1)
        self.automaton.make_automaton()

        self.compatible = Remembered(lambda pair: self.stay_apart(*pair))
        self.words = Remembered(self.encode_word, 300_000)
        pieces = [text[i].encode("latin-1") if i in text else b"" for i in range(size)]
        for content, i in self.special.items():
            pieces[i] = content.encode()
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.split_words = regex.compile(WORDS).findall
        by_length = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")").split if by_length else None

    def stay_apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge of a rank below ``until`` crosses the border of two neighbours.

        Goes back in time: while the two tokens were being made, the border lay between ever
        smaller parts of them.  A merge of two such parts takes place if its turn comes before
        either part is used up on its own side; equal merges are done from left to right.
        """
        left_used = right_used = until
        while True:
            rank = self.merges.get((left, right), NEVER)
            if rank < left_used and rank <= right_used and rank != NEVER:
                return False
            if self.made[left] > self.made[right]:
                left_used, left = self.made[left], self.right[left]
            elif self.made[right] >= 0:
                right_used, right = self.made[right], self.left[right]
            else:
                return True

    def encode_word(self, word: str) -> bytes:
        """The ids of one word as 32-bit integers."""
        data = word.encode().decode("latin-1")
        length, shorter, compatible = self.length, self.shorter, self.compatible
        longest = [-1] * (len(data) + 1)
        for last, token in self.automaton.iter(data):  # by ascending end: the longest comes last
            longest[last + 1 - length[token]] = token
        closed = bytearray(len(data) + 1)
        found: list[int] = []
        at, token = 0, longest[0]
        while at < len(data):
            while token >= 0 and (closed[at + length[token]] or (found and not compatible[found[-1], token])):
                token = shorter[token]
            if token >= 0:
                found.append(token)
                at += length[token]
                token = longest[at]
            else:
                closed[at] = 1
                token = found.pop()
                at -= length[token]
        return np.array(found, "<i4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; null counts as empty."""
        ids = []
        for stretch in self.split_special(text or "") if self.split_special else [text or ""]:
            if stretch in self.special:
                ids.append(np.array([self.special[stretch]], "<i4").tobytes())
            else:
                ids += [self.words[w] if len(w) <= LONG_WORD else self.encode_word(w) for w in self.split_words(stretch)]
        return np.frombuffer(b"".join(ids), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        starts, ends = self.offsets[ids], self.offsets[ids + 1]
        sizes = ends - starts
        source = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        return self.bytes[source].tobytes().decode("utf-8", "replace")


@cache
def load(tokenizer_json: str) -> BytePairs:
    """The tables, made once per Python process."""
    return BytePairs(tokenizer_json)


def _shared(df: DataFrame, tokenizer_path: str):
    with open(tokenizer_path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``ids array<int>``, the token ids of every row's text.

    The strings of special tokens in a text become those tokens.  Null and empty texts have no
    ids; a repeated row is encoded again; an empty table gives an empty one.
    """
    file = _shared(docs, tokenizer_path)

    def setup() -> Callable[[list], tuple]:
        encode = load(file.value).encode
        return lambda texts: (list(map(encode, texts)),)

    return map_slices(docs, [text_col], "ids array<int>", setup, keep)


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``text``, the text of every row's token ids; null has none."""
    file = _shared(encoded, tokenizer_path)

    def setup() -> Callable[[list], tuple]:
        decode = load(file.value).decode
        return lambda rows: ([decode(np.array(ids or [], np.int64)) for ids in rows],)

    return map_slices(encoded, [ids_col], "text string", setup, keep)
