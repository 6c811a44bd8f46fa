"""Secrets in texts: known credential shapes, and strings that pass randomness tests.

Keys and tokens are drawn at random, words are not.  Every run of 16 or more token characters
is tested against uniform randomness over the alphabet that its characters suggest:

* chi-squared: are all symbols of the alphabet equally frequent, and all groups of symbols
  (digits, capitals, vowels, ...) as frequent as their size;
* runs: does one group follow another as often as by chance;
* serial correlation: does a symbol depend on the one before it.

Short words can look random as well.  So each string gets the chance that an ordinary name of its
length and kind scores as high, and Benjamini and Hochberg's procedure, per alphabet and length
over all strings of the corpus, keeps the share of ordinary names among the reported strings low.
Where ordinary names abound, as among short strings of small letters, only a longer string
can be told from them.  Strings of digits alone are left out: account numbers, dates and
counters look as random as keys.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from quarry.llm.rows import map_rows, stored

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = regex.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}")
KEYWORDS = ("passw", "secret", "token", "api")
#: Alphabets by name, the smallest first: the encoding of a string is the first that holds it.
ALPHABETS = {
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "lower36": digits + ascii_lowercase,
    "upper36": digits + ascii_uppercase,
    "letters": ascii_letters,
    "base62": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "base64url": ascii_letters + digits + "-_",
}
KINDS = ("assign", "access", "hex", "random")
VOWELS = "aeiou"
#: Consonants that make up most of the others in text of European languages.
COMMON_CONSONANTS = "cdhlnrst"
#: How fast the chance of an ordinary name falls with its score, and alphabets where it falls faster:
#: measured on joined English words, with capitals, numbers or marks between them.
ORDINARY_DECAY = 2.2
FASTER_DECAY = {"lower36": 2.4, "base62": 2.4, "letters": 3.2, "base64": 5.0, "base64url": 5.0}
#: Steps in which that chance is counted, per power of ten, and their largest number.
STEPS_PER_TEN = 20
MOST_STEPS = 400


def _kind(symbol: str) -> str:
    return "digit" if symbol.isdigit() else "mark" if not symbol.isalpha() else "upper" if symbol.isupper() else "lower"


def _group(symbol: str) -> str:
    letter = symbol.lower()
    return _kind(symbol) + (" vowel" if letter in VOWELS else " common" if letter in COMMON_CONSONANTS else "")


class Alphabet:
    """The symbols of an encoding with what the tests expect of random strings over them."""

    def __init__(self, symbols: str) -> None:
        self.code = {c: i for i, c in enumerate(symbols)}
        self.group = {c: _group(c) for c in symbols}
        self.share = {g: n / len(symbols) for g, n in Counter(self.group.values()).items()}
        kinds = Counter(map(_kind, symbols))
        self.kinds = len(kinds)
        # Names change between kinds too rarely; words alternate between vowels and others too often.
        self.part = {c: _kind(c) for c in symbols} if self.kinds > 1 else self.group
        parts = [n / len(symbols) for n in Counter(self.part.values()).values()]
        self.change = 1 - sum(x ** 2 for x in parts)
        self.overlap = sum(x ** 3 for x in parts) - sum(x ** 2 for x in parts) ** 2


TESTED = {name: Alphabet(symbols) for name, symbols in ALPHABETS.items()}


def _upper_tail(z: float) -> float:
    """Upper tail of the standard normal."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def encoding(token: str) -> str | None:
    """The smallest alphabet that holds every character of ``token``; None for digits alone."""
    symbols = set(token.rstrip("="))
    if not symbols or symbols <= set(digits):
        return None
    return next((name for name, alphabet in TESTED.items() if symbols <= alphabet.code.keys()), None)


def randomness(token: str) -> tuple[str | None, float]:
    """The encoding of ``token`` and the combined p-value of the tests against uniform
    randomness over it (harmonic mean of the p-values, at most 1)."""
    name = encoding(token)
    token = token.rstrip("=")
    n = len(token)
    if name is None or n < 3:
        return None, 0.0
    alphabet = TESTED[name]
    size = len(alphabet.code)
    # Few characters per symbol: the statistic's exact mean and variance replace the chi-squared table.
    chi2 = sum(k * k for k in Counter(token).values()) * size / n - n
    p_symbols = _upper_tail((chi2 - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n))
    # The cube root of a chi-squared value is near normal (Wilson and Hilferty).
    groups = Counter(map(alphabet.group.__getitem__, token))
    df = len(alphabet.share) - 1
    chi2 = sum((groups[g] - n * share) ** 2 / (n * share) for g, share in alphabet.share.items())
    p_groups = _upper_tail(((chi2 / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 / (9 * df)))
    parts = [alphabet.part[c] for c in token]
    changes = sum(a != b for a, b in zip(parts, parts[1:]))
    mean = (n - 1) * alphabet.change
    z = (mean - changes) / math.sqrt(mean * (1 - alphabet.change) + 2 * (n - 2) * alphabet.overlap)
    p_runs = _upper_tail(z) if alphabet.kinds > 1 else 2 * _upper_tail(abs(z))
    codes = [alphabet.code[c] for c in token]
    centre = sum(codes) / n
    power = sum((c - centre) ** 2 for c in codes)
    p_serial = 0.0
    if power:
        corr = sum((a - centre) * (b - centre) for a, b in zip(codes, codes[1:])) / power
        p_serial = 2 * _upper_tail(abs(corr + 1 / n) * math.sqrt(n))
    tests = [max(p, 1e-300) for p in (p_symbols, p_groups, p_runs, p_serial)]
    return name, min(1.0, len(tests) / sum(1 / p for p in tests))


def ordinary_step(name: str, length: int, p: float) -> int:
    """The chance that an ordinary name of ``length`` scores ``p`` or more, as a number of
    steps below 1."""
    tens = FASTER_DECAY.get(name, ORDINARY_DECAY) * math.sqrt(p) * (length / 16) ** 1.6
    return min(MOST_STEPS, int(STEPS_PER_TEN * tens))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` of assignments, access keys and hex strings."""
    found = []
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _scanner() -> Callable[[str | None], tuple]:
    def scan(text: str | None) -> tuple:
        text = text or ""
        spans = known_spans(text)
        tested = []
        for m in CANDIDATE.finditer(text):
            if not any(s < m.end() and m.start() < e for s, _, e in spans):
                name, p = randomness(m[0])
                if name:
                    length = m.end() - m.start()
                    # Lengths are classed by half powers of two.
                    tested.append({"start": m.start(), "end": m.end(), "class": f"{name} {int(2 * math.log2(length))}",
                                   "step": ordinary_step(name, length, p)})
        return [{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans], tested
    return scan


def report_levels(tested: DataFrame, fdr: float = 0.1) -> DataFrame:
    """``(class, level)``: strings of a class are reported from ``level`` steps on.

    Benjamini and Hochberg's step-up procedure within each class of alphabet and length: at
    most the share ``fdr`` of the reported strings are ordinary names.  The chances enter as
    counts per step, so a class is summed up in ``MOST_STEPS`` rows whatever its number of
    strings.  A class without a level reports nothing.
    """
    grid = tested.groupBy("class", "step").agg(F.count(F.lit(1)).alias("n"))
    rarer = Window.partitionBy("class").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("class")
    chance = F.pow(F.lit(10.0), -F.col("step") / STEPS_PER_TEN)
    return (grid.withColumn("rank", F.sum("n").over(rarer)).withColumn("total", F.sum("n").over(whole))
            .where(chance <= F.lit(fdr) * F.col("rank") / F.col("total"))
            .groupBy("class").agg(F.min("step").alias("level")))


def _levels(scanned: DataFrame, fdr: float) -> dict[str, int]:
    """:func:`report_levels` of all tested strings; at most one entry per class."""
    tested = scanned.select(F.explode("tested").alias("t")).select("t.class", "t.step")
    return {r["class"]: r["level"] for r in report_levels(tested, fdr).collect()}


def _reported(tested: list[dict], levels: dict[str, int]) -> list[dict]:
    return [t for t in tested if t["step"] >= levels.get(t["class"], MOST_STEPS + 1)]


def _scan(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    return map_rows(docs, [text_col],
                    "known array<struct<start: bigint, kind: string, end: bigint>>, "
                    "tested array<struct<start: bigint, end: bigint, class: string, step: int>>",
                    _scanner, keep=keep)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 fdr: float = 0.1) -> DataFrame:
    """``(id_col, spans array<struct<start, kind, end>>)`` for every row.

    Offsets count code points, the end is exclusive.  Spans are sorted by start, then by
    kind in the order of ``KINDS``.  Null and empty texts have no spans.  Strings inside a
    known span are not tested again.  Repeated rows each give their own row, and an empty table
    gives an empty one.
    """
    scanned = stored(_scan(docs, text_col, [id_col]), "scanned")
    levels = _levels(scanned, fdr)

    def setup() -> Callable[..., tuple]:
        def select(known: list[dict], tested: list[dict]) -> tuple:
            random = [{"start": t["start"], "kind": "random", "end": t["end"]} for t in _reported(tested, levels)]
            return (sorted(known + random, key=lambda s: (s["start"], KINDS.index(s["kind"]))),)
        return select

    return map_rows(scanned, ["known", "tested"], "spans array<struct<start: bigint, kind: string, end: bigint>>",
                    setup, keep=[id_col])


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]",
                 fdr: float = 0.1) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; other columns and
    null texts stay as they are.

    The texts are read twice, first for the randomness levels and then to mask, so they
    are never shuffled.  Overlapping spans are masked as one.
    """
    levels = _levels(_scan(docs, text_col, []), fdr)

    def setup() -> Callable[..., tuple]:
        scan = _scanner()

        def masked(text: str | None) -> tuple:
            known, tested = scan(text)
            spans = [(s["start"], s["end"]) for s in known]
            spans += [(t["start"], t["end"]) for t in _reported(tested, levels)]
            parts, at = [], 0
            for start, end in sorted(spans):
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            return ("".join(parts) + text[at:] if parts else text,)
        return masked

    others = [c for c in docs.columns if c != text_col]
    return map_rows(docs, [text_col], f"`{text_col}` string", setup, keep=others).select(*docs.columns)
