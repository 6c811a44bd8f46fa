"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, and one binary classifier per bit predicts it from
the byte n-grams of a text.  Decoding weighs each bit's loss by how reliable that
classifier proved to be on texts it had not seen, and picks the language whose codeword is
nearest.  One wrong classifier is thus outvoted, and a text whose two nearest codewords
are about equally far is flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
import regex
from pyspark.sql import DataFrame, functions as F

from quarry.llm.rows import map_rows

UNKNOWN = "und"
BUCKETS = 1 << 12
LETTER = regex.compile(r"\p{L}")
NOT_WORD = re.compile(rb"[\x00-\x40\x5b-\x60\x7b-\x7f]+")
BLOCK = 1 << 20


def ngram_vector(text: str) -> np.ndarray:
    """Hashed counts of the byte 1- to 4-grams of the lower-cased letters, square-rooted
    and scaled to length 1; runs of other ASCII characters count as one space."""
    data = np.frombuffer(b" " + NOT_WORD.sub(b" ", text.lower().encode("utf-8", "replace")) + b" ", np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(data), BLOCK):
        part = data[start:start + BLOCK + 3].astype(np.uint32)
        gram = np.zeros(len(part), np.uint32)
        for n in range(4):
            gram = gram[:len(part) - n] * np.uint32(257) + part[n:]
            mixed = (gram[:BLOCK] + np.uint32(n)) * np.uint32(2654435761)
            counts += np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def codewords(n_classes: int) -> np.ndarray:
    """One row of +1/-1 bits per class.

    Up to six classes get every distinct split of the classes (exhaustive codes, in which
    any two codewords differ in at least half the bits).  More get seeded random
    codewords, the best of 200 draws by smallest distance.
    """
    if n_classes < 2:
        return np.ones((n_classes, 1))
    if n_classes <= 6:
        splits = [(1, *bits) for bits in product((1, -1), repeat=n_classes - 1) if -1 in bits]
        return np.array(splits, float).T
    bits = 15 * int(np.ceil(np.log2(n_classes)))
    draws = np.random.default_rng(7)

    def drawn() -> tuple[float, np.ndarray]:
        code = draws.choice([-1.0, 1.0], size=(n_classes, bits))
        overlap = code @ code.T - 2 * bits * np.eye(n_classes)
        return float(overlap.max()), code
    return min((drawn() for _ in range(200)), key=lambda d: d[0])[1]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # languages x bits, +1 or -1
    weights: np.ndarray   # n-gram buckets x bits
    bias: np.ndarray      # bits
    trust: np.ndarray     # bits: reliability on unseen texts, summing to 1
    scale: float          # turns losses into probabilities

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, score, ambiguous)``; :data:`UNKNOWN` for null texts, texts without a
        letter, and where no language was learned."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        margins = ngram_vector(text) @ self.weights + self.bias
        loss = np.maximum(0, 1 - self.code * margins) @ self.trust
        share = np.exp(-self.scale * (loss - loss.min()))
        share /= share.sum()
        best = int(share.argmax())
        second = np.delete(share, best).max(initial=0.0)
        return self.languages[best], float(share[best]), bool(share[best] < 1.25 * second)


def fit(vectors: np.ndarray, labels: list[str], ridge: float = 0.05) -> LanguageModel:
    """Least-squares classifiers of all bits at once, from one row of ``vectors`` per text.

    Leave-one-out margins come from the same factorisation and set each bit's weight.
    Classes weigh the same however many texts they have.
    """
    languages = sorted(set(labels))
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((BUCKETS, 1)), np.ones(1), np.ones(1), 1.0)
    classes = np.array([languages.index(x) for x in labels])
    share = np.bincount(classes)[classes] * len(languages) / len(classes)
    root = np.sqrt(1 / share)
    rows = np.hstack([vectors, np.ones((len(vectors), 1), vectors.dtype)]) * root[:, None]
    target = code[classes] * root[:, None]
    gram = (rows @ rows.T).astype(float)
    inverse = np.linalg.inv(gram + ridge * np.eye(len(rows)))
    dual = inverse @ target
    unseen = (target - dual / np.diag(inverse)[:, None]) / root[:, None]
    solution = rows.T @ dual
    errors = np.mean(unseen * code[classes] <= 0, axis=0)
    trust = np.maximum(0.5 - errors, 0.01)
    trust /= trust.sum()
    loss = np.maximum(0, 1 - unseen[:, None, :] * code[None]) @ trust
    own = loss[np.arange(len(classes)), classes]
    loss[np.arange(len(classes)), classes] = np.inf
    gap = float(np.median(np.abs(loss.min(axis=1) - own)))
    return LanguageModel(languages, code, solution[:-1], solution[-1], trust, 6 / max(gap, 1e-6))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
          texts_per_language: int = 250) -> LanguageModel:
    """Fit on about ``texts_per_language`` labelled texts of each language, whole texts each.

    That bound keeps training on the driver small at any corpus size.  Which texts are
    taken depends on a hash of their ids alone, so the model is the same on every run.
    Rows without a label, without text or without a letter are not used.
    """
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.groupBy(label_col).agg(F.count(F.lit(1))).collect()}
    if not counts:
        return fit(np.zeros((0, BUCKETS), np.float32), [])
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))])
    sample = labelled.where(draw < rates[F.col(label_col)])
    made = map_rows(sample, [text_col], "vector binary",
                    lambda: lambda text: (ngram_vector(text).tobytes(),), keep=[id_col, label_col])
    rows = sorted(made.collect(), key=lambda r: (str(r[id_col]), r[label_col], r["vector"]))
    if not rows:
        return fit(np.zeros((0, BUCKETS), np.float32), [])
    return fit(np.vstack([np.frombuffer(r["vector"], np.float32) for r in rows]), [r[label_col] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default ``doc_id``) of every row with ``lang_pred``, ``score``
    (0 to 1) and ``ambiguous``.  Only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup() -> Callable[[str | None], tuple]:
        return shared.value.predict

    return map_rows(docs, [text_col], "lang_pred string, score double, ambiguous boolean", setup,
                    keep=keep or ["doc_id"])
