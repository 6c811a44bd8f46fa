"""Quality scores from gradient-boosted trees over statistics of a text.

The statistics are binned once, so a tree finds its splits from histograms of gradients.
Trees are complete and stored as arrays: scoring walks all texts of a batch down one level at
a time with numpy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from quarry.llm.rows import map_rows, map_slices

BINS = 64
BYTE_CLASSES = {
    "capital": range(0x41, 0x5B), "small": range(0x61, 0x7B), "digit": range(0x30, 0x3A), "not_ascii": range(0x80, 0x100),
    "full_stop": b".", "comma": b",", "exclamation": b"!?", "symbol": b"#$%&*@^~", "markup": b"<>{}[]|\\/=_",
    "quote": b"\"'()", "line": b"\n"}
FEATURES = ("log_words", "word_length", "word_spread", "distinct_words", "repeated_neighbours", "repeated_pairs",
            "repeated_lines", "line_words", *BYTE_CLASSES)
CLASS_OF = np.full(256, len(BYTE_CLASSES))
for _i, _members in enumerate(BYTE_CLASSES.values()):
    CLASS_OF[list(_members)] = _i


def text_features(text: str | None) -> list[float]:
    """:data:`FEATURES` of a whole text; all zero for null and empty texts."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    sizes = np.fromiter(map(len, words), float, n)
    lines = [line for line in data.split(b"\n") if line.strip()]
    neighbours = sum(map(bytes.__eq__, words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    classes = np.zeros(len(BYTE_CLASSES) + 1)
    for start in range(0, len(data), 1 << 20):
        classes += np.bincount(CLASS_OF[np.frombuffer(data[start:start + (1 << 20)], np.uint8)], minlength=len(classes))
    return [np.log1p(n), sizes.mean(), sizes.std(), len(set(words)) / n, neighbours / n, 1 - pairs / max(n - 1, 1),
            1 - len(set(lines)) / len(lines), np.log1p(n / len(lines)), *(classes[:-1] / len(data))]


@dataclass(frozen=True)
class Forest:
    """Complete trees of equal depth: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""
    start: float
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes: larger values go right
    leaf: np.ndarray       # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of features."""
        total = np.full(len(rows), self.start)
        at = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
          smooth: float = 2.0, least: float = 1.0) -> Forest:
    """Fit log-loss boosted trees.

    ``smooth`` shrinks the leaves and ``least`` is the least sum of second derivatives on
    either side of a split.  Without rows, or with one label only, the forest is a constant.
    """
    n, width = rows.shape
    inner = 2 ** depth - 1
    share = (labels.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    if n == 0 or labels.min() == labels.max():
        return Forest(start, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, rows[:, j], "left") for j, e in enumerate(edges)], axis=1)
    flat = binned + np.arange(width) * BINS
    total = np.full(n, start)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, cut = np.zeros(inner, int), np.full(inner, BINS)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            place = ((node - first)[:, None] * width * BINS + flat).ravel()
            histogram = lambda w: np.bincount(place, np.repeat(w, width), count * width * BINS).reshape(count, width, BINS)
            g, h = histogram(slope).cumsum(axis=2), histogram(curve).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g ** 2 / (all_h + smooth)
            gain[(h < least) | (all_h - h < least)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            useful = gain.reshape(count, -1).max(axis=1) > 1e-9
            feature[first:first + count] = best // BINS
            cut[first:first + count] = np.where(useful, best % BINS, BINS)
            node = 2 * node + 1 + (binned[np.arange(n), feature[node]] > cut[node])
        leaf = rate * np.bincount(node - inner, slope, inner + 1) / (np.bincount(node - inner, curve, inner + 1) + smooth)
        total += leaf[node - inner]
        features.append(feature)
        thresholds.append(np.where(cut < BINS - 1, edges[feature, np.minimum(cut, BINS - 2)], np.inf))
        leaves.append(leaf)
    return Forest(start, np.array(features), np.array(thresholds), np.array(leaves))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most_rows: int = 8_000) -> Forest:
    """Fit on about ``most_rows`` labelled texts, chosen by a hash of their ids.

    The bound keeps the training set small enough to broadcast its ids and to fit on the
    driver at any corpus size.  Labels that are neither 0 nor 1 and labels of unknown
    documents are left out.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    count = usable.count()
    draw = F.pmod(F.xxhash64(F.col("_id").cast("string"), F.lit("quality")), F.lit(1 << 30)) / float(1 << 30)
    chosen = usable.where(draw < most_rows / max(count, 1))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    rows = (map_rows(texts, ["_text"], "features array<double>", lambda: lambda text: (text_features(text),),
                     keep=["_id", "_label"]).orderBy("_id", "_label", "features").collect())
    values = np.array([r["features"] for r in rows], float).reshape(len(rows), len(FEATURES))
    return boost(values, np.array([r["_label"] for r in rows], float))


def score_quality(docs: DataFrame, forest: Forest, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default ``doc_id``) of every row with ``score``, the probability
    of label 1.  Only the text is looked at; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def setup() -> Callable[[list[str | None]], tuple]:
        return lambda texts: (shared.value.score(np.array([text_features(t) for t in texts])),)

    return map_slices(docs, [text_col], "score double", setup, keep=keep or ["doc_id"])
