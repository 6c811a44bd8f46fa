"""Probability of texts under a subword model that sums over all segmentations.

The pieces of an existing vocabulary are the units.  A text can be cut into them in many
ways, and its probability is the sum over all of them, found by a forward recursion in log
space.  The vocabulary's own scores give the first weight of each piece; one pass of
expectation and maximisation over the word counts of the training texts then sets the weights
to how often each piece is used in that corpus.

Pieces do not reach over white space, so a text's probability is the product of those of its
words.  A plain add-one word model over the same counts is reported beside it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.pieces import MARK, Vocabulary, read_vocabulary
from quarry.llm.rows import map_rows, stored

END = "</s>"
FLUSH_WORDS = 300_000
FREQUENT_WORDS = 200_000
LN10 = math.log(10)
SHORT = 48
TINY = 1e-250


@dataclass
class Beginnings:
    """What was summed up for every beginning of the last word.

    A word starts from what it shares with the one before, so sorted words take less time.
    """
    word: str = ""
    reach: list[float] = field(default_factory=lambda: [1.0])
    ends: list = field(default_factory=lambda: [[]])

    def turn_to(self, word: str) -> None:
        """Forget all that does not hold for ``word``."""
        shared = 0
        for old, new in zip(self.word, word):
            if old != new:
                break
            shared += 1
        self.word = word
        del self.reach[shared + 1:], self.ends[shared + 1:]


@dataclass(frozen=True)
class Lattice:
    """Log weights of pieces; characters without a piece fall back to their bytes."""
    weights: dict[str, float]
    longest: int

    @cached_property
    def chances(self) -> dict[str, float]:
        return {piece: math.exp(weight) for piece, weight in self.weights.items()}

    def arcs(self, word: str, weights: dict[str, float],
             ends: list | None = None) -> list[list[tuple[int, float, tuple[str, ...]]]]:
        """For every end in ``word``, the pieces that end there: start, weight, pieces.

        ``ends`` may hold those of a beginning of ``word``; it is then completed.
        """
        longest = self.longest
        ends = [[]] if ends is None else ends
        for end in range(len(ends), len(word) + 1):
            found = [(start, weights[piece], (piece,)) for start in range(max(0, end - longest), end)
                     if (piece := word[start:end]) in weights]
            if word[end - 1] not in weights:
                spelt = tuple(f"<0x{b:02X}>" for b in word[end - 1].encode("utf-8", "replace"))
                both = (weights[b] for b in spelt)
                found.append((end - 1, sum(both) if weights is self.weights else math.prod(both), spelt))
            ends.append(found)
        return ends

    def log_probability(self, word: str, last: Beginnings | None = None) -> float:
        """Natural log of the probability of one word, its leading mark included.

        Probabilities of ordinary words are added up as they are; where they would become
        too small for a double, the recursion runs in log space.
        """
        word = MARK + word
        if len(word) <= SHORT:
            chances, longest = self.chances, self.longest
            last = last or Beginnings()
            last.turn_to(word)
            reach = last.reach
            for end in range(len(reach), len(word) + 1):
                total = 0.0
                for start in range(max(0, end - longest), end):
                    piece = word[start:end]
                    if piece in chances:
                        total += reach[start] * chances[piece]
                if word[end - 1] not in chances:
                    total += reach[-1] * math.prod(chances[f"<0x{b:02X}>"] for b in word[end - 1].encode("utf-8", "replace"))
                reach.append(total)
            if reach[-1] > TINY:
                return math.log(reach[-1])
        return self._log_reach(self.arcs(word, self.weights))[-1]

    def _log_reach(self, ends: list) -> list[float]:
        """Log probability of every beginning of a word, summed over segmentations."""
        reach = [0.0]
        for found in ends[1:]:
            terms = [reach[start] + weight for start, weight, _ in found]
            top = max(terms)
            reach.append(top + math.log(sum([math.exp(t - top) for t in terms])))
        return reach

    def add_expected_pieces(self, word: str, n: int, used: dict[str, float], last: Beginnings | None = None) -> None:
        """Add to ``used`` how often each piece is expected in ``n`` times ``word``, over all
        its segmentations."""
        word = MARK + word
        if len(word) <= SHORT:
            last = last or Beginnings()
            last.turn_to(word)
            ends, reach = self.arcs(word, self.chances, last.ends), last.reach
            for arcs in ends[len(reach):]:
                reach.append(sum([reach[start] * chance for start, chance, _ in arcs]))
            if reach[-1] > TINY:
                rest = [0.0] * (len(ends) - 1) + [n / reach[-1]]
                for end in range(len(ends) - 1, 0, -1):
                    after = rest[end]
                    if after:
                        for start, chance, pieces in ends[end]:
                            through = chance * after
                            rest[start] += through
                            for piece in pieces:
                                used[piece] += reach[start] * through
                return
        ends = self.arcs(word, self.weights)
        reach = self._log_reach(ends)
        rest = [-math.inf] * (len(ends) - 1) + [0.0]
        for end in range(len(ends) - 1, 0, -1):
            for start, weight, pieces in ends[end]:
                after = weight + rest[end]
                low, high = sorted((rest[start], after))
                rest[start] = high + math.log1p(math.exp(low - high)) if low > -math.inf else high
                for piece in pieces:
                    used[piece] += n * math.exp(reach[start] + after - reach[-1])


def vocabulary_lattice(vocabulary: Vocabulary) -> Lattice:
    """First weights from the vocabulary's scores.

    A unigram model's scores are log probabilities.  Those of a merge model only rank the
    pieces; frequencies by rank follow Zipf's law, so rank ``r`` weighs ``1 / (r + 10)``.
    Bytes share the weight of the last rank.
    """
    spelt = [f"<0x{b:02X}>" for b in range(256)]
    usable = [p for p in vocabulary.scores if MARK not in p.lstrip(MARK) and not p.startswith(MARK * 2)]
    usable = list(dict.fromkeys([*usable, MARK]))
    if vocabulary.merges:
        order = sorted(usable, key=lambda p: (len(p) > 1, -vocabulary.scores.get(p, 0.0), p))
        weights = {p: -math.log(r + 10) for r, p in enumerate(order)}
    else:
        weights = {p: vocabulary.scores.get(p, 0.0) for p in usable}
    least = min(weights.values())
    weights.update({b: least for b in spelt})
    return _normalised({p: math.exp(w) for p, w in weights.items()}, vocabulary.longest)


def _normalised(shares: dict[str, float], longest: int) -> Lattice:
    total = math.log(sum(shares.values()))
    return Lattice({p: math.log(s) - total for p, s in shares.items()}, longest)


def count_words(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """``(word binary, n, uses)``: occurrences of every lower-cased (A-Z) word, in the rows
    where ``training`` is true and in all.

    Each task counts what it reads and hands its counts on when they grow large, so a
    frequent word is shuffled a few times per task, not once per occurrence.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned: Counter = Counter()
        others: Counter = Counter()

        def flushed(counts: Counter, of: int) -> pa.RecordBatch:
            uses = pa.array(counts.values(), pa.int64())
            batch = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), uses if of else pa.array([0] * len(uses), pa.int64()), uses],
                names=["word", "n", "uses"])
            counts.clear()
            return batch
        for batch in batches:
            for value, train in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = learned if train else others
                counts.update((value.as_py() or "").encode("utf-8", "replace").lower().split())
                if len(counts) >= FLUSH_WORDS:
                    yield flushed(counts, train)
        yield flushed(learned, True)
        yield flushed(others, False)

    return (docs.select(text_col, F.coalesce(training, F.lit(False)).alias("_train"))
            .mapInArrow(run, "word binary, n bigint, uses bigint")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))


def learn_weights(words: DataFrame, n_texts: int, first: Lattice, smooth: float = 0.1) -> Lattice:
    """Weights by the expected use of each piece in ``(word, n)``, the end of a text included.

    ``smooth`` is added to every piece, so none becomes impossible.
    """
    shared = words.sparkSession.sparkContext.broadcast(first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: dict[str, float] = defaultdict(float)
        last = Beginnings()
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shared.value.add_expected_pieces(word.decode("utf-8", "replace"), n, used, last)
        yield pa.RecordBatch.from_arrays([pa.array(used.keys(), pa.string()), pa.array(used.values(), pa.float64())],
                                         names=["piece", "used"])

    # One row per piece of the vocabulary reaches the driver.
    used = {r["piece"]: r["used"] for r in words.select("word", "n").mapInArrow(run, "piece string, used double")
            .groupBy("piece").agg(F.sum("used").alias("used")).collect()}
    shares = {p: used.get(p, 0.0) + smooth for p in first.weights}
    return _normalised({**shares, END: n_texts + smooth}, first.longest)


def frequent_words(words: DataFrame, most: int = FREQUENT_WORDS) -> DataFrame:
    """The rows of the most used words, at most ``most`` of them.

    Uses are summed up in steps of a twelfth of a factor of two to find how frequent a word
    must be, so nothing is sorted.
    """
    step = F.floor(12 * F.log2("uses")).cast("int")
    left, least = most, None
    for r in words.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect():
        left -= r["words"]
        if left < 0:
            break
        least = r["step"]
    return words.where(F.lit(False) if least is None else step >= least)


def score_texts(docs: DataFrame, model_path: str, training: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    Rows where ``training`` is true are learned from; all are scored.  Tokens are the words
    of the lower-cased (A-Z) text and one end.  ``n_known`` of them occur in training texts,
    which have ``train_tokens``.  ``base_score`` sums the tokens' log10 probabilities with
    add-one smoothing; ``score`` is the subword model's log10 probability of the text.  Null
    texts count as empty.  Rows with a null or repeated id are scored like any other.

    Every distinct word is scored once.  Frequent words are then looked up within each task;
    only the others are joined with their scores, so the shuffle carries the rare words.
    """
    spark = docs.sparkSession
    words = stored(count_words(docs, training, text_col).sortWithinPartitions("word"), "words")
    n_texts = docs.where(training).count()
    row = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    train_tokens, distinct = row["n"] + n_texts, row["v"] + (n_texts > 0)
    lattice = learn_weights(words.where("n > 0"), n_texts, vocabulary_lattice(read_vocabulary(model_path)))
    model = spark.sparkContext.broadcast(lattice)
    total = math.log10(train_tokens + distinct + 1)

    def word_scores() -> Callable[[bytes], tuple]:
        last = Beginnings()
        return lambda word: (model.value.log_probability(word.decode("utf-8", "replace"), last) / LN10,)

    scores = stored(map_rows(words, ["word"], "part double", word_scores, keep=["word", "n", "uses"])
                    .withColumn("base", F.log10(F.col("n") + 1) - total), "word-scores")
    frequent = spark.sparkContext.broadcast(
        {bytes(r["word"]): (r["part"], r["base"], r["n"] > 0) for r in frequent_words(scores).collect()})
    end = (lattice.weights[END] / LN10, math.log10(n_texts + 1) - total, n_texts > 0)

    def setup() -> Callable[[str | None], tuple]:
        known = frequent.value

        def score(text: str | None) -> tuple:
            words = (text or "").encode("utf-8", "replace").lower().split()
            found = [known.get(word) for word in words]
            rare = Counter([word for word, values in zip(words, found) if values is None])
            parts, bases, seen = zip(end, *[values for values in found if values])
            return (len(words) + 1, sum(seen), math.fsum(bases), math.fsum(parts),
                    [{"word": word, "times": times} for word, times in rare.items()])
        return score

    numbered = docs.select(id_col, text_col, F.monotonically_increasing_id().alias("_row"))
    scored = stored(map_rows(numbered, [text_col],
                             "n_tokens bigint, seen bigint, bases double, parts double, "
                             "rare array<struct<word: binary, times: bigint>>", setup, keep=[id_col, "_row"]),
                    "scored")
    times = F.col("times")
    looked_up = (scored.select("_row", F.explode("rare").alias("r")).select("_row", "r.word", "r.times")
                 .join(scores, "word").groupBy("_row")
                 .agg(F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("more"),
                      F.sum(times * F.col("base")).alias("more_base"), F.sum(times * F.col("part")).alias("more_part")))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.drop("rare").join(looked_up, "_row", "left").select(
        id_col, "n_tokens", plus("seen", "more").alias("n_known"), F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        plus("bases", "more_base").alias("base_score"), plus("parts", "more_part").alias("score"))
