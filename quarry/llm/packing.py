"""Packing tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest.  What remains is bin
packing, solved on the histogram of lengths: however many documents there are, there are at
most as many different lengths as a sequence has tokens.  The plan says which lengths fill a
sequence and how many sequences are filled that way; Spark then deals the pieces out.

The plan comes from bin completion: the largest remaining piece opens a sequence, the
fillings of the space around it are enumerated without those that another one dominates,
and branches are cut when their waste could no longer beat the best plan so far.  Best-fit
decreasing gives the first plan to beat.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from quarry.llm.memory import Remembered
from quarry.llm.rows import map_rows, stored

PUNCTUATION = ".,;:!?#%&$*|"
#: One way to fill sequences: ``(count, ((length, times), ...))``, the lengths descending.
Pattern = tuple[int, tuple[tuple[int, int], ...]]


# Tokenising

@cache
def word_encoder(tokenizer_json: str) -> Callable[[str | None], bytes]:
    """A function from text to token ids, as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and split letters from punctuation: the ids of a
    text are those of its words in a row, and those of ``word,`` are those of ``word`` and
    ``,``.  Frequent words are then encoded once per Python process.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = tokenizer.model
    lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"

    def encode_word(word: str) -> bytes:
        if word.isascii() and word.isalpha():  # one piece for the model, with nothing else to normalise
            lower = word.lower() if lowers else word
            return words[lower] if lower != word else np.array([t.id for t in model.tokenize(word)], "<u4").tobytes()
        stem = word.rstrip(PUNCTUATION)
        # Some capitals become a letter and a mark, which would go with the punctuation.
        if stem != word and stem.lower().isalpha():
            return words[stem] + words[word[len(stem):]]
        return np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    words = Remembered(encode_word)
    return lambda text: b"".join(map(words.__getitem__, (text or "").replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0, keep: list[str] | None = None) -> DataFrame:
    """``(id_col, piece int, start, length, ids binary)``: each document's token ids and
    ``end_id``, in pieces of ``capacity`` tokens of which the last may be shorter.  The
    columns ``keep`` follow the id.

    A null or empty text is the one token ``end_id``.  ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def setup() -> Callable[[str | None], tuple]:
        encode = word_encoder(shared.value)

        def cut(text: str | None) -> tuple:
            ids = encode(text) + end
            step = 4 * capacity
            return ([{"piece": i, "start": i * capacity, "length": len(ids[at:at + step]) // 4, "ids": ids[at:at + step]}
                     for i, at in enumerate(range(0, len(ids), step))],)
        return cut

    made = map_rows(docs, [text_col], "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>",
                    setup, keep=(kept := [id_col, *(keep or [])]))
    return made.select(*kept, F.explode("pieces").alias("_p")).select(*kept, "_p.*")


# Planning

def best_fit(counts: Counter, capacity: int) -> list[Pattern]:
    """Best-fit decreasing: each piece goes to the fullest sequence that still has room."""
    open_bins: dict[int, list[tuple[Counter, int]]] = {}  # room left: [(content, bins)]
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = next((r for r in rooms[_first_at_least(rooms, length):]), None)
            if at is None:
                per_bin = min(capacity // length, left)
                times = left // per_bin
                content, room = Counter({length: per_bin}), capacity - per_bin * length
            else:
                content, bins = open_bins[at].pop()
                fits = at // length
                if left >= fits:
                    per_bin, times = fits, min(bins, left // fits)
                else:
                    per_bin, times = left, 1
                if bins > times:
                    open_bins[at].append((content, bins - times))
                if not open_bins[at]:
                    del open_bins[at]
                    rooms.remove(at)
                content = content + Counter({length: per_bin})
                room = at - per_bin * length
            left -= per_bin * times
            if room not in open_bins:
                open_bins[room] = []
                rooms.insert(bisect_right(rooms, room), room)
            open_bins[room].append((content, times))
    return [(n, tuple(sorted(c.items(), reverse=True))) for bins in open_bins.values() for c, n in bins]


def _first_at_least(rooms: list[int], length: int) -> int:
    return bisect_right(rooms, length - 1)


def fillings(lengths: list[int], counts: Counter, room: int, slack: int, limit: int) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Undominated ways to fill ``room``, as ``(waste, lengths)``, wasting at most ``slack``.

    Longer pieces are tried first.  A filling is dominated when a piece left out would fit
    into its waste; such fillings are never built, as the search stops only where nothing
    more fits.  At most ``limit`` steps are taken.
    """
    smallest = lengths[-1] if lengths else room + 1
    steps = 0
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
    while stack and steps < limit:
        steps += 1
        i, space, chosen = stack.pop()
        while i < len(lengths) and lengths[i] > space:
            i += 1
        if i == len(lengths) or space < smallest:
            if space <= slack:
                yield space, chosen
            continue
        length = lengths[i]
        most = min(space // length, counts[length])
        # Pushed from few to many, so the fullest choice is looked at first.
        for k in range(most + 1):
            stack.append((i + 1, space - k * length, chosen + (length,) * k))


def bin_completion(counts: Counter, capacity: int, branches: int = 3, steps: int = 400,
                   nodes: int = 4_000) -> list[Pattern]:
    """A plan with as few sequences as the search finds.

    Starts from :func:`best_fit` and stops when a plan reaches the bound of full sequences
    or after ``nodes`` branches; ``branches`` fillings are followed for each sequence and
    ``steps`` limits the enumeration of one.  Equal sequences are made together.
    """
    total = sum(length * n for length, n in counts.items())
    bound = max(-(-total // capacity), sum(n for length, n in counts.items() if 2 * length > capacity))
    best = best_fit(counts, capacity)
    best_bins = sum(n for n, _ in best)
    visited = 0

    def options(left: Counter, slack: int) -> list[tuple[int, Counter]]:
        largest = max(left)
        rest = left - Counter([largest])
        lengths = sorted((x for x in rest if x <= capacity - largest), reverse=True)
        found: dict[tuple[int, ...], int] = {}
        for waste, chosen in fillings(lengths, rest, capacity - largest, slack, steps):
            found[chosen] = waste
            if waste == 0 and len(found) >= branches:
                break
        ranked = sorted(found.items(), key=lambda x: (x[1], len(x[0])))[:branches]
        return [(waste, Counter((largest, *chosen))) for chosen, waste in ranked]

    # Depth first with an own stack: plans can be thousands of patterns deep.
    stack: list[tuple[Counter, list[Pattern], int, int]] = [(Counter(counts), [], 0, 0)]
    while stack and best_bins > bound and visited < nodes:
        left, plan, bins, wasted = stack.pop()
        visited += 1
        if not left:
            if bins < best_bins:
                best, best_bins = plan, bins
            continue
        slack = (best_bins - 1) * capacity - total - wasted
        if slack < 0:
            continue
        following = []
        for waste, content in options(left, min(slack, capacity)):
            times = min(left[x] // n for x, n in content.items())
            if waste:
                times = min(times, max(slack // waste, 1))
            after = Counter({x: left[x] - n * times if (n := content.get(x, 0)) else left[x] for x in left})
            following.append((+after, [*plan, (times, tuple(sorted(content.items(), reverse=True)))],
                              bins + times, wasted + waste * times))
        stack.extend(reversed(following))
    return best


# Dealing out

def _slots(plan: list[Pattern]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, runs of its pieces: first rank, pieces per sequence, first sequence
    and offset there."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: Counter = Counter()
    sequence = 0
    for times, content in plan:
        offset = 0
        for length, per_bin in content:
            runs.setdefault(length, []).append((used[length], per_bin, sequence, offset))
            used[length] += per_bin * times
            offset += per_bin * length
        sequence += times
    return {length: tuple(np.array(c, np.int64) for c in zip(*rows)) for length, rows in runs.items()}


def pack(pieces: DataFrame, key_cols: list[str], length_col: str = "length", capacity: int = 2048,
         spread: Column | None = None) -> DataFrame:
    """``(key_cols, length_col, sequence_id, offset)``: a place for every piece.

    Lengths must lie between 1 and ``capacity``.  Each sequence is filled from offset 0
    without gaps.  Pieces of one length are interchangeable; they are numbered within
    many small groups, so a length that is very frequent is not numbered in one task.  The
    hash ``spread`` chooses the group, by default that of the keys.
    """
    spread = F.xxhash64(*key_cols) if spread is None else spread
    rows = stored(pieces.select(*key_cols, F.col(length_col).cast("bigint").alias(length_col),
                                F.pmod(spread, F.lit(256)).cast("int").alias("_salt")), "lengths")
    groups = rows.groupBy(length_col, "_salt").agg(F.count(F.lit(1)).alias("n")).orderBy(length_col, "_salt").collect()
    counts: Counter = Counter()
    first: dict[tuple[int, int], int] = {}
    for r in groups:
        if not 1 <= r[length_col] <= capacity:
            raise ValueError(f"a piece of {r[length_col]} tokens does not fit a sequence of {capacity}")
        first[r[length_col], r["_salt"]] = counts[r[length_col]]
        counts[r[length_col]] += r["n"]
    shared = rows.sparkSession.sparkContext.broadcast((first, _slots(bin_completion(counts, capacity))))
    within = F.row_number().over(Window.partitionBy(length_col, "_salt").orderBy(*key_cols)) - 1

    def setup() -> Callable[[int, int, int], tuple]:
        starts, slots = shared.value

        def place(length: int, salt: int, number: int) -> tuple:
            ranks, per_bin, sequences, offsets = slots[length]
            rank = starts[length, salt] + number
            run = int(np.searchsorted(ranks, rank, "right")) - 1
            nth, slot = divmod(rank - int(ranks[run]), int(per_bin[run]))
            return int(sequences[run]) + nth, int(offsets[run]) + slot * length
        return place

    return map_rows(rows.withColumn("_number", within), [length_col, "_salt", "_number"],
                    "sequence_id bigint, offset bigint", setup, keep=[*key_cols, length_col])


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0, result: Column | None = None) -> DataFrame:
    """Pieces of :func:`token_pieces` with ``sequence_id`` and ``offset``.

    ``result`` is what to return of a piece in place of its ``ids``, such as a checksum of them;
    the ids are then neither stored nor shuffled.

    Every row is packed, also those with a null or repeated id: rows are numbered when their
    pieces are stored.  The numbers depend on how the rows are partitioned, so they decide
    places only among rows that their ids do not tell apart.
    """
    numbered = docs.select(id_col, text_col, F.monotonically_increasing_id().alias("_row"))
    made = token_pieces(numbered, tokenizer_path, id_col, text_col, capacity, end_id, ["_row"])
    result = F.col("ids") if result is None else result
    pieces = stored(made.select(id_col, "_row", "piece", "start", "length", result), "pieces")
    spread = F.xxhash64(id_col, "piece", F.when(F.col(id_col).isNull(), F.col("_row")))
    places = pack(pieces, [id_col, "piece", "_row"], "length", capacity, spread).drop("length", id_col)
    return pieces.join(places, ["_row", "piece"]).select(
        id_col, "piece", "start", "length", pieces.columns[-1], "sequence_id", "offset")
