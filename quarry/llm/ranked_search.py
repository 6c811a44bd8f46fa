"""Ranked search: the documents that score highest for each of many items.

All documents are searched, in blocks.  A block is a grid with a row for each term of the items
and a column for each document; a cell's value is the impact of the term in the document.  A
K2-treap holds the grid: a quadtree without empty cells, in which every cell knows the largest
impact inside it.

An item's score of a document is the weighted sum down its rows, so the largest impacts of
the cells that its rows pass through bound the scores of a whole range of documents.  All rows
of an item descend together, from wide ranges to single documents, the most promising ranges
first, and ranges that cannot reach the best documents so far are left out.  Rows are
ordered by how many documents hold the term, so a cell's terms are about equally frequent and
its bound is close.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.rows import map_slices, stored

#: Letters, digits and all bytes of characters beyond ASCII make up terms; A to Z become lower case.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
BLOCK = 8192               # documents in a grid
ITEMS, CHARS = 1000, 4_000_000  # items searched at a time: at most so many, of so many characters
NARROW = 64                # documents in the ranges that are ordered by their bounds
AT_ONCE = 8                # ranges that descend together
#: Place of child 0 to 3 among the children that a cell's mask names, or -1.
PLACE = np.array([[(mask & ((1 << child) - 1)).bit_count() if mask >> child & 1 else -1 for child in range(4)]
                  for mask in range(16)])


def terms_of(text: bytes | bytearray | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return bytes(text or b"").translate(TERM_BYTES).split()


def impact(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How much a term counts in a document where it occurs ``count`` times; ``size`` is 100 for
    a document of average length."""
    return 1_000_000_000 * count // (1000 * count + 12 * size)


class Treap:
    """A K2-treap over the cells ``(rows, columns)`` with their ``values``, all above 0."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.depth = int(max(rows.max(initial=0), columns.max(initial=0), 1)).bit_length()
        codes = np.zeros(len(rows), np.int64)
        for bit in range(self.depth):
            codes |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
        order = np.argsort(codes)
        codes, largest = codes[order], values[order].astype(np.int64)
        # From single cells up to the whole grid: first child, mask of children, largest value.
        # Each level ends with an empty cell, which stands for all that are missing.
        none = np.zeros(1, np.int64)
        self.levels = [(none, none, np.append(largest, 0))]
        for _ in range(self.depth):
            parents = codes >> 2
            first = np.flatnonzero(np.diff(parents, prepend=-1))
            masks = np.bitwise_or.reduceat(1 << (codes & 3), first) if len(first) else none[:0]
            largest = np.maximum.reduceat(largest, first) if len(first) else none[:0]
            self.levels.append((np.append(first, 0), np.append(masks, 0), np.append(largest, 0)))
            codes = parents[first]
        self.levels.reverse()

    def halve(self, level: int, cells: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The cells below ``cells`` (one line for each row, one column for each range) on the
        next level, where each range is cut in two."""
        first, masks, _ = self.levels[level]
        row_half = rows >> (self.depth - level - 1) & 1
        place = PLACE[masks[cells][:, :, None], 2 * row_half[:, None, None] + np.arange(2)]
        missing = len(self.levels[level + 1][2]) - 1
        return np.where(place < 0, missing, first[cells][:, :, None] + place).reshape(len(rows), -1)

    def descend(self, levels: range, cells: np.ndarray, ranges: np.ndarray, rows: np.ndarray, weights: np.ndarray,
                least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cells, ranges and bounds after ``levels``, without ranges whose bound is below ``least``."""
        bounds = np.full(len(ranges), least)
        for level in levels:
            cells = self.halve(level, cells, rows)
            ranges = (2 * ranges[:, None] + np.arange(2)).ravel()
            bounds = weights @ self.levels[level + 1][2][cells]
            good = bounds >= least
            cells, ranges, bounds = cells[:, good], ranges[good], bounds[good]
        return cells, ranges, bounds

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the ``k`` columns with the largest weighted sums of their
        values in ``rows``, if these reach ``least``; equal scores by ascending column."""
        columns = scores = np.zeros(0, np.int64)
        if not len(rows):
            return columns, scores
        wide = max(self.depth - NARROW.bit_length() + 1, 0)
        root = np.zeros((len(rows), 1), np.int64)
        cells, ranges, bounds = self.descend(range(wide), root, np.zeros(1, np.int64), rows, weights, least)
        order = np.argsort(-bounds, kind="stable")
        for at in range(0, len(order), AT_ONCE):
            chosen = order[at:at + AT_ONCE]
            if bounds[chosen[0]] < least:
                break
            _, found, sums = self.descend(range(wide, self.depth), cells[:, chosen], ranges[chosen], rows, weights, least)
            columns, scores = np.append(columns, found), np.append(scores, sums)
            ranked = np.lexsort((columns, -scores))[:k]
            columns, scores = columns[ranked], scores[ranked]
            if len(scores) == k:
                least = max(least, int(scores[-1]))
        return columns, scores


def _batches(items: DataFrame, text_col: str) -> Iterator[list[Row]]:
    """The items in lists of a bounded size."""
    batch, chars = [], 0
    for row in items.toLocalIterator():
        batch.append(row)
        chars += len(row[text_col] or "")
        if len(batch) == ITEMS or chars > CHARS:
            yield batch
            batch, chars = [], 0
    if batch:
        yield batch


def _search_batch(docs: DataFrame, texts: list[str | None], k: int, id_col: str, text_col: str) -> DataFrame:
    """``(item int, id_col, score)``: candidates for the best documents of each text, the ``k``
    best among them."""
    spark = docs.sparkSession
    wanted = [Counter(terms_of((text or "").encode())) for text in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    known = spark.sparkContext.broadcast(vocabulary)

    def counting():
        row_of = known.value.get

        def count(text: bytes | None) -> tuple[int, list[int], list[int]]:
            words = terms_of(text)
            counts = Counter(map(row_of, words))
            del counts[None]
            return len(words), list(counts), list(counts.values())
        return lambda column: tuple(zip(*map(count, column), strict=True))

    counted = stored(map_slices(docs.select(id_col, F.col(text_col).cast("binary").alias("text")), ["text"],
                                "n bigint, terms array<int>, counts array<int>", counting, [id_col]), "terms")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    # The most widespread terms get the first rows.
    row_of = np.empty(len(vocabulary), np.int64)
    row_of[sorted(range(len(vocabulary)), key=lambda t: -holding.get(t, 0))] = np.arange(len(vocabulary))
    weight = lambda term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(term, 0) + 1)))
    queries = []
    for counts in wanted:
        numbers = [vocabulary[t] for t in counts]
        weights = [weight(t) * times for t, times in zip(numbers, counts.values())]
        queries.append((row_of[numbers], np.array(weights, np.int64)))
    shared = spark.sparkContext.broadcast((row_of, queries))

    def grids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Blocks of documents, in the order of their ids."""
        waiting, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                if size + part.num_rows > BLOCK:
                    yield pa.Table.from_batches(waiting)
                    waiting, size = [], 0
                waiting.append(part)
                size += part.num_rows
        if waiting:
            yield pa.Table.from_batches(waiting)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, asked = shared.value
        top = [np.zeros(0, np.int64)] * len(asked)  # the best scores so far, over all blocks of this task
        for block in grids(batches):
            order = pc.sort_indices(block, sort_keys=[("id", "ascending")], null_placement="at_start")
            block = block.take(order).combine_chunks()
            per_doc = pc.list_value_length(block["terms"]).to_numpy()
            columns = np.repeat(np.arange(len(per_doc)), per_doc)
            flat = lambda name: pc.list_flatten(block[name]).to_numpy().astype(np.int64)
            sizes = 75 + 25 * block["n"].to_numpy() * n_docs // max(n_terms, 1)
            treap = Treap(rows[flat("terms")], columns, impact(flat("counts"), sizes[columns]))
            found = []
            for item, (item_rows, weights) in enumerate(asked):
                least = int(top[item][-1]) if len(top[item]) == k else 1
                places, scores = treap.best(item_rows, weights, k, least)
                top[item] = -np.sort(-np.append(top[item], scores))[:k]
                found.append((np.full(len(places), item), places, scores))
            items, places, scores = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(items), block["id"].take(pa.array(places)).combine_chunks(),
                                              pa.array(scores)], names=["item", "id", "score"])

    schema = StructType([StructField("item", LongType()), StructField("id", docs.schema[id_col].dataType),
                         StructField("score", LongType())])
    return counted.where(F.size("terms") > 0).select(F.col(id_col).alias("id"), "n", "terms", "counts").mapInArrow(search, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item_col, rank int, id_col, score)``: the ``k`` documents with the highest scores above
    0 for each row of ``items``, equal scores by ascending id.

    A term's weight falls with the number of documents that hold it; its impact in a document
    rises with its occurrences and falls with the document's length.  Items are searched some at
    a time, so what a task is sent stays bounded however many there are.

    Null and empty texts have no terms and match nothing.  Every row is a document of its own,
    and an item of its own, also if its id is null or repeated.  Empty tables give an empty one.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    results = []
    for batch in _batches(items.select(item_col, item_text_col), item_text_col):
        candidates = _search_batch(docs, [row[item_text_col] for row in batch], k, id_col, text_col)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("id"))
        ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = items.sparkSession.createDataFrame(
            [(i, row[item_col]) for i, row in enumerate(batch)],
            StructType([StructField("item", LongType()), StructField("name", items.schema[item_col].dataType)]))
        results.append(stored(ranked.join(F.broadcast(names), "item").select(
            F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score"), "ranked"))
    if not results:
        return items.select(item_col, F.lit(0).alias("rank"), F.lit(None).cast(docs.schema[id_col].dataType).alias(id_col),
                            F.lit(0).cast("bigint").alias("score")).limit(0)
    return reduce(DataFrame.union, results)
