"""Grouping the spelling variants of words.

Two words are near when one inserted, deleted or replaced character turns one into the other.
Near words are found without comparing words: every word is a path in the trie of all words and
in the trie of all reversed words, and whatever two near words do not share lies between a node
of the first trie and a node of the second.  So each word is looked up under the pair (prefix
node, suffix node) around each of its characters, and around each gap between them:

- two words that meet around a character of both differ by that character replaced;
- a word met around a character, by another around a gap, has that character inserted.

A pair of nodes holds one word at most around a gap, and one for each letter of the alphabet
around a character, however many words there are.

A node's number follows from its parent's number and a letter, so every task numbers nodes alike
without sharing a trie.  The numbers have 61 bits, a pair of them 122: with 10^10 pairs, the odds
that any two different ones are equal stay below 10^-15.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.llm.rows import stored

PRIME = (1 << 61) - 1
FORWARD, BACKWARD = 0x1B873593CC9E2D51, 0x165667B19E3779F9
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with only A to Z in lower case."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def word_occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     letters: str = "A-Za-zÀ-ÿ") -> DataFrame:
    """``(id_col, word)``: every run of ``letters`` of every text, A to Z in lower case.

    Null and empty texts have no words; a repeated row counts again.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{letters}]+"), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def frequent_words(occurrences: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)``: the words of at least ``min_length`` characters that occur at least
    ``min_count`` times."""
    return (occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def path_nodes(letters: np.ndarray, base: int) -> list[int]:
    """Numbers of the trie nodes on the path of a word, from the root on."""
    node, nodes = 1, [1]
    for letter in letters.tolist():
        node = (node * base + letter + 1) % PRIME
        nodes.append(node)
    return nodes


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            letters = np.frombuffer(word.encode("utf-32-le"), "<u4")
            size = len(letters)
            before = np.array(path_nodes(letters, FORWARD))
            after = np.array(path_nodes(letters[::-1], BACKWARD))[::-1]
            repeats = np.zeros(size, bool)
            repeats[1:] = letters[1:] == letters[:-1]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([before, before[:-1]])), pa.array(np.concatenate([after, after[1:]])),
                pa.array(np.full(2 * size + 1, number)), pa.array(np.repeat([True, False], [size + 1, size])),
                pa.array(np.concatenate([np.zeros(size + 1, bool), ~repeats]))],
                names=["before", "after", "number", "gap", "insertable"])


def near_words(numbered: DataFrame) -> DataFrame:
    """``(number, n_near, best)`` for the words ``(number, word)`` that have near words: how many
    there are, and the smallest number among them.

    A character that repeats the one before it is left out where a gap is met, as deleting
    either gives the same word; so each near word is counted once.
    """
    pairs = numbered.select("number", "word").mapInArrow(
        _node_pairs, "before bigint, after bigint, number bigint, gap boolean, insertable boolean")
    met = Window.partitionBy("before", "after")
    ranked = met.orderBy("number")
    smallest = F.min("number").over(met)
    near = F.when(F.col("gap"), F.count_if("insertable").over(met)).otherwise(
        F.count_if(~F.col("gap")).over(met) - 1 + (F.col("insertable") & F.bool_or("gap").over(met)).cast("int"))
    return (pairs.select("number", near.alias("near"), F.when(F.col("number") == smallest, F.lead("number").over(ranked))
                         .otherwise(smallest).alias("best"))
            .where("near > 0").groupBy("number").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for a table of distinct words and their counts.

    ``n_near`` counts the near words.  ``form`` is the most frequent of them, the first by code
    point where several are, if it is at least ``ratio`` (2 or more) times as frequent as the
    word; else it is null.  ``root`` is the end of the chain of forms, or the word itself.

    An empty table gives an empty one; null words are left out.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or chains of forms might not end")
    # Sorting reads its input twice, so the counts are stored first.
    counted = stored(words.select("word", "n").where(F.col("word").isNotNull()), "counts")
    # Numbered from the most frequent word on, so the best of several words is the smallest number.
    ordered = counted.orderBy(F.desc("n"), "word")
    numbered = stored(ordered.withColumn("number", F.monotonically_increasing_id()), "words")
    forms = numbered.select(F.col("number").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = near_words(numbered).join(forms, "best")
    frequent = lambda c: F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c)
    linked = stored(numbered.join(found, "number", "left").select(
        "word", "n", "number", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        frequent("form"), frequent("form_n"), frequent("best")), "forms")

    # Each round doubles the length of the chains that are followed.
    chains = linked.where("best is not null").select("number", F.col("best").alias("top"))
    while True:
        above = chains.select(F.col("number").alias("top"), F.col("top").alias("next"))
        further = stored(chains.join(above, "top", "left").select("number", F.coalesce("next", "top").alias("top"),
                                                                  F.col("next").isNotNull().alias("moved")), "chains")
        chains = further.select("number", "top")
        if further.where("moved").isEmpty():
            break
    roots = chains.join(numbered.select(F.col("number").alias("top"), F.col("word").alias("root")), "top")
    return linked.join(roots.select("number", "root"), "number", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
