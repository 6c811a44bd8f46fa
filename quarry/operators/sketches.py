"""Approximate word statistics in bounded memory.

* Distinct words: HyperLogLog++ (``approx_count_distinct``), one small register
  array per task merged in one step.
* Word frequencies: a count-min sketch built with DataFrame operations.  Each word
  occurrence adds one to a cell ``(row, bucket)`` in each of ``depth`` hash rows;
  the sketch is a ``groupBy(row, bucket).count()`` whose size is at most
  ``depth x width`` cells, fixed by the error parameters and not by the data, so it
  is safe to broadcast.  A word's estimate is the smallest of its cells: never
  below the true count, and above it by at most ``e / width x N`` with probability
  ``1 - exp(-depth)`` per word.
* Heavy hitters: a Misra-Gries summary per partition (at most ``capacity`` words),
  merged by summing.  Summaries are mergeable: the merged count of a word is at
  most its true count and at least the true count minus ``N / (capacity + 1)``.
  Each partition sends at most ``capacity`` rows to the merge, however skewed the
  words are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from quarry.operators.text import tokens


def approx_distinct_words(df: DataFrame, col: str = "line", lg_k: int = 16) -> DataFrame:
    """One row ``n_distinct_words_est``: estimate of the distinct words from a HyperLogLog
    sketch with ``2 ** lg_k`` registers; 0 without words."""
    return tokens(df, col).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("word", F.lit(lg_k))), F.lit(0)).cast("bigint")
        .alias("n_distinct_words_est"))


def _cells(words: DataFrame, depth: int, width: int) -> DataFrame:
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    return (words.select("word", rows)
            .select("word", "row", F.pmod(F.xxhash64("row", "word"), F.lit(width)).alias("bucket")))


def count_min_sketch(words: DataFrame, depth: int, width: int) -> DataFrame:
    """``(row, bucket, count)`` of a count-min sketch over the ``word`` column; at most
    ``depth x width`` rows, aggregated map-side before the shuffle."""
    return (_cells(words, depth, width).groupBy("row", "bucket")
            .agg(F.count(F.lit(1)).alias("count")))


def sketch_size(eps: float, delta: float) -> tuple[int, int]:
    """``(depth, width)`` for an overcount of at most ``eps x N`` with probability
    ``1 - delta`` per word."""
    return max(1, math.ceil(math.log(1.0 / delta))), max(1, math.ceil(math.e / eps))


def approx_word_frequency(df: DataFrame, col: str = "line", eps: float = 0.0005,
                          delta: float = 0.005) -> DataFrame:
    """``(word, freq_est)`` for every distinct word, from a count-min sketch.

    The distinct words are hash-partitioned by word once; probing the broadcast
    sketch and taking each word's smallest cell keeps that partitioning, so the
    minimum needs no further shuffle.
    """
    depth, width = sketch_size(eps, delta)
    words = tokens(df, col)
    sketch = count_min_sketch(words, depth, width)
    probes = _cells(words.select("word").distinct(), depth, width)
    return (probes.join(F.broadcast(sketch), ["row", "bucket"])
            .groupBy("word").agg(F.min("count").cast("bigint").alias("freq_est")))


def _misra_gries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch["word"].value_counts(), fill_value=0)
            if len(counts) > 4 * capacity:
                counts = _prune(counts, capacity)
        if len(counts) > capacity:
            counts = _prune(counts, capacity)
        yield pd.DataFrame({"word": counts.index.astype(object), "count": counts.to_numpy(dtype="int64")})

    return summarise


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries decrement: subtract the (capacity + 1)-th largest count from every
    count, down to 0 at least, and keep ``capacity`` words.  Words left with 0 stay while
    there is room, so a flat corpus still yields as many words as are asked for."""
    cut = counts.nlargest(capacity + 1).iloc[-1]
    return (counts - cut).clip(lower=0).nlargest(capacity)


def heavy_hitters(words: DataFrame, capacity: int) -> DataFrame:
    """``(word, freq_est)``: merged Misra-Gries summaries of the ``word`` column.

    Every word with more than ``N / (capacity + 1)`` occurrences is present, and each
    estimate is at most ``N / (capacity + 1)`` below the true count.
    """
    partial = words.select("word").mapInPandas(_misra_gries(capacity), "word STRING, count BIGINT")
    return partial.groupBy("word").agg(F.sum("count").cast("bigint").alias("freq_est"))


def approx_top_k_words(df: DataFrame, k: int = 10, col: str = "line", eps: float = 0.0005) -> DataFrame:
    """``(word, freq_est)``: about the k most frequent words, each estimate within
    ``eps x N`` of the true count; the summaries hold ``ceil(1 / eps)`` words per
    partition, so memory does not grow with the data."""
    capacity = max(int(k), math.ceil(1.0 / eps))
    summary = heavy_hitters(tokens(df, col), capacity)
    return summary.orderBy(F.desc("freq_est"), F.asc("word")).limit(max(int(k), 0))
