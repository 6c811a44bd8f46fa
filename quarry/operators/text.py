"""Text statistics over a DataFrame of lines.

Every operator takes a DataFrame with a string column of lines (``line`` by default)
and returns a DataFrame.  Counting is a
``groupBy().agg(count)``, so Spark combines counts inside each task before the
shuffle and a very frequent word never reaches one reducer as more than one row
per task.  Rankings use ``orderBy().limit(k)``, which Spark plans as a per-task
top-k followed by a merge of at most k rows per task, never a global sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.functions.text import line_ngram_array, ngram_field_array, utf16_length, word_array
from quarry.functions.time import utc_day
from quarry.operators.iterate import saved
from quarry.operators.joins import join_spread, side_by_side


def _keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def in_parts(df: DataFrame, col: str = "line", size: int = 8_000_000) -> DataFrame:
    """``df``, dealt out if need be so that each task gets about ``size`` bytes of text, however large the table.

    Where most keys are rare, such as pairs of words, a task that counts them holds nearly
    everything it reads, so this bounds its memory.  Neighbouring lines stay together, as they
    often share a file.  One pass over the text finds how much each task would get.
    """
    sizes = [r[0] or 0 for r in df.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length(col)).alias("size")).select("size").collect()]
    if max(sizes, default=0) <= size:
        return df
    block = F.shiftright(F.monotonically_increasing_id(), 6)
    return df.withColumn("_block", block).repartition(math.ceil(sum(sizes) / size), "_block").drop("_block")


def tokens(df: DataFrame, col: str = "line", keys: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence: ``(*keys, word)``."""
    return df.select(*_keys(keys), F.explode(word_array(F.col(col))).alias("word"))


def positioned_tokens(df: DataFrame, col: str = "line",
                      keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per word occurrence with its position in the line: ``(*keys, pos, word)``."""
    return df.select(*_keys(keys), F.posexplode(word_array(F.col(col))).alias("pos", "word"))


def ngrams(df: DataFrame, col: str = "line", n: int = 2,
           keys: Sequence[str] = ()) -> DataFrame:
    """One row per n-gram occurrence within a line: ``(*keys, ngram)``.

    The line is split once and its fields are put together after the explode, which is much
    faster than matching each n-gram as :func:`line_ngram_array` does.
    """
    fields = df.select(*_keys(keys), ngram_field_array(F.col(col)).alias("_fields"))
    length = F.greatest(F.size("_fields") - (n - 1), F.lit(0))
    shifted = F.arrays_zip(*[F.slice("_fields", i + 1, length).alias(f"f{i}") for i in range(n)])
    return (fields.select(*_keys(keys), F.explode(shifted).alias("_ngram"))
            .select(*_keys(keys), F.concat_ws(" ", *[F.col(f"_ngram.f{i}") for i in range(n)]).alias("ngram")))


def positioned_ngrams(df: DataFrame, col: str = "line", n: int = 2,
                      keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per n-gram with the index of its first field: ``(*keys, pos, ngram)``."""
    return df.select(*_keys(keys), F.posexplode(line_ngram_array(F.col(col), n)).alias("pos", "ngram"))


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of each word: ``(word, freq)``."""
    return tokens(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def line_term_counts(df: DataFrame, col: str = "line",
                     keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """Occurrences of each word within each line: ``(*keys, word, freq)``.

    The keys must identify a line.  Each line is counted where it stands: its words are sorted,
    and equal ones form a run.  So nothing is shuffled, and a task never holds more than one
    line's words.
    """
    words, starts = F.col("_words"), F.col("_starts")
    places = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1))
    run = lambda start, i: F.struct(
        F.get(words, start).alias("word"),
        (F.coalesce(F.get(starts, i + 1), F.size(words)) - start).cast("bigint").alias("freq"))
    return (df.select(*_keys(keys), F.sort_array(word_array(F.col(col))).alias("_words"))
            .withColumn("_starts", F.filter(places, lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1))))
            .select(*_keys(keys), F.inline_outer(F.transform(starts, run))).where("word IS NOT NULL"))


def merge_term_counts(counts: DataFrame, key: str = "word", freq: str = "freq") -> DataFrame:
    """Sum partial counts per key: ``(key, freq)``.  Over line counts this is the word count."""
    return counts.groupBy(key).agg(F.sum(freq).cast("bigint").alias("freq"))


def word_length_counts(df: DataFrame, col: str = "line") -> DataFrame:
    """Word occurrences by length in UTF-16 code units: ``(length, freq)``."""
    return (tokens(df, col).groupBy(utf16_length(F.col("word")).alias("length"))
            .agg(F.count(F.lit(1)).alias("freq")))


def ngram_counts(df: DataFrame, col: str = "line", n: int = 2) -> DataFrame:
    """Occurrences of each n-gram: ``(ngram, freq)``."""
    return ngrams(in_parts(df.select(col), col), col, n).groupBy("ngram").agg(F.count(F.lit(1)).alias("freq"))


def rank_top_k(counts: DataFrame, key: str, k: int, freq: str = "freq") -> DataFrame:
    """The first k rows by ``freq`` descending, then ``key`` ascending, with ``rank`` 1..k.

    Strings compare by UTF-8 bytes, which is code point order.  ``k <= 0`` gives
    no rows.
    """
    order = [F.desc(freq), F.asc(key)]
    top = counts.select(key, freq).orderBy(*order).limit(max(int(k), 0))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_words(df: DataFrame, k: int = 10, col: str = "line") -> DataFrame:
    """The k most frequent words: ``(word, freq, rank)``."""
    return rank_top_k(word_count(df, col), "word", k)


def most_frequent_word(df: DataFrame, col: str = "line") -> DataFrame:
    """The most frequent word, ties to the smallest word; no row without words."""
    return word_count(df, col).orderBy(F.desc("freq"), F.asc("word")).limit(1)


def top_k_ngrams(df: DataFrame, k: int = 10, n: int = 2, col: str = "line") -> DataFrame:
    """The k most frequent n-grams: ``(ngram, freq, rank)``."""
    return rank_top_k(ngram_counts(df, col, n), "ngram", k)


def word_counts_by_file(df: DataFrame, col: str = "line",
                        file_col: str = "file_path") -> DataFrame:
    """Occurrences of each word in each file: ``(file_path, word, freq)``."""
    return (tokens(in_parts(df.select(file_col, col), col), col, [file_col]).groupBy(file_col, "word")
            .agg(F.count(F.lit(1)).alias("freq")))


def document_frequency(df: DataFrame, col: str = "line",
                       file_col: str = "file_path") -> DataFrame:
    """Per word, the number of distinct files holding it and its total count.

    Two balanced aggregations: first by (file, word), then by word.  A word found
    in every file reaches the second shuffle as one partial row per task.
    """
    per_file = word_counts_by_file(df, col, file_col)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"),
                                        F.sum("freq").cast("bigint").alias("freq"))


def tf_idf_by_file(df: DataFrame, col: str = "line", file_col: str = "file_path") -> DataFrame:
    """``(file_path, word, freq, n_files, tf_idf)``: each word's count in each file,
    the files holding it, and ``freq * ln(files / n_files)`` over all files of ``df``.

    The per-file counts are made once and stored.  They meet the per-word file counts
    in a join on the word that leaves the rows of words found in many files where they
    are; the number of files is a scalar subquery, so nothing passes through the driver.
    """
    per_file = saved(word_counts_by_file(df, col, file_col))
    spread = saved(per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"), F.count(F.lit(1)).alias("n_rows")))
    n_files = df.select(F.count_distinct(F.col(file_col)).cast("double").alias("n")).scalar()
    return (join_spread(per_file, spread, "word", "n_rows")
            .select(file_col, "word", "freq", "n_files",
                    (F.col("freq") * F.log(n_files / F.col("n_files"))).alias("tf_idf")))


def corpus_totals(df: DataFrame, col: str = "line", file_col: str = "file_path") -> DataFrame:
    """One row: ``n_lines, n_null_lines, n_words, n_distinct_words, n_files``.

    The line statistics and the distinct-word count are two separate aggregations
    put side by side as one-row results, so Spark does not expand rows for two
    distinct aggregates in one pass.
    """
    line_stats = df.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col(col).isNull()).alias("n_null_lines"),
        F.coalesce(F.sum(F.when(F.col(col).isNotNull(), F.size(word_array(F.col(col))))), F.lit(0)).cast("bigint").alias("n_words"),
        F.count_distinct(F.col(file_col)).alias("n_files"),
    )
    distinct_words = (tokens(df, col).distinct()
                      .agg(F.count(F.lit(1)).alias("n_distinct_words")))
    return side_by_side(line_stats, distinct_words).select(
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_null_lines", F.lit(0)).cast("bigint").alias("n_null_lines"),
        F.col("n_words").cast("bigint").alias("n_words"),
        F.col("n_distinct_words").cast("bigint").alias("n_distinct_words"),
        F.col("n_files").cast("bigint").alias("n_files"),
    )


def late_lines_by_day(df: DataFrame, written: str = "written_at", arrived: str = "arrived_at",
                      late_after_seconds: int = 86_400) -> DataFrame:
    """Per UTC writing day: lines, lines later than a day, largest delay in whole seconds."""
    delay_us = F.unix_micros(F.col(arrived)) - F.unix_micros(F.col(written))
    return (df.select(utc_day(F.col(written)).alias("day"), delay_us.alias("_delay_us"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("_delay_us") > late_after_seconds * 1_000_000).alias("n_late"),
                 F.floor(F.max("_delay_us") / 1_000_000).cast("bigint").alias("max_delay_seconds")))
