"""Words and word pairs that stand out: fixed phrases, and words on the rise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.functions.text import word_array
from quarry.functions.time import utc_day
from quarry.operators.iterate import saved
from quarry.operators.joins import join_spread
from quarry.operators.text import in_parts


def pair_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(left_word, right_word, freq)`` for words that follow each other in a line."""
    words = in_parts(lines.select(col), col).select(word_array(F.col(col)).alias("w")).where(F.size("w") > 1)
    rest = F.size("w") - 1
    pair = F.explode(F.arrays_zip(F.slice("w", 1, rest).alias("l"), F.slice("w", 2, rest).alias("r"))).alias("p")
    return (words.select(pair).groupBy(F.col("p.l").alias("left_word"), F.col("p.r").alias("right_word"))
            .agg(F.count(F.lit(1)).alias("freq")))


def _evidence(observed: Column, expected: Column) -> Column:
    return F.when(observed == 0, 0.0).otherwise(observed * F.ln(observed / expected))


def collocations(lines: DataFrame, col: str = "line", min_score: float = 10.83, frequent: int = 10_000) -> DataFrame:
    """``(left_word, right_word, freq, score)``: pairs that stand together more often than
    chance, by the log-likelihood ratio of their two-by-two table.

    10.83 is exceeded by chance once in a thousand pairs.  A null line has no words.

    The totals of the ``frequent`` right words with the most pairs are broadcast.  With its left
    word's total known too, a pair has its score; with any other right word it scores highest if
    that word stands nowhere else.  Pairs that fail even so are dropped before they are sent to
    meet their right word's total.
    """
    pairs = saved(pair_counts(lines, col))
    left, right = (saved(pairs.groupBy(f"{side}_word").agg(F.sum("freq").alias(f"_{side}"), F.count(F.lit(1)).alias("n_rows")))
                   for side in ("left", "right"))
    total = left.agg(F.coalesce(F.sum("_left"), F.lit(0))).first()[0]
    # As doubles: products of two counts can exceed 64 bits.
    k, a, b, n = F.col("freq").cast("double"), F.col("_left").cast("double"), F.col("_right").cast("double"), F.lit(float(total))
    score = lambda b: 2 * (_evidence(k, a * b / n) + _evidence(a - k, a * (n - b) / n) + _evidence(b - k, (n - a) * b / n)
                           + _evidence(n - a - b + k, (n - a) * (n - b) / n))
    known = right.orderBy(F.desc("n_rows"), "right_word").limit(frequent).drop("n_rows")
    least = F.coalesce(b, k)
    # The margin is for rounding.
    pairs = saved(join_spread(pairs, left, "left_word", "n_rows").join(F.broadcast(known), "right_word", "left")
                  .where((k > a * least / n) & (score(least) >= min_score - 0.01)).drop("_right"))
    pairs = join_spread(pairs, right, "right_word", "n_rows")
    return (pairs.where(k > a * b / n).select("left_word", "right_word", "freq", score(b).alias("score"))
            .where(F.col("score") >= min_score))


def next_words(lines: DataFrame, k: int = 3, col: str = "line", discount: float = 0.75) -> DataFrame:
    """``(word, rank, next_word, probability)``: the ``k`` words most likely to follow each word
    that another one follows, ties by word.

    Each count of a pair gives up ``discount``; what a word saves that way is shared out by how
    many different words each next word follows (Kneser and Ney's smoothing).  So a word never seen
    after ``word`` can rank too, but only one of the ``k`` that follow the most different words:
    no others are added to the pairs.

    Most pairs are rare ones of a word that has ``k`` far more frequent ones.  Those that could not
    rank even if their right word were the most versatile of all are dropped before they are sent
    to meet their right word's count.
    """
    pairs = saved(pair_counts(lines, col))
    n_rows = F.count(F.lit(1)).alias("n_rows")
    right = saved(pairs.groupBy("right_word").agg(F.count(F.lit(1)).alias("_lefts"), n_rows))
    n_pairs = F.lit(float(right.agg(F.sum("_lefts")).first()[0] or 1))
    versatile = right.orderBy(F.desc("_lefts"), "right_word").limit(k).collect()
    unseen = F.array(*[F.when(~F.max(F.col("right_word") == r["right_word"]), F.struct(F.lit(r["right_word"]), F.lit(r["_lefts"])))
                       for r in versatile]).cast("array<struct<right_word:string,_lefts:bigint>>")
    # The count of each word's k-th most frequent pair, unless it is 1: no pair has less.
    by_freq = Window.partitionBy("left_word").orderBy(F.desc("freq"))
    kth = (pairs.where("freq > 1").select("left_word", F.col("freq").alias("_kth"), F.row_number().over(by_freq).alias("place"))
           .where(F.col("place") == k).drop("place"))
    left = saved(pairs.groupBy("left_word").agg(F.sum("freq").alias("_total"), F.count(F.lit(1)).alias("_rights"), n_rows, unseen.alias("_unseen"))
                 .join(kth, "left_word", "left"))
    d = F.lit(float(discount))
    kept = lambda freq: F.greatest(freq - d, F.lit(0.0))
    most = F.lit(versatile[0]["_lefts"] if versatile else 0)
    # The margin is for rounding.
    may_rank = F.col("_kth").isNull() | (kept(F.col("freq")) + d * F.col("_rights") * most / n_pairs >= kept(F.col("_kth")) - 0.01)
    columns = ["left_word", "right_word", "freq", "_total", "_rights"]
    pairs = saved(join_spread(pairs, left, "left_word", "n_rows").where(may_rank).select(columns))
    unseen = left.select("left_word", "_total", "_rights", F.lit(0).cast("bigint").alias("freq"), F.inline("_unseen")).where("right_word IS NOT NULL")
    pairs = join_spread(pairs, right, "right_word", "n_rows").unionByName(unseen)
    chance = kept(F.col("freq")) / F.col("_total") + d * F.col("_rights") / F.col("_total") * F.col("_lefts") / n_pairs
    best = Window.partitionBy("word").orderBy(F.desc("probability"), "next_word")
    return (pairs.select(F.col("left_word").alias("word"), F.col("right_word").alias("next_word"), chance.alias("probability"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("word", "rank", "next_word", "probability"))


def trending_words(lines: DataFrame, k: int = 10, col: str = "line", time_col: str = "written_at") -> DataFrame:
    """``(week_start, rank, word, freq, previous_freq, rise)``: the ``k`` words of each week whose
    share of all words rose most clearly against the week before, ties by word.

    ``rise`` is the difference of the two shares in standard errors.  Weeks start on Monday, UTC;
    a week without a week before it has no rows.  The best words of each week are picked within
    each task first, so no task gets all words of a week.
    """
    monday = F.date_sub(F.next_day(utc_day(F.col(time_col)), "Mon"), 7)
    counts = saved(lines.select(monday.alias("week_start"), F.explode(word_array(F.col(col))).alias("word"))
                   .groupBy("week_start", "word").agg(F.count(F.lit(1)).alias("freq")))
    # Each count is the week's own, and the previous one of the week after.
    both = counts.select("week_start", "word", "freq", F.lit(0).cast("bigint").alias("previous_freq")).union(
        counts.select(F.date_add("week_start", 7), "word", F.lit(0).cast("bigint"), "freq"))
    totals = both.groupBy("week_start").agg(F.sum("freq").alias("n1"), F.sum("previous_freq").alias("n0")).where("n1 > 0 AND n0 > 0")
    words = both.groupBy("week_start", "word").agg(F.sum("freq").alias("freq"), F.sum("previous_freq").alias("previous_freq"))
    p = (F.col("freq") + F.col("previous_freq")) / (F.col("n1") + F.col("n0"))
    error = F.sqrt(p * (1 - p) * (1 / F.col("n1") + 1 / F.col("n0")))
    rise = F.try_divide(F.col("freq") / F.col("n1") - F.col("previous_freq") / F.col("n0"), error)
    best = Window.partitionBy("week_start").orderBy(F.desc("rise"), "word")
    return (words.where("freq > 0").join(totals, "week_start").withColumn("rise", rise).where("rise > 0")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("week_start", "rank", "word", "freq", "previous_freq", "rise"))
