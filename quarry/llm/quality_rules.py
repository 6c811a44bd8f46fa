"""Quality rules: documents whose statistics are outliers of their language and source.

Each document becomes a short vector of transformed statistics.  For every language and
source the minimum covariance determinant (Rousseeuw's estimator) gives the centre and
spread of the densest three quarters of the documents, so junk cannot widen the limits
that are meant to catch it.  A document whose Mahalanobis distance from that centre is
too large is rejected.  Few documents say little about their source, so each estimate is
blended with that of its language, and that one with the whole corpus's, by a weight that
grows smoothly with the number of documents.

Everything is built from Spark SQL functions; no Python runs on the executors.  The
estimator's concentration steps work on counts and moments per distance step, so a
source that holds a third of all documents reaches the next task as a few hundred rows.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from quarry.llm.rows import stored

SPACE = r"[\x20\x09-\x0D]+"
#: Transformed statistics, each with the smallest standard deviation that is believed.
#: Most documents have no symbols or repeats at all; without a floor, one would be an outlier.
FEATURES = {"word_length": 0.12, "symbol_rate": 0.06, "capital_rate": 0.06, "repeat_rate": 0.10}
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CORE = 0.75
STEPS = 4
#: Distances are binned by their logarithm, this many steps to a factor of e.
BINS = 24


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first one included.

    Windows are compared by a 64-bit hash and sorted with their positions, so equal ones
    are neighbours; each position then covers the words up to the next repeated window,
    three at most.
    """
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    windows = F.transform(starts, lambda word, i: F.struct(
        F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("i")))

    def repeated(found: Column) -> Column:
        same = lambda x, j: F.get(found, j)["hash"] == x["hash"]
        return F.transform(F.filter(found, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])

    def covered(starts: Column) -> Column:
        widths = F.transform(starts, lambda s, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - s, F.lit(3))))
        return F.aggregate(widths, F.lit(0).cast("bigint"), lambda total, w: total + w)

    return _once(F.sort_array(_once(F.sort_array(windows), repeated)), covered)


def document_statistics(text: Column) -> Column:
    """A struct of :data:`STATS` and ``n_capitals`` of a text; zeros for null.

    ``n_words`` counts runs without ASCII white space, ``word_chars`` their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal
    an earlier line, ``n_repeat_words`` words in repeated three-word windows.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda c, name: c.cast("bigint").alias(name)
    return _once(words, lambda w: F.struct(
        long(F.size(w), "n_words"),
        long(F.length(F.array_join(w, "")), "word_chars"),
        long(F.size(F.split(text, r"[#*$%&|<>]")) - 1, "n_symbols"),
        long(_once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), "n_dup_lines"),
        long(_repeated_words(w), "n_repeat_words"),
        long(F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")), "n_capitals")))


def _features() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {"word_length": F.log(chars / words), "symbol_rate": F.log1p(F.col("n_symbols") / words),
            "capital_rate": F.sqrt(F.col("n_capitals") / chars),
            "repeat_rate": F.col("n_repeat_words") / words}


def chi2_quantile(p: float, df: int) -> float:
    """Quantile of the chi-squared distribution with an even number of degrees of freedom."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if chi2_cdf(mid, df) < p else (low, mid)
    return high


def chi2_cdf(x: float, df: int) -> float:
    term, total = 1.0, 1.0
    for k in range(1, df // 2):
        term *= x / 2 / k
        total += term
    return 1 - math.exp(-x / 2) * total


def _moments(names: list[str], weight: Column | None = None) -> list[Column]:
    """Aggregates that sum counts, features and their products, from rows or from sums."""
    products = list(combinations_with_replacement(names, 2))
    if weight is None:
        return ([F.count(F.lit(1)).alias("n")] + [F.sum(a).alias(f"s_{a}") for a in names]
                + [F.sum(F.col(a) * F.col(b)).alias(f"q_{a}_{b}") for a, b in products])
    return ([F.sum("n").alias("n")] + [F.sum(f"s_{a}").alias(f"s_{a}") for a in names]
            + [F.sum(f"q_{a}_{b}").alias(f"q_{a}_{b}") for a, b in products])


def _pairs(names: list[str]) -> list[tuple[str, str]]:
    return list(combinations_with_replacement(names, 2))


def _estimate(sums: DataFrame, cell: list[str], names: list[str], scale: float) -> DataFrame:
    """Row count ``n_all``, centre ``m_*`` and covariance ``c_*`` of each cell's sums.

    ``scale`` makes up for the documents left out of the core.  The squared floor of each
    statistic is added to its variance, so the covariance can always be inverted.
    """
    mean = lambda a: F.col(f"s_{a}") / F.col("n")

    def covariance(a: str, b: str) -> Column:
        value = (F.col(f"q_{a}_{b}") / F.col("n") - mean(a) * mean(b)) * scale
        return F.greatest(value, F.lit(0.0)) + FEATURES[a] ** 2 if a == b else value
    return sums.select(*cell, "n_all", *[mean(a).alias(f"m_{a}") for a in names],
                       *[covariance(a, b).alias(f"c_{a}_{b}") for a, b in _pairs(names)])


def _factored(estimate: DataFrame, cell: list[str], names: list[str]) -> DataFrame:
    """Centre ``m_*`` and Cholesky factor ``l_*`` of the covariance of each cell."""
    out = estimate
    for j, b in enumerate(names):
        for a in names[j:]:
            cov = F.col(f"c_{b}_{a}")
            for c in names[:j]:
                cov = cov - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            floor = F.lit((FEATURES[a] / 10) ** 2)
            out = out.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(cov, floor)) if a == b else cov / F.col(f"l_{b}_{b}"))
    return out.select(*cell, *[f"m_{a}" for a in names],
                      *[f"l_{a}_{b}" for j, b in enumerate(names) for a in names[j:]])


def _blended(own: DataFrame, wider: DataFrame, on: list[str], names: list[str], half_rows: int) -> DataFrame:
    """``own`` estimates mixed with those of the ``wider`` cells that hold them.

    A cell of ``n`` documents weighs ``n / (n + half_rows)``.  Centre and covariance are those
    of the mixture, so a source far from its language widens its limits towards it.
    """
    values = [f"m_{a}" for a in names] + [f"c_{a}_{b}" for a, b in _pairs(names)]
    both = own.join(wider.select(*on, *[F.col(v).alias(f"w_{v}") for v in values]), on) if on else own.crossJoin(
        wider.select(*[F.col(v).alias(f"w_{v}") for v in values]))
    share = F.col("n_all") / (F.col("n_all") + half_rows)
    mixed = lambda v: share * F.col(v) + (1 - share) * F.col(f"w_{v}")
    apart = lambda a: F.col(f"m_{a}") - F.col(f"w_m_{a}")
    return both.select(*[c for c in own.columns if c not in values], *[mixed(f"m_{a}").alias(f"m_{a}") for a in names],
                       *[(mixed(f"c_{a}_{b}") + share * (1 - share) * apart(a) * apart(b)).alias(f"c_{a}_{b}")
                         for a, b in _pairs(names)])


def _with_distance(rows: DataFrame, estimate: DataFrame, cell: list[str], names: list[str]) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance ``d2`` from their cell's centre."""
    out = rows.join(estimate, cell, "left")
    for j, a in enumerate(names):
        z = F.col(a) - F.col(f"m_{a}")
        for b in names[:j]:
            z = z - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        out = out.withColumn(f"z_{a}", z / F.col(f"l_{a}_{a}"))
    d2 = sum((F.col(f"z_{a}") * F.col(f"z_{a}") for a in names[1:]), F.col(f"z_{names[0]}") * F.col(f"z_{names[0]}"))
    return out.select(*rows.columns, d2.alias("d2"))


def robust_estimates(rows: DataFrame, cell: list[str], names: list[str]) -> DataFrame:
    """Minimum-covariance-determinant centre and covariance of every cell, as by :func:`_estimate`.

    Starts from medians and the statistics' floors.  Each concentration step keeps the
    :data:`CORE` share of documents nearest to the present centre and estimates anew, which
    never increases the determinant.
    """
    start = rows.groupBy(*cell).agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in names])
    # Read from files, its size is known to be small, so the documents are not shuffled to it.
    factors = stored(start.select(*cell, *[f"m_{a}" for a in names], *[
        F.lit(FEATURES[a] if a == b else 0.0).alias(f"l_{a}_{b}") for j, b in enumerate(names) for a in names[j:]]), "start")
    p = len(names)
    # Variance lost by cutting a normal distribution to its core.
    scale = CORE / chi2_cdf(chi2_quantile(CORE, p), p + 2)
    nearer = Window.partitionBy(*cell).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    for _ in range(STEPS):
        binned = _with_distance(rows, factors, cell, names).withColumn(
            "bin", F.floor(F.log(F.col("d2") + 1e-3) * BINS).cast("int"))
        # Stored by cell and bin, so that no task has to add up all documents of a large cell.
        sums = (stored(binned.groupBy(*cell, "bin").agg(*_moments(names)), "bins")
                .withColumn("_nearer", F.coalesce(F.sum("n").over(nearer), F.lit(0)))
                .withColumn("_all", F.sum("n").over(Window.partitionBy(*cell)))
                .where(F.col("_nearer") < CORE * F.col("_all"))
                .groupBy(*cell).agg(*_moments(names, F.col("n")), F.max("_all").alias("n_all")))
        estimate = stored(_estimate(sums, cell, names, scale), "estimate")
        factors = _factored(estimate, cell, names)
    return estimate


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source", confidence: float = 0.999, half_rows: int = 100,
          keep: list[str] | None = None) -> DataFrame:
    """``(keep, STATS, n_capitals, base_failed, distance, kept)`` for every row; ``keep``
    names columns of ``docs``, by default ``id_col`` alone.

    ``base_failed`` marks texts of fewer than 50 words or with over half of their words in
    repeated windows; they are rejected and take no part in the estimates.  Of the others a
    row is kept when its distance is within the ``confidence`` quantile.  Null languages and
    sources form groups of their own.  With ``half_rows`` documents, a source's own estimate
    weighs as much as its language's.
    """
    names = list(FEATURES)
    keep = keep or [id_col]
    stats = docs.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)],
                        F.coalesce(F.col(lang_col), F.lit("")).alias("_lang"),
                        F.coalesce(F.col(source_col), F.lit("")).alias("_source"),
                        document_statistics(F.col(text_col)).alias("_s")).select("*", "_s.*").drop("_s")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(stats.withColumn("base_failed", failed).select("*", *[
        c.alias(name) for name, c in _features().items()]), "statistics")

    # Every document counts for the corpus, its language, and its language and source.
    level = lambda n, lang, source: F.struct(F.lit(n).alias("_level"), lang.alias("_lang"), source.alias("_source"))
    levels = F.array(level(0, F.lit(""), F.lit("")), level(1, F.col("_lang"), F.lit("")),
                     level(2, F.col("_lang"), F.col("_source")))
    placed = stored(rows.where(~F.col("base_failed")).select(F.explode(levels).alias("_c"), *names)
                    .select("_c.*", *names), "placed")
    estimates = robust_estimates(placed, ["_level", "_lang", "_source"], names)
    corpus, languages, sources = (estimates.where(F.col("_level") == n).drop("_level") for n in range(3))
    languages = _blended(languages.drop("_source"), corpus, [], names, half_rows)
    sources = _blended(sources, languages, ["_lang"], names, half_rows)
    cell = ["_lang", "_source"]
    far = _with_distance(rows, stored(_factored(sources, cell, names), "limits"), cell, names)
    within = F.coalesce(F.col("d2") <= chi2_quantile(confidence, len(names)), F.lit(False))
    return far.select(*[F.col(f"_k{i}").alias(c) for i, c in enumerate(keep)], *STATS, "n_capitals", "base_failed",
                      F.sqrt("d2").alias("distance"), (~F.col("base_failed") & within).alias("kept"))
