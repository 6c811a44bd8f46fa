"""Corpus queries over the ``corpus_lines`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import sketches, word_stats
from quarry.operators import text as ops
from quarry.streaming import word_counts as streams
from quarry.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def word_length_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences by UTF-16 length."""
    return ops.word_length_counts(_lines(spark, folder).select("line"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every word occurrence with its line id and position."""
    return ops.positioned_tokens(_lines(spark, folder).select("line_id", "line"))


def line_ngrams(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Every n-gram occurrence with its line id and first-field position."""
    return ops.positioned_ngrams(_lines(spark, folder).select("line_id", "line"), n=n)


def line_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, the count of each distinct word."""
    return ops.line_term_counts(_lines(spark, folder).select("line_id", "line"))


def top_k_bigrams(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent bigrams with their rank."""
    return ops.top_k_ngrams(_lines(spark, folder).select("line"), k=k, n=2)


def word_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per input file, the count of each word."""
    return ops.word_counts_by_file(_lines(spark, folder).select("file_path", "line"))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, the number of files holding it and its total count."""
    return ops.document_frequency(_lines(spark, folder).select("file_path", "line"))


def tf_idf_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and word: count, files holding the word, and count x ln(files / files holding it)."""
    return ops.tf_idf_by_file(_lines(spark, folder).select("file_path", "line"))


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the corpus load."""
    return ops.corpus_totals(_lines(spark, folder).select("file_path", "line"))


def late_lines_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per writing day, how many lines arrived more than a day late."""
    return ops.late_lines_by_day(_lines(spark, folder).select("written_at", "arrived_at"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word of the corpus table."""
    return ops.word_count(_lines(spark, folder).select("line"))


def top_k_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent words of the corpus table with their rank."""
    return ops.top_k_words(_lines(spark, folder).select("line"), k=k)


def ngram_counts(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Occurrences of every n-gram of the corpus table."""
    return ops.ngram_counts(_lines(spark, folder).select("line"), n=n)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Word pairs that stand next to each other more often than chance."""
    return word_stats.collocations(_lines(spark, folder))


def next_words(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For each word, the words most likely to follow it, to suggest while typing."""
    return word_stats.next_words(_lines(spark, folder), k)


def trending_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per week, the words whose share of the text rose most clearly."""
    return word_stats.trending_words(_lines(spark, folder), k=k)


def approx_distinct_words(spark: SparkSession, folder: str, lg_k: int = 16) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    return sketches.approx_distinct_words(_lines(spark, folder).select("line"), lg_k=lg_k)


def approx_top_k_words(spark: SparkSession, folder: str, k: int = 10, eps: float = 0.0005) -> DataFrame:
    """About the k most frequent words, from merged per-partition heavy-hitter summaries."""
    return sketches.approx_top_k_words(_lines(spark, folder).select("line"), k=k, eps=eps)


def approx_word_frequency(spark: SparkSession, folder: str, eps: float = 0.0005,
                          delta: float = 0.005) -> DataFrame:
    """Count-min estimate of every word's count; never below the true count."""
    return sketches.approx_word_frequency(_lines(spark, folder).select("line"), eps=eps, delta=delta)


def incremental_word_count(spark: SparkSession, folder: str, n_runs: int = 4,
                           table_dir: str | None = None) -> DataFrame:
    """The stored word-count table after ``n_runs`` scheduled runs over all arrivals
    (kept in ``table_dir``, a fresh folder under the shared checkpoint folder by default)."""
    lines = _lines(spark, folder).select("line", "arrived_at")
    return streams.incremental_word_count(lines, n_runs=n_runs, table_dir=table_dir)

# Reference SQL (DuckDB dialect) over a view ``corpus_lines``: the same results stated
# declaratively, used by the tests to check the DataFrame plans.
_WORDS = r"""SELECT line_id, file_path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
FROM corpus_lines"""
_FIELDS = r"""SELECT line_id,
       CASE WHEN l = '' THEN [''] WHEN rtrim(l, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(l, ' '), ' ') END AS f
FROM (SELECT line_id, regexp_replace(line, '\r$', '') AS l FROM corpus_lines WHERE line IS NOT NULL)"""

WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS freq FROM ({_WORDS}) GROUP BY word"

TOP_K_WORDS_SQL = f"""SELECT word, freq, CAST(rank AS INTEGER) AS rank FROM (
  SELECT word, freq, row_number() OVER (ORDER BY freq DESC, word) AS rank FROM ({WORD_COUNT_SQL}))
WHERE rank <= 10"""

MOST_FREQUENT_WORD_SQL = f"SELECT word, freq FROM ({TOP_K_WORDS_SQL}) WHERE rank = 1"

LINE_TOKENS_SQL = r"""SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM corpus_lines)"""

LINE_TERM_COUNTS_SQL = f"SELECT line_id, word, COUNT(*) AS freq FROM ({_WORDS}) GROUP BY line_id, word"

WORD_LENGTH_COUNTS_SQL = f"""SELECT CAST(length(word)
         + length(regexp_replace(word, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER) AS length,
       COUNT(*) AS freq
FROM ({_WORDS}) GROUP BY 1"""

LINE_BIGRAMS_SQL = f"""SELECT line_id, CAST(i AS INTEGER) AS pos, array_to_string(f[i + 1 : i + 2], ' ') AS ngram
FROM (SELECT line_id, f, unnest(range(0, len(f) - 1)) AS i FROM ({_FIELDS}))"""

BIGRAM_COUNT_SQL = f"SELECT ngram, COUNT(*) AS freq FROM ({LINE_BIGRAMS_SQL}) GROUP BY ngram"

TOP_K_BIGRAMS_SQL = f"""SELECT ngram, freq, CAST(rank AS INTEGER) AS rank FROM (
  SELECT ngram, freq, row_number() OVER (ORDER BY freq DESC, ngram) AS rank FROM ({BIGRAM_COUNT_SQL}))
WHERE rank <= 10"""

WORD_COUNTS_BY_FILE_SQL = f"""SELECT file_path, word, COUNT(*) AS freq FROM ({_WORDS})
GROUP BY file_path, word"""

DOCUMENT_FREQUENCY_SQL = f"""SELECT word, COUNT(DISTINCT file_path) AS n_files, COUNT(*) AS freq
FROM ({_WORDS}) GROUP BY word"""

TF_IDF_BY_FILE_SQL = f"""WITH pf AS ({WORD_COUNTS_BY_FILE_SQL}),
spread AS (SELECT word, COUNT(*) AS n_files FROM pf GROUP BY word)
SELECT pf.file_path, pf.word, pf.freq, spread.n_files,
  pf.freq * ln((SELECT COUNT(DISTINCT file_path) FROM corpus_lines) / spread.n_files) AS tf_idf
FROM pf JOIN spread USING (word)"""

CORPUS_TOTALS_SQL = r"""SELECT
  (SELECT COUNT(*) FROM corpus_lines) AS n_lines,
  (SELECT COUNT(*) FROM corpus_lines WHERE line IS NULL) AS n_null_lines,
  (SELECT CAST(COALESCE(SUM(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))), 0) AS BIGINT) FROM corpus_lines) AS n_words,
  (SELECT COUNT(DISTINCT w) FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS w FROM corpus_lines)) AS n_distinct_words,
  (SELECT COUNT(DISTINCT file_path) FROM corpus_lines) AS n_files"""

LATE_LINES_BY_DAY_SQL = """SELECT CAST(timezone('UTC', written_at) AS DATE) AS day,
       COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(written_at) > 86400000000) AS n_late,
       CAST(floor(MAX(epoch_us(arrived_at) - epoch_us(written_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM corpus_lines GROUP BY 1"""

COLLOCATIONS_SQL = r"""WITH w AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM corpus_lines),
p AS (SELECT w[i] AS l, w[i + 1] AS r FROM (SELECT w, unnest(range(1, len(w))) AS i FROM w)),
c AS (SELECT l, r, COUNT(*) AS freq FROM p GROUP BY l, r),
t AS (SELECT *, CAST(freq AS DOUBLE) AS k, CAST(SUM(freq) OVER (PARTITION BY l) AS DOUBLE) AS a,
        CAST(SUM(freq) OVER (PARTITION BY r) AS DOUBLE) AS b, CAST(SUM(freq) OVER () AS DOUBLE) AS n FROM c),
s AS (SELECT l, r, freq, 2 * (k * ln(k * n / (a * b))
        + CASE WHEN a = k THEN 0 ELSE (a - k) * ln((a - k) / (a * (n - b) / n)) END
        + CASE WHEN b = k THEN 0 ELSE (b - k) * ln((b - k) / ((n - a) * b / n)) END
        + CASE WHEN n - a - b + k = 0 THEN 0 ELSE (n - a - b + k) * ln((n - a - b + k) / ((n - a) * (n - b) / n)) END) AS score
      FROM t WHERE k > a * b / n)
SELECT l AS left_word, r AS right_word, freq, score FROM s WHERE score >= 10.83"""

NEXT_WORDS_SQL = r"""WITH w AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM corpus_lines),
p AS (SELECT w[i] AS v, w[i + 1] AS w FROM (SELECT w, unnest(range(1, len(w))) AS i FROM w)),
c AS (SELECT v, w, COUNT(*) AS c FROM p GROUP BY v, w),
a AS (SELECT v, CAST(SUM(c) AS DOUBLE) AS total, COUNT(*) AS r FROM c GROUP BY v),
b AS (SELECT w, COUNT(*) AS l FROM c GROUP BY w),
both_ AS (SELECT v, w, c FROM c UNION ALL SELECT v, w, 0 FROM a, (SELECT w FROM b ORDER BY l DESC, w LIMIT 3)),
s AS (SELECT v, w, greatest(SUM(c) - 0.75::DOUBLE, 0) / any_value(total)
        + 0.75::DOUBLE * any_value(r) / any_value(total) * any_value(l) / (SELECT COUNT(*) FROM c)::DOUBLE AS p
      FROM both_ JOIN a USING (v) JOIN b USING (w) GROUP BY v, w),
k AS (SELECT *, row_number() OVER (PARTITION BY v ORDER BY p DESC, w) AS rank FROM s)
SELECT v AS word, CAST(rank AS INTEGER) AS rank, w AS next_word, p AS probability FROM k WHERE rank <= 3"""

TRENDING_WORDS_SQL = r"""WITH w AS (SELECT CAST(date_trunc('week', timezone('UTC', written_at)) AS DATE) AS week,
    unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines),
c AS (SELECT week, word, COUNT(*) AS f FROM w GROUP BY ALL),
n AS (SELECT week, CAST(SUM(f) AS DOUBLE) AS n FROM c GROUP BY week),
j AS (SELECT c.week, c.word, c.f AS f1, coalesce(b.f, 0) AS f0, n1.n AS n1, n0.n AS n0,
        (c.f + coalesce(b.f, 0)) / (n1.n + n0.n) AS p
      FROM c JOIN n n1 ON n1.week = c.week JOIN n n0 ON n0.week = c.week - 7
      LEFT JOIN c b ON b.week = c.week - 7 AND b.word = c.word),
r AS (SELECT *, (f1 / n1 - f0 / n0) / sqrt(p * (1 - p) * (1 / n1 + 1 / n0)) AS rise FROM j WHERE p < 1),
k AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY rise DESC, word) AS rank FROM r WHERE rise > 0)
SELECT week AS week_start, CAST(rank AS INTEGER) AS rank, word, f1 AS freq, f0 AS previous_freq, rise FROM k WHERE rank <= 10"""
