"""Corpus queries against their reference SQL on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.plans import text as plans

from oracle import assert_same

CASES = [
    (plans.word_count, plans.WORD_COUNT_SQL),
    (plans.top_k_words, plans.TOP_K_WORDS_SQL),
    (plans.line_tokens, plans.LINE_TOKENS_SQL),
    (plans.line_term_counts, plans.LINE_TERM_COUNTS_SQL),
    (plans.word_length_counts, plans.WORD_LENGTH_COUNTS_SQL),
    (plans.line_ngrams, plans.LINE_BIGRAMS_SQL),
    (plans.ngram_counts, plans.BIGRAM_COUNT_SQL),
    (plans.top_k_bigrams, plans.TOP_K_BIGRAMS_SQL),
    (plans.word_counts_by_file, plans.WORD_COUNTS_BY_FILE_SQL),
    (plans.document_frequency, plans.DOCUMENT_FREQUENCY_SQL),
    (plans.tf_idf_by_file, plans.TF_IDF_BY_FILE_SQL),
    (plans.corpus_totals, plans.CORPUS_TOTALS_SQL),
    (plans.late_lines_by_day, plans.LATE_LINES_BY_DAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[:6], ids=[q.__name__ for q, _ in CASES[:6]])
def test_matches_reference_sql_on_odd_rows(spark, data_dir, query, sql):
    odd = f"{data_dir}/odd"
    assert_same(query(spark, odd), odd, sql)


def test_tf_idf_on_odd_rows(spark, data_dir):
    odd = f"{data_dir}/odd"
    assert_same(plans.tf_idf_by_file(spark, odd), odd, plans.TF_IDF_BY_FILE_SQL)


def test_lines_are_counted_without_a_shuffle(spark):
    lines = spark.createDataFrame([(1, "b a b  a b"), (2, ""), (3, None), (4, "x")], "line_id BIGINT, line STRING")
    counts = ops.line_term_counts(lines)
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 2), (1, "b", 3), (4, "x", 1)]
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()


def test_tasks_get_a_bounded_share_of_the_text(spark):
    lines = spark.range(5000, numPartitions=1).selectExpr("concat('f', id div 50) AS file_path", "if(id % 7 = 0, null, concat('word', id)) AS line")
    parts = ops.in_parts(lines, size=4000)
    sizes = parts.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("line")).alias("n")).collect()
    assert len(sizes) > 5 and max(r["n"] or 0 for r in sizes) < 16_000
    assert parts.exceptAll(lines).isEmpty() and lines.exceptAll(parts).isEmpty()
    assert ops.in_parts(lines) is lines and ops.in_parts(lines.limit(0)).count() == 0


def test_ten_megabytes_of_text_are_too_much_for_one_task(spark):
    lines = spark.range(200, numPartitions=1).select(F.repeat(F.lit("word "), 10_000).alias("line"))
    assert ops.in_parts(lines).rdd.getNumPartitions() == 2


@pytest.mark.parametrize("n", [1, 2, 3])
def test_ngrams_are_cut_from_fields_split_once(spark, n):
    rows = ["a b c", " a  b", "", "   ", None, "a", "a\tb c\r", "\r", "x y \r\r", "b c d  "]
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(rows)], "line_id INT, line STRING")
    found = ops.ngrams(lines, n=n, keys=["line_id"])
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, ops.positioned_ngrams(lines, n=n).select("line_id", "ngram").collect()))
    assert "regexp_extract_all" not in found._jdf.queryExecution().executedPlan().toString()


def test_tf_idf_splits_the_lines_once(spark):
    lines = spark.createDataFrame([("f", "a b a"), ("g", "a"), ("h", None)], "file_path STRING, line STRING")
    found = ops.tf_idf_by_file(lines)
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["file_path"], r["word"], r["freq"], r["n_files"]) for r in found.collect()} == {("f", "a", 2, 2), ("f", "b", 1, 1), ("g", "a", 1, 2)}
