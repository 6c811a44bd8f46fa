"""File-to-file text jobs and tokenisers on small made-up lines."""

import pytest

from quarry.functions.text import line_ngram_array, utf16_length, word_array
from quarry.operators import text as ops
from quarry.plans import text_jobs as jobs

LINES = [  # line, words, 1-grams, 2-grams
    ("a b c", ["a", "b", "c"], ["a", "b", "c"], ["a b", "b c"]),
    ("a  b", ["a", "b"], ["a", "", "b"], ["a ", " b"]),
    (" a b", ["a", "b"], ["", "a", "b"], [" a", "a b"]),
    ("a b  ", ["a", "b"], ["a", "b"], ["a b"]),
    ("a\tb c", ["a", "b", "c"], ["a\tb", "c"], ["a\tb c"]),
    ("a\u000bb", ["a\u000bb"], ["a\u000bb"], []),
    ("The the,", ["The", "the,"], ["The", "the,"], ["The the,"]),
    ("", [], [""], []),
    ("  ", [], [], []),
]


@pytest.fixture
def corpus(tmp_path):
    folder = tmp_path / "in" / "deeper"
    folder.mkdir(parents=True)
    (folder / "one.txt").write_text("b a c b a\n")
    (folder.parent / "two.txt").write_text(" c d\n\na\rb c\n", newline="")
    return str(folder.parent)


def written(path):
    """Output lines in the order of the part files."""
    return [line for part in sorted(path.glob("part-*")) for line in part.read_text().split("\n")[:-1]]


def test_words_and_ngrams_of_a_line(spark):
    rows = spark.createDataFrame([(i, case[0]) for i, case in enumerate(LINES)], "i INT, line STRING")
    got = rows.select("i", word_array(rows.line).alias("w"), line_ngram_array(rows.line, 1).alias("n1"),
                      line_ngram_array(rows.line, 2).alias("n2")).orderBy("i").collect()
    assert [(r.w, r.n1, r.n2) for r in got] == [case[1:] for case in LINES]
    smile = spark.createDataFrame([("a\U0001F600",)], "w STRING")
    assert smile.select(utf16_length(smile.w)).first()[0] == 3


@pytest.mark.parametrize("job", [jobs.run_word_count, jobs.run_word_count_two_stage])
def test_word_counts_are_written_in_word_order_and_again(spark, corpus, tmp_path, job):
    for _ in range(2):
        assert job(spark, corpus, str(tmp_path / "out")).count() == 4
        assert written(tmp_path / "out") == ["a\t3", "b\t3", "c\t3", "d\t1"]


def test_ranked_words(spark, corpus, tmp_path):
    paths = corpus, str(tmp_path / "tmp"), str(tmp_path / "out")
    for _ in range(2):
        assert [tuple(r) for r in jobs.run_max_word(spark, *paths).collect()] == [("a", 3)]
    assert jobs.run_top_k_words(spark, *paths, k=2).count() == 2
    assert written(tmp_path / "out") == ["a\t3", "b\t3"]
    assert jobs.run_top_k_words(spark, *paths, k=0).count() == 0
    lines = spark.createDataFrame([("b a c b a c d",)], "line STRING")
    assert [tuple(r) for r in ops.most_frequent_word(lines).collect()] == [("a", 2)]


@pytest.mark.parametrize("n,want", [(1, ["\t2", "a\t2", "a\rb\t1", "b\t2", "c\t3", "d\t1"]),
                                    (2, [" c\t1", "a\rb c\t1", "a c\t1", "b a\t2", "c b\t1", "c d\t1"]),
                                    (3, [" c d\t1", "a c b\t1", "b a c\t1", "c b a\t1"])])
def test_ngram_counts_keep_carriage_returns_and_leading_spaces(spark, corpus, tmp_path, n, want):
    got = jobs.run_ngram_count(spark, corpus, str(tmp_path / "out"), n)
    assert sorted(f"{r.ngram}\t{r.freq}" for r in got.collect()) == sorted(want)


def test_ngrams_need_a_positive_length(spark, corpus, tmp_path):
    with pytest.raises(ValueError):
        jobs.run_ngram_count(spark, corpus, str(tmp_path / "out"), 0)


def test_days_and_years_are_utc_in_any_session(spark):
    from quarry.operators.workforce import hires_by_year

    rows = spark.sql("SELECT 'x' AS line, TIMESTAMP '2020-01-01 02:00:00Z' AS written_at, "
                     "TIMESTAMP '2020-01-03 02:00:00Z' AS arrived_at")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert str(ops.late_lines_by_day(rows).first()["day"]) == "2020-01-01"
        assert hires_by_year(rows.withColumnRenamed("written_at", "hiredate")).first()["hire_year"] == 2020
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
