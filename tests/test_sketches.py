"""Approximate word statistics checked against exact counts from reference SQL."""

import pytest

from quarry.operators import sketches
from quarry.plans import text

from oracle import duckdb_frame


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    exact = duckdb_frame(folder, text.WORD_COUNT_SQL)
    return folder, dict(zip(exact["word"], exact["freq"].astype(int)))


def test_distinct_words_within_two_percent(spark, case):
    folder, exact = case
    est = text.approx_distinct_words(spark, folder).first()["n_distinct_words_est"]
    assert abs(est - len(exact)) <= 0.02 * len(exact)


def test_word_frequency_never_undercounts(spark, case):
    folder, exact = case
    n = sum(exact.values())
    est = {r["word"]: r["freq_est"] for r in text.approx_word_frequency(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(est[w] >= f for w, f in exact.items())
    close = sum(1 for w, f in exact.items() if est[w] <= f + 0.001 * n)
    assert close >= 0.99 * len(exact)


def test_top_k_words_bounds(spark, case):
    folder, exact = case
    n = sum(exact.values())
    got = text.approx_top_k_words(spark, folder, k=10).collect()
    assert len(got) == min(10, len(exact))
    assert len({r["word"] for r in got}) == len(got)
    f_k = sorted(exact.values(), reverse=True)[9]
    for r in got:
        assert abs(r["freq_est"] - exact[r["word"]]) <= 0.001 * n
        assert exact[r["word"]] >= f_k - 0.002 * n
    must = {w for w, f in exact.items() if f > f_k + 0.002 * n}
    assert must <= {r["word"] for r in got}


def test_summaries_on_a_skewed_made_up_stream(spark):
    # Made-up lines: one word holds a third of all occurrences, the rest are rare.
    lines = ["hot"] * 3000 + [f"w{i} w{i % 97}" for i in range(3000)]
    df = spark.createDataFrame([(line,) for line in lines], "line STRING").repartition(6)
    top = {r["word"]: r["freq_est"] for r in sketches.approx_top_k_words(df, k=3, eps=0.01).collect()}
    assert abs(top["hot"] - 3000) <= 0.01 * 9000
    assert len(top) == 3
    none = spark.createDataFrame([(None,), ("  ",)], "line STRING")
    assert sketches.approx_distinct_words(none).first()[0] == 0
    assert sketches.approx_top_k_words(none).count() == 0


def test_top_k_of_equally_frequent_words_is_complete(spark):
    # Made-up words, each occurring once.
    df = spark.range(40_000).selectExpr("concat('w', id) AS line")
    assert sketches.approx_top_k_words(df, k=10).count() == 10
    assert sketches.approx_top_k_words(df, k=50_000).count() == 40_000
