"""Phrases and trends against their reference SQL, and on small made-up texts."""

import datetime
import math
from collections import Counter

import pytest

from quarry.operators import word_stats
from quarry.operators.joins import join_spread
from quarry.plans import text as plans

from oracle import assert_same


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(plans.collocations, plans.COLLOCATIONS_SQL), (plans.trending_words, plans.TRENDING_WORDS_SQL),
                                       (plans.next_words, plans.NEXT_WORDS_SQL)],
                         ids=["collocations", "trends", "next words"])
def test_matches_reference_sql(spark, data_dir, name, query, sql):
    folder = f"{data_dir}/{name}"
    assert_same(query(spark, folder), folder, sql, rel=1e-6)


def test_next_words_match_all_pairs_of_words(spark):
    texts = ["the cat sat on the mat", "the dog sat", "a cat on a mat on the dog", None, "", "alone", "a a a", "the cat sat"]
    pairs = Counter(p for t in texts for p in zip((t or "").split(), (t or "").split()[1:]))
    rights = sorted({w for _, w in pairs})
    want = []
    for v in {v for v, _ in pairs}:
        total, r = sum(n for p, n in pairs.items() if p[0] == v), sum(p[0] == v for p in pairs)
        chance = {w: max(pairs[v, w] - 0.75, 0) / total + 0.75 * r / total * sum(p[1] == w for p in pairs) / len(pairs)
                  for w in rights}
        assert math.isclose(sum(chance.values()), 1)
        want += [(v, i + 1, w) for i, w in enumerate(sorted(rights, key=lambda w: (-chance[w], w))[:3])]
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    assert sorted(tuple(r)[:3] for r in word_stats.next_words(lines).collect()) == sorted(want)
    assert word_stats.next_words(lines.limit(0)).collect() == []


def test_phrases_above_any_score_are_the_same_as_among_all(spark):
    texts = ["new york is big", "the new york times", "the cat is in new york", "the dog is in the house", "the big house is new"] * 3
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    every = [tuple(r) for r in word_stats.collocations(lines, min_score=-1.0).collect()]
    for least in sorted({r[3] for r in every}):
        got = word_stats.collocations(lines, min_score=least - 1e-9).collect()
        assert sorted(tuple(r)[:3] for r in got) == sorted(r[:3] for r in every if r[3] >= least - 1e-9)


def test_phrases_are_picked_before_the_second_join_if_their_right_word_is_frequent(spark):
    texts = ["new york is big", "the new york times", "the cat is in new york", "the dog is in the house", None, ""] * 3
    lines = spark.createDataFrame([(t,) for t in texts], "line string")

    def stored(found):
        tables = [spark.read.parquet(file) for file in found.inputFiles()]
        return {(r.left_word, r.right_word) for t in tables if "freq" in t.columns for r in t.collect()}

    found = word_stats.collocations(lines)
    phrases = {(r.left_word, r.right_word) for r in found.collect()}
    assert phrases and stored(found) == phrases
    unknown = word_stats.collocations(lines, frequent=0)
    assert stored(unknown) > phrases and sorted(unknown.collect()) == sorted(found.collect())


def test_next_words_count_the_pairs_once(spark):
    lines = spark.createDataFrame([("a b a c",), ("b a",)], "line string")
    plan = word_stats.next_words(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def test_next_words_leave_out_pairs_that_cannot_rank(spark):
    texts = ["a b a c a d"] * 9 + ["a rare", "a b rare", None, ""]
    found = word_stats.next_words(spark.createDataFrame([(t,) for t in texts], "line string"))
    tables = [spark.read.parquet(file) for file in found.inputFiles()]
    pairs = {(r.left_word, r.right_word) for t in tables if "freq" in t.columns for r in t.collect()}
    assert pairs == {("a", "b"), ("a", "c"), ("a", "d"), ("b", "a"), ("b", "rare"), ("c", "a")}
    assert [r.next_word for r in found.where("word = 'a'").orderBy("rank").collect()] == ["b", "c", "d"]


def test_weeks_without_a_week_before_have_no_trends(spark):
    day = lambda d: datetime.datetime(2026, 1, d, 12, tzinfo=datetime.timezone.utc)
    # Mondays: 5, 12, 19 and 26 January; nothing was written in the week of the 19th.
    lines = spark.createDataFrame([(day(5), "a a b"), (day(12), "a new b b"), (day(18), "new"), (day(26), "a late"), (day(13), None)],
                                  "written_at timestamp, line string")
    got = word_stats.trending_words(lines).select("week_start", "rank", "word", "previous_freq").collect()
    assert [tuple(r) for r in got] == [(datetime.date(2026, 1, 12), 1, "new", 0), (datetime.date(2026, 1, 12), 2, "b", 1)]


def test_hot_keys_are_joined_like_all_others(spark):
    rows = spark.createDataFrame([("the", i) for i in range(500)] + [(f"w{i % 50}", i) for i in range(200)] + [(None, 1)], "k string, v int")
    table = rows.where("k is not null").groupBy("k").count()
    spread = join_spread(rows, table.withColumn("x", table["count"]), "k", "count", hot=3)
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, rows.join(table, "k").collect()))
