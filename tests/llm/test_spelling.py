"""Spelling variants against a search through all words, on small made-up tables."""

import random
import re
from collections import Counter

import pytest

from quarry.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[start + (len(a) == len(b)):] == b[start + 1:]


def brute_force(counts, ratio):
    near_words = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near_words.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word
    return {(w, n, len(near_words[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


@pytest.mark.parametrize("ratio", [2, 5])
def test_variants_match_a_search_through_all_pairs(spark, ratio):
    draw = random.Random(3)
    counts = {"".join(draw.choice("abé") for _ in range(draw.randint(0, 6))): 2 ** draw.randint(0, 12) for _ in range(400)}
    counts |= {"aaaaaa": 5000, "aaaaa": 900, "aaaa": 30, "x" * 40_000: 7, "x" * 40_001: 70}
    words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()] + [(None, 9, 1)], "word string, n bigint, root int")
    got = spelling.group_variants(words, ratio).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(got) == len(counts)
    assert set(map(tuple, got)) == brute_force(counts, ratio)


def test_frequent_words_count_every_occurrence(spark):
    texts = ["River RIVER river, río É", None, "", "river1river_river", "ÉTUDE étude ÉTUDE x×y", "ÉTUDE étude ÉTUDE x×y", "中river"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "river", 0)], "doc_id bigint, text string, word int")
    got = spelling.frequent_words(spelling.word_occurrences(docs), min_length=3, min_count=2).collect()
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    want = Counter(w.translate(lower) for t in [*texts, "river"] for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert dict(map(tuple, got)) == {w: n for w, n in want.items() if len(w) >= 3 and n >= 2}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []


def test_small_ratios_are_refused(spark):
    with pytest.raises(ValueError, match="ratio"):
        spelling.group_variants(spark.createDataFrame([("a", 1)], "word string, n bigint"), 1)
