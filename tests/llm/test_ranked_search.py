"""Ranked search against a plain score of every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(docs, items, k):
    counts = [Counter(terms(text)) for _, text in docs]
    sizes = [c.total() for c in counts]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    for item, text in items:
        scored = []
        for (doc, _), found, size in zip(docs, counts, sizes):
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for c in counts) + 1)))
                if found[term]:
                    score += weight * (10**9 * found[term] // (1000 * found[term] + 12 * (75 + 25 * size * n_docs // n_terms)))
            if score:
                scored.append((-score, doc is not None, doc, score))
        for rank, (_, _, doc, score) in enumerate(sorted(scored, key=lambda s: s[:3])[:k], 1):
            yield item, rank, doc, score


def test_every_document_is_ranked(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", 3)
    monkeypatch.setattr(ranked_search, "BLOCK", 64)
    draw = random.Random(5)
    words = ["river", "Stone", "été", "ÉTÉ", "l'eau", "7b", "中文", "light", "of", "hill_top", "x"]
    text = lambda n: " ".join(draw.choices(words, range(1, 12), k=n))
    docs = [(i, text(draw.randint(1, 30))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?!"), (303, "river " * 50_000), (None, "river light"), (7, docs[7][1]), (7, docs[7][1])]
    items = [(1, "River light, river"), (2, "l'eau"), (3, None), (4, ""), (5, "unheard"), (6, text(40)), (6, "中文 été"), (None, "7B x")]
    doc_rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    item_rows = spark.createDataFrame([(*i, 0) for i in items], "item_id bigint, text string, doc_id int")
    got = list(map(tuple, ranked_search.search(doc_rows, item_rows, 20).collect()))
    assert sorted(got, key=str) == sorted(brute_force(docs, items, 20), key=str)


def test_treap_finds_the_best_columns():
    draw = np.random.default_rng(1)
    grid = draw.integers(0, 50, (90, 700)) * (draw.random((90, 700)) < .1)
    rows, columns = grid.nonzero()
    treap = ranked_search.Treap(rows, columns, grid[rows, columns])
    for n in (1, 5, 40):
        asked, weights = draw.choice(90, n, replace=False), draw.integers(1, 9, n)
        sums = weights @ grid[asked]
        want = [int(c) for c in np.lexsort((np.arange(700), -sums))[:20] if sums[c]]
        found, scores = treap.best(asked, weights, 20)
        assert found.tolist() == want and scores.tolist() == sums[want].tolist()


@pytest.mark.parametrize("n_docs,n_items", [(0, 1), (1, 0)])
def test_empty_tables(spark, n_docs, n_items):
    docs = spark.createDataFrame([(1, "river")] * n_docs, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "river")] * n_items, "item_id bigint, text string")
    found = ranked_search.search(docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.collect() == []
