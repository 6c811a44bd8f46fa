"""Operators over a whole corpus against brute force, and the pipeline end to end."""

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import cross_polytope, lattice_score, packing

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 24))
    vectors = np.vstack([base, base[:20] + 0.1 * draw.normal(size=(20, 24)), base[:3], base[:3]]).tolist()
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, []]
    rows = [(i, v, None if i == 5 else i % 2 * 0) for i, v in enumerate(vectors + odd)]
    got = {r["vec_id"]: r for r in cross_polytope.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    linked[5] = linked[:, 5] = False
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    for _ in root:
        root = np.array([min([root[i], *root[linked[i]]]) for i in range(len(root))])
    for i in range(len(vectors)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (linked[i].sum(), root[i], root[i] == i)
    assert all(got[len(vectors) + i]["n_links"] == 0 for i in range(len(odd)))


def test_all_segmentations_are_summed():
    weights = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "ab": -1.2, "b": -0.7, "▁ab": -3.0}
    lattice = lattice_score.Lattice(weights, 3)

    def total(text):
        return sum(math.exp(weights[text[:i]]) * total(text[i:]) for i in range(1, len(text) + 1) if text[:i] in weights) if text else 1.0
    assert math.isclose(lattice.log_probability("abab"), math.log(total("▁abab")))
    assert math.isclose(lattice.log_probability("ab" * 50), lattice._log_reach(lattice.arcs("▁" + "ab" * 50, weights))[-1])
    pieces = Counter()
    lattice.add_expected_pieces("abab", 3, pieces)
    assert math.isclose(sum(n * len(p) for p, n in pieces.items()), 3 * 5)


def test_words_that_start_from_the_last_one_score_the_same():
    weights = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "ab": -1.2, "b": -0.7, "▁ab": -3.0}
    lattice = lattice_score.Lattice(weights, 3)
    words = ["", "a", "ab", "aba", "abab", "abab", "abb", "ab" * 60, "b", "a", ""]
    last, together, apart = lattice_score.Beginnings(), Counter(), Counter()
    assert [lattice.log_probability(w, last) for w in words] == [lattice.log_probability(w) for w in words]
    for word in words:
        lattice.add_expected_pieces(word, 2, together, last)
        lattice.add_expected_pieces(word, 2, apart)
    assert together == apart


def test_word_scores_match_brute_force(spark):
    texts = ["The river", "the stone the river", None, "", "unseen ZEBRA", "x" * 5000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for i in range(4) for w in tokens[i])
    size = sum(counts.values())
    for r in lattice_score.score_texts(docs, MODEL, F.col("doc_id") < 4).collect():
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), size)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (size + len(counts) + 1)) for w in words))
        assert -math.inf < r["score"] < 0


def test_packing_fills_sequences_without_gaps(spark):
    texts = ["one two three " * n for n in (1, 5, 900, 300, 300, 80)] + ["", None, "it's 5 o'clock\nThen,"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows = packing.pack_documents(docs, TOKENIZER, capacity=1000).collect()
    tokenizer = packing.Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r["length"] == 1000 for r in own[:-1])
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1000 and len(ends) == -(-sum(ends.values()) // 1000)


def test_every_row_is_packed_once_whatever_its_id(spark):
    rows = [(None, "one two"), (None, "three"), (7, "four five six"), (7, "four five six"), (8, "seven " * 30)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), TOKENIZER, capacity=20).collect()
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert Counter(r["doc_id"] for r in packed if r["piece"] == 0) == {None: 2, 7: 2, 8: 1}


def test_rare_words_count_whatever_the_id(spark, monkeypatch):
    monkeypatch.setattr(lattice_score.frequent_words, "__defaults__", (0,))  # every word is rare
    rows = [(1, "river stone"), (None, "river stone"), (2, "river stone"), (2, "river stone"), (3, "hill")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    scores = [(r["n_known"], round(r["base_score"], 9), round(r["score"], 9))
              for r in lattice_score.score_texts(docs, MODEL, F.lit(True)).where("n_tokens = 3").collect()]
    assert len(scores) == 4 and len(set(scores)) == 1


def test_bin_completion_beats_best_fit():
    counts = Counter({6: 2, 5: 2, 4: 2, 3: 4, 2: 3})
    for capacity in (12, 13, 17):
        plan = packing.bin_completion(counts, capacity)
        assert sum((Counter({x: k * n for x, k in content}) for n, content in plan), Counter()) == counts
        assert all(sum(x * k for x, k in content) <= capacity for _, content in plan)
        assert sum(n for n, _ in plan) <= sum(n for n, _ in packing.best_fit(counts, capacity))


def test_pipeline_packs_what_its_stages_keep(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    packed = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert 0 < packed.select("doc_id").distinct().count() < documents.count()
    assert packed.join(documents, "doc_id", "left_anti").isEmpty()


def test_pipeline_of_no_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_pipeline_keeps_rows_without_id_or_label_and_one_of_each_copy(spark):
    draw = np.random.default_rng(4)
    words = "".join(chr(97 + i) for i in range(26))
    texts = [" ".join("".join(draw.choice(list(words), 5)) for _ in range(80)) for _ in range(12)]
    rows = [(None if i < 3 else i, t, None, "s", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[0], rows[5], rows[5]],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
    assert sorted(r["text"] for r in docs.collect()) == sorted(texts)


def test_pipeline_leaves_extra_columns_alone(spark, data_dir):
    extra = ["kept", "n_words", "score", "lang_pred", "ambiguous", "_key", "spans", "distance", "component_id", "fingerprint"]
    plain = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    docs = plain.withColumns({name: F.lit(name) for name in extra})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert docs.columns == [*plain.columns, *extra]
    assert docs.where(" AND ".join(f"{name} = '{name}'" for name in extra)).count() == docs.count() > 0
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() >= docs.count()
