"""Byte-level BPE encoding against the tokenizers library."""

import hashlib
import os

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from quarry.llm import byte_pairs, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def tables():
    with open(PATH, encoding="utf-8") as file:
        return byte_pairs.load(file.read())


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text("aberthins '\n"), st.text("a é中😀09.,\t　"), st.text(" \n x")))
def test_ids_equal_the_library(library, tables, text):
    ids = tables.encode(text)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert tables.decode(ids) == text


def test_cut_characters_decode_like_the_library(library, tables):
    ids = tables.encode("é中😀")[::-1]
    assert tables.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_digests_of_a_table_with_odd_rows(spark, library, tmp_path):
    texts = [None, "", " ", "\n\n a  b", "x<|endoftext|>y <|endoftext|", "ab" * 150_000, "naïve café", "naïve café"]
    rows = [(i, t, "n", 1) for i, t in enumerate(texts)] + [(None, "no id", "n", 1), (3, texts[3], "n", 1)]
    schema = "doc_id bigint, text string, ids string, n_tokens int"  # other columns may share the result's names
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = []
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    found = queries.document_byte_pairs(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs, PATH), PATH).collect() == []


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="byte-level"):
            byte_pairs.BytePairs(file.read())
