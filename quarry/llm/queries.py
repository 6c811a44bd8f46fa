"""The operators applied to the tables of a folder, with their production settings.

Each function takes a session and the folder of ``documents``, ``pages``, ``labels``,
``embeddings`` and ``benchmark`` and works on a whole table.  Tokenizer files come from the
folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm import (boosted_trees, byte_pairs, cross_polytope, language, lattice_score, main_text, packing,
                        quality_rules, ranked_search, secrets, simhash, transducer)
from quarry.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int) -> Column:
    """A stable number from 0 to ``folds - 1`` for each id, to hold documents out of training."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page: ``(page_id, url, text, n_chars)``."""
    texts = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they restore its text."""
    encoded = transducer.encode_texts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "ids", "restored")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one fold in five is held out of training."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(fold("doc_id", 5) != 0))
    return language.identify(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, and the spans as ``kind:start:end``."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        count("random"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold in four is held out of training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    scored = boosted_trees.score_quality(docs, boosted_trees.train(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal vectors within each label."""
    return cross_polytope.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; one fold in seven is held out of training."""
    scored = lattice_score.score_texts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                       fold("doc_id", 7) != 2)
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A place in a training sequence of 2048 tokens for every piece of every document."""
    return packed(read_table(spark, folder, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Places of all pieces of ``docs`` with a checksum of their token ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), result=F.crc32("ids").alias("ids_crc32"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text that they decode to."""
    model = tokenizer_file("byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(read_table(spark, folder, "documents"), model)
    digests = encoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
                             F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    decoded = byte_pairs.decode_ids(digests, model, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
