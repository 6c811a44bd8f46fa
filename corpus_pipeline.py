"""From raw documents to packed training sequences.

Five stages, each working on what the one before it kept: quality rules, language
identification, near-duplicate removal, secret masking and packing.  A stage takes
``(spark, docs, folder)`` and returns a DataFrame, which is written and read again before the
next one starts, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm import language, quality_rules, queries, secrets, simhash
from quarry.llm.rows import stored
from quarry.tables import read_table


def _whole(docs: DataFrame) -> DataFrame:
    """``docs`` with each row once more as one value, ``_document``, whose columns then cannot
    clash with those that an operator adds."""
    return docs.withColumn("_document", F.struct(*docs.columns))


def keep_regular(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.judge(_whole(docs), keep=["_document"]).where("kept").select("_document.*")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language or undecided between two.

    Without labels there is nothing to tell languages by, and all documents stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.identify(_whole(docs), model, keep=["_document"])
    return found.where((F.col("lang_pred") != language.UNKNOWN) & ~F.col("ambiguous")).select("_document.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Rows are numbered first, so a repeated row is one more copy and a null id, which comes
    after all others, is no loss.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    numbered = stored(_whole(docs).select("_document", key.alias("_key")), "numbered")
    groups = simhash.near_duplicates(numbered, "_key", "_document.text")
    first = groups.where(F.col("_key") == F.col("component_id")).select(F.col("_key.row").alias("_row"))
    return numbered.join(first, F.col("_key.row") == F.col("_row"), "left_semi").select("_document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; no document is dropped."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return queries.packed(docs)


STAGES = [
    ("quality rules", keep_regular),
    ("language identification", keep_identified),
    ("near duplicates", keep_first_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
