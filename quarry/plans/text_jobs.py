"""File-to-file text jobs: read a folder of text files, write ``key<TAB>count`` lines.

Each job reads every file under its input folder as lines, computes its counts in
one Spark plan and writes text output, replacing earlier output.  The ranking jobs
run in two stages like their classic two-pass form: the full word counts go to an
intermediate folder, and the ranking reads them back from there, which also cuts
the lineage between the stages.  Each job returns its output read back.

Run from a shell::

    python -m quarry.plans.text_jobs word-count IN OUT
    python -m quarry.plans.text_jobs word-count-two-stage IN OUT
    python -m quarry.plans.text_jobs max-word IN TMP OUT
    python -m quarry.plans.text_jobs top-k-words IN TMP OUT [K]
    python -m quarry.plans.text_jobs ngram-count IN OUT [N]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.operators import text as ops
from quarry.sources.text import read_key_value_text, scan_text_lines, sink_key_value_text


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``word<TAB>freq`` for every word, in word order."""
    counts = ops.word_count(scan_text_lines(spark, input_path))
    sink_key_value_text(counts, output_path, "word", "freq")
    return read_key_value_text(spark, output_path, "word", "freq")


def run_word_count_two_stage(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count words within each line first, then sum the per-line counts."""
    lines = scan_text_lines(spark, input_path).withColumn("line_id", F.monotonically_increasing_id())
    per_line = ops.line_term_counts(lines, keys=("line_id",))
    sink_key_value_text(ops.merge_term_counts(per_line), output_path, "word", "freq")
    return read_key_value_text(spark, output_path, "word", "freq")


def _ranked(spark: SparkSession, input_path: str, tmp_path: str, output_path: str,
            k: int) -> DataFrame:
    run_word_count(spark, input_path, tmp_path)
    counts = read_key_value_text(spark, tmp_path, "word", "freq")
    top = ops.rank_top_k(counts, "word", k)
    sink_key_value_text(top, output_path, "word", "freq", order=[F.asc("rank")])
    written = read_key_value_text(spark, output_path, "word", "freq")
    order = [F.desc("freq"), F.asc("word")]
    return written.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def run_max_word(spark: SparkSession, input_path: str, tmp_path: str,
                 output_path: str) -> DataFrame:
    """Write the most frequent word (ties to the smallest) as one ``word<TAB>freq`` line."""
    return _ranked(spark, input_path, tmp_path, output_path, 1).select("word", "freq")


def run_top_k_words(spark: SparkSession, input_path: str, tmp_path: str, output_path: str,
                    k: int = 10) -> DataFrame:
    """Write the k most frequent words as ``word<TAB>freq`` lines in rank order."""
    return _ranked(spark, input_path, tmp_path, output_path, k)


def run_ngram_count(spark: SparkSession, input_path: str, output_path: str,
                    n: int = 2) -> DataFrame:
    """Write ``ngram<TAB>freq`` for every n-gram within lines, in n-gram order."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    counts = ops.ngram_counts(scan_text_lines(spark, input_path), n=n)
    sink_key_value_text(counts, output_path, "ngram", "freq")
    return read_key_value_text(spark, output_path, "ngram", "freq")


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if not args:
        print(__doc__)
        return 2
    from quarry.session import build_session

    spark = build_session()
    job, rest = args[0], args[1:]
    if job == "word-count":
        run_word_count(spark, *rest[:2])
    elif job == "word-count-two-stage":
        run_word_count_two_stage(spark, *rest[:2])
    elif job == "max-word":
        run_max_word(spark, *rest[:3])
    elif job == "top-k-words":
        run_top_k_words(spark, *rest[:3], k=int(rest[3]) if len(rest) > 3 else 10)
    elif job == "ngram-count":
        run_ngram_count(spark, *rest[:2], n=int(rest[2]) if len(rest) > 2 else 2)
    else:
        print(__doc__)
        return 2
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
