"""Text files in and key/value text out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def scan_text_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Every file under ``path`` (recursively) as lines: ``(line)`` or ``(file_path, line)``.

    Lines split at LF only; a carriage return stays in its line, where the tokenisers
    treat it as white space or drop it from the end.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    if with_file:
        return df.select(F.input_file_name().alias("file_path"), F.col("value").alias("line"))
    return df.select(F.col("value").alias("line"))


def sink_key_value_text(df: DataFrame, path: str, key: str, value: str,
                        mode: str = "overwrite", order_by_key: bool = True,
                        order: list | None = None) -> None:
    """Write ``key<TAB>value`` lines to the folder ``path``.

    The text writer keeps keys byte for byte: a CSV writer would trim leading
    spaces and quote some keys.  Output is ordered by key unless another order is
    given; ``mode="overwrite"`` replaces an earlier output folder.
    """
    out = df
    if order is not None:
        out = out.orderBy(*order)
    elif order_by_key:
        out = out.orderBy(F.asc(key))
    line = F.concat(F.col(key).cast("string"), F.lit("\t"), F.col(value).cast("string"))
    out.select(line.alias("value")).write.mode(mode).text(path)


def read_key_value_text(spark: SparkSession, path: str, key: str, value: str,
                        value_type: str = "bigint") -> DataFrame:
    """Read ``key<TAB>value`` lines written by :func:`sink_key_value_text`.

    The value follows the last tab, so keys that hold tabs read back intact.
    """
    pattern = r"(?s)^(.*)\t([^\t]*)\z"
    return spark.read.text(path, lineSep="\n").select(
        F.regexp_extract(F.col("value"), pattern, 1).alias(key),
        F.regexp_extract(F.col("value"), pattern, 2).cast(value_type).alias(value),
    )
