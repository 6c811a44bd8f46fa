"""Point lines of a clustering input: two coordinates separated by one tab.

A line is valid when it splits at tabs into exactly two fields, each a finite
decimal number (optional sign and exponent) once surrounding spaces are removed.
Empty, null, ``NaN``, ``Infinity``, decimal-comma and wrong-arity lines are invalid.
Parsing is a narrow projection of built-in expressions (split, trim, regex, cast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

POINT_COORDS = ("x", "y")


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_point_lines(raw: DataFrame, line: str = "line") -> DataFrame:
    """Add ``valid``, ``x`` and ``y`` to every row (``x``/``y`` null unless valid)."""
    fields = F.split(F.col(line), "\t", -1)
    first, second = F.trim(F.get(fields, F.lit(0))), F.trim(F.get(fields, F.lit(1)))
    x, y = first.try_cast("double"), second.try_cast("double")
    shape_ok = (F.col(line).isNotNull() & (F.size(fields) == 2)
                & first.rlike(DECIMAL_PATTERN) & second.rlike(DECIMAL_PATTERN))
    valid = F.coalesce(shape_ok & _finite(x) & _finite(y), F.lit(False))
    return (raw.withColumn("valid", valid)
            .withColumn("x", F.when(F.col("valid"), x))
            .withColumn("y", F.when(F.col("valid"), y)))


def valid_points(raw: DataFrame) -> DataFrame:
    """``(point_id, x, y)``: one row per point id with a valid line.

    Rows sharing a point id are copies of one point, so one is kept; the copies are
    parsed first, so the shuffle that drops them carries two doubles, not text.
    """
    return (parse_point_lines(raw).where("valid")
            .select("point_id", "x", "y").dropDuplicates(["point_id"]))


def bad_point_lines(raw: DataFrame) -> DataFrame:
    """``(point_id, line)``: one row per point id whose line is invalid, as stored."""
    return (parse_point_lines(raw).where(~F.col("valid"))
            .select("point_id", "line").dropDuplicates(["point_id"]))


def scan_point_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a point file (or a folder of them) as ``(point_id, line)``.

    The id is ``monotonically_increasing_id()``: unique, and the same for the same
    files read with the same split settings.  Callers materialise the parsed points
    once, so the ids stay fixed through an iterative job.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(F.monotonically_increasing_id().alias("point_id"), F.col("value").alias("line"))
