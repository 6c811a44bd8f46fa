"""Headerless, tab-separated, unquoted exports read with declared schemas.

A field that does not parse as its declared type becomes null (the permissive
reader), a short line is padded with nulls and extra fields are dropped.  Quoting
is off, so a double quote is an ordinary character.  Timestamps are written and
read with one explicit pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"

EMP_SCHEMA = ("empno BIGINT, ename STRING, job STRING, mgr BIGINT, hiredate TIMESTAMP, "
              "sal FLOAT, deptno INT")
DEPT_SCHEMA = "deptno INT, dname STRING, loc STRING"
SALGRADE_SCHEMA = "grade INT, losal INT, hisal INT"
EDGE_SCHEMA = "src STRING, dst STRING"
WORKFORCE_SCHEMAS = {"emp": EMP_SCHEMA, "dept": DEPT_SCHEMA, "salgrade": SALGRADE_SCHEMA}


def scan_typed_table(spark: SparkSession, path: str, schema: str, sep: str = "\t") -> DataFrame:
    """Read a headerless delimited export with a declared schema."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", "false").option("quote", "")
            .option("mode", "PERMISSIVE").option("timestampFormat", TIMESTAMP_PATTERN)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def write_typed_table(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> None:
    """Write ``df`` as a headerless delimited export that :func:`scan_typed_table` reads back.

    Nulls become empty fields.  Values must not contain the separator or line breaks.
    """
    fields = []
    for name, dtype in df.dtypes:
        col = F.col(name)
        text = F.date_format(col, TIMESTAMP_PATTERN) if dtype == "timestamp" else col.cast("string")
        fields.append(F.coalesce(text, F.lit("")))
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode(mode).text(path)


def scan_edge_list(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a raw edge file as ``(src, dst)`` strings, comment and incomplete rows included.

    Ids stay exactly as stored: trailing spaces and leading zeros make different ids.
    Use :func:`quarry.operators.graph.clean_edges` to drop comment and incomplete rows.
    """
    return scan_typed_table(spark, path, EDGE_SCHEMA, sep)


def scan_named_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and read it back by name."""
    df.createOrReplaceTempView(name)
    return spark.table(name)
