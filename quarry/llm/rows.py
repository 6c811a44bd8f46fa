"""Running a Python function over every row of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.session import scratch_path

SLICE_ROWS = 256


def map_slices(df: DataFrame, inputs: Sequence[str], schema: str,
               setup: Callable[[], Callable[..., tuple]], keep: Sequence[str] = ()) -> DataFrame:
    """One output row per input row: the columns ``keep``, then the columns of ``schema``.

    The function returned by ``setup()`` gets the columns ``inputs`` of a slice of rows as
    lists and returns one list per column of ``schema``.  ``setup`` runs once per task, so
    models are built there.  Slices are small, which bounds the Python memory of a task
    however long the texts are.  Only the named columns are read; others cannot clash.
    """
    made = T._parse_datatype_string(schema)
    source = df.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)],
                       *[F.col(c).alias(f"_v{i}") for i, c in enumerate(inputs)])
    kept = [T.StructField(name, df.schema[name].dataType) for name in keep]
    out = T.StructType([*kept, *made.fields])
    n_keep = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(out)
        function = setup()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                results = function(*[part.column(i).to_pylist() for i in range(n_keep, part.num_columns)])
                columns = [part.column(i).cast(arrow.field(i).type) for i in range(n_keep)]
                columns += [pa.array(values, arrow.field(n_keep + j).type) for j, values in enumerate(results)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return source.mapInArrow(run, out)


def map_rows(df: DataFrame, inputs: Sequence[str], schema: str,
             setup: Callable[[], Callable[..., tuple]], keep: Sequence[str] = ()) -> DataFrame:
    """:func:`map_slices` for a function of single values that returns one row's tuple."""
    def by_slice() -> Callable[..., list]:
        function = setup()
        return lambda *columns: list(zip(*map(function, *columns), strict=True))

    return map_slices(df, inputs, schema, by_slice, keep)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared working folder and read back.

    Later steps then start from the files: neither a lost executor nor a second use
    computes it again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
