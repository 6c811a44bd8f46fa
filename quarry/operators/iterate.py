"""Lineage control for iterative operators.

Each iteration's state is written to the session's shared checkpoint folder (reliable storage
that survives a lost executor), so the plan does not grow with the number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import checkpoint_root, scratch_path


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly into the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Unlike a checkpoint, which carries Spark's estimate of its size along, this gives the real
    size.  Loops that join a table with itself need that: the estimate would be squared every
    round, until planning alone takes minutes.
    """
    path = scratch_path(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
