"""Join helpers: band (range) joins, and one-row results side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def band_join(values: DataFrame, bands: DataFrame, value: str, low: str, high: str) -> DataFrame:
    """Rows of ``values`` paired with every band where ``low < value <= high``.

    Bands are finite numbers.  The number line is cut into cells at several levels, each level
    twice as wide as the one below.  A band belongs to the level whose cells are just wider than
    the band, so it touches one or two of them, and a value is looked up in its own cell at every
    level that has bands.  That is an equality join: Spark broadcasts the bands if they are small
    and shuffles both sides otherwise, and a value only meets bands near it.
    """
    sized = bands.where(F.col(low) < F.col(high)).withColumn(
        "_level", F.ceil(F.log2(F.col(high).cast("double") - F.col(low).cast("double"))).cast("int") + 1)
    cell = lambda c: F.floor(F.col(c).cast("double") / F.pow(F.lit(2.0), F.col("_level"))).cast("bigint")
    placed = sized.withColumn("_cell", F.explode(F.array_distinct(F.array(cell(low), cell(high)))))
    # One entry per power of two that some band's width comes to.
    levels = sized.select(F.collect_set("_level")).scalar()
    looked_up = values.withColumn("_level", F.explode(levels)).withColumn("_cell", cell(value))
    return (looked_up.join(placed, ["_level", "_cell"])
            .where((F.col(low) < F.col(value)) & (F.col(value) <= F.col(high))).drop("_level", "_cell"))


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Columns of several one-row frames (global aggregates) as one row.

    Each frame becomes one scalar subquery returning a struct, so every aggregate
    runs once and no join is planned.
    """
    if not frames:
        raise ValueError("at least one frame is needed")
    packed = [df.select(F.struct(*df.columns).alias("s")).scalar().alias(f"_part{i}")
              for i, df in enumerate(frames)]
    row = frames[0].sparkSession.range(1).select(*packed)
    return row.select(*[F.col(f"_part{i}").getField(c).alias(c)
                        for i, df in enumerate(frames) for c in df.columns])


def join_spread(rows: DataFrame, table: DataFrame, key: str, weight: str, hot: int = 10_000) -> DataFrame:
    """``rows`` joined by ``key`` with ``table``, which has one row for each key.

    The ``hot`` keys with the largest ``weight``, their number of rows, are broadcast, so their
    rows stay where they are.  No other key can hold more than one in ``hot`` of all rows, and
    those are joined as usual.  ``weight`` is not returned.
    """
    top = table.orderBy(F.desc(weight), key).limit(hot)
    rest = rows.join(F.broadcast(top.select(key)), key, "left_anti").join(table, key)
    return rows.join(F.broadcast(top), key).unionByName(rest).drop(weight)
