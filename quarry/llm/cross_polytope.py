"""Near-duplicate embeddings by cross-polytope hashing.

A random rotation turns the vectors, and each falls to the nearest of the ``2 d`` corners of
the cross-polytope: the coordinate of largest size, with its sign.  Similar vectors mostly
fall to the same corner.  The rotations are fast: three rounds of random sign flips and a
Hadamard transform.  Three rotations make up a bucket and several tables are built; a vector also
visits the buckets of its next-nearest corners, which saves tables.  Vectors that meet in a
bucket are compared exactly.  With the defaults, a pair in 64 dimensions with a cosine of
0.93 meets with a probability of 0.999, and a closer one more surely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, functions as F

from quarry.llm.rows import map_rows, map_slices, stored
from quarry.operators.graph import weak_components

CORNERS = 3
TABLES = 12
PROBES = 3


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row, scaled to keep lengths."""
    n, d = x.shape
    step = 1
    while step < d:
        x = x.reshape(n, d // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, d) / np.sqrt(d)


def rotations(unit: np.ndarray, seed: int, count: int) -> Iterator[np.ndarray]:
    """``count`` seeded pseudo-random rotations of every row, padded to a power of two."""
    n, d = unit.shape
    size = max(2, 1 << (d - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :d] = unit
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(count, 3, size))
    for flips in signs:
        x = padded
        for flip in flips:
            x = hadamard(x * flip)
        yield x


def buckets(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = 1) -> np.ndarray:
    """Bucket numbers of every row: ``rows x tables x (1 + CORNERS * (probes - 1))``.

    A bucket is a table and one corner from each of :data:`CORNERS` rotations.  The first is
    the vector's own; in the others one corner is replaced by one of its next ``probes - 1``.
    """
    turns = rotations(unit, seed, CORNERS * tables)
    found = []
    for table in range(tables):
        near, own = [], np.full(len(unit), table, np.int64)
        for x in islice(turns, CORNERS):
            top = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :probes]
            near.append(2 * top + (np.take_along_axis(x, top, axis=1) < 0))
        size = 2 * x.shape[1]
        for corner in near:
            own = own * size + corner[:, 0]
        visited = [own]
        for i, corner in enumerate(near):
            place = size ** (CORNERS - 1 - i)
            visited += [own + (corner[:, k] - corner[:, 0]) * place for k in range(1, corner.shape[1])]
        found.append(np.stack(visited, axis=1))
    return np.stack(found, axis=1)


def _unit(vector: list[float] | None) -> np.ndarray | None:
    """``vector`` at length 1, or None where it has no direction."""
    if not vector or any(v is None for v in vector):
        return None
    x = np.array(vector, float)
    top = np.abs(x).max()
    if not np.isfinite(top) or top == 0:
        return None
    x = x / top
    return x / np.linalg.norm(x)


def similar_pairs(vectors: DataFrame, group_col: str, id_col: str, unit_col: str,
                  threshold: float = 0.93, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """Pairs ``(a, b)`` of ids, ``a < b``, with equal ``group_col`` and a cosine of at least
    ``threshold`` where one vector visits the other's own bucket; each pair once.

    ``unit_col`` holds vectors of length 1 as binary doubles, all of one length in a group.
    Buckets exchange ids only; the vectors join the distinct pairs that have to be checked.
    """
    def hashed() -> Callable[[list[bytes]], tuple]:
        def visit(units: list[bytes]) -> tuple:
            own, visited = [None] * len(units), [None] * len(units)
            for size in {len(u) for u in units}:
                rows = [i for i, u in enumerate(units) if len(u) == size]
                found = buckets(np.frombuffer(b"".join(units[i] for i in rows)).reshape(len(rows), -1), tables, probes)
                for i, each in zip(rows, found):
                    own[i], visited[i] = each[:, 0], each.ravel()
            return own, visited
        return visit

    hashes = stored(map_slices(vectors, [unit_col], "own array<bigint>, visited array<bigint>", hashed,
                               keep=[group_col, id_col]), "buckets")
    at_home = hashes.select(group_col, F.col(id_col).alias("x"), F.explode("own").alias("bucket"))
    visiting = hashes.select(group_col, F.col(id_col).alias("y"), F.explode("visited").alias("bucket"))
    # Exploded buckets are far larger than Spark's estimate; the hint keeps them from a broadcast.
    met = (at_home.hint("merge").join(visiting, [group_col, "bucket"]).where("x <> y")
           .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())

    def check() -> Callable[[list[bytes], list[bytes]], tuple]:
        def cosine(u: list[bytes], v: list[bytes]) -> tuple:
            return ([float(np.frombuffer(a) @ np.frombuffer(b)) for a, b in zip(u, v)],)
        return cosine

    unit = lambda key, name: vectors.select(F.col(id_col).alias(key), F.col(unit_col).alias(name))
    checked = map_slices(met.join(unit("a", "u"), "a").join(unit("b", "v"), "b"), ["u", "v"], "cosine double",
                         check, keep=["a", "b"])
    return checked.where(F.col("cosine") >= threshold).select("a", "b")


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row.

    Two vectors are linked when their labels are equal and not null and their cosine, in
    double precision, is at least ``threshold``.  Null and zero vectors and those with a null
    or non-finite component link with nothing.  Equal vectors of a label are compared as one
    and counted as many.  ``component_id`` is the smallest id that links reach; a row is kept
    if that is its own.  Vectors of different lengths are never similar.
    """
    rows = map_rows(table, [vector_col], "unit binary",
                    lambda: lambda v: ((u := _unit(v)) is not None and u.tobytes() or None,), keep=[id_col, label_col])
    rows = stored(rows.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"), "unit"), "units")
    usable = F.col("unit").isNotNull() & F.col("_label").isNotNull()
    classes = stored(rows.where(usable).groupBy("_label", "unit")
                     .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_copies")), "classes")
    grouped = classes.withColumn("_group", F.struct("_label", F.length("unit").alias("bytes")))
    pairs = stored(similar_pairs(grouped, "_group", "_first", "unit", threshold), "pairs")
    both = pairs.union(pairs.select("b", "a"))
    others = (both.join(classes.select(F.col("_first").alias("b"), "_copies"), "b")
              .groupBy(F.col("a").alias("_first")).agg(F.sum("_copies").alias("_others")))
    roots = weak_components(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))).select(
        F.col("node").alias("_first"), F.col("component").alias("_root"))
    known = (classes.join(others, "_first", "left").join(roots, "_first", "left")
             .select("_label", "unit", (F.coalesce("_others", F.lit(0)) + F.col("_copies") - 1).alias("_links"),
                     F.coalesce("_root", "_first").alias("_root")))
    root = F.coalesce("_root", "_id")
    return rows.join(known, ["_label", "unit"], "left").select(
        F.col("_id").alias(id_col), F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"),
        root.alias("component_id"), F.coalesce(root == F.col("_id"), F.lit(False)).alias("kept"))
