"""Distributed k-means (Lloyd's algorithm) over a points DataFrame.

Points are rows ``(point_id, x, y)``; coordinates may be any fixed list of double
columns (``coords``).  Centroids are small: a list of ``(cid, [coordinates])``
pairs kept on the driver and sent along with each pass, so assignment is never a
join or a shuffle of points.  Every update is one scan in which each task adds up its
own points, which leaves at most k rows per partition, however lopsided the clusters
are; only k rows per model reach the driver.

Assignment rule: a point goes to its nearest centroid by Euclidean distance; on
equal distance the higher ``cid`` wins.  An empty cluster keeps its centroid.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from quarry.operators.iterate import materialise

log = logging.getLogger(__name__)

Centroids = list[tuple[int, list[float]]]
COORDS = ("x", "y")


def centroids_frame(spark, centroids: Centroids, coords: Sequence[str] = COORDS) -> DataFrame:
    """The centroid list as a k-row DataFrame ``(cid, *coords)``."""
    schema = StructType([StructField("cid", IntegerType(), False)]
                        + [StructField(c, DoubleType(), False) for c in coords])
    return spark.createDataFrame([(int(cid), *map(float, pos)) for cid, pos in centroids], schema)


def _num(v: float) -> str:
    """A double as an exact Spark SQL literal (``repr`` round-trips)."""
    return f"({float(v)!r}D)"


def _squared_distance_sql(pos: Sequence[float], coords: Sequence[str]) -> str:
    return " + ".join(f"(`{c}` - {_num(v)}) * (`{c}` - {_num(v)})" for c, v in zip(coords, pos))


def distance_to(pos: Sequence[float], coords: Sequence[str] = COORDS) -> Column:
    """Euclidean distance from each row's coordinates to a fixed position."""
    return F.expr(f"sqrt({_squared_distance_sql(pos, coords)})")


def nearest_sql(centroids: Centroids, coords: Sequence[str] = COORDS) -> str:
    """SQL of the struct ``(distance, neg_cid)`` of the nearest centroid: the least
    ``(distance, -cid)`` pair, so on equal distance the higher cid wins."""
    if not centroids:
        raise ValueError("at least one centroid is needed")
    candidates = [f"named_struct('distance', sqrt({_squared_distance_sql(pos, coords)}), 'neg_cid', {-int(cid)})"
                  for cid, pos in centroids]
    return candidates[0] if len(candidates) == 1 else f"least({', '.join(candidates)})"


def nearest(centroids: Centroids, coords: Sequence[str] = COORDS) -> Column:
    """Struct ``(distance, cid)`` of the nearest centroid; ties go to the higher cid.

    Built as one SQL expression: one call into the JVM however many centroids.
    """
    best = nearest_sql(centroids, coords)
    return F.expr(f"named_struct('distance', ({best}).distance, 'cid', CAST(-({best}).neg_cid AS INT))")


def centroid_distances(points: DataFrame, centroids: Centroids, coords: Sequence[str] = COORDS) -> DataFrame:
    """One row per point and centroid: ``(point_id, cid, distance)``."""
    pairs = ", ".join(f"named_struct('cid', {int(cid)}, 'distance', sqrt({_squared_distance_sql(pos, coords)}))"
                      for cid, pos in centroids)
    return points.select("point_id", F.expr(f"inline(array({pairs}))"))


def nearest_centroid(points: DataFrame, centroids: Centroids, coords: Sequence[str] = COORDS) -> DataFrame:
    """``(point_id, cid, distance)`` of each point's nearest centroid."""
    best = nearest(centroids, coords)
    return points.select("point_id", best["cid"].alias("cid"), best["distance"].alias("distance"))


def cluster_means(points: DataFrame, centroids: Centroids, coords: Sequence[str] = COORDS) -> DataFrame:
    """``(cid, n_points, *coords)``: size and coordinate means of every non-empty cluster."""
    assigned = points.select(nearest(centroids, coords)["cid"].alias("cid"), *coords)
    return assigned.groupBy("cid").agg(F.count(F.lit(1)).alias("n_points"),
                                       *[F.avg(c).alias(c) for c in coords])


def clustering_cost(points: DataFrame, centroids: Centroids, coords: Sequence[str] = COORDS) -> DataFrame:
    """One row ``(n_points, cost)``: point count and the sum of squared distances to
    the nearest centroid."""
    best = nearest(centroids, coords)["distance"]
    return points.agg(F.count(F.lit(1)).alias("n_points"),
                      F.coalesce(F.sum(best * best), F.lit(0.0)).alias("cost"))


def kmeans_step(points: DataFrame, centroids: Centroids, coords: Sequence[str] = COORDS) -> DataFrame:
    """One Lloyd update: ``(cid, *coords, n_points, movement)`` for every given centroid.

    A centroid without points stays where it is and has ``n_points`` 0.
    """
    spark = points.sparkSession
    old = centroids_frame(spark, centroids, coords).select(
        "cid", *[F.col(c).alias(f"old_{c}") for c in coords])
    means = cluster_means(points, centroids, coords)
    joined = F.broadcast(old).join(means, "cid", "left")
    new_pos = [F.coalesce(F.col(c), F.col(f"old_{c}")).alias(c) for c in coords]
    stepped = joined.select("cid", *new_pos, F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
                            *[F.col(f"old_{c}") for c in coords])
    sq = [(F.col(c) - F.col(f"old_{c}")) * (F.col(c) - F.col(f"old_{c}")) for c in coords]
    total = sq[0]
    for t in sq[1:]:
        total = total + t
    return stepped.select("cid", *coords, "n_points", F.sqrt(total).alias("movement"))


def seed_order(seed: int) -> Column:
    """Reproducible pseudo-random order key of a point: md5 of ``"<seed>:<point_id>"``."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col("point_id").cast("string")))


def kmeans_seeds(points: DataFrame, k: int = 3, seed: int = 42, coords: Sequence[str] = COORDS) -> DataFrame:
    """``(cid, point_id, *coords)``: k distinct points chosen by ``seed``.

    The order key depends only on the seed and the point id, so the choice does not
    depend on partitioning; ``orderBy().limit(k)`` runs as a per-partition top-k.
    Raises ``ValueError`` when there are fewer than k points.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    chosen = (points.select("point_id", *coords, seed_order(seed).alias("_key"))
              .orderBy("_key", "point_id").limit(k).collect())
    if len(chosen) < k:
        raise ValueError(f"k-means needs {k} distinct points, found {len(chosen)}")
    rows = [(cid, r["point_id"], *[float(r[c]) for c in coords]) for cid, r in enumerate(chosen)]
    schema = StructType([StructField("cid", IntegerType(), False), StructField("point_id", LongType(), False)]
                        + [StructField(c, DoubleType(), False) for c in coords])
    return points.sparkSession.createDataFrame(rows, schema)


def _seed_centroids(points: DataFrame, k: int, seed: int, coords: Sequence[str]) -> Centroids:
    return [(r["cid"], [r[c] for c in coords]) for r in kmeans_seeds(points, k, seed, coords).collect()]


def _update_all(points: DataFrame, models: dict[int, Centroids], coords: Sequence[str]) -> dict:
    """One pass over the points updating every model at once.

    Each task adds up its own points batch by batch, with the distances of a whole batch as
    one array, and emits one row per model and non-empty cluster.  So a pass costs one scan and
    a shuffle of at most (models x k) rows per partition.
    """
    names = list(coords)
    # Higher cids first: the first of equal distances wins.
    ordered = {m: sorted(c, key=lambda centroid: -centroid[0]) for m, c in models.items()}

    def partial_sums(batches):
        sums = {m: np.zeros((len(c), 1 + len(names))) for m, c in ordered.items()}
        for batch in batches:
            values = [batch.column(name).to_numpy(zero_copy_only=False) for name in names]
            for m, centroids in ordered.items():
                distances = np.stack([np.sqrt(sum((v - p) * (v - p) for v, p in zip(values, pos)))
                                      for _, pos in centroids])
                best = distances.argmin(axis=0)
                for i, weights in enumerate([None, *values]):
                    sums[m][:, i] += np.bincount(best, weights, len(centroids))
        rows = [(m, cid, int(row[0]), *row[1:].tolist()) for m, centroids in ordered.items()
                for (cid, _), row in zip(centroids, sums[m]) if row[0]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["model", "cid", "n", *names])

    schema = ", ".join(["model BIGINT, cid BIGINT, n BIGINT", *[f"`{c}` DOUBLE" for c in names]])
    sums = (points.select(*names).mapInArrow(partial_sums, schema).groupBy("model", "cid")
            .agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in names]).collect())
    return {(r["model"], r["cid"]): (r["n"], [r[c] / r["n"] for c in names]) for r in sums}


def _moved(a: Sequence[float], b: Sequence[float]) -> float:
    return math.sqrt(sum((u - v) * (u - v) for u, v in zip(a, b)))


def lloyd(points: DataFrame, starts: dict[int, Centroids], tol: float = 1e-4, max_iter: int = 100,
          coords: Sequence[str] = COORDS) -> dict[int, tuple[Centroids, int]]:
    """Iterate Lloyd updates for several independent models in lockstep.

    ``starts`` maps a model key to its starting centroids.  A model stops once no
    centroid moves more than ``tol`` or after ``max_iter`` updates; the result maps
    each model to its final centroids and its number of updates.  The points should
    be materialised by the caller: every update rescans them.
    """
    state = {m: [(cid, list(map(float, pos))) for cid, pos in c] for m, c in starts.items()}
    updates = {m: 0 for m in starts}
    active = set(starts)
    while active:
        means = _update_all(points, {m: state[m] for m in sorted(active)}, coords)
        for m in sorted(active):
            new, worst = [], 0.0
            for cid, pos in state[m]:
                hit = means.get((m, cid))
                nxt = hit[1] if hit else pos
                worst = max(worst, _moved(pos, nxt))
                new.append((cid, nxt))
            state[m] = new
            updates[m] += 1
            if worst <= tol:
                active.discard(m)
            elif updates[m] >= max_iter:
                log.warning("k-means model %s stopped at the cap of %d updates; last move %.3g", m, max_iter, worst)
                active.discard(m)
    return {m: (state[m], updates[m]) for m in starts}


def prepare_points(points: DataFrame, coords: Sequence[str] = COORDS) -> DataFrame:
    """Checkpoint the points to the shared folder and keep them cached for the
    repeated scans of the iterations; a lost executor re-reads the checkpoint."""
    return materialise(points.select("point_id", *coords)).persist(StorageLevel.MEMORY_AND_DISK)


def kmeans_fit_centroids(points: DataFrame, k: int = 3, tol: float = 1e-4, max_iter: int = 100,
                         seed: int = 42, init: Centroids | None = None,
                         coords: Sequence[str] = COORDS) -> tuple[Centroids, int]:
    """Final centroids and the number of updates of one k-means fit."""
    start = init if init is not None else _seed_centroids(points, k, seed, coords)
    return lloyd(points, {0: start}, tol, max_iter, coords)[0]


def fitted_table(points: DataFrame, centroids: Centroids, coords: Sequence[str] = COORDS) -> DataFrame:
    """``(cid, *coords, n_points)`` for the given final centroids, with the number of
    points nearest each one (0 for an empty cluster)."""
    spark = points.sparkSession
    counts = (points.select(nearest(centroids, coords)["cid"].alias("cid"))
              .groupBy("cid").agg(F.count(F.lit(1)).alias("n_points")))
    return (F.broadcast(centroids_frame(spark, centroids, coords)).join(counts, "cid", "left")
            .select("cid", *coords, F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points")))


def kmeans_fit(points: DataFrame, k: int = 3, tol: float = 1e-4, max_iter: int = 100, seed: int = 42,
               init: Centroids | None = None, coords: Sequence[str] = COORDS) -> DataFrame:
    """Lloyd's k-means: ``(cid, *coords, n_points)`` of the final centroids."""
    pts = prepare_points(points, coords)
    final, _ = kmeans_fit_centroids(pts, k, tol, max_iter, seed, init, coords)
    fitted = materialise(fitted_table(pts, final, coords))
    pts.unpersist()
    return fitted


def kmeans_membership(points: DataFrame, k: int = 3, tol: float = 1e-4, max_iter: int = 100, seed: int = 42,
                      init: Centroids | None = None, coords: Sequence[str] = COORDS) -> DataFrame:
    """``(point_id, cid)``: every point labelled with its nearest final centroid."""
    pts = prepare_points(points, coords)
    final, _ = kmeans_fit_centroids(pts, k, tol, max_iter, seed, init, coords)
    return pts.unpersist().select("point_id", nearest(final, coords)["cid"].alias("cid"))


def kmeans_k_sweep(points: DataFrame, ks: Sequence[int] = tuple(range(1, 9)), tol: float = 1e-4,
                   max_iter: int = 100, seed: int = 42, coords: Sequence[str] = COORDS) -> DataFrame:
    """``(k, cost, n_updates)``: the clustering cost of a k-means fit for each k.

    All fits run in lockstep, so each update pass scans the points once for every k.
    """
    pts = prepare_points(points, coords)
    # The seeds of a smaller k are the first ones of a larger k.
    seeds = _seed_centroids(pts, max(ks), seed, coords)
    starts = {k: seeds[:k] for k in ks}
    fits = lloyd(pts, starts, tol, max_iter, coords)
    costs = ", ".join(f"named_struct('k', {int(k)}, 'd', ({nearest_sql(fits[k][0], coords)}).distance)"
                      for k in ks)
    per_k = pts.select(F.expr(f"inline(array({costs}))")).groupBy("k").agg(F.sum(F.col("d") * F.col("d")).alias("cost"))
    spark = pts.sparkSession
    updates = spark.createDataFrame([(int(k), int(fits[k][1])) for k in ks], "k INT, n_updates INT")
    swept = materialise(F.broadcast(updates).join(per_k, "k", "left").select(
        "k", F.coalesce("cost", F.lit(0.0)).alias("cost"), "n_updates"))
    pts.unpersist()
    return swept
