"""K-means clustering queries over the ``point_lines`` table of a folder, and the
k-means job over a point file.

Only valid point lines take part (:mod:`quarry.sources.points`); rows that share a
``point_id`` are one point.  The queries with "given centroids" use
:data:`GIVEN_CENTROIDS` unless other centroids are passed.

Run the k-means job on a point file from a shell::

    python -m quarry.plans.clustering POINT_FILE_OR_FOLDER OUTPUT_DIR [K]
"""

from __future__ import annotations

import logging
import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators import clustering as ops
from quarry.operators import density
from quarry.session import scratch_path
from quarry.sources import points as src
from quarry.tables import read_table

log = logging.getLogger(__name__)

# Fixed centroids for the assignment, step and cost queries: (cid, (x, y)).
GIVEN_CENTROIDS = [(0, [5.0, 5.0]), (1, [10.0, 15.0]), (2, [15.0, 5.0])]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "point_lines")


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return src.valid_points(_raw(spark, folder))


def run_point_parse(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the valid points to ``clean_path`` and the bad lines with their id to
    ``quarantine_path``; return the points read back.  Raises ``ValueError`` when no
    valid point remains."""
    src.valid_points(raw).write.mode("overwrite").parquet(clean_path)
    src.bad_point_lines(raw).write.mode("overwrite").parquet(quarantine_path)
    points = spark.read.parquet(clean_path)
    if points.limit(1).count() == 0:
        raise ValueError(f"no valid point line in the input; bad lines are in {quarantine_path}")
    return points


def point_lines_parse(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Valid points of ``point_lines``; bad lines go to ``<output_dir>/quarantine``
    (a fresh folder under the shared checkpoint folder by default)."""
    out = output_dir or scratch_path(spark, "point_lines_parse")
    return run_point_parse(spark, _raw(spark, folder), f"{out}/points", f"{out}/quarantine")


def bad_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    return src.bad_point_lines(_raw(spark, folder))


def kmeans_seeds(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    return ops.kmeans_seeds(_points(spark, folder), k, seed)


def centroid_distances(spark: SparkSession, folder: str, centroids=None) -> DataFrame:
    return ops.centroid_distances(_points(spark, folder), centroids or GIVEN_CENTROIDS)


def nearest_centroid(spark: SparkSession, folder: str, centroids=None) -> DataFrame:
    return ops.nearest_centroid(_points(spark, folder), centroids or GIVEN_CENTROIDS)


def cluster_means(spark: SparkSession, folder: str, centroids=None) -> DataFrame:
    return ops.cluster_means(_points(spark, folder), centroids or GIVEN_CENTROIDS)


def kmeans_step(spark: SparkSession, folder: str, centroids=None) -> DataFrame:
    return ops.kmeans_step(_points(spark, folder), centroids or GIVEN_CENTROIDS)


def clustering_cost(spark: SparkSession, folder: str, centroids=None) -> DataFrame:
    return ops.clustering_cost(_points(spark, folder), centroids or GIVEN_CENTROIDS)


def kmeans_fit(spark: SparkSession, folder: str, k: int = 3, tol: float = 1e-4, max_iter: int = 100,
               seed: int = 42) -> DataFrame:
    return ops.kmeans_fit(_points(spark, folder), k, tol, max_iter, seed)


def kmeans_membership(spark: SparkSession, folder: str, k: int = 3, tol: float = 1e-4, max_iter: int = 100,
                      seed: int = 42) -> DataFrame:
    return ops.kmeans_membership(_points(spark, folder), k, tol, max_iter, seed)


def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of densely packed points, however many there are, and the outliers."""
    return density.density_clusters(_points(spark, folder))


def kmeans_k_sweep(spark: SparkSession, folder: str, max_k: int = 8, tol: float = 1e-4, max_iter: int = 100,
                   seed: int = 42) -> DataFrame:
    """Clustering cost for k = 1..max_k, to choose k by the elbow of the curve."""
    return ops.kmeans_k_sweep(_points(spark, folder), tuple(range(1, max_k + 1)), tol, max_iter, seed)


def run_kmeans_job(spark: SparkSession, input_path: str, output_dir: str, k: int = 3, tol: float = 1e-4,
                   max_iter: int = 100, seed: int = 42) -> DataFrame:
    """Cluster the points of a point file and write ``(cid, x, y, n_points)``.

    The parsed points are written once to ``<output_dir>/points`` (which fixes their
    ids and cuts the lineage), bad lines to ``<output_dir>/bad_lines``; the
    centroids go to ``<output_dir>/centroids`` and the numbers of bad lines and updates to
    ``<output_dir>/summary``.  A fit that stops before it converges logs a warning.  Points stay on the executors; each
    update brings k rows to the driver.
    """
    raw = src.scan_point_file(spark, input_path)
    parsed = src.parse_point_lines(raw)
    parsed.where("valid").select("point_id", "x", "y").write.mode("overwrite").parquet(f"{output_dir}/points")
    parsed.where(~F.col("valid")).select("point_id", "line").write.mode("overwrite").parquet(
        f"{output_dir}/bad_lines")
    n_bad = spark.read.parquet(f"{output_dir}/bad_lines").count()
    points = spark.read.parquet(f"{output_dir}/points").persist(StorageLevel.MEMORY_AND_DISK)
    if points.limit(1).count() == 0:
        raise ValueError(f"no valid point line under {input_path}")
    final, updates = ops.kmeans_fit_centroids(points, k, tol, max_iter, seed)
    spark.createDataFrame([(n_bad, updates)], "n_bad_lines BIGINT, n_updates INT").write.mode("overwrite").parquet(
        f"{output_dir}/summary")
    ops.fitted_table(points, final).write.mode("overwrite").parquet(f"{output_dir}/centroids")
    points.unpersist()
    return spark.read.parquet(f"{output_dir}/centroids")


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2:
        print(__doc__)
        return 2
    from quarry.session import build_session

    k = int(args[2]) if len(args) > 2 else 3
    run_kmeans_job(build_session(), args[0], args[1], k=k).orderBy("cid").show()
    build_session().read.parquet(f"{args[1]}/summary").show()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())


# Reference SQL (DuckDB) over a view ``point_lines``, for the given centroids.
_FIELDS = "string_split(line, chr(9))"
_VALID = (f"coalesce(len({_FIELDS}) = 2"
          f" AND regexp_full_match(trim({_FIELDS}[1]), '{src.DECIMAL_PATTERN}')"
          f" AND regexp_full_match(trim({_FIELDS}[2]), '{src.DECIMAL_PATTERN}')"
          f" AND isfinite(TRY_CAST(trim({_FIELDS}[1]) AS DOUBLE))"
          f" AND isfinite(TRY_CAST(trim({_FIELDS}[2]) AS DOUBLE)), false)")
_PARSED = f"SELECT DISTINCT point_id, line, {_VALID} AS valid FROM point_lines"
_POINTS = (f"SELECT point_id, CAST(trim({_FIELDS}[1]) AS DOUBLE) AS x, CAST(trim({_FIELDS}[2]) AS DOUBLE) AS y "
           f"FROM ({_PARSED}) WHERE valid")
_GIVEN = "(VALUES (0, 5.0, 5.0), (1, 10.0, 15.0), (2, 15.0, 5.0)) AS c(cid, cx, cy)"

POINT_LINES_PARSE_SQL = _POINTS
BAD_POINT_LINES_SQL = f"SELECT point_id, line FROM ({_PARSED}) WHERE NOT valid"
KMEANS_SEEDS_SQL = f"""SELECT cid, point_id, x, y FROM (
  SELECT CAST(row_number() OVER (ORDER BY md5('42:' || CAST(point_id AS VARCHAR)), point_id) - 1 AS INTEGER) AS cid,
         point_id, x, y FROM ({_POINTS})) WHERE cid < 3"""
CENTROID_DISTANCES_SQL = f"""SELECT p.point_id, CAST(c.cid AS INTEGER) AS cid,
  sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS distance
FROM ({_POINTS}) p CROSS JOIN {_GIVEN}"""
NEAREST_CENTROID_SQL = f"""SELECT point_id, cid, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY distance, cid DESC) AS rn
  FROM ({CENTROID_DISTANCES_SQL})) WHERE rn = 1"""
CLUSTER_MEANS_SQL = f"""SELECT n.cid, COUNT(*) AS n_points, AVG(p.x) AS x, AVG(p.y) AS y
FROM ({NEAREST_CENTROID_SQL}) n JOIN ({_POINTS}) p USING (point_id) GROUP BY n.cid"""
KMEANS_STEP_SQL = f"""SELECT CAST(c.cid AS INTEGER) AS cid, coalesce(m.x, c.cx) AS x, coalesce(m.y, c.cy) AS y,
  coalesce(m.n_points, 0) AS n_points,
  sqrt((coalesce(m.x, c.cx) - c.cx) * (coalesce(m.x, c.cx) - c.cx)
     + (coalesce(m.y, c.cy) - c.cy) * (coalesce(m.y, c.cy) - c.cy)) AS movement
FROM {_GIVEN} LEFT JOIN ({CLUSTER_MEANS_SQL}) m ON m.cid = c.cid"""
CLUSTERING_COST_SQL = f"""SELECT COUNT(*) AS n_points, coalesce(SUM(distance * distance), 0.0) AS cost
FROM ({NEAREST_CENTROID_SQL})"""
