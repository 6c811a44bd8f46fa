"""K-means operators against reference SQL, a brute-force Lloyd's loop in numpy and
hand-built points."""

import math

import numpy as np
import pytest

from quarry.operators import clustering as ops
from quarry.plans import clustering as plans
from quarry.session import scratch_path
from quarry.sources import points as src

from oracle import assert_same, duckdb_frame

CASES = [
    (plans.point_lines_parse, plans.POINT_LINES_PARSE_SQL),
    (plans.bad_point_lines, plans.BAD_POINT_LINES_SQL),
    (plans.kmeans_seeds, plans.KMEANS_SEEDS_SQL),
    (plans.centroid_distances, plans.CENTROID_DISTANCES_SQL),
    (plans.nearest_centroid, plans.NEAREST_CENTROID_SQL),
    (plans.cluster_means, plans.CLUSTER_MEANS_SQL),
    (plans.kmeans_step, plans.KMEANS_STEP_SQL),
    (plans.clustering_cost, plans.CLUSTERING_COST_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_against_sql(spark, data_dir, name, query, sql):
    folder = f"{data_dir}/{name}"
    assert_same(query(spark, folder), folder, sql)


def _brute_force_lloyd(xy, start, tol=1e-4, max_iter=100):
    """Plain Lloyd's loop: nearest centroid (higher index on a tie), mean update,
    stop once no centroid moves more than tol."""
    cents = np.array(start, dtype=float)
    k = len(cents)
    for _ in range(max_iter):
        d = np.sqrt(((xy[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
        best = k - 1 - np.argmin(d[:, ::-1], axis=1)
        new = cents.copy()
        for c in range(k):
            members = xy[best == c]
            if len(members):
                new[c] = members.mean(axis=0)
        moved = np.sqrt(((new - cents) ** 2).sum(axis=1)).max()
        cents = new
        if moved <= tol:
            break
    d = np.sqrt(((xy[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
    best = k - 1 - np.argmin(d[:, ::-1], axis=1)
    return cents, np.bincount(best, minlength=k)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fit_matches_brute_force(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    pts = duckdb_frame(folder, plans.POINT_LINES_PARSE_SQL)
    seeds = duckdb_frame(folder, plans.KMEANS_SEEDS_SQL).sort_values("cid")
    want, counts = _brute_force_lloyd(pts[["x", "y"]].to_numpy(), seeds[["x", "y"]].to_numpy())
    got = plans.kmeans_fit(spark, folder).orderBy("cid").collect()
    assert [r["cid"] for r in got] == [0, 1, 2]
    for r in got:
        assert math.isclose(r["x"], want[r["cid"]][0], rel_tol=1e-9)
        assert math.isclose(r["y"], want[r["cid"]][1], rel_tol=1e-9)
        assert r["n_points"] == counts[r["cid"]]
    assert sum(r["n_points"] for r in got) == len(pts)


def test_fit_laws_and_membership(spark, sf001):
    fit = plans.kmeans_fit(spark, sf001).orderBy("cid").collect()
    final = [(r["cid"], [r["x"], r["y"]]) for r in fit]
    points = src.valid_points(spark.read.parquet(f"{sf001}/point_lines.parquet"))
    again = ops.kmeans_step(points, final).collect()
    assert max(r["movement"] for r in again) <= 0.001
    members = plans.kmeans_membership(spark, sf001)
    assert members.count() == points.count()
    sizes = {r["cid"]: r["count"] for r in members.groupBy("cid").count().collect()}
    assert sizes == {r["cid"]: r["n_points"] for r in fit if r["n_points"]}


def test_k_sweep_matches_single_fits(spark, sf001):
    sweep = {r["k"]: r for r in plans.kmeans_k_sweep(spark, sf001, max_k=4).collect()}
    assert sorted(sweep) == [1, 2, 3, 4]
    points = src.valid_points(spark.read.parquet(f"{sf001}/point_lines.parquet"))
    for k in (2, 4):
        final, updates = ops.kmeans_fit_centroids(points, k=k)
        cost = ops.clustering_cost(points, final).first()["cost"]
        assert math.isclose(sweep[k]["cost"], cost, rel_tol=1e-9)
        assert sweep[k]["n_updates"] == updates
    assert sweep[1]["cost"] >= sweep[2]["cost"] >= sweep[4]["cost"]


def test_sweep_picks_seeds_once_and_keeps_ties(spark, monkeypatch):
    picked, pick = [], ops._seed_centroids
    monkeypatch.setattr(ops, "_seed_centroids", lambda *args: picked.append(args[1]) or pick(*args))
    points = spark.createDataFrame([(i, float(i % 7), float(i % 5)) for i in range(70)], "point_id BIGINT, x DOUBLE, y DOUBLE")
    assert {r["k"] for r in ops.kmeans_k_sweep(points, (1, 2, 3)).collect()} == {1, 2, 3}
    assert picked == [3]
    middle = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 2.0)], "point_id BIGINT, x DOUBLE, y DOUBLE")
    sums = ops._update_all(middle, {2: [(0, [-1.0, 0.0]), (1, [1.0, 0.0])], 1: [(0, [5.0, 5.0])]}, ops.COORDS)
    assert sums == {(2, 1): (2, [0.0, 1.0]), (1, 0): (2, [0.0, 1.0])}


def test_seeds_do_not_depend_on_partitioning(spark, sf001):
    points = src.valid_points(spark.read.parquet(f"{sf001}/point_lines.parquet"))
    one = ops.kmeans_seeds(points.coalesce(1), k=5, seed=7).collect()
    many = ops.kmeans_seeds(points.repartition(13), k=5, seed=7).collect()
    assert one == many
    assert len({r["point_id"] for r in one}) == 5


def test_seeds_need_k_points(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 1.0)], "point_id BIGINT, x DOUBLE, y DOUBLE")
    with pytest.raises(ValueError):
        ops.kmeans_seeds(points, k=3)


def test_parse_rules_on_made_up_lines(spark):
    # Made-up point lines covering each rule.
    rows = [(1, "1.5\t2"), (2, "  -3e2 \t +.5 "), (3, "1,5\t2"), (4, "NaN\t1"), (5, "Infinity\t1"),
            (6, "1\t2\t3"), (7, "1"), (8, ""), (9, None), (10, "1e999\t1"), (11, "1.\t2"),
            (1, "1.5\t2"), (12, "1.5\t2"), (13, "1 .5\t2"), (14, "\t")]
    raw = spark.createDataFrame(rows, "point_id BIGINT, line STRING")
    good = {r["point_id"]: (r["x"], r["y"]) for r in src.valid_points(raw).collect()}
    assert good == {1: (1.5, 2.0), 2: (-300.0, 0.5), 11: (1.0, 2.0), 12: (1.5, 2.0)}
    bad = {r["point_id"]: r["line"] for r in src.bad_point_lines(raw).collect()}
    assert set(bad) == {3, 4, 5, 6, 7, 8, 9, 10, 13, 14}
    assert bad[9] is None


def test_ties_go_to_higher_cid_and_empty_cluster_stays(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 2.0, 0.0), (3, 1.0, 5.0)],
                                   "point_id BIGINT, x DOUBLE, y DOUBLE")
    cents = [(0, [1.0, -1.0]), (1, [1.0, 1.0]), (2, [100.0, 100.0])]
    near = {r["point_id"]: r["cid"] for r in ops.nearest_centroid(points, cents).collect()}
    assert near == {1: 1, 2: 1, 3: 1}
    step = {r["cid"]: r for r in ops.kmeans_step(points, cents).collect()}
    assert step[2]["n_points"] == 0 and (step[2]["x"], step[2]["y"]) == (100.0, 100.0)
    assert step[2]["movement"] == 0.0
    assert step[0]["n_points"] == 0
    assert math.isclose(step[1]["x"], 1.0) and math.isclose(step[1]["y"], 5.0 / 3)


def test_parse_fails_without_valid_points(spark):
    raw = spark.createDataFrame([(1, "x\ty"), (2, None)], "point_id BIGINT, line STRING")
    out = scratch_path(spark, "no-valid-points")
    with pytest.raises(ValueError):
        plans.run_point_parse(spark, raw, f"{out}/points", f"{out}/quarantine")
    assert spark.read.parquet(f"{out}/quarantine").count() == 2


def test_job_on_a_point_file(spark, tmp_path):
    rng = np.random.default_rng(5)
    blobs = [rng.normal(loc, 0.3, size=(40, 2)) for loc in ((0, 0), (10, 0), (0, 10))]
    lines = [f"{x:.4f}\t{y:.4f}" for b in blobs for x, y in b] + ["bad line", "NaN\t1"]
    base = scratch_path(spark, "kmeans-job-test")
    spark.createDataFrame([(v,) for v in lines], "value STRING").coalesce(2).write.text(f"{base}/in")
    got = plans.run_kmeans_job(spark, f"{base}/in", f"{base}/out", k=3).orderBy("x", "y").collect()
    assert sum(r["n_points"] for r in got) == 120
    assert spark.read.parquet(f"{base}/out/bad_lines").count() == 2
    summary = spark.read.parquet(f"{base}/out/summary").first()
    assert summary["n_bad_lines"] == 2 and summary["n_updates"] >= 1
    centres = sorted((round(r["x"]), round(r["y"])) for r in got)
    assert centres == [(0, 0), (0, 10), (10, 0)]


def test_line_end_characters_make_a_point_invalid(spark):
    from quarry.sources.points import parse_point_lines
    lines = spark.createDataFrame([(0, "1\t2"), (1, "1\t2\r"), (2, "1\t2\n"), (3, "1"), (4, None)], "point_id INT, line STRING")
    assert [r["valid"] for r in parse_point_lines(lines).orderBy("point_id").collect()] == [True, False, False, False, False]
