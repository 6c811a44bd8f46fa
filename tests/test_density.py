"""Density clusters against a comparison of all points."""

import numpy as np
import pytest

from quarry.operators.density import density_clusters
from quarry.plans import clustering as plans


def brute_force(points, squared_radius, min_points):
    ids, at = np.array([p[0] for p in points]), np.array([p[1:] for p in points])
    near = ((at[:, None] - at[None]) ** 2).sum(2) < squared_radius
    core = near.sum(1) >= min_points
    names = np.where(core, ids, np.iinfo(np.int64).max)
    while True:
        smallest = np.where(near & core[None], names[None], np.iinfo(np.int64).max).min(1)
        after = np.where(core, np.minimum(names, smallest), names)
        if (after == names).all():
            break
        names = after
    return {(int(i), int(s) if s < np.iinfo(np.int64).max else None, bool(c)) for i, s, c in zip(ids, smallest, core)}


def spots(seed):
    """Two thousand points in one spot, another spot just out of reach, rings and loose points."""
    draw = np.random.default_rng(seed)
    turn = draw.random(400) * 2 * np.pi
    at = np.concatenate([
        np.full((1000, 2), 3.125), 3.125 + draw.normal(0, 1e-6, (1000, 2)), [3.125 + 0.4797, 3.125] + draw.normal(0, 1e-4, (40, 2)),
        np.c_[np.cos(turn), np.sin(turn)] * 2 - 4, draw.uniform(-9, 9, (300, 2)), [[0.0, 0.0], [-0.0, -0.0], [1e300, -1e300], [1e17, 5.0]]])
    return [(int(i), float(x), float(y)) for i, (x, y) in zip(draw.permutation(len(at)), at)]


@pytest.mark.parametrize("squared_radius,min_points", [(0.23, 10), (2.0, 3)])
def test_clusters_match_brute_force(spark, squared_radius, min_points):
    points = spots(1)
    got = density_clusters(spark.createDataFrame(points, "point_id bigint, x double, y double"), squared_radius, min_points).collect()
    assert len(got) == len(points)
    with np.errstate(over="ignore", invalid="ignore"):
        assert set(map(tuple, got)) == brute_force(points, squared_radius, min_points)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_point_table(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    points = [tuple(r) for r in plans._points(spark, folder).select("point_id", "x", "y").collect()]
    got = plans.density_clusters(spark, folder).collect()
    with np.errstate(over="ignore", invalid="ignore"):
        assert len(got) == len(points) and set(map(tuple, got)) == brute_force(points, 0.23, 10)


def test_no_points(spark):
    assert density_clusters(spark.createDataFrame([], "point_id bigint, x double, y double")).collect() == []
