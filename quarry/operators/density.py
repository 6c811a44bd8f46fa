"""Clustering points by density.

Points are put in square cells so small that all points of a cell are neighbours.  A cell with
enough points then holds only core points, and a cell's core points always share a cluster; so
however many points lie in one spot, no pairs of them are listed.  Clusters follow from which
cells are linked, and two cells are compared by the boxes around their points, which are halved
until they are surely near or surely apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from quarry.operators.graph import weak_components
from quarry.operators.iterate import saved

LEVELS = 6  # how often boxes are halved before their points are compared one by one


def cell_side(squared_radius: float) -> float:
    """The largest power of two for which all points of a square cell are neighbours.

    Dividing by a power of two is exact, so no point falls in a wrong cell.
    """
    side = 2.0 ** math.floor(math.log2(math.sqrt(squared_radius / 2)))
    return side if 2 * side * side < squared_radius else side / 2


def _near_cells(squared_radius: float, side: float) -> list[tuple[int, int]]:
    """Offsets of the other cells that can hold neighbours of a cell's points."""
    reach = math.ceil(math.sqrt(squared_radius) / side)
    gap = lambda i: max(abs(i) - 1, 0) * side
    return [(i, j) for i in range(-reach, reach + 1) for j in range(-reach, reach + 1)
            if (i, j) != (0, 0) and gap(i) ** 2 + gap(j) ** 2 < squared_radius]


def _around(df: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Each row once for every cell ``(cx, cy)`` near its own, which stays as ``(ox, oy)``."""
    near = F.array_distinct(F.array(*[F.struct((F.col("ox") + i).alias("cx"), (F.col("oy") + j).alias("cy")) for i, j in offsets]))
    own = df.withColumnsRenamed({"cx": "ox", "cy": "oy"})
    # Far from 0, neighbouring cells can have the same number.
    return own.withColumn("_c", F.explode(near)).where("_c.cx != ox OR _c.cy != oy").select("*", "_c.cx", "_c.cy").drop("_c")


def _squared(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def _boxes(cores: DataFrame, level: int, side: float) -> DataFrame:
    """Boxes around the core points of each part of a cell; ``2 ** level`` parts a side."""
    part = lambda c, cell: F.floor((F.col(c) / side - F.col(cell) + 0.5) * 2 ** level)
    return cores.groupBy("cx", "cy", part("x", "cx").alias("px"), part("y", "cy").alias("py")).agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))


def _linked_cells(cores: DataFrame, squared_radius: float, side: float, offsets: list[tuple[int, int]]) -> DataFrame:
    """``(src, dst)``: pairs of cells that hold core points near each other."""
    cell = ["cx", "cy"]
    forward = [o for o in offsets if o > (0, 0)]
    boxes = _boxes(cores, 0, side)
    lefts = lambda df: df.select(*[F.col(c).alias(f"a_{c}") for c in df.columns])
    rights = lambda df: df.select(*[F.col(c).alias(f"b_{c}") for c in df.columns])
    pairs = _around(boxes.select(*cell), forward).select(F.col("ox").alias("a_cx"), F.col("oy").alias("a_cy"),
                                                         F.col("cx").alias("b_cx"), F.col("cy").alias("b_cy"))
    pairs = pairs.join(lefts(boxes), ["a_cx", "a_cy"]).join(rights(boxes), ["b_cx", "b_cy"])
    between = lambda c: F.greatest(F.col(f"b_{c}0") - F.col(f"a_{c}1"), F.col(f"a_{c}0") - F.col(f"b_{c}1"), F.lit(0.0))
    across = lambda c: F.greatest(F.col(f"b_{c}1") - F.col(f"a_{c}0"), F.col(f"a_{c}1") - F.col(f"b_{c}0"))
    both = ["a_cx", "a_cy", "b_cx", "b_cy"]
    parts = [f"{side_}_p{c}" for side_ in "ab" for c in "xy"]
    linked = None
    for level in range(1, LEVELS + 2):
        judged = saved(pairs.where(_squared(between("x"), between("y")) < squared_radius)
                       .select(*both, *parts, (_squared(across("x"), across("y")) < squared_radius).alias("sure")))
        found = judged.where("sure").select(*both).distinct()
        linked = found if linked is None else linked.union(found)
        unsure = judged.join(found, both, "left_anti").drop("sure")
        if unsure.isEmpty():
            break
        if level > LEVELS:
            place = lambda c, at: F.floor((F.col(c) / side - F.col(at) + 0.5) * 2 ** LEVELS)
            points = cores.select(*cell, place("x", "cx").alias("px"), place("y", "cy").alias("py"), "x", "y").distinct()
            met = unsure.join(lefts(points), ["a_cx", "a_cy", "a_px", "a_py"]).join(rights(points), ["b_cx", "b_cy", "b_px", "b_py"])
            near = _squared(F.col("a_x") - F.col("b_x"), F.col("a_y") - F.col("b_y")) < squared_radius
            linked = linked.union(met.where(near).select(*both).distinct())
            break
        # A part of the next level lies in the part of half its number.
        finer = _boxes(cores, level, side).withColumns({"ux": F.floor(F.col("px") / 2), "uy": F.floor(F.col("py") / 2)})
        pairs = unsure.withColumnsRenamed({p: p.replace("_p", "_u") for p in parts}).join(
            lefts(finer), ["a_cx", "a_cy", "a_ux", "a_uy"]).join(rights(finer), ["b_cx", "b_cy", "b_ux", "b_uy"])
    name = lambda x, y: F.concat_ws(":", F.col(x).cast("string"), F.col(y).cast("string"))
    return linked.select(name("a_cx", "a_cy").alias("src"), name("b_cx", "b_cy").alias("dst"))


def density_clusters(points: DataFrame, squared_radius: float = 0.23, min_points: int = 10) -> DataFrame:
    """``(point_id, cluster_id, is_core)`` for points ``(point_id, x, y)`` with distinct ids.

    Points are neighbours if their squared distance is below ``squared_radius``; a point is its
    own.  Core points have at least ``min_points`` neighbours.  Those joined by a chain of
    neighbouring core points are a cluster, named by its smallest core id.  Other points join the
    cluster of a core neighbour, the one with the smallest name; points without one are outliers
    with a null cluster.
    """
    side = cell_side(squared_radius)
    offsets = _near_cells(squared_radius, side)
    number = lambda c: F.rint(F.col(c) / side) + 0.0  # adding 0 turns -0 into 0
    placed = saved(points.select("point_id", "x", "y", number("x").alias("cx"), number("y").alias("cy")))
    sizes = placed.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"))
    sized = saved(placed.join(sizes, ["cx", "cy"]))

    # Only points of cells with few points are compared with the points around them.
    asked = _around(sized.where(F.col("n") < min_points).select("point_id", F.col("x").alias("_x"), F.col("y").alias("_y"), "cx", "cy"), offsets)
    near = _squared(F.col("x") - F.col("_x"), F.col("y") - F.col("_y")) < squared_radius
    counts = asked.join(placed.select("cx", "cy", "x", "y"), ["cx", "cy"]).where(near).groupBy("point_id").agg(F.count(F.lit(1)).alias("near"))
    judged = saved(sized.join(counts, "point_id", "left").withColumn(
        "is_core", (F.col("n") + F.coalesce("near", F.lit(0))) >= min_points).drop("n", "near"))
    cores = judged.where("is_core")

    name = F.concat_ws(":", F.col("cx").cast("string"), F.col("cy").cast("string"))
    alone = cores.select(name.alias("src"), name.alias("dst")).distinct()
    groups = weak_components(saved(_linked_cells(cores, squared_radius, side, offsets).union(alone)))
    cells = cores.groupBy("cx", "cy").agg(F.min("point_id").alias("first")).withColumn("node", name).join(groups, "node")
    names = cells.groupBy("component").agg(F.min("first").alias("cluster_id"))
    clusters = saved(cells.join(names, "component").select("cx", "cy", "cluster_id"))

    others = judged.where("NOT is_core").select("point_id", F.col("x").alias("_x"), F.col("y").alias("_y"), "cx", "cy")
    around = _around(others, offsets).drop("ox", "oy").union(others)
    joined = (around.join(cores.select("cx", "cy", "x", "y"), ["cx", "cy"]).where(near).select("point_id", "cx", "cy").distinct()
              .join(clusters, ["cx", "cy"]).groupBy("point_id").agg(F.min("cluster_id").alias("cluster_id")))
    return cores.join(clusters, ["cx", "cy"]).select("point_id", "cluster_id", "is_core").union(
        judged.where("NOT is_core").join(joined, "point_id", "left").select("point_id", "cluster_id", "is_core"))
