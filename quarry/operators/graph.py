"""Statistics of a directed edge list ``(src, dst)`` of string node ids.

Ids compare exactly as stored, so a trailing space or a leading zero makes a
different node.  Repeated edges and self-loops are kept unless an operator says
otherwise.  :func:`clean_edges` turns raw rows (comment rows, incomplete rows)
into edges; every other operator takes clean edges.

Scale notes.  Degrees are partial aggregations, so a hub such as a depot with a
very high in-degree reaches the final reducer as one row per task.  Joins on a
middle node (two-hop walks) rely on adaptive execution to split a skewed hub
partition.  Triangle counting orients each undirected edge from the lower to the
higher (degree, id) end, which bounds the wedges listed at any node by about
``sqrt(2m)`` (Suri and Vassilvitskii, WWW 2011); the directed count collapses
repeated edges into weights first.  Iterative operators (components, hops)
checkpoint their state each round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from quarry.operators.iterate import materialise, saved
from quarry.operators.joins import side_by_side


def clean_edges(raw: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Rows whose ``src`` does not start with ``#`` and whose ``dst`` is not null."""
    return (raw.where(~F.col(src).startswith("#") & F.col(dst).isNotNull())
            .select(F.col(src).alias("src"), F.col(dst).alias("dst")))


def edge_load_stats(raw: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row: raw rows, dropped comment rows, dropped incomplete rows, kept edges."""
    comment = F.col(src).startswith("#")
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(comment).alias("n_comment_rows"),
        F.count_if(~comment & F.col(dst).isNull()).alias("n_incomplete_rows"),
        F.count_if(~comment & F.col(dst).isNotNull()).alias("n_edges"))


def out_degree(edges: DataFrame) -> DataFrame:
    """Edge rows leaving each node: ``(node, out_degree)``."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """Edge rows entering each node: ``(node, in_degree)``."""
    return edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degree_histogram(edges: DataFrame) -> DataFrame:
    """Nodes per out-degree: ``(out_degree, n_nodes)``; no row for 0."""
    return out_degree(edges).groupBy("out_degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def in_degree_histogram(edges: DataFrame) -> DataFrame:
    """Nodes per in-degree: ``(in_degree, n_nodes)``; no row for 0."""
    return in_degree(edges).groupBy("in_degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def degree_table(edges: DataFrame) -> DataFrame:
    """Every node with an incoming edge: ``(node, out_degree, in_degree)``, out-degree null if none."""
    return out_degree(edges).join(in_degree(edges), "node", "right").select(
        "node", "out_degree", "in_degree")


def node_set(edges: DataFrame) -> DataFrame:
    """Every distinct id at either end of an edge: ``(node)``."""
    return (edges.select(F.col("src").alias("node"))
            .union(edges.select(F.col("dst").alias("node"))).distinct())


def dead_ends(edges: DataFrame) -> DataFrame:
    """Nodes that are some edge's ``dst`` and no edge's ``src``: ``(node)``."""
    ends = (edges.select(F.col("dst").alias("node"), F.lit(False).alias("left"))
            .union(edges.select(F.col("src").alias("node"), F.lit(True).alias("left"))))
    return ends.groupBy("node").agg(F.bool_or("left").alias("left")).where(~F.col("left")).select("node")


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def dead_end_count(edges: DataFrame) -> DataFrame:
    return _count(dead_ends(edges), "n_dead_ends")


def node_count(edges: DataFrame) -> DataFrame:
    return _count(node_set(edges), "n_nodes")


def edge_count(edges: DataFrame) -> DataFrame:
    return _count(edges, "n_edges")


def _ratio(num: str, den: str, scale: float = 1.0):
    return F.try_divide(F.col(num).cast("double") * F.lit(scale),
                        F.when(F.col(den) > 0, F.col(den).cast("double")))


def dead_end_ratio(edges: DataFrame) -> DataFrame:
    """Dead ends over nodes, a fraction; null without nodes."""
    return (side_by_side(dead_end_count(edges), node_count(edges))
            .select(_ratio("n_dead_ends", "n_nodes").alias("ratio")))


def average_degree(edges: DataFrame) -> DataFrame:
    """Twice the edge rows over the nodes; null without nodes."""
    return (side_by_side(edge_count(edges), node_count(edges))
            .select(_ratio("n_edges", "n_nodes", 2.0).alias("avg_degree")))


def degree_union(edges: DataFrame) -> DataFrame:
    """Out-degree rows then in-degree rows: ``(node, degree, kind)``."""
    outs = out_degree(edges).select("node", F.col("out_degree").alias("degree"),
                                    F.lit("out").alias("kind"))
    ins = in_degree(edges).select("node", F.col("in_degree").alias("degree"),
                                  F.lit("in").alias("kind"))
    return outs.unionByName(ins)


def two_hop_paths(edges: DataFrame) -> DataFrame:
    """Every walk ``a -> b -> c`` over two edge rows with ``a != c``; repeats multiply."""
    first = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    second = edges.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    return first.join(second, "b").where(F.col("a") != F.col("c")).select("a", "b", "c")


def closed_three_walks(edges: DataFrame) -> DataFrame:
    """Two-hop walks closed by an edge row ``c -> a``: every rotation of every 3-cycle.

    The walks come from the triangles of the graph and from two-way links with a self-loop,
    each repeated as often as its edge rows are; the many open walks are never built.
    """
    def walk(a: str, b: str, c: str, n: str) -> Column:
        return F.struct(*[F.col(x).alias(name) for x, name in ((a, "a"), (b, "b"), (c, "c"), (n, "n"))])

    weights = materialise(_directed_link_weights(edges))
    cycles = _directed_cycles(weights).select(F.explode(F.array(
        walk("s", "t1", "t2", "up"), walk("t1", "t2", "s", "up"), walk("t2", "s", "t1", "up"),
        walk("s", "t2", "t1", "down"), walk("t2", "t1", "s", "down"), walk("t1", "s", "t2", "down"))).alias("w"))
    looped = _looped_links(edges, weights).select(F.explode(F.array(
        walk("u", "u", "v", "at_u"), walk("v", "u", "u", "at_u"),
        walk("v", "v", "u", "at_v"), walk("u", "v", "v", "at_v"))).alias("w"))
    return (cycles.union(looped).select("w.*").where(F.col("n") > 0)
            .select("a", "b", "c", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))).alias("_copy"))
            .drop("_copy"))


def _directed_link_weights(edges: DataFrame) -> DataFrame:
    """``(u, v, f, b)`` for every link ``u < v``: edge rows ``u -> v`` and ``v -> u``,
    in one aggregation."""
    return (edges.where(F.col("src") != F.col("dst"))
            .groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
            .agg(F.count_if(F.col("src") < F.col("dst")).alias("f"),
                 F.count_if(F.col("src") > F.col("dst")).alias("b")))


def _directed_cycles(weights: DataFrame) -> DataFrame:
    """Every triangle once: ``(s, t1, t2, up, down)``, where ``up`` counts the edge rows that
    form the cycle ``s -> t1 -> t2 -> s`` and ``down`` those of ``s -> t2 -> t1 -> s``."""
    # Oriented links with a = edge rows s -> t and z = edge rows t -> s.
    ow = _oriented(weights, weights=True)
    o1 = ow.select("s", F.col("t").alias("t1"), F.col("a").alias("a1"), F.col("z").alias("z1"))
    o2 = ow.select("s", F.col("t").alias("t2"), F.col("a").alias("a2"), F.col("z").alias("z2"))
    closing = weights.select(F.col("u").alias("t1"), F.col("v").alias("t2"), "f", "b")
    return (o1.join(o2, "s").where(F.col("t1") < F.col("t2")).join(closing, ["t1", "t2"])
            .select("s", "t1", "t2", (F.col("a1") * F.col("f") * F.col("z2")).alias("up"),
                    (F.col("a2") * F.col("b") * F.col("z1")).alias("down")))


def _looped_links(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Two-way links with the edge rows that go there, back and round a self-loop at either
    end: ``(u, v, at_u, at_v)``."""
    loops = (edges.where(F.col("src") == F.col("dst")).groupBy(F.col("src").alias("node"))
             .agg(F.count(F.lit(1)).alias("loop")))
    two_way = weights.where((F.col("f") > 0) & (F.col("b") > 0))
    lu = loops.select(F.col("node").alias("u"), F.col("loop").alias("lu"))
    lv = loops.select(F.col("node").alias("v"), F.col("loop").alias("lv"))
    rows = lambda loop: F.col("f") * F.col("b") * F.coalesce(loop, F.lit(0))
    return two_way.join(lu, "u", "left").join(lv, "v", "left").select(
        "u", "v", rows("lu").alias("at_u"), rows("lv").alias("at_v"))


def directed_triangle_count(edges: DataFrame) -> DataFrame:
    """Closed three-walks ``a -> b -> c -> a`` (``a != c``) divided by three (integer
    division), as one row; repeated edge rows multiply.

    Walks are counted without listing them.  A walk through three distinct nodes is
    a directed 3-cycle of an undirected triangle, and each cycle is three walks; the
    triangles are listed once each with the degree orientation of
    :func:`list_triangles`, so no node expands more than about ``sqrt(2m)`` wedges
    however many edges meet there.  The only other closed walks use a self-loop at
    one end of a two-way link (``a -> a -> c -> a`` and ``a -> c -> c -> a``).
    """
    weights = materialise(_directed_link_weights(edges))
    total = lambda walks, name: F.coalesce(F.sum(walks), F.lit(0)).alias(name)
    cycles = _directed_cycles(weights).agg(total((F.col("up") + F.col("down")) * 3, "cycle_walks"))
    looped = _looped_links(edges, weights).agg(total((F.col("at_u") + F.col("at_v")) * 2, "loop_walks"))
    return side_by_side(cycles, looped).select(
        F.expr("(cycle_walks + loop_walks) div 3").cast("bigint").alias("n_triangles"))


def directed_links(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes: ``(src, dst)``."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def undirected_links(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs of distinct linked nodes: ``(u, v)`` with ``u < v``."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
            .distinct())


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.col("u").alias("x"), F.col("v").alias("y")).union(
        links.select(F.col("v").alias("x"), F.col("u").alias("y")))


def undirected_degree(edges: DataFrame) -> DataFrame:
    """Distinct neighbours of every node, ignoring direction, repeats and self-loops."""
    degrees = (_both_ways(undirected_links(edges)).groupBy(F.col("x").alias("node"))
               .agg(F.count(F.lit(1)).alias("n_neighbours")))
    return (node_set(edges).join(degrees, "node", "left")
            .select("node", F.coalesce("n_neighbours", F.lit(0)).cast("bigint").alias("n_neighbours")))


def _oriented(links: DataFrame, weights: bool = False) -> DataFrame:
    """Each link pointed from its lower to its higher (degree, id) end: ``(s, t)``.

    With ``weights`` the links carry ``f`` (rows ``u -> v``) and ``b`` (rows
    ``v -> u``), returned as ``a`` (rows ``s -> t``) and ``z`` (rows ``t -> s``).
    """
    deg = _both_ways(links.select("u", "v")).groupBy("x").agg(F.count(F.lit(1)).alias("d"))
    du = deg.select(F.col("x").alias("u"), F.col("d").alias("du"))
    dv = deg.select(F.col("x").alias("v"), F.col("d").alias("dv"))
    ranked = links.join(du, "u").join(dv, "v")
    u_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    cols = [F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("s"),
            F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("t")]
    if weights:
        cols += [F.when(u_first, F.col("f")).otherwise(F.col("b")).alias("a"),
                 F.when(u_first, F.col("b")).otherwise(F.col("f")).alias("z")]
    return ranked.select(*cols)


def list_triangles(links: DataFrame) -> DataFrame:
    """Every triangle of an undirected simple graph given as ``(u, v)``, ``u < v``,
    once: ``(s, t1, t2)`` with ``s`` its lowest (degree, id) node and ``t1 < t2``.

    Wedges are joined only along oriented links, which bounds the wedges at any
    node by about ``sqrt(2m)`` squared over its out-links (Suri and Vassilvitskii).
    """
    return _closed(_wedges(links), links)


def _wedges(links: DataFrame) -> DataFrame:
    """``(s, t1, t2)``: pairs of links pointed away from the same node."""
    oriented = _oriented(links)
    o1 = oriented.select("s", F.col("t").alias("t1"))
    o2 = oriented.select("s", F.col("t").alias("t2"))
    return o1.join(o2, "s").where(F.col("t1") < F.col("t2"))


def _closed(wedges: DataFrame, links: DataFrame) -> DataFrame:
    return wedges.join(links, (F.col("t1") == F.col("u")) & (F.col("t2") == F.col("v")), "left_semi")


def count_triangles(links: DataFrame) -> DataFrame:
    """Triangles of an undirected simple graph given as ``(u, v)``, ``u < v``: one row."""
    return list_triangles(links).agg(F.count(F.lit(1)).alias("n_triangles"))


def undirected_triangle_count(edges: DataFrame) -> DataFrame:
    """Sets of three distinct, pairwise linked nodes, each counted once."""
    return count_triangles(undirected_links(edges))


def approx_undirected_triangle_count(edges: DataFrame, keep: float = 0.8, seed: int = 42) -> DataFrame:
    """Estimate of :func:`undirected_triangle_count` from a sample of the wedges.

    A triangle has one wedge at its node of the lowest degree, so triangles are sampled one by
    one, also where many share a link.  Each wedge is looked at with probability ``keep``, by
    a seeded hash, so the sample is the same on every run and partitioning.
    """
    if not 0 < keep <= 1:
        raise ValueError("keep must be in (0, 1]")
    buckets = 1 << 20
    links = undirected_links(edges)
    sample = _wedges(links).where(F.pmod(F.xxhash64(F.lit(seed), "s", "t1", "t2"), F.lit(buckets)) < F.lit(int(keep * buckets)))
    return _closed(sample, links).agg(F.round(F.count(F.lit(1)) / F.lit(keep)).cast("bigint").alias("n_triangles_est"))


def two_way_link_share(edges: DataFrame) -> DataFrame:
    """Distinct links ``src != dst``, those whose reverse is also a link, and their share."""
    links = directed_links(edges)
    reverse = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    flagged = links.join(reverse.withColumn("_back", F.lit(True)), ["src", "dst"], "left")
    return flagged.agg(F.count(F.lit(1)).alias("n_links"),
                       F.count("_back").alias("n_two_way")).select(
        "n_links", "n_two_way", _ratio("n_two_way", "n_links").alias("share"))


def top_in_degree_nodes(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k nodes with most incoming edge rows (ties by id): ``(node, in_degree, rank)``."""
    order = [F.desc("in_degree"), F.asc("node")]
    top = in_degree(edges).orderBy(*order).limit(max(int(k), 0))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The names ``(node, id)`` of all nodes, and ``edges`` with numbers for node ids.

    Numbers are compared, sorted and sent far faster than strings.  They are in the order of the
    ids, so the smallest number belongs to the smallest id.  :func:`named` turns them back.
    """
    nodes = saved(node_set(edges))
    names = saved(nodes.orderBy("node").select("node", F.monotonically_increasing_id().alias("id")))
    for end in ("src", "dst"):
        edges = edges.join(names.select(F.col("node").alias(end), F.col("id").alias(f"_{end}")), end)
    return names, saved(edges.select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))


def named(rows: DataFrame, names: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the numbers in ``columns`` replaced by the node ids they stand for."""
    order = rows.columns
    for c in columns:
        rows = rows.join(names.select(F.col("id").alias(c), F.col("node").alias("_name")), c).drop(c).withColumnRenamed("_name", c)
    return rows.select(*order)


def weak_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Every node with the smallest id of its weakly connected component."""
    if isinstance(edges.schema["src"].dataType, StringType):
        names, _, labels = _numbered_components(edges, max_rounds)
        return named(labels, names, "node", "component")
    # Edges that already come as numbers, as between duplicates, are few: merging would cost more than it saves.
    return _labels(node_set(edges), edges, max_rounds, merges=0)


def _numbered_components(edges: DataFrame, max_rounds: int = 200) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What :func:`numbered` gives, and ``(node, component)`` in the same numbers."""
    names, edges = numbered(edges)
    return names, edges, saved(_labels(names.select(F.col("id").alias("node")), edges, max_rounds))


def _labels(nodes: DataFrame, edges: DataFrame, max_rounds: int, merges: int = 3) -> DataFrame:
    """``nodes`` with the smallest node of each one's component.

    Neighbours are merged ``merges`` times before the components are searched, so that the many
    rounds of the search only see the small graph that is left.
    """
    links, merged = undirected_links(edges), []
    for _ in range(merges):
        links = saved(links)
        groups = saved(_neighbour_groups(links))
        merged.append(groups)
        for end in ("u", "v"):
            links = links.join(groups.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("group", end)
        links = _normalise(links.select(F.col("u").alias("a"), F.col("v").alias("b")))
    roots = component_roots(links, max_rounds)
    for groups in reversed(merged):
        roots = (groups.join(roots.withColumnRenamed("id", "group"), "group", "left")
                 .select("id", F.coalesce("root", "group").alias("root")))
    return (nodes.join(roots.withColumnRenamed("id", "node"), "node", "left")
            .select("node", F.coalesce("root", "node").alias("component")))


def _neighbour_groups(links: DataFrame) -> DataFrame:
    """``(id, group)``: every node of ``links`` with the smallest node of its group.

    A node picks whichever of itself and its neighbours has the smallest hash, and those with the
    same pick are a group.  Picking by the ids themselves would hardly merge anything where
    they run along the roads.
    """
    best = F.min_by("y", F.xxhash64("y"))
    picks = saved(_both_ways(links).groupBy("x").agg(best.alias("y"))
                  .select(F.col("x").alias("id"), F.when(F.xxhash64("x") < F.xxhash64("y"), F.col("x")).otherwise(F.col("y")).alias("pick")))
    return picks.join(picks.groupBy("pick").agg(F.min("id").alias("group")), "pick").select("id", "group")


def component_roots(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, root)`` for every node of ``links`` ``(u, v)``, ``u < v``, that is not the smallest
    of its weakly connected component; ``root`` is the smallest.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014)
    until the links are a star around each component's smallest node.  Rounds grow
    with the logarithm of the component size, not its diameter.
    """
    links = saved(links)
    for _ in range(max_rounds):
        # In a star every node but the centre has one link, which leads to the centre.
        ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("x"), F.lit(0).alias("up")),
                                              F.struct(F.col("v").alias("x"), F.lit(1).alias("up")))).alias("e"))
        odd = ends.groupBy("e.x").agg(F.sum("e.up").alias("up"), F.count(F.lit(1)).alias("n")).where("up > 0 AND n > 1")
        if odd.isEmpty():
            return links.select(F.col("v").alias("id"), F.col("u").alias("root"))
        links = saved(_small_star(_large_star(links)))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds; raise max_rounds")


def _normalise(pairs: DataFrame) -> DataFrame:
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = _both_ways(links)
    low = both.groupBy("x").agg(F.least(F.col("x"), F.min("y")).alias("m"))
    return _normalise(both.join(low, "x").where(F.col("y") > F.col("x"))
                      .select(F.col("y").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node's smaller neighbours, and the node itself, linked to the smallest of them.
    In ``(u, v)`` with ``u < v`` the smaller neighbours of ``v`` are its ``u``."""
    low = links.groupBy("v").agg(F.min("u").alias("m"))
    spokes = links.join(low, "v").select(F.col("u").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalise(spokes.union(centre))


def component_sizes(edges: DataFrame) -> DataFrame:
    """Per weak component: smallest id, nodes and edge rows, largest first."""
    names, edges, labels = _numbered_components(edges)
    return (named(_per_component(labels, n_edges=edges.select(F.col("src").alias("node"))), names, "component")
            .orderBy(F.desc("n_nodes"), F.asc("component")))


def _per_component(labels: DataFrame, **parts: DataFrame) -> DataFrame:
    """``(component, n_nodes, *parts)``: each component's nodes, and its rows ``(node)`` in each part."""
    out = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_nodes"))
    for name, rows in parts.items():
        # Added up by node first, so that the rows of a hub don't meet in one task.
        rows = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"))
        out = out.join(rows.join(labels, "node").groupBy("component").agg(F.sum("n").alias(name)), "component", "left")
    return out.select("component", "n_nodes", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in parts])


def component_stats(edges: DataFrame) -> DataFrame:
    """Per weak component: nodes, edge rows, dead ends, dead-end ratio and undirected
    triangles, largest component first.

    Every count is keyed by the component of one node (an edge's ``src``, the dead
    end, a triangle's first node) and aggregated map-side, so a giant component
    reaches its reducer as one partial row per task.
    """
    names, edges, labels = _numbered_components(edges)
    triangles = list_triangles(saved(undirected_links(edges)))
    counts = _per_component(labels, n_edges=edges.select(F.col("src").alias("node")), n_dead_ends=dead_ends(edges),
                            n_triangles=triangles.select(F.col("s").alias("node")))
    return (named(counts, names, "component")
            .select("component", "n_nodes", "n_edges", "n_dead_ends",
                    _ratio("n_dead_ends", "n_nodes").alias("dead_end_ratio"), "n_triangles")
            .orderBy(F.desc("n_nodes"), F.asc("component")))


def hops_to_target(edges: DataFrame, target: str = "20000000001", stride: int = 8, hub: int = 10_000) -> DataFrame:
    """Fewest edges from every node that can reach ``target`` along edge directions.

    Searches backwards from the target, ``stride`` hops per round.  The reversed links, with a
    step of no hops from each node to itself, stay cached in partitions by node, so a round
    shuffles the nodes it finds and never the links.  The links of a node with more than ``hub``
    of them, such as a depot that a third of all roads enter, are spread over several partitions.
    """
    spark = edges.sparkSession
    links = directed_links(edges).select(F.col("dst").alias("node"), F.col("src").alias("next"))
    sizes = links.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / hub).cast("int").alias("parts"))
    nodes = materialise(node_set(edges).join(sizes, "node", "left").select("node", F.coalesce("parts", F.lit(1)).alias("parts")))
    onward = links.join(nodes, "node").select(
        "node", F.pmod(F.xxhash64("next"), F.col("parts")).cast("int").alias("part"), "next", F.lit(1).alias("step"))
    stay = nodes.select("node", F.lit(0).alias("part"), F.col("node").alias("next"), F.lit(0).alias("step"))
    steps = (onward.union(stay).join(nodes.withColumnRenamed("node", "next"), "next")
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "node", "part").persist(StorageLevel.MEMORY_AND_DISK))
    frontier = reached = materialise(nodes.where(F.col("node") == F.lit(target)).select("node", F.lit(0).alias("hops"), "parts"))
    hops = 0
    while not frontier.isEmpty():
        found = frontier
        for _ in range(stride):
            part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
            found = (found.select("node", "hops", part).join(steps, ["node", "part"]).groupBy(F.col("next").alias("node"))
                     .agg(F.min(F.col("hops") + F.col("step")).alias("hops"), F.first("parts").alias("parts")))
        found = materialise(found.join(reached.select("node"), "node", "left_anti"))
        reached = materialise(reached.unionByName(found))
        hops += stride
        frontier = found.where(F.col("hops") == hops)
    steps.unpersist()
    return reached.select("node", "hops")


def approx_node_count(edges: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of the distinct node count, in bounded memory per task."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.agg(F.hll_sketch_estimate(F.hll_sketch_agg("node", F.lit(lg_k))).cast("bigint").alias("n_nodes_est"))


def road_graph_stats(edges: DataFrame) -> DataFrame:
    """One row: nodes, edges, dead ends, dead-end ratio, average degree, directed triangles."""
    counts = side_by_side(node_count(edges), edge_count(edges), dead_end_count(edges),
                          directed_triangle_count(edges))
    return counts.select(
        "n_nodes", "n_edges", "n_dead_ends",
        _ratio("n_dead_ends", "n_nodes").alias("dead_end_ratio"),
        _ratio("n_edges", "n_nodes", 2.0).alias("avg_degree"),
        F.col("n_triangles").alias("n_directed_triangles"))
