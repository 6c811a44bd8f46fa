"""Road-graph statistics against reference SQL, brute force and hand-built graphs."""

import math

import pytest

from quarry.operators import graph as ops
from quarry.plans import graph as plans
from quarry.session import scratch_path
from quarry.tables import read_table

from oracle import assert_same, duckdb_frame

CASES = [
    (plans.edge_list_load, plans.EDGE_LIST_LOAD_SQL),
    (plans.out_degree, plans.OUT_DEGREE_SQL),
    (plans.in_degree, plans.IN_DEGREE_SQL),
    (plans.out_degree_histogram, plans.OUT_DEGREE_HISTOGRAM_SQL),
    (plans.in_degree_histogram, plans.IN_DEGREE_HISTOGRAM_SQL),
    (plans.degree_table, plans.DEGREE_TABLE_SQL),
    (plans.dead_ends, plans.DEAD_ENDS_SQL),
    (plans.dead_end_count, plans.DEAD_END_COUNT_SQL),
    (plans.node_set, plans.NODE_SET_SQL),
    (plans.node_count, plans.NODE_COUNT_SQL),
    (plans.edge_count, plans.EDGE_COUNT_SQL),
    (plans.dead_end_ratio, plans.DEAD_END_RATIO_SQL),
    (plans.average_degree, plans.AVERAGE_DEGREE_SQL),
    (plans.degree_union, plans.DEGREE_UNION_SQL),
    (plans.two_hop_paths, plans.TWO_HOP_PATHS_SQL),
    (plans.closed_three_walks, plans.CLOSED_THREE_WALKS_SQL),
    (plans.directed_triangle_count, plans.DIRECTED_TRIANGLE_COUNT_SQL),
    (plans.undirected_triangle_count, plans.UNDIRECTED_TRIANGLE_COUNT_SQL),
    (plans.undirected_degree, plans.UNDIRECTED_DEGREE_SQL),
    (plans.two_way_link_share, plans.TWO_WAY_LINK_SHARE_SQL),
    (plans.top_in_degree_nodes, plans.TOP_IN_DEGREE_NODES_SQL),
    (plans.weak_components, plans.WEAK_COMPONENTS_SQL),
    (plans.component_sizes, plans.COMPONENT_SIZES_SQL),
    (plans.component_stats, plans.COMPONENT_STATS_SQL),
    (plans.hops_to_target, plans.HOPS_TO_TARGET_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_dir, name, query, sql):
    folder = f"{data_dir}/{name}"
    assert_same(query(spark, folder), folder, sql)


def test_statistics_job_reads_the_edge_file(spark, data_dir):
    folder = f"{data_dir}/odd"
    base = scratch_path(spark, "graph-job-test")
    raw = read_table(spark, folder, "road_edges")
    raw.selectExpr("CASE WHEN src LIKE '#%' THEN src ELSE concat(src, '\t', coalesce(dst, '')) END AS value") \
        .write.text(f"{base}/edges")
    got = plans.run_road_graph_stats(spark, f"{base}/edges", f"{base}/out")
    assert_same(got, folder, plans.ROAD_GRAPH_STATS_SQL)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_estimates_are_within_their_bounds(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    exact_nodes = duckdb_frame(folder, plans.NODE_COUNT_SQL).iloc[0, 0]
    est_nodes = plans.approx_node_count(spark, folder).first()[0]
    assert abs(est_nodes - exact_nodes) <= 0.02 * exact_nodes
    exact_t = duckdb_frame(folder, plans.UNDIRECTED_TRIANGLE_COUNT_SQL).iloc[0, 0]
    est_t = plans.approx_undirected_triangle_count(spark, folder).first()[0]
    assert abs(est_t - exact_t) <= 0.1 * exact_t + 10


GRAPHS = {
    "cycle": ([(1, 2), (2, 3), (3, 1)], 0, 3, 3, 1, 1),
    "both directions": ([(1, 2), (2, 3), (3, 1), (2, 1), (3, 2), (1, 3)], 0, 6, 6, 2, 1),
    "acyclic triangle": ([(1, 2), (2, 3), (1, 3)], 1, 1, 0, 0, 1),
    "duplicate edge": ([(1, 2), (1, 2), (2, 3), (3, 1)], 0, 5, 6, 2, 1),
    "self-loop": ([(1, 1), (1, 2), (2, 1), (1, 3), (3, 1)], 0, 6, 4, 1, 0),
    "cycle with a tail": ([(1, 2), (2, 3), (3, 1), (3, 4)], 1, 4, 3, 1, 1),
}


@pytest.mark.parametrize("case", sorted(GRAPHS))
def test_hand_built_graphs(spark, case):
    pairs, dead, paths, walks, directed, undirected = GRAPHS[case]
    edges = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "src STRING, dst STRING")
    assert ops.dead_end_count(edges).first()[0] == dead
    assert ops.two_hop_paths(edges).count() == paths
    assert ops.closed_three_walks(edges).count() == walks
    assert ops.directed_triangle_count(edges).first()[0] == directed
    assert ops.undirected_triangle_count(edges).first()[0] == undirected


def test_ratios_of_a_cycle_with_a_tail_and_of_no_edges(spark):
    edges = spark.createDataFrame([("1", "2"), ("2", "3"), ("3", "1"), ("3", "4")], "src STRING, dst STRING")
    assert math.isclose(ops.dead_end_ratio(edges).first()[0], 0.25)
    assert math.isclose(ops.average_degree(edges).first()[0], 2.0)
    empty = edges.limit(0)
    assert ops.dead_end_ratio(empty).first()[0] is None
    assert ops.average_degree(empty).first()[0] is None
    assert ops.edge_count(empty).first()[0] == 0
    assert ops.node_count(empty).first()[0] == 0
    assert ops.directed_triangle_count(empty).first()[0] == 0
    assert ops.undirected_triangle_count(empty).first()[0] == 0


def test_clean_edges_drops_comments_and_incomplete_rows(spark):
    # made-up raw rows for the test: comment lines, a missing end, ids differing by spaces and zeros
    raw = spark.createDataFrame([("# header", None), ("#x", "1"), ("1", None), ("1", "2"),
                                 ("1 ", "02"), ("1", "2")], "src STRING, dst STRING")
    assert sorted(tuple(r) for r in ops.clean_edges(raw).collect()) == [("1", "2"), ("1", "2"), ("1 ", "02")]
    s = ops.edge_load_stats(raw).first()
    assert (s.n_comment_rows, s.n_incomplete_rows, s.n_edges) == (2, 1, 3)
    assert ops.node_count(ops.clean_edges(raw)).first()[0] == 4


def test_directed_triangles_match_brute_force_with_loops_and_hub(spark):
    # Made-up graph: a hub linked both ways to every other node, repeated rows,
    # self-loops and a few directed cycles among the spokes.
    nodes = [f"n{i}" for i in range(12)]
    rows = [("hub", n) for n in nodes] + [(n, "hub") for n in nodes[::2]]
    rows += [("n0", "n1"), ("n1", "n2"), ("n2", "n0"), ("n2", "n0"), ("n3", "n4"), ("n4", "n3")]
    rows += [("hub", "hub"), ("n0", "n0"), ("n4", "n4"), ("n4", "n4")]
    edges = spark.createDataFrame(rows, "src STRING, dst STRING")
    weight = {}
    for s, d in rows:
        weight[(s, d)] = weight.get((s, d), 0) + 1
    everyone = ["hub"] + nodes
    walks = sum(weight.get((a, b), 0) * weight.get((b, c), 0) * weight.get((c, a), 0)
                for a in everyone for b in everyone for c in everyone if a != c)
    assert ops.directed_triangle_count(edges).first()["n_triangles"] == walks // 3


def test_closed_walks_match_brute_force_with_loops_and_repeats(spark):
    # Made-up graph: repeated rows, self-loops and two-way links around two triangles.
    rows = [("1", "2"), ("2", "3"), ("3", "1"), ("3", "1"), ("2", "1"), ("1", "3"), ("3", "2"), ("1", "1"),
            ("2", "2"), ("2", "2"), ("3", "4"), ("4", "1"), ("4", "4"), ("5", "1")]
    edges = spark.createDataFrame(rows, "src STRING, dst STRING")
    want = sorted((a, b, c) for a, b in rows for x, c in rows if x == b and a != c for y, z in rows if (y, z) == (c, a))
    assert sorted(tuple(r) for r in ops.closed_three_walks(edges).collect()) == want


def test_hops_on_a_long_road_with_a_short_cut_and_a_loop(spark):
    rows = [(str(i), str(i - 1)) for i in range(1, 21)] + [("15", "3"), ("0", "20"), ("4", "4"), ("0", "x")]
    edges = spark.createDataFrame(rows, "src STRING, dst STRING")
    got = {r.node: r.hops for r in ops.hops_to_target(edges, "0").collect()}
    assert got == {str(i): i if i < 15 else i - 11 for i in range(21)}
    assert ops.hops_to_target(edges, "nowhere").count() == 0


def test_triangles_that_share_a_link_are_estimated_within_a_tenth(spark):
    edges = [("a", "b")] + [(end, f"{i}") for i in range(300) for end in "ab"]
    frame = spark.createDataFrame(edges, "src string, dst string").cache()
    found = [ops.approx_undirected_triangle_count(frame, seed=seed).first()[0] for seed in range(20)]
    assert all(abs(n - 300) <= 40 for n in found) and len(set(found)) > 1


def test_hops_past_a_hub_whose_links_are_spread(spark):
    edges = [(f"{i}", "hub") for i in range(40)] + [("hub", "target"), ("far", "7"), ("target", "off")]
    got = ops.hops_to_target(spark.createDataFrame(edges, "src string, dst string"), "target", stride=2, hub=6).collect()
    assert {r["node"]: r["hops"] for r in got} == {"target": 0, "hub": 1, "far": 3, **{f"{i}": 2 for i in range(40)}}


def test_numbers_are_in_the_order_of_node_ids(spark):
    edges = spark.createDataFrame([("b", "a"), ("10", "9"), ("é", "Z"), ("Z", "Z"), ("b", "a")], "src STRING, dst STRING")
    names, links = ops.numbered(edges)
    assert [r["node"] for r in names.orderBy("id").collect()] == ["10", "9", "Z", "a", "b", "é"]
    assert dict(links.dtypes) == {"src": "bigint", "dst": "bigint"}
    assert sorted(map(tuple, ops.named(links, names, "src", "dst").collect())) == sorted(map(tuple, edges.collect()))


def test_merging_neighbours_shrinks_a_road_with_ids_in_order(spark):
    links = spark.range(999).selectExpr("id AS u", "id + 1 AS v")
    groups = {r["id"]: r["group"] for r in ops._neighbour_groups(links).collect()}
    assert len(groups) == 1000 and len(set(groups.values())) < 800
    assert all(group <= node and abs(group - node) <= 2 for node, group in groups.items())
    edges = links.selectExpr("lpad(v, 4, '0') AS src", "lpad(u, 4, '0') AS dst").where("src != '0500'")
    assert sorted(map(tuple, ops.component_sizes(edges).collect())) == [("0000", 500, 499), ("0500", 500, 499)]


def test_component_stats_are_counted_by_node_numbers(spark, monkeypatch):
    seen = []
    triangles = ops.list_triangles
    monkeypatch.setattr(ops, "list_triangles", lambda links: seen.append(dict(links.dtypes)) or triangles(links))
    edges = [("b", "a"), ("a", "c"), ("c", "b"), ("c", "b"), ("c", "d"), ("x", "x"), ("9", "10")]
    got = ops.component_stats(spark.createDataFrame(edges, "src STRING, dst STRING")).collect()
    assert list(map(tuple, got)) == [("a", 4, 5, 1, 0.25, 1), ("10", 2, 1, 1, 0.5, 0), ("x", 1, 1, 0, 0.0, 0)]
    assert seen == [{"u": "bigint", "v": "bigint"}]
