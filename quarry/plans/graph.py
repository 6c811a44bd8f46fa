"""Road-graph queries over the ``road_edges`` table of a folder.

``road_edges`` holds the rows of a raw tab-separated edge file: comment rows
(``src`` starting with ``#``) and rows without a ``dst`` are dropped by
:func:`quarry.operators.graph.clean_edges` before any statistic.

Run the statistics job on an edge file from a shell::

    python -m quarry.plans.graph EDGE_FILE_OR_FOLDER OUTPUT_DIR
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import graph as ops
from quarry.operators import network
from quarry.sources.delimited import scan_edge_list
from quarry.tables import read_table

log = logging.getLogger(__name__)


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return ops.clean_edges(read_table(spark, folder, "road_edges"))


def edge_list_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean edges of the raw edge table; the dropped rows are counted and reported."""
    raw = read_table(spark, folder, "road_edges")
    stats = ops.edge_load_stats(raw).first()
    log.warning("edge load: %d comment rows and %d incomplete rows dropped",
                stats["n_comment_rows"], stats["n_incomplete_rows"])
    return ops.clean_edges(raw)


def routable_core(spark: SparkSession, folder: str) -> DataFrame:
    """Which places traffic from the network's core can reach, and which can reach the core."""
    return network.routable_core(_edges(spark, folder))


def critical_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose closure cuts the network apart, and how many junctions each cuts off."""
    return network.critical_links(_edges(spark, folder))


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Where traffic that follows the links at random gathers."""
    return network.pagerank(_edges(spark, folder))


def out_degree(spark, folder):
    return ops.out_degree(_edges(spark, folder))


def in_degree(spark, folder):
    return ops.in_degree(_edges(spark, folder))


def out_degree_histogram(spark, folder):
    return ops.out_degree_histogram(_edges(spark, folder))


def in_degree_histogram(spark, folder):
    return ops.in_degree_histogram(_edges(spark, folder))


def degree_table(spark, folder):
    return ops.degree_table(_edges(spark, folder))


def dead_ends(spark, folder):
    return ops.dead_ends(_edges(spark, folder))


def dead_end_count(spark, folder):
    return ops.dead_end_count(_edges(spark, folder))


def node_set(spark, folder):
    return ops.node_set(_edges(spark, folder))


def node_count(spark, folder):
    return ops.node_count(_edges(spark, folder))


def edge_count(spark, folder):
    return ops.edge_count(_edges(spark, folder))


def dead_end_ratio(spark, folder):
    return ops.dead_end_ratio(_edges(spark, folder))


def average_degree(spark, folder):
    return ops.average_degree(_edges(spark, folder))


def degree_union(spark, folder):
    return ops.degree_union(_edges(spark, folder))


def two_hop_paths(spark, folder):
    return ops.two_hop_paths(_edges(spark, folder))


def closed_three_walks(spark, folder):
    return ops.closed_three_walks(_edges(spark, folder))


def directed_triangle_count(spark, folder):
    return ops.directed_triangle_count(_edges(spark, folder))


def undirected_triangle_count(spark, folder):
    return ops.undirected_triangle_count(_edges(spark, folder))


def approx_undirected_triangle_count(spark, folder):
    return ops.approx_undirected_triangle_count(_edges(spark, folder))


def undirected_degree(spark, folder):
    return ops.undirected_degree(_edges(spark, folder))


def two_way_link_share(spark, folder):
    return ops.two_way_link_share(_edges(spark, folder))


def top_in_degree_nodes(spark, folder, k: int = 10):
    return ops.top_in_degree_nodes(_edges(spark, folder), k)


def weak_components(spark, folder):
    return ops.weak_components(_edges(spark, folder))


def component_sizes(spark, folder):
    return ops.component_sizes(_edges(spark, folder))


def component_stats(spark, folder):
    """Nodes, edges, dead ends and triangles of every weakly connected component."""
    return ops.component_stats(_edges(spark, folder))


def hops_to_target(spark, folder, target: str = "20000000001"):
    return ops.hops_to_target(_edges(spark, folder), target)


def approx_node_count(spark, folder):
    return ops.approx_node_count(_edges(spark, folder))


def run_road_graph_stats(spark: SparkSession, edge_path: str, output_dir: str) -> DataFrame:
    """Read a tab-separated edge file with a declared two-column string schema, skip
    comment rows and edges with a missing end, and write the one-row statistics."""
    edges = ops.clean_edges(scan_edge_list(spark, edge_path))
    ops.road_graph_stats(edges).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2:
        print(__doc__)
        return 2
    from quarry.session import build_session

    run_road_graph_stats(build_session(), args[0], args[1]).show()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())


# Reference SQL (DuckDB) over a view ``road_edges``.
_E = "SELECT src, dst FROM road_edges WHERE src NOT LIKE '#%' AND dst IS NOT NULL"
_NODES = f"SELECT src AS node FROM ({_E}) UNION SELECT dst FROM ({_E})"
_LINKS = f"SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM ({_E}) WHERE src <> dst"

EDGE_LIST_LOAD_SQL = _E
OUT_DEGREE_SQL = f"SELECT src AS node, COUNT(*) AS out_degree FROM ({_E}) GROUP BY src"
IN_DEGREE_SQL = f"SELECT dst AS node, COUNT(*) AS in_degree FROM ({_E}) GROUP BY dst"
OUT_DEGREE_HISTOGRAM_SQL = f"SELECT out_degree, COUNT(*) AS n_nodes FROM ({OUT_DEGREE_SQL}) GROUP BY 1"
IN_DEGREE_HISTOGRAM_SQL = f"SELECT in_degree, COUNT(*) AS n_nodes FROM ({IN_DEGREE_SQL}) GROUP BY 1"
DEGREE_TABLE_SQL = f"""SELECT i.node, o.out_degree, i.in_degree
FROM ({IN_DEGREE_SQL}) i LEFT JOIN ({OUT_DEGREE_SQL}) o ON o.node = i.node"""
DEAD_ENDS_SQL = f"SELECT DISTINCT dst AS node FROM ({_E}) WHERE dst NOT IN (SELECT src FROM ({_E}))"
DEAD_END_COUNT_SQL = f"SELECT COUNT(*) AS n_dead_ends FROM ({DEAD_ENDS_SQL})"
NODE_SET_SQL = _NODES
NODE_COUNT_SQL = f"SELECT COUNT(*) AS n_nodes FROM ({_NODES})"
EDGE_COUNT_SQL = f"SELECT COUNT(*) AS n_edges FROM ({_E})"
DEAD_END_RATIO_SQL = f"""SELECT CAST(d.n_dead_ends AS DOUBLE) / NULLIF(n.n_nodes, 0) AS ratio
FROM ({DEAD_END_COUNT_SQL}) d, ({NODE_COUNT_SQL}) n"""
AVERAGE_DEGREE_SQL = f"""SELECT 2.0 * e.n_edges / NULLIF(n.n_nodes, 0) AS avg_degree
FROM ({EDGE_COUNT_SQL}) e, ({NODE_COUNT_SQL}) n"""
DEGREE_UNION_SQL = f"""SELECT node, out_degree AS degree, 'out' AS kind FROM ({OUT_DEGREE_SQL})
UNION ALL SELECT node, in_degree, 'in' FROM ({IN_DEGREE_SQL})"""
TWO_HOP_PATHS_SQL = f"""SELECT p.src AS a, p.dst AS b, q.dst AS c
FROM ({_E}) p JOIN ({_E}) q ON q.src = p.dst WHERE p.src <> q.dst"""
CLOSED_THREE_WALKS_SQL = f"""SELECT w.a, w.b, w.c FROM ({TWO_HOP_PATHS_SQL}) w
JOIN ({_E}) r ON r.src = w.c AND r.dst = w.a"""
DIRECTED_TRIANGLE_COUNT_SQL = f"SELECT CAST(COUNT(*) // 3 AS BIGINT) AS n_triangles FROM ({CLOSED_THREE_WALKS_SQL})"
UNDIRECTED_TRIANGLE_COUNT_SQL = f"""WITH l AS ({_LINKS})
SELECT COUNT(*) AS n_triangles FROM l x JOIN l y ON y.u = x.v JOIN l z ON z.u = x.u AND z.v = y.v"""
UNDIRECTED_DEGREE_SQL = f"""WITH l AS ({_LINKS}), b AS (SELECT u AS x FROM l UNION ALL SELECT v FROM l)
SELECT n.node, COUNT(b.x) AS n_neighbours FROM ({_NODES}) n LEFT JOIN b ON b.x = n.node GROUP BY n.node"""
TWO_WAY_LINK_SHARE_SQL = f"""WITH l AS (SELECT DISTINCT src, dst FROM ({_E}) WHERE src <> dst)
SELECT COUNT(*) AS n_links,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM l r WHERE r.src = l.dst AND r.dst = l.src)) AS n_two_way,
       CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM l r WHERE r.src = l.dst AND r.dst = l.src)) AS DOUBLE)
         / NULLIF(COUNT(*), 0) AS share
FROM l"""
TOP_IN_DEGREE_NODES_SQL = f"""SELECT node, in_degree, CAST(rank AS INTEGER) AS rank FROM (
  SELECT node, in_degree, row_number() OVER (ORDER BY in_degree DESC, node) AS rank FROM ({IN_DEGREE_SQL}))
WHERE rank <= 10"""
WEAK_COMPONENTS_SQL = f"""WITH RECURSIVE links AS (
  SELECT src AS x, dst AS y FROM ({_E}) WHERE src <> dst UNION SELECT dst, src FROM ({_E}) WHERE src <> dst),
lab(node, component) USING KEY (node) AS (
  SELECT node, node FROM ({_NODES})
  UNION
  SELECT l.x, min(n.component) FROM lab n JOIN links l ON l.y = n.node
  JOIN recurring.lab cur ON cur.node = l.x
  GROUP BY l.x, cur.component HAVING min(n.component) < cur.component)
SELECT node, component FROM lab"""
COMPONENT_SIZES_SQL = f"""WITH c AS ({WEAK_COMPONENTS_SQL})
SELECT c.component, COUNT(*) AS n_nodes,
       (SELECT COUNT(*) FROM ({_E}) e JOIN c c2 ON c2.node = e.src WHERE c2.component = c.component) AS n_edges
FROM c GROUP BY c.component"""
COMPONENT_STATS_SQL = f"""WITH c AS ({WEAK_COMPONENTS_SQL}), l AS ({_LINKS}),
e AS (SELECT c.component, COUNT(*) AS n FROM ({_E}) x JOIN c ON c.node = x.src GROUP BY 1),
d AS (SELECT c.component, COUNT(*) AS n FROM ({DEAD_ENDS_SQL}) x JOIN c ON c.node = x.node GROUP BY 1),
t AS (SELECT c.component, COUNT(*) AS n FROM l a JOIN l b ON a.u = b.u AND a.v < b.v
      JOIN l z ON z.u = a.v AND z.v = b.v JOIN c ON c.node = a.u GROUP BY 1),
n AS (SELECT component, COUNT(*) AS n_nodes FROM c GROUP BY 1)
SELECT n.component, n.n_nodes, coalesce(e.n, 0) AS n_edges, coalesce(d.n, 0) AS n_dead_ends,
       CAST(coalesce(d.n, 0) AS DOUBLE) / n.n_nodes AS dead_end_ratio, coalesce(t.n, 0) AS n_triangles
FROM n LEFT JOIN e USING (component) LEFT JOIN d USING (component) LEFT JOIN t USING (component)"""
HOPS_TO_TARGET_SQL = f"""WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_E}) WHERE src <> dst),
bfs(node, hops) USING KEY (node) AS (
  SELECT node, 0 FROM ({_NODES}) WHERE node = '20000000001'
  UNION
  SELECT e.src, min(b.hops) + 1 FROM bfs b JOIN e ON e.dst = b.node
  LEFT JOIN recurring.bfs cur ON cur.node = e.src WHERE cur.node IS NULL GROUP BY e.src)
SELECT node, CAST(hops AS INTEGER) AS hops FROM bfs"""
ROAD_GRAPH_STATS_SQL = f"""SELECT n.n_nodes, e.n_edges, d.n_dead_ends,
  CAST(d.n_dead_ends AS DOUBLE) / NULLIF(n.n_nodes, 0) AS dead_end_ratio,
  2.0 * e.n_edges / NULLIF(n.n_nodes, 0) AS avg_degree, t.n_triangles AS n_directed_triangles
FROM ({NODE_COUNT_SQL}) n, ({EDGE_COUNT_SQL}) e, ({DEAD_END_COUNT_SQL}) d, ({DIRECTED_TRIANGLE_COUNT_SQL}) t"""
